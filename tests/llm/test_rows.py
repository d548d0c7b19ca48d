import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from sparkids.llm.bpe import Vocabulary
from sparkids.llm.languages import LanguageModel
from sparkids.llm.markov import Lexicon
from sparkids.llm.rows import Shared


@pytest.mark.parametrize("kind", [Vocabulary, LanguageModel, Lexicon])
def test_models_can_be_read_where_the_package_is_missing(kind, tmp_path):
    model = kind(*[None] * len(kind.__dataclass_fields__))
    code = "import pickle, sys; print(type(pickle.load(sys.stdin.buffer)).__name__, 'sparkids' in sys.modules)"
    run = subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(model), capture_output=True, cwd=tmp_path, env={"PATH": "", "HOME": str(tmp_path)}, check=False)
    assert run.stdout.decode().split() == [kind.__name__, "False"], run.stderr.decode()[-500:]


def test_tasks_read_a_shared_model(spark):
    shared = Shared(spark, Vocabulary({b"a": 7}, None))

    def read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([shared.value.tokens[b"a"]] * len(batch), pa.int64())], ["id"])

    assert [r.id for r in spark.range(3).mapInArrow(read, "id long").collect()] == [7] * 3
