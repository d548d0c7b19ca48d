"""Model checkpoint store: unit tables partitioned by round, with the shape of the
network beside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.constants import NETWORK_SHAPES
from sparkids.operators.network import complete_rounds

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def save_model(model: DataFrame, path: str) -> None:
    """Write model rows, one folder per round. Rewriting a round replaces
    that round only (dynamic partition overwrite)."""
    (
        model.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])
        .repartition("round")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("round")
        .parquet(path)
    )


def save_shapes(spark: SparkSession, path: str, shapes: Sequence[tuple[int, int]]) -> None:
    """Store the (outputs, inputs) of every layer for all models at ``path``."""
    rows = [(layer, n_out, n_in) for layer, (n_out, n_in) in enumerate(shapes)]
    frame = spark.createDataFrame(rows, "layer int, outputs int, inputs int").coalesce(1)
    frame.write.mode("overwrite").parquet(f"{path}.shape")


def load_shapes(spark: SparkSession, path: str) -> tuple[tuple[int, int], ...]:
    """The stored shape, or that of the connection classifier if none is stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.shape")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return NETWORK_SHAPES
    rows = spark.read.parquet(f"{path}.shape").orderBy("layer").collect()
    return tuple((r["outputs"], r["inputs"]) for r in rows)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Every stored round; an empty or missing store is an error."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def load_model(spark: SparkSession, path: str, round: int | None = None) -> DataFrame:
    """Rows of one complete round: ``round``, or the newest complete one.

    Complete means that the parameters fit the stored shape; there is an error if
    no such round exists.
    """
    return latest_complete(read_models(spark, path), round, load_shapes(spark, path))


def latest_complete(
    weights: DataFrame, round: int | None = None, shapes: Sequence[tuple[int, int]] = NETWORK_SHAPES
) -> DataFrame:
    """Rows of the newest complete round (or of ``round``, which must be
    complete). Fails when there is none."""
    rounds = complete_rounds(weights, shapes)
    if round is None:
        best = rounds.agg(F.max("round")).first()[0]
    else:
        best = round if rounds.where(F.col("round") == round).limit(1).count() else None
    if best is None:
        wanted = f"round {round}" if round is not None else "any round"
        raise ValueError(f"no complete model parameters for {wanted}")
    return weights.where(F.col("round") == best)
