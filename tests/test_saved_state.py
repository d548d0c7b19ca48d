"""What is saved comes back the same, and what was never saved is an error."""

from pathlib import Path

import pytest

from sparkids.constants import CATEGORIES
from sparkids.functions.columns import class_code, class_name
from sparkids.operators.network import layers_frame
from sparkids.operators.splits import check_site
from sparkids.operators.training import init_layers
from sparkids.sources.models import load_model, read_models, save_model
from sparkids.sources.stores import load_confusion, load_history, save_confusion, save_history


def test_class_names_and_codes(spark):
    names = ["dos", "normal", "probe", "r2l", "u2r"]
    codes = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, None]], "code int")
    assert [r[0] for r in codes.select(class_name("code")).collect()] == [*names, None, None]
    words = spark.createDataFrame([(n,) for n in [*names, "other", None]], "name string")
    assert [r[0] for r in words.select(class_code("name")).collect()] == [0, 1, 2, 3, 4, None, None]


def test_site_classes():
    assert list(check_site(1)) == [CATEGORIES.index(n) for n in ("normal", "probe", "r2l")]
    with pytest.raises(ValueError, match="got 3"):
        check_site(3)


def test_accuracy_history(spark, scratch_dir):
    rows = [(7, 2, 0.5), (7, 1, 0.25), (8, 1, 1.0)]
    save_history(spark.createDataFrame(rows, "run_id long, position int, accuracy double"), f"{scratch_dir}/history")
    assert sorted(map(tuple, load_history(spark, f"{scratch_dir}/history").collect())) == sorted(rows)
    assert [tuple(r) for r in load_history(spark, f"{scratch_dir}/history", 8).collect()] == [(8, 1, 1.0)]
    with pytest.raises(FileNotFoundError, match="run 9"):
        load_history(spark, f"{scratch_dir}/history", 9)


def test_confusion_of_one_site_is_replaced_alone(spark, scratch_dir):
    schema = "run_id long, round int, actual int, predicted int, n double, site int"
    path = f"{scratch_dir}/confusion"
    save_confusion(spark.createDataFrame([(1, 1, 0, 0, 5.0, 0), (1, 1, 0, 1, 2.0, 1)], schema), path)
    save_confusion(spark.createDataFrame([(1, 2, 0, 1, 3.0, 1)], schema), path)
    assert [tuple(r) for r in load_confusion(spark, path, 0).collect()] == [(1, 1, 0, 0, 5.0)]
    assert [tuple(r) for r in load_confusion(spark, path, 1).collect()] == [(1, 2, 0, 1, 3.0)]
    with pytest.raises(FileNotFoundError, match="site 2"):
        load_confusion(spark, path, 2)


def test_newest_complete_model_is_loaded(spark, scratch_dir):
    path = f"{scratch_dir}/models"
    for number in (1, 2, 3):
        model = layers_frame(spark, init_layers([41, 64, 32, 5], seed=number), number)
        save_model(model if number < 3 else model.where("layer < 2"), path)
    expected = layers_frame(spark, init_layers([41, 64, 32, 5], seed=2), 2).collect()
    order = lambda r: (r["layer"], r["unit"])
    loaded = load_model(spark, path).select("round", "layer", "unit", "bias", "weights").collect()
    assert sorted(loaded, key=order) == sorted(expected, key=order)
    assert read_models(spark, path).where("round = 3").count() == 96
    with pytest.raises(ValueError, match="round 3"):
        load_model(spark, path, 3)
