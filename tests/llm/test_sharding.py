import random

import pytest

from sparkids.llm.sharding import shard_by_size


def _check(spark, rows, shards, schema="doc_id long, size long, slot string"):
    got = shard_by_size(spark.createDataFrame(rows, schema), shards).collect()
    assert sorted(map(repr, ((r[0], r.size) for r in got))) == sorted(map(repr, ((r[0], r[1]) for r in rows)))
    total, largest = sum(r[1] or 0 for r in rows), max(r[1] or 0 for r in rows)
    last = None
    for s in range(shards):
        own = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size or 0 for r in own) - total / shards) <= largest
        keys = [(r.doc_id is not None, r.doc_id) for r in sorted(own, key=lambda r: r.slot)]
        assert keys == sorted(keys) and (last is None or not keys or last <= keys[0])
        last = keys[-1] if keys else last


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_ranges_of_equal_size(spark, shards):
    rng = random.Random(shards)
    rows = [(rng.randrange(10**6), int(rng.paretovariate(1)) + 1, "x") for _ in range(3000)]
    _check(spark, rows, shards)


def test_one_key_with_a_third_of_all_rows_and_nulls(spark):
    rng = random.Random(1)
    rows = [(7 if i % 3 == 0 else rng.randrange(50), rng.randrange(100), "x") for i in range(3000)]
    _check(spark, [*rows, (None, 5, "x"), (None, None, None), (3, 9000, "x")], 8)


def test_empty_table_text_keys_and_sizes_of_zero(spark):
    empty = spark.createDataFrame([], "doc_id long, size long")
    assert shard_by_size(empty).collect() == []
    got = shard_by_size(spark.createDataFrame([("é", 0), ("b", 0)], "doc_id string, size long"), 2).collect()
    assert sorted((r.doc_id, r.slot) for r in got) == [("b", 0), ("é", 1)]
