import math

from sparkids.operators.profiling import profile_associations


def test_association_of_every_pair_of_columns(spark):
    rows = [("a", "p", 1.0, 0.1), ("a", "q", 2.0, 0.1), ("b", "p", 3.0, 0.1), ("b", "q", 6.0, 0.1)]
    df = spark.createDataFrame([(*r, None) for r in rows], "s string, t string, x double, flat double, none string")
    got = {(r.x, r.y): r.value for r in profile_associations(df, ["x", "flat"], ["s", "t", "none"]).collect()}
    assert set(got) == {(a, b) for a in df.columns for b in df.columns if a != b}
    # x has mean 3 and squares 14 in all; the groups of s have means 1.5 and 4.5
    assert math.isclose(got["s", "x"], math.sqrt(9 / 14)) and got["s", "x"] == got["x", "s"]
    assert math.isclose(got["s", "t"], 0, abs_tol=1e-12)
    assert all(got[pair] is None for pair in got if "flat" in pair or "none" in pair)
