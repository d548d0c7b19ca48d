"""Table profiling as Spark aggregates: table summary, exact and approximate
column statistics, histograms, top values and pairwise associations.

Exact distinct counts and quantiles come from a (column, value, count) table:
one shuffle of distinct values, then global positions per column, so no task
ever holds a whole column.
"""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.operators.lookup import maybe_broadcast
from sparkids.operators.positions import prefix_positions
from sparkids.operators.summaries import describe, summarize

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
_Q_NAMES = ("q05", "q25", "q50", "q75", "q95")

# Values that the frequent-item sketch reports and follows for each column. It may
# miss values that make up _SKETCH_ERROR / _TRACKED of the rows, never more frequent ones.
_CANDIDATES = 1000
_TRACKED = 10_000
_SKETCH_ERROR = 3.5


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def profile_table(df: DataFrame) -> DataFrame:
    """rows, duplicate_rows (rows minus distinct rows, nulls equal), columns,
    numeric_columns, text_columns.

    Rows are compared by a digest of 128 bits, which is all that is shuffled.
    """
    fields = df.schema.fields
    n_num = sum(isinstance(f.dataType, T.NumericType) for f in fields)
    n_text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    names = [F.col(f"`{c}`") for c in df.columns]
    parts = [x for c in names for x in (c, c.isNull())]  # the hash alone skips nulls
    digests = df.select(F.xxhash64(F.lit(0), *parts).alias("_a"), F.xxhash64(F.lit(1), *parts).alias("_b"))
    groups = digests.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    ).select(
        "rows",
        "duplicate_rows",
        F.lit(len(fields)).cast("int").alias("columns"),
        F.lit(n_num).cast("int").alias("numeric_columns"),
        F.lit(n_text).cast("int").alias("text_columns"),
    )


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) for every non-null value of ``cols`` as doubles."""
    return (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], list(cols), "column", "value")
        .where(F.col("value").isNotNull())
    )


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"missing{i}"),
            F.count(x).alias(f"n{i}"),
            F.count_if(x == 0).alias(f"zeros{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.sum(x).alias(f"sum{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.var_samp(x).alias(f"var{i}"),
            F.stddev_pop(x).alias(f"psd{i}"),
            F.skewness(x).alias(f"g1_{i}"),
            F.kurtosis(x).alias(f"g2_{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        flat = F.coalesce(F.col(f"psd{i}") == 0, F.lit(True))
        skew = F.when(
            (n >= 3) & ~flat, F.col(f"g1_{i}") * F.sqrt(n * (n - 1)) / (n - 2)
        )
        kurt = F.when(
            (n >= 4) & ~flat,
            ((n + 1) * F.col(f"g2_{i}") + 6) * (n - 1) / ((n - 2) * (n - 3)),
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"missing{i}").alias("missing"),
                F.col(f"zeros{i}").alias("zeros"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"sum{i}").alias("sum"),
                F.col(f"mean{i}").alias("mean"),
                F.when(n >= 2, F.col(f"sd{i}")).alias("sd"),
                F.when(n >= 2, F.col(f"var{i}")).alias("variance"),
                skew.alias("skewness"),
                kurt.alias("kurtosis"),
                F.col(f"n{i}").alias("_count"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def _exact_quantiles(values: DataFrame, counts: DataFrame) -> DataFrame:
    """(column, distinct, q05..q95) with linear interpolation at p*(n-1)."""
    per_value = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    placed = prefix_positions(per_value, ["value"], ["column"], weight="_n", out="_start")
    targets = counts.where(F.col("_count") > 0).select(
        "column",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        F.lit(p).alias("_p"),
                        F.floor(F.lit(p) * (F.col("_count") - 1)).alias("_lo"),
                        F.ceil(F.lit(p) * (F.col("_count") - 1)).alias("_hi"),
                        (F.lit(p) * (F.col("_count") - 1)).alias("_pos"),
                    )
                    for i, p in enumerate(QUANTILES)
                ]
            )
        ),
    )
    ranks = targets.select("column", "_q", F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    hit = placed.join(
        maybe_broadcast(ranks),
        (placed["column"] == ranks["column"])
        & (ranks["_r"] >= placed["_start"])
        & (ranks["_r"] < placed["_start"] + placed["_n"]),
    ).select(ranks["column"], "_q", "_r", "value")
    lo = hit.select("column", "_q", F.col("_r").alias("_lo"), F.col("value").alias("_vlo"))
    hi = hit.select("column", "_q", F.col("_r").alias("_hi"), F.col("value").alias("_vhi"))
    q = (
        targets.join(lo, ["column", "_q", "_lo"])
        .join(hi, ["column", "_q", "_hi"])
        .withColumn("_v", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    )
    wide = q.groupBy("column").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(name) for i, name in enumerate(_Q_NAMES)]
    )
    distinct = per_value.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    return distinct.join(wide, "column", "full")


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact per-column statistics of numeric ``cols`` over non-null values."""
    moments = _moments(df, cols).checkpoint(eager=True)
    quant = _exact_quantiles(_long_values(df, cols), moments)
    out = moments.join(quant, "column", "left")
    return out.select(
        "column",
        F.col("missing").cast("long"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        F.col("zeros").cast("long"),
        "min",
        "max",
        "sum",
        "mean",
        "sd",
        "variance",
        *_Q_NAMES,
        (F.col("max") - F.col("min")).alias("range"),
        (F.col("q75") - F.col("q25")).alias("iqr"),
        "skewness",
        "kurtosis",
    )


def profile_columns_approx(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Approximate distinct counts and quantiles in one aggregation; missing
    counts stay exact."""
    return profile_summaries(summarize(df, cols))


def profile_summaries(summaries: DataFrame) -> DataFrame:
    """The same from stored summaries, merged or not, without their rows."""
    found = describe(summaries, dict(zip(_Q_NAMES, QUANTILES)))
    return found.select("column", F.col("missing").cast("long"), "distinct_approx", *_Q_NAMES)


def profile_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms; the last bin includes the maximum."""
    values = _long_values(df, cols)
    bounds = values.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(bins)
    b = maybe_broadcast(bounds.checkpoint(eager=True))
    span = F.col("_max") - F.col("_min")
    binned = values.join(b, "column").withColumn(
        "bin",
        F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (F.col("value") - F.col("_min")) / span))
        ).cast("int"),
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = b.select("column", "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select(
            "column",
            F.col("bin").cast("int"),
            (F.col("_min") + F.col("bin") * width).alias("lower"),
            (F.col("_min") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n) for every non-null value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _frequent_values(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """(column, value) of the values that a frequent-item sketch finds, and the
    number of all values in each column."""
    sketch = [F.expr(f"approx_top_k(cast(`{c}` AS string), {_CANDIDATES}, {_TRACKED})").alias(f"_v{i}") for i, c in enumerate(cols)]
    found = df.agg(*sketch, *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    values = [(c, v["item"]) for i, c in enumerate(cols) for v in found[f"_v{i}"] or [] if v["item"] is not None]
    return df.sparkSession.createDataFrame(values, "column string, value string"), {c: found[f"_n{i}"] for i, c in enumerate(cols)}


def profile_top_values(df: DataFrame, cols: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` most frequent non-null values per text column; ties go to
    the smaller value.

    A sketch picks candidates, which are then counted exactly. That settles every
    column whose leading values are clearly more frequent than a value the sketch
    may have missed, without a shuffle of its values. The values of other columns
    are all counted.
    """
    candidates, sizes = _frequent_values(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = df.select(F.inline(pairs)).join(F.broadcast(candidates), ["column", "value"]).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint(eager=True)  # at most _CANDIDATES rows a column
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    counted = {r[0]: r[1] for r in counts.groupBy("column").agg(F.sum("n")).collect()}
    least = {r["column"]: r["n"] for r in ranked.where(F.col("rank") == top).collect()}
    open_ = [c for c in cols if counted.get(c, 0) < sizes[c] and least.get(c, 0) <= _SKETCH_ERROR * sizes[c] / _TRACKED]
    if open_:
        rest = _value_counts(df, open_).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
        ranked = ranked.where(~F.col("column").isin(open_)).unionByName(rest)
    return ranked.select("column", "rank", "value", F.col("n").cast("long"))


def _pearson(df: DataFrame, num: Sequence[str]) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(num) for b in num[i + 1 :]]
    if not pairs:
        return None
    aggs = []
    for k, (a, b) in enumerate(pairs):
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        both = xa.isNotNull() & xb.isNotNull()
        aggs += [
            F.covar_pop(F.when(both, xa), F.when(both, xb)).alias(f"c{k}"),
            F.stddev_pop(F.when(both, xa)).alias(f"sa{k}"),
            F.stddev_pop(F.when(both, xb)).alias(f"sb{k}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        den = F.col(f"sa{k}") * F.col(f"sb{k}")
        v = F.when(den != 0, F.col(f"c{k}") / den)
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), v.alias("value")))
        rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), v.alias("value")))
    return stats.select(F.inline(F.array(*rows))).withColumn("kind", F.lit("pearson"))


def _every_pair(found: DataFrame, count: int) -> DataFrame:
    """One row for each pair number, also for pairs without a common value."""
    pairs = found.sparkSession.range(count).select(F.col("id").cast("int").alias("pair"))
    return pairs.join(found, "pair", "left")


def _uncertainty(df: DataFrame, cat: Sequence[str]) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(cat) for b in cat[i + 1 :]]
    if not pairs:
        return None
    combined = df.groupBy(*[F.col(c).cast("string").alias(c) for c in cat]).agg(F.count(F.lit(1)).alias("_n"))
    named = [F.struct(F.lit(k).alias("pair"), F.col(a).alias("va"), F.col(b).alias("vb")) for k, (a, b) in enumerate(pairs)]
    both = combined.select("_n", F.inline(F.array(*named))).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    joint = both.groupBy("pair", "va", "vb").agg(F.sum("_n").cast("double").alias("n"))
    nlogn = F.col("n") * F.log(F.col("n"))
    h_ab = joint.groupBy("pair").agg(F.sum("n").alias("N"), F.sum(nlogn).alias("s_ab"))
    h_a = joint.groupBy("pair", "va").agg(F.sum("n").alias("n")).groupBy("pair").agg(F.sum(nlogn).alias("s_a"))
    h_b = joint.groupBy("pair", "vb").agg(F.sum("n").alias("n")).groupBy("pair").agg(F.sum(nlogn).alias("s_b"))
    ent = h_ab.join(h_a, "pair").join(h_b, "pair")
    n = F.col("N")
    ha = F.log(n) - F.col("s_a") / n
    hb = F.log(n) - F.col("s_b") / n
    hab = F.log(n) - F.col("s_ab") / n
    mutual = ha + hb - hab
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    ent = _every_pair(ent, len(pairs)).withColumn("_names", F.element_at(names, F.col("pair") + 1))
    eps = 1e-12
    return ent.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("_names.a").alias("x"),
                    F.col("_names.b").alias("y"),
                    F.when(ha > eps, mutual / ha).alias("value"),
                ),
                F.struct(
                    F.col("_names.b").alias("x"),
                    F.col("_names.a").alias("y"),
                    F.when(hb > eps, mutual / hb).alias("value"),
                ),
            )
        )
    ).withColumn("kind", F.lit("uncertainty"))


def _correlation_ratio(df: DataFrame, cat: Sequence[str], num: Sequence[str]) -> DataFrame:
    pairs = [(c, x) for c in cat for x in num]
    if not pairs:
        return None
    # One row per text column and input row; each group holds the moments of all numbers.
    numbers = [F.col(x).cast("double").alias(f"_x{j}") for j, x in enumerate(num)]
    named = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("string").alias("g")) for i, c in enumerate(cat)])
    kinds = {"n": F.count, "m": F.avg, "s2": F.var_pop, "lo": F.min, "hi": F.max}
    moments = [f(f"_x{j}").alias(f"{name}{j}") for j in range(len(num)) for name, f in kinds.items()]
    wide = df.select(*numbers, F.inline(named)).where(F.col("g").isNotNull()).groupBy("_c", "g").agg(*moments)
    each = [
        F.struct((F.col("_c") * len(num) + j).alias("pair"), *[F.col(f"{name}{j}").cast("double").alias(name) for name in kinds])
        for j in range(len(num))
    ]
    groups = wide.select(F.inline(F.array(*each))).where("n > 0")
    totals = groups.groupBy("pair").agg(
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("_M"), (F.min("lo") < F.max("hi")).alias("_varies")
    )
    ss = groups.join(F.broadcast(totals), "pair").groupBy("pair", "_varies").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("_M")) ** 2).alias("between"),
        F.sum(F.col("n") * F.col("s2")).alias("within"),
    )
    total = F.col("between") + F.col("within")
    eta = F.when(F.col("_varies") & (total > 0), F.sqrt(F.col("between") / total))
    names = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(x).alias("x")) for c, x in pairs])
    ss = _every_pair(ss, len(pairs)).withColumn("_names", F.element_at(names, F.col("pair") + 1)).withColumn("_eta", eta)
    return ss.select(
        F.inline(
            F.array(
                F.struct(F.col("_names.c").alias("x"), F.col("_names.x").alias("y"), F.col("_eta").alias("value")),
                F.struct(F.col("_names.x").alias("x"), F.col("_names.c").alias("y"), F.col("_eta").alias("value")),
            )
        )
    ).withColumn("kind", F.lit("ratio"))


def profile_associations(df: DataFrame, num: Sequence[str], cat: Sequence[str]) -> DataFrame:
    """(x, y, kind, value) for every ordered pair of distinct columns."""
    parts = [p for p in (_pearson(df, num), _uncertainty(df, cat), _correlation_ratio(df, cat, num)) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("x", "y", "kind", F.col("value").cast("double"))


