"""Monitoring of the data behind a model: leaks between the captures, drift of
the uploads and a description of every table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES, FEATURES, TEXT_FEATURES
from sparkids.operators.drift import feature_drift
from sparkids.operators.inspection import describe_columns
from sparkids.operators.summaries import describe, merge_summaries, summarize
from sparkids.operators.taxonomy import with_class_code
from sparkids.plans.prepare import captures
from sparkids.session import workspace
from sparkids.sources.tables import table

PROJECT_TABLES = (
    "attack_types",
    "conn_train",
    "conn_test",
    "conn_uploads",
    "auth_log",
    "net_sessions",
    "net_weights",
    "site_rounds",
    "site_confusion",
)


def seen_in_training(train: DataFrame, test: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per class code: holdout rows, those whose features equal a training
    row's, and those whose features equal a training row of another class.

    Both tables are counted per distinct record in one aggregation, so equal
    records meet without a join and copies are collapsed before the shuffle.
    """
    classes = range(len(CATEGORIES))
    seen_class = F.when(F.col("_train"), F.col(label))
    rows = train.select(*features, label, F.lit(True).alias("_train")).unionByName(
        test.select(*features, label, F.lit(False).alias("_train"))
    )
    records = rows.groupBy(*features).agg(
        F.max("_train").alias("seen"),
        F.min(seen_class).alias("lowest"),
        F.max(seen_class).alias("highest"),
        *[F.count_if(~F.col("_train") & (F.col(label) == c)).alias(f"n{c}") for c in classes],
    )
    per_class = []
    for c in classes:
        conflict = F.coalesce((F.col("lowest") != c) | (F.col("highest") != c), F.lit(False))
        sums = {
            "test_rows": F.col(f"n{c}"),
            "seen_rows": F.when(F.col("seen"), F.col(f"n{c}")).otherwise(0),
            "conflicting_rows": F.when(conflict, F.col(f"n{c}")).otherwise(0),
        }
        figures = [F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in sums.items()]
        per_class.append(F.struct(F.lit(c).alias("class_code"), *figures))
    return records.agg(F.array(*per_class).alias("_classes")).select(F.inline("_classes"))


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each class's holdout rows that training has already seen."""
    caps = captures(spark, data_dir)
    train, test = (
        with_class_code(df.select(*FEATURES, "label"), caps.taxonomy, "label", "_code") for df in (caps.train, caps.test)
    )
    share = F.coalesce(F.try_divide("seen_rows", "test_rows"), F.lit(0.0))
    return seen_in_training(train, test, FEATURES, "_code").withColumn("seen_share", share)


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between training and uploaded records for every feature."""
    numeric = [f for f in FEATURES if f not in TEXT_FEATURES]
    drift = feature_drift(
        table(spark, data_dir, "conn_train"), table(spark, data_dir, "conn_uploads"), numeric, TEXT_FEATURES
    )
    return drift.withColumnsRenamed(
        {"base_rows": "train_rows", "other_rows": "upload_rows", "other_missing": "upload_missing"}
    )


def save_daily_summaries(uploads: DataFrame, path: str) -> None:
    """Store one summary per UTC day of receipt and numeric feature. Days that
    ``uploads`` holds are replaced, all others stay."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    daily = summarize(uploads.withColumn("day", day), [f for f in FEATURES if f not in TEXT_FEATURES], by=["day"])
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def weekly_profile(daily: DataFrame) -> DataFrame:
    """For each stored day, the profile of that day and the six before it, merged
    from their summaries without reading their rows."""
    days = F.broadcast(daily.select("day").distinct())
    weeks = daily.withColumn("day", F.explode(F.sequence("day", F.date_add("day", 6)))).join(days, "day", "left_semi")
    found = describe(merge_summaries(weeks, by=["day"]), {"q05": 0.05, "q50": 0.5, "q95": 0.95})
    return found.select("day", F.col("column").alias("feature"), "rows", "missing", "mean", "sd", "distinct_approx", "q05", "q50", "q95")


def weekly_upload_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A rolling seven-day profile of every numeric feature of the uploads."""
    path = f"{out_dir or workspace(spark, 'weekly_upload_profile')}/daily"
    save_daily_summaries(table(spark, data_dir, "conn_uploads"), path)
    return weekly_profile(spark.read.parquet(path))


def inspect_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = PROJECT_TABLES) -> DataFrame:
    """Type, missing values, distinct values and commonest count of every
    column of the named tables."""
    parts = [
        describe_columns(table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL over the same tables (as views) stating the same results.

_RECORD = f"row({', '.join(FEATURES)})"

HOLDOUT_OVERLAP_SQL = f"""
WITH codes AS (SELECT label, list_position({list(CATEGORIES)}, category) - 1 AS code FROM attack_types),
seen AS (SELECT {_RECORD} AS record, min(code) AS lo, max(code) AS hi FROM conn_train JOIN codes USING (label) GROUP BY 1),
held AS (SELECT {_RECORD} AS record, code FROM conn_test JOIN codes USING (label))
SELECT c.code::INTEGER AS class_code, count(h.code) AS test_rows, count(s.lo) AS seen_rows,
       count(*) FILTER (WHERE s.lo <> h.code OR s.hi <> h.code) AS conflicting_rows,
       coalesce(count(s.lo) / nullif(count(h.code), 0), 0.0)::DOUBLE AS seen_share
FROM (SELECT unnest(range({len(CATEGORIES)})) AS code) c LEFT JOIN held h USING (code) LEFT JOIN seen s USING (record)
GROUP BY c.code
"""


def _long_sql(columns: Sequence[str], kind: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c}::{kind} AS value, {t} AS t, {1 - t} AS u FROM {name}"
        for c in columns
        for name, t in (("conn_train", 1), ("conn_uploads", 0))
    )


UPLOAD_DRIFT_SQL = f"""
WITH n AS (SELECT feature, value, sum(t) AS t, sum(u) AS u
           FROM ({_long_sql([f for f in FEATURES if f not in TEXT_FEATURES], 'DOUBLE')}) GROUP BY ALL),
w AS (SELECT feature, value, sum(t) AS t, sum(u) AS u FROM ({_long_sql(TEXT_FEATURES, 'VARCHAR')}) GROUP BY ALL),
n_gap AS (SELECT feature, abs(sum(t) OVER upto / sum(t) OVER whole - sum(u) OVER upto / sum(u) OVER whole) AS gap
          FROM n WHERE value IS NOT NULL
          WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)),
w_gap AS (SELECT feature, abs(t / sum(t) OVER whole - u / sum(u) OVER whole) AS gap
          FROM w WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY feature)),
distance AS (SELECT feature, 'numeric' AS kind, max(gap) AS distance FROM n_gap GROUP BY feature
             UNION ALL SELECT feature, 'text', sum(gap) / 2 FROM w_gap GROUP BY feature),
totals AS (SELECT feature, coalesce(sum(t) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS train_rows,
                  coalesce(sum(u) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS upload_rows,
                  coalesce(sum(u) FILTER (WHERE value IS NULL), 0)::BIGINT AS upload_missing
           FROM (SELECT feature, value::VARCHAR AS value, t, u FROM n UNION ALL SELECT * FROM w) GROUP BY feature)
SELECT feature, kind, train_rows, upload_rows, upload_missing, distance FROM totals LEFT JOIN distance USING (feature)
"""
