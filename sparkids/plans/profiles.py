"""Profiling jobs over the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.operators import profiling
from sparkids.session import workspace
from sparkids.sources.tables import table

SESSION_KEY = "session_key"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "net_sessions")


def _numeric(df: DataFrame) -> list[str]:
    return profiling.numeric_columns(df, exclude=(SESSION_KEY,))


def _text(df: DataFrame) -> list[str]:
    return profiling.text_columns(df, exclude=(SESSION_KEY,))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, duplicate rows and column kinds of the session table."""
    return profiling.profile_table(_sessions(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact statistics of every numeric session column."""
    df = _sessions(spark, data_dir)
    return profiling.profile_columns(df, _numeric(df))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts and quantiles of the numeric columns."""
    df = _sessions(spark, data_dir)
    return profiling.profile_columns_approx(df, _numeric(df))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the numeric columns."""
    df = _sessions(spark, data_dir)
    return profiling.profile_histograms(df, _numeric(df), 10)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each text column."""
    df = _sessions(spark, data_dir)
    return profiling.profile_top_values(df, _text(df), 10)


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, uncertainty coefficient or correlation ratio for every
    ordered pair of columns, by column kinds."""
    df = _sessions(spark, data_dir)
    return profiling.profile_associations(df, _numeric(df), _text(df))


def profile_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full profile report: every section is saved as a table under
    ``out_dir`` and returned together in one long table
    (section, x, y, statistic, value, text)."""
    df = _sessions(spark, data_dir)
    num, text = _numeric(df), _text(df)
    sections = {
        "table": profiling.profile_table(df),
        "columns": profiling.profile_columns(df, num),
        "histograms": profiling.profile_histograms(df, num, 10),
        "top_values": profiling.profile_top_values(df, text, 10),
        "associations": profiling.profile_associations(df, num, text),
    }
    out_dir = out_dir or workspace(spark, "profile_sessions")
    long_parts = []
    for name, part in sections.items():
        path = f"{out_dir}/{name}"
        part.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        long_parts.append(_melt(name, stored))
    out = long_parts[0]
    for p in long_parts[1:]:
        out = out.unionByName(p)
    return out


def _melt(section: str, df: DataFrame) -> DataFrame:
    """One row per (row, statistic) of a report section."""
    keys = {
        "table": [],
        "columns": ["column"],
        "histograms": ["column", "bin"],
        "top_values": ["column", "rank"],
        "associations": ["x", "y"],
    }[section]
    x = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
    y = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    stats = [c for c in df.columns if c not in keys]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("statistic"),
                (F.col(c).cast("double") if dict(df.dtypes)[c] != "string" else F.lit(None).cast("double")).alias(
                    "value"
                ),
                (F.col(c) if dict(df.dtypes)[c] == "string" else F.lit(None).cast("string")).alias("text"),
            )
            for c in stats
        ]
    )
    return df.select(F.lit(section).alias("section"), x.alias("x"), y.alias("y"), F.inline(cells))


# DuckDB SQL over the same tables (as views) stating the same results.

PROFILE_TABLE_SQL = """
SELECT count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM net_sessions)))::BIGINT AS duplicate_rows,
       12 AS columns, 7 AS numeric_columns, 5 AS text_columns
FROM net_sessions
"""

PROFILE_TOP_VALUES_SQL = """
WITH v AS (UNPIVOT (SELECT proto, cipher, client_app, probe_version FROM net_sessions)
           ON proto, cipher, client_app, probe_version INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*)::BIGINT AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank, value, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""

PROFILE_HISTOGRAMS_SQL = """
WITH v AS (UNPIVOT (SELECT pkt_size::DOUBLE AS pkt_size, login_tries::DOUBLE AS login_tries, dur_sec,
                           reputation, failed_logins::DOUBLE AS failed_logins, off_hours::DOUBLE AS off_hours,
                           flagged::DOUBLE AS flagged FROM net_sessions)
           ON pkt_size, login_tries, dur_sec, reputation, failed_logins, off_hours, flagged
           INTO NAME "column" VALUE x),
b AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY ALL),
binned AS (SELECT v."column", CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(9, floor(10.0 * (v.x - b.lo) / (b.hi - b.lo)))::INTEGER END AS bin
           FROM v JOIN b USING ("column") WHERE v.x IS NOT NULL),
g AS (SELECT b."column", CAST(k.bin AS INTEGER) AS bin, b.lo, b.hi FROM b, range(10) k(bin))
SELECT g."column", g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10) AS lower, g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10) AS upper,
       count(binned.bin)::BIGINT AS n
FROM g LEFT JOIN binned ON binned."column" = g."column" AND binned.bin = g.bin
GROUP BY g."column", g.bin, g.lo, g.hi
"""
