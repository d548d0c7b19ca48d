"""Login-log jobs: cleaning, inspection, encoding, holdout split and the
login-success classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.functions.columns import strip, yes_no_flag
from sparkids.operators import metrics
from sparkids.operators.features import encode, fit_vocabulary
from sparkids.operators.logistic import LogisticModel, fit_logistic
from sparkids.operators.splits import train_test_split
from sparkids.session import workspace
from sparkids.sources.tables import table

LOGIN_FEATURES = ("login_attempts", "failed_attempts", "username_code", "ip_code")
LOGIN_TEXT = ("username", "ip_address")


def auth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "auth_log")


def clean_target(df: DataFrame, col: str = "success") -> DataFrame:
    """Replace the free-text outcome by 1 (yes), 0 (no) or null."""
    return df.withColumn(col, yes_no_flag(col))


def clean_login_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """(login_id, success) with the outcome recoded to 1, 0 or null."""
    return clean_target(auth_log(spark, data_dir)).select("login_id", "success")


def login_vocab(df: DataFrame) -> DataFrame:
    return fit_vocabulary([df], LOGIN_TEXT)


def login_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of user names and addresses in code point order."""
    return login_vocab(auth_log(spark, data_dir))


def encoded_logins(df: DataFrame, vocab: DataFrame) -> DataFrame:
    coded = encode(clean_target(df), vocab, LOGIN_TEXT, suffix="_code")
    return coded.withColumnRenamed("ip_address_code", "ip_code")


def encode_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes, numeric features and cleaned target of every login event."""
    logs = auth_log(spark, data_dir)
    return encoded_logins(logs, login_vocab(logs)).select(
        "login_id", "username_code", "ip_code", "login_attempts", "failed_attempts", "success"
    )


def login_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Exact-size seeded holdout of the rows with a cleaned target."""
    rows = clean_target(auth_log(spark, data_dir)).where(F.col("success").isNotNull())
    return train_test_split(rows.select("login_id"), "login_id", test_size, seed).select(
        "login_id", "in_holdout"
    )


def model_rows(spark: SparkSession, data_dir: str, vocabulary: DataFrame | None = None) -> DataFrame:
    """Rows the classifier can use: target, counts and both codes present."""
    logs = auth_log(spark, data_dir)
    coded = encoded_logins(logs, login_vocab(logs) if vocabulary is None else vocabulary)
    present = F.col("success").isNotNull()
    for c in LOGIN_FEATURES:
        present = present & F.col(c).isNotNull()
    return coded.where(present).select("login_id", *LOGIN_FEATURES, "success")


def fit_login_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the login-success regression over all usable rows."""
    rows = model_rows(spark, data_dir).checkpoint(eager=True)
    model = fit_logistic(rows, LOGIN_FEATURES, "success", c=1.0)
    return coefficients_frame(spark, model)


def coefficients_frame(spark: SparkSession, model: LogisticModel) -> DataFrame:
    terms = [("intercept", float(model.intercept))] + [
        ("ip_code" if f == "ip_code" else f, float(w)) for f, w in zip(model.features, model.coefficients)
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


def _holdout_predictions(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or workspace(spark, "login_classifier")
    login_vocab(auth_log(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    rows = model_rows(spark, data_dir, spark.read.parquet(f"{out_dir}/vocabulary")).checkpoint(eager=True)
    split = train_test_split(rows, "login_id", 0.3, 42).checkpoint(eager=True)
    model = fit_logistic(split.where(~F.col("in_holdout")), LOGIN_FEATURES, "success", c=1.0)
    coefficients_frame(spark, model).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    return split.where(F.col("in_holdout")).withColumn("predicted", model.predict())


def login_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support of the login classifier on
    its 30% holdout, with accuracy and averages."""
    preds = _holdout_predictions(spark, data_dir, out_dir)
    cm = metrics.confusion_matrix(preds, "success", "predicted", (0, 1))
    return metrics.classification_report(cm)


def login_confusion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout confusion cells of the login classifier, zero cells included."""
    preds = _holdout_predictions(spark, data_dir, out_dir)
    return metrics.confusion_matrix(preds, "success", "predicted", (0, 1)).select(
        "actual", "predicted", F.col("n").cast("long")
    )


# Monitoring ---------------------------------------------------------------


def failure_bursts(logs: DataFrame, pause_seconds: int = 1800, least_failed: int = 10) -> DataFrame:
    """Bursts of mostly failed logins by source address.

    Logins of an address belong to one burst while none comes more than
    ``pause_seconds`` after the one before. Logins within one such span of time
    always do, so they are added up first, and only the spans of an address are put
    in order. A burst counts if it has ``least_failed`` failed attempts, which are
    at least half of all.
    """
    at = F.unix_micros("logged_at")
    once = logs.dropDuplicates(["login_id"]).withColumn("address", strip("ip_address")).where("address <> ''")
    once = once.withColumn("span", F.floor(at / (pause_seconds * 1_000_000)))
    sums = {
        "logins": F.count(F.lit(1)),
        "attempts": F.coalesce(F.sum("login_attempts"), F.lit(0)),
        "failed_attempts": F.coalesce(F.sum("failed_attempts"), F.lit(0)),
        "successes": F.count_if(yes_no_flag("success") == 1),
    }
    spans = once.groupBy("address", "span").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), *[v.alias(k) for k, v in sums.items()]
    )
    in_order = Window.partitionBy("address").orderBy("span")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    first = F.when(gap <= pause_seconds * 1_000_000, 0).otherwise(1)
    spans = spans.withColumn("first", first).withColumn("burst", F.sum("first").over(in_order)).checkpoint(eager=True)
    users = once.select("address", "span", "username").distinct().join(spans.select("address", "span", "burst"), ["address", "span"])
    users = users.groupBy("address", "burst").agg(F.count_distinct("username").alias("users"))
    bursts = spans.groupBy("address", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(k).alias(k) for k in sums]
    )
    bursts = bursts.where((F.col("failed_attempts") >= least_failed) & (2 * F.col("failed_attempts") >= F.col("attempts")))
    return bursts.join(users, ["address", "burst"]).select(
        "address", "started_at", "ended_at", "logins", "users", "attempts", "failed_attempts", "successes"
    )


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of failed logins, with the accounts tried and the logins that got through."""
    return failure_bursts(auth_log(spark, data_dir))


# Inspection ---------------------------------------------------------------


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` events with the smallest login_id (a top-k, not a sort)."""
    return auth_log(spark, data_dir).orderBy("login_id").limit(n)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every column, with the row count."""
    df = auth_log(spark, data_dir)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("_rows").alias("rows"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    df = auth_log(spark, data_dir)
    checks = []
    for i, f in enumerate(df.schema.fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        checks.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*checks)
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("nulls")) for i, f in enumerate(df.schema.fields)]
    )
    return counts.select(F.inline(rows))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned outcomes, null included when present."""
    return clean_target(auth_log(spark, data_dir)).select("success").distinct()


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned outcomes by frequency, most frequent first, nulls left out."""
    cleaned = clean_target(auth_log(spark, data_dir)).where(F.col("success").isNotNull())
    return cleaned.groupBy("success").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "success")


def export_login_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the login log as CSV with a header and read it back exactly."""
    from sparkids.sources.csv import read_table, write_table

    logs = auth_log(spark, data_dir)
    path = f"{out_dir or workspace(spark, 'export_login_csv')}/auth_log_csv"
    write_table(logs, path)
    return read_table(spark, path, logs.schema, line_breaks=True)


# DuckDB SQL over the same tables (as views) stating the same results. The
# character class is the white space Python's str.strip() removes.

_CLEAN = (
    "CASE lower(regexp_replace(success, '^[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+|[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+$', '', 'g')) "
    "WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END"
)

CLEAN_LOGIN_TARGET_SQL = f"SELECT login_id, CAST({_CLEAN} AS INTEGER) AS success FROM auth_log"

DISTINCT_VALUES_SQL = f"SELECT DISTINCT CAST({_CLEAN} AS INTEGER) AS success FROM auth_log"

VALUE_COUNTS_SQL = f"""
SELECT success, count(*)::BIGINT AS n
FROM (SELECT CAST({_CLEAN} AS INTEGER) AS success FROM auth_log) WHERE success IS NOT NULL
GROUP BY success ORDER BY n DESC, success
"""

LOGIN_VOCABULARY_SQL = """
WITH v AS (SELECT 'username' AS "column", username AS value FROM auth_log
           UNION SELECT 'ip_address', ip_address FROM auth_log)
SELECT "column", value, (dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1)::BIGINT AS code
FROM v WHERE value IS NOT NULL
"""

ENCODE_LOGINS_SQL = f"""
WITH vocab AS ({LOGIN_VOCABULARY_SQL})
SELECT a.login_id, u.code AS username_code, i.code AS ip_code, a.login_attempts, a.failed_attempts,
       CAST({_CLEAN.replace("success", "a.success")} AS INTEGER) AS success
FROM auth_log a
LEFT JOIN vocab u ON u."column" = 'username' AND u.value = a.username
LEFT JOIN vocab i ON i."column" = 'ip_address' AND i.value = a.ip_address
"""

HEAD_ROWS_SQL = "SELECT * FROM auth_log ORDER BY login_id LIMIT 5"

NULL_COUNTS_SQL = """
SELECT 'login_id' AS "column", count(*) FILTER (WHERE login_id IS NULL)::BIGINT AS nulls FROM auth_log
UNION ALL SELECT 'logged_at', count(*) FILTER (WHERE logged_at IS NULL) FROM auth_log
UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM auth_log
UNION ALL SELECT 'username', count(*) FILTER (WHERE username IS NULL) FROM auth_log
UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address IS NULL) FROM auth_log
UNION ALL SELECT 'login_attempts', count(*) FILTER (WHERE login_attempts IS NULL) FROM auth_log
UNION ALL SELECT 'failed_attempts', count(*) FILTER (WHERE failed_attempts IS NULL) FROM auth_log
UNION ALL SELECT 'success', count(*) FILTER (WHERE success IS NULL) FROM auth_log
"""

EXPORT_LOGIN_CSV_SQL = "SELECT * FROM auth_log"
