"""Connection-capture jobs: ingestion, vocabulary, scaler, encoding, class
weights and site assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES, FEATURES, TEXT_FEATURES
from sparkids.operators import splits
from sparkids.operators.features import encode, fit_scaler as fit_scaler_op, fit_vocabulary, text_columns
from sparkids.operators.metrics import class_weights as class_weights_op
from sparkids.operators.taxonomy import categorize_attacks as categorize_op
from sparkids.operators.taxonomy import require_known_labels, unmapped_labels as unmapped_op
from sparkids.operators.taxonomy import with_class_code
from sparkids.plans.prepare import captures, examples, fit_preprocessing, prepared
from sparkids.session import workspace
from sparkids.sources.tables import table


def ingest_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both labelled captures against the taxonomy and write one
    curated table (split, conn_id, f0..f40, label, category).

    Any label without an exact taxonomy match fails the job before anything
    is written; the error lists those labels in ascending order.
    """
    caps = captures(spark, data_dir)
    require_known_labels([caps.train, caps.test], caps.taxonomy)
    cols = ["conn_id", *FEATURES, "label"]
    both = caps.train.select(F.lit("train").alias("split"), *cols).unionByName(
        caps.test.select(F.lit("test").alias("split"), *cols)
    )
    curated = categorize_op(both, caps.taxonomy)
    out_dir = out_dir or workspace(spark, "ingest_connections")
    curated.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/connections")
    stored = spark.read.parquet(f"{out_dir}/connections")
    return stored.select("split", *cols, "category")


def prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode and standardize both captures into (split, conn_id, features,
    label) and save the fitted vocabulary and scaler beside the examples."""
    caps = captures(spark, data_dir)
    require_known_labels([caps.train, caps.test], caps.taxonomy)
    prep = fit_preprocessing(caps.train, caps.test)
    out_dir = out_dir or workspace(spark, "prepare_datasets")
    prep.vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    prep.scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    both = (
        examples(caps.train, prep, caps.taxonomy)
        .withColumn("split", F.lit("train"))
        .unionByName(examples(caps.test, prep, caps.taxonomy).withColumn("split", F.lit("test")))
    )
    both.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/examples")
    return spark.read.parquet(f"{out_dir}/examples").select(
        "split", "conn_id", "features", F.col("label").cast("int")
    )


def feature_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordinal codes of the text-typed features over both captures, saved as
    a table (column, value, code)."""
    caps = captures(spark, data_dir)
    cols = text_columns(caps.train, exclude=("label",))
    vocab = fit_vocabulary([caps.train, caps.test], cols)
    out_dir = out_dir or workspace(spark, "feature_vocabulary")
    vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    return spark.read.parquet(f"{out_dir}/vocabulary")


def encode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol, service and flag codes of uploaded records; unknown or null
    values stay uncoded."""
    caps = captures(spark, data_dir)
    vocab = fit_vocabulary([caps.train, caps.test], TEXT_FEATURES)
    uploads = table(spark, data_dir, "conn_uploads")
    coded = encode(uploads.select("upload_id", "conn_id", *TEXT_FEATURES), vocab, TEXT_FEATURES, suffix="_code")
    return coded.select("upload_id", "conn_id", "f1_code", "f2_code", "f3_code")


def fit_scaler(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and population deviation of every encoded feature over all
    training rows, saved as a table (feature, mean, scale)."""
    caps = captures(spark, data_dir)
    vocab = fit_vocabulary([caps.train, caps.test], TEXT_FEATURES)
    scaler = fit_scaler_op(encode(caps.train, vocab, TEXT_FEATURES), FEATURES)
    out_dir = out_dir or workspace(spark, "fit_scaler")
    scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    return spark.read.parquet(f"{out_dir}/scaler")


def standardize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-fitted encoding and standardization applied to uploads;
    features is null when any input is null or uncoded."""
    caps = captures(spark, data_dir)
    prep = fit_preprocessing(caps.train, caps.test)
    uploads = table(spark, data_dir, "conn_uploads")
    return prep.transform(uploads).select("upload_id", "conn_id", "features")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal training row count of each class, keyed by class code."""
    caps = captures(spark, data_dir)
    coded = with_class_code(caps.train.select("label"), caps.taxonomy)
    weights = class_weights_op(coded, "class_code", range(len(CATEGORIES)))
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    return weights.select(
        "class_code", F.element_at(names, F.col("class_code") + 1).alias("category"), "n_rows", "weight"
    )


def categorize_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every uploaded record's label by exact match."""
    uploads = table(spark, data_dir, "conn_uploads").select("upload_id", "conn_id", "label")
    return categorize_op(uploads, table(spark, data_dir, "attack_types"))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upload labels the taxonomy does not know, ascending."""
    uploads = table(spark, data_dir, "conn_uploads")
    return unmapped_op(uploads, table(spark, data_dir, "attack_types"))


def assign_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row once per site whose classes include its class."""
    caps = captures(spark, data_dir)
    coded = with_class_code(caps.train.select("conn_id", "label"), caps.taxonomy)
    return splits.assign_sites(coded, "class_code").select("conn_id", "class_code", "site")


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's classes, training rows and share of all training rows."""
    caps = captures(spark, data_dir)
    coded = with_class_code(caps.train.select("label"), caps.taxonomy)
    return splits.site_summary(coded, "class_code")


def write_site_datasets(examples: DataFrame, path: str) -> None:
    """Write sited examples as one dataset per site, in a folder of its own.
    Sites that ``examples`` does not hold keep what they have."""
    (
        examples.select("site", "conn_id", "features", "label")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site")
        .parquet(path)
    )


def read_site_dataset(spark: SparkSession, path: str, site: int) -> DataFrame:
    """One site's examples, without reading the others; a site number that
    does not exist is an error."""
    splits.check_site(site)
    rows = spark.read.parquet(f"{path}/site={site}")
    return rows.select(F.lit(site).alias("site"), "conn_id", "features", "label")


def export_site_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared training examples of every site, written per site and read back."""
    path = f"{out_dir or workspace(spark, 'export_site_datasets')}/sites"
    write_site_datasets(splits.assign_sites(prepared(spark, data_dir).train_examples(), "label"), path)
    return spark.read.parquet(path).select("site", "conn_id", "features", "label")


def assign_shards(
    spark: SparkSession, data_dir: str, max_shard_rows: int = 250_000, seed: int = 0
) -> DataFrame:
    """Seeded near-equal shards of each site's training rows."""
    caps = captures(spark, data_dir)
    coded = with_class_code(caps.train.select("conn_id", "label"), caps.taxonomy)
    sited = splits.assign_sites(coded, "class_code")
    return splits.assign_shards(sited, "conn_id", max_shard_rows, seed, by=("site",)).select(
        "conn_id", "site", "shard"
    )


def assign_batches(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Evaluation batches of ``size`` rows over the holdout in conn_id order."""
    test = table(spark, data_dir, "conn_test").select("conn_id")
    return splits.assign_batches(test, "conn_id", size).select("conn_id", "batch")


# DuckDB SQL over the same tables (as views) stating the same results.

_CLASS_CODE = (
    "CASE t.category WHEN 'dos' THEN 0 WHEN 'normal' THEN 1 WHEN 'probe' THEN 2 "
    "WHEN 'r2l' THEN 3 WHEN 'u2r' THEN 4 END"
)
_SITES = "(VALUES (0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (2, 4)) s(site, code)"

TEXT_VOCABULARY_SQL = """
WITH v AS (
  SELECT 'f1' AS "column", f1 AS value FROM conn_train UNION SELECT 'f1', f1 FROM conn_test
  UNION SELECT 'f2', f2 FROM conn_train UNION SELECT 'f2', f2 FROM conn_test
  UNION SELECT 'f3', f3 FROM conn_train UNION SELECT 'f3', f3 FROM conn_test)
SELECT "column", value, (dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1)::BIGINT AS code
FROM v WHERE value IS NOT NULL
"""

FEATURE_VOCABULARY_SQL = TEXT_VOCABULARY_SQL

ENCODE_UPLOADS_SQL = f"""
WITH vocab AS ({TEXT_VOCABULARY_SQL})
SELECT u.upload_id, u.conn_id, a.code AS f1_code, b.code AS f2_code, c.code AS f3_code
FROM conn_uploads u
LEFT JOIN vocab a ON a."column" = 'f1' AND a.value = u.f1
LEFT JOIN vocab b ON b."column" = 'f2' AND b.value = u.f2
LEFT JOIN vocab c ON c."column" = 'f3' AND c.value = u.f3
"""


def _scaler_sql() -> str:
    coded = ", ".join(
        f"{c}.code AS {c}" if c in TEXT_FEATURES else f"x.{c}" for c in FEATURES
    )
    stats = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS sd, "
        f"min({c}::DOUBLE) AS lo, max({c}::DOUBLE) AS hi FROM coded"
        for c in FEATURES
    )
    joins = " ".join(
        f"LEFT JOIN vocab {c} ON {c}.\"column\" = '{c}' AND {c}.value = x.{c}" for c in TEXT_FEATURES
    )
    return f"""
WITH vocab AS ({TEXT_VOCABULARY_SQL}),
coded AS (SELECT {coded} FROM conn_train x {joins}),
s AS ({stats})
SELECT feature, mean, CASE WHEN lo = hi OR sd = 0 THEN 1.0 ELSE sd END AS scale FROM s
"""


FIT_SCALER_SQL = _scaler_sql()

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT t.category FROM conn_train x JOIN attack_types t ON x.label = t.label),
k AS (SELECT * FROM (VALUES (0, 'dos'), (1, 'normal'), (2, 'probe'), (3, 'r2l'), (4, 'u2r')) v(class_code, category))
SELECT CAST(k.class_code AS INTEGER) AS class_code, k.category, count(c.category)::BIGINT AS n_rows,
       CASE WHEN count(c.category) = 0 THEN NULL ELSE 1.0 / count(c.category) END AS weight
FROM k LEFT JOIN c ON c.category = k.category GROUP BY k.class_code, k.category
"""

ASSIGN_SITES_SQL = f"""
SELECT x.conn_id, CAST({_CLASS_CODE} AS INTEGER) AS class_code, CAST(s.site AS INTEGER) AS site
FROM conn_train x JOIN attack_types t ON x.label = t.label JOIN {_SITES} ON s.code = {_CLASS_CODE}
"""

SITE_SUMMARY_SQL = f"""
WITH c AS (SELECT {_CLASS_CODE} AS code FROM conn_train x JOIN attack_types t ON x.label = t.label)
SELECT CAST(s.site AS INTEGER) AS site, list_sort(list(DISTINCT c.code))::INTEGER[] AS classes,
       count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM conn_train) AS share
FROM c JOIN {_SITES} ON s.code = c.code GROUP BY s.site
"""

CATEGORIZE_ATTACKS_SQL = """
SELECT u.upload_id, u.conn_id, u.label, t.category
FROM conn_uploads u LEFT JOIN attack_types t ON u.label = t.label
"""

UNMAPPED_LABELS_SQL = """
SELECT DISTINCT label FROM conn_uploads
WHERE label IS NOT NULL AND label NOT IN (SELECT label FROM attack_types)
ORDER BY label
"""

INGEST_CONNECTIONS_SQL = f"""
SELECT x.split, x.conn_id, {", ".join("x." + c for c in FEATURES)}, x.label, t.category
FROM (SELECT 'train' AS split, * FROM conn_train UNION ALL SELECT 'test' AS split, * FROM conn_test) x
JOIN attack_types t ON x.label = t.label
"""

ASSIGN_BATCHES_SQL = """
SELECT conn_id, ((row_number() OVER (ORDER BY conn_id)) - 1) // 32 AS batch FROM conn_test
"""
