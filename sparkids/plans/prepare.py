"""Preparation shared by the connection jobs: taxonomy check, vocabulary,
scaler and feature arrays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import FEATURES, TEXT_FEATURES
from sparkids.operators.features import encode, fit_scaler, fit_vocabulary, scaler_values, standardize
from sparkids.operators.taxonomy import require_known_labels, with_class_code
from sparkids.sources.tables import table


@dataclass
class Captures:
    train: DataFrame
    test: DataFrame
    taxonomy: DataFrame


def captures(spark: SparkSession, data_dir: str) -> Captures:
    return Captures(
        table(spark, data_dir, "conn_train"),
        table(spark, data_dir, "conn_test"),
        table(spark, data_dir, "attack_types"),
    )


@dataclass
class Preprocessing:
    """Fitted vocabulary (column, value, code) and scaler (feature, mean, scale)."""

    vocab: DataFrame
    scaler: DataFrame
    stats: dict

    def encode(self, df: DataFrame, suffix: str = "", on_unseen: str = "null") -> DataFrame:
        return encode(df, self.vocab, TEXT_FEATURES, suffix=suffix, on_unseen=on_unseen)

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Encode and standardize; ``out`` is null for rows with a null or
        unseen feature value."""
        return standardize(self.encode(df), self.stats, FEATURES, out)


def fit_preprocessing(train: DataFrame, test: DataFrame) -> Preprocessing:
    """Vocabulary over both captures; scaler over every training row."""
    vocab = fit_vocabulary([train, test], TEXT_FEATURES)
    scaler = fit_scaler(encode(train, vocab, TEXT_FEATURES), FEATURES).checkpoint(eager=True)
    return Preprocessing(vocab, scaler, scaler_values(scaler))


def examples(df: DataFrame, prep: Preprocessing, taxonomy: DataFrame) -> DataFrame:
    """(conn_id, features, label) with the class code as label."""
    coded = with_class_code(df.select("conn_id", *FEATURES, "label"), taxonomy, "label", "_code")
    return prep.transform(coded).select("conn_id", "features", F.col("_code").alias("label"))


@dataclass
class Prepared:
    captures: Captures
    prep: Preprocessing

    def train_examples(self) -> DataFrame:
        return examples(self.captures.train, self.prep, self.captures.taxonomy)

    def test_examples(self) -> DataFrame:
        return examples(self.captures.test, self.prep, self.captures.taxonomy)


def prepared(spark: SparkSession, data_dir: str, validate: bool = True) -> Prepared:
    caps = captures(spark, data_dir)
    if validate:
        require_known_labels([caps.train, caps.test], caps.taxonomy)
    return Prepared(caps, fit_preprocessing(caps.train, caps.test))


def prepared_once(spark: SparkSession, data_dir: str, path: str) -> Prepared:
    """The same with the vocabulary and scaler stored at ``path``; they are fitted and
    stored there if they are not yet."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/scaler/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        new = prepared(spark, data_dir)
        new.prep.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
        new.prep.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
        return new
    caps = captures(spark, data_dir)
    require_known_labels([caps.train, caps.test], caps.taxonomy)
    vocab, scaler = spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/scaler")
    return Prepared(caps, Preprocessing(vocab, scaler, scaler_values(scaler)))
