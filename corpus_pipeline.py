"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.llm.bpe import decode_ids, encode_texts, read_vocabulary
from sparkids.llm.decontaminate import remove_contamination
from sparkids.llm.quality import rate_quality
from sparkids.llm.repeats import remove_repeated_passages
from sparkids.llm.rows import REST, rest_of, stored, unpack
from sparkids.llm.simhash import near_duplicates
from sparkids.sources.tables import table


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that no name can clash."""
    return docs.select("doc_id", "text", rest_of(docs, "doc_id", "text"))


def _unpacked(docs: DataFrame, like: DataFrame) -> DataFrame:
    return unpack(docs, like, ["doc_id", "text"])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or have fewer than ten words.

    Null and empty texts have no words and go. Each row is judged by its own text,
    so repeated rows stay or go together.
    """
    return _unpacked(rate_quality(_packed(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    id, or any one of several such rows. Rows are told apart by a number of their
    own, as ids can be missing or occur twice. Texts without words, null among
    them, are one group."""
    rows = stored(_packed(docs).withColumn("row", F.monotonically_increasing_id()), "pipeline/rows")
    groups = near_duplicates(rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row").alias("key"), "text"), shingle=3, distance=3, id="key")
    return _unpacked(rows.join(groups.where("key = component_id").select("key.row"), "row", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that occur elsewhere, all copies of them.

    No row is dropped, even if nothing is left of its text. Null texts stay null.
    Repeated rows repeat each other, so they lose all words.
    """
    return _unpacked(remove_repeated_passages(_packed(docs), window=35), docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark. Null and empty texts
    contain none and stay, and so does everything if the benchmark is empty."""
    return _unpacked(remove_contamination(_packed(docs), table(spark, sf_dir, "benchmark")), docs)


def encode_kept_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text (``ids``), their number (``n_tokens``) and
    whether they decode to it (``decodes``).

    Null and empty texts have no ids. Where the documents have a column of such a
    name, theirs stays and the new one gets an underscore at its end.
    """
    vocabulary = read_vocabulary()
    decoded = decode_ids(encode_texts(_packed(docs), vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    made = {"n_tokens": F.size("ids"), "ids": F.col("ids"), "decodes": same}
    new = decoded.select("doc_id", "text", REST, *[column.alias(_free(name, docs.columns)) for name, column in made.items()])
    return unpack(new, docs, ["doc_id", "text", *new.columns[3:]])


def _free(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", encode_kept_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
