"""Jobs that apply the operators to the tables of a data folder.

Where an operator makes texts, lists or files, its job returns their sizes and
digests, so that results can be compared without storing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.llm.bpe import decode_ids, encode_texts, read_vocabulary
from sparkids.llm.decontaminate import find_contamination
from sparkids.llm.hard_negatives import mine_hard_negatives
from sparkids.llm.jaccard import similar_texts
from sparkids.llm.languages import fit_languages, predict_language
from sparkids.llm.markov import fit_markov, score_texts
from sparkids.llm.quality import rate_quality
from sparkids.llm.repeats import remove_repeated_passages
from sparkids.llm.search import rank_documents
from sparkids.llm.sharding import shard_by_size
from sparkids.llm.simhash import near_duplicates
from sparkids.llm.warc import archive_pages, archived_pages, read_archive
from sparkids.session import workspace
from sparkids.sources.tables import table

SHARDS = 8


def _fold(parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to eight shards of nearly equal size in bytes."""
    data = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("bytes").alias("law")
    )
    return shard_by_size(docs, SHARDS).withColumns({"slot": F.col("slot").cast("long"), "grown_shard": F.lit(None).cast("int")})


def archive_and_read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what reading them gives."""
    path = workspace(spark, "warc")
    archive_pages(table(spark, sf_dir, "pages"), path)
    return archived_pages(read_archive(spark, path))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents' token ids and decoded bytes."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    counted = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    decoded = decode_ids(counted, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items and words that occur in each document."""
    found = find_contamination(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    left = remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    model = fit_languages(docs.where("not held_out"), read_vocabulary().tokens)
    return predict_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under a model of nine tenths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, fit_markov(docs.where(_fold(10) != 0)))
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of repetition and the quality verdict for each document."""
    return rate_quality(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def search_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def mine_embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh vector gets the next
    label, so some near neighbours differ in label."""
    rows = table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    return similar_texts(table(spark, sf_dir, "documents"))
