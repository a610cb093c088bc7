"""Queries that run the operators with production parameters on a dataset directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, sha2

from flowloom.llm.columns import text_or_empty, without_blanks
from flowloom.llm.exact_dedup import copy_groups, mark_duplicates
from flowloom.llm.language.identify import train_language_identifier
from flowloom.llm.licenses.scan import scan_licenses
from flowloom.llm.minhash.dedup import near_duplicate_groups
from flowloom.llm.minhash.signatures import MinHash
from flowloom.llm.mixing import Mixture, cyclic_weights, plan_mix
from flowloom.llm.packing import pack_documents
from flowloom.llm.repeats.substring_dedup import remove_repeated_words
from flowloom.llm.repeats.suffix_dedup import remove_repeated_bytes
from flowloom.llm.tokens import token_count

MIXTURE = Mixture(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the weighted source mixture."""
    plan = plan_mix(read_documents(spark, data_dir), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8192 tokens."""
    return pack_documents(
        read_documents(spark, data_dir), token_count(text_or_empty(), rank_file)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fixed 20% of documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = train_language_identifier(docs.where("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir), window=100).select(
        "doc_id",
        col("size").alias("n_bytes"),
        "n_removed",
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences seen in earlier documents."""
    return remove_repeated_words(read_documents(spark, data_dir), window=13).select(
        "doc_id",
        col("size").alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document declares, with the supporting notices."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        "doc_id", sha2(without_blanks(text_or_empty()), 256).alias("text_sha256")
    )
    marked = mark_duplicates(digests, copy_groups(docs))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
