"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the dataset directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from flowloom.llm.columns import text_or_empty
from flowloom.llm.exact_dedup import drop_copies
from flowloom.llm.language.identify import train_language_identifier
from flowloom.llm.minhash.dedup import drop_near_duplicates
from flowloom.llm.mixing import mix_sources
from flowloom.llm.packing import pack_documents
from flowloom.llm.queries import MIXTURE, read_documents
from flowloom.llm.steps import as_one_step
from flowloom.llm.tokens import token_count
from flowloom.session import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop documents it rejects."""
    return train_language_identifier(docs).accepted(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_copies(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences."""
    return pack_documents(docs, token_count(text_or_empty()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("minhash_dedup", keep_one_near_duplicate),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = as_one_step(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
