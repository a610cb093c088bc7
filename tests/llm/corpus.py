"""Small synthetic text corpora for the tests."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowloom.operators.literals import create_literal_df

# Edge cases that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a " * 300,
    "ab" * 400,
    "x" * 5000,
    "Größe 研究所 😀 no break\x00nul " * 12,
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(
        num_partitions
    )


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping and any `extra_rows`."""
    return table(spark, "doc_id long, text string", [*texts.items(), *extra_rows])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def make_overlapping_texts(seed: int, count: int) -> dict[int, str | None]:
    """Generate texts from overlapping slices of a few passages, plus each edge-case text twice."""
    rng = random.Random(seed)
    passages = [random_text(seed + i, 80) for i in range(4)]
    passages += [" ".join(rng.choices("ab", k=200)), "la " * 60, "na na hey " * 30]
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(count):
        fragments = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            fragments += [
                passage[start : start + rng.randint(60, 260)],
                random_text(rng.random(), 9),
            ]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(fragments))
    texts += rng.sample(texts, 5)
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
