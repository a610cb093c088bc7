"""Word-level substring deduplication against earlier documents, using recompression.

Each recompression round is a Spark job that finds the symbol split that merges the most pairs
across the corpus. Under these splits, identical passages get identical interior symbols, and each
window is anchored at its highest symbol. Repeated symbols identify candidates, which are verified
against the actual words, so a hash collision never causes a removal.

Each round re-parses the texts instead of materializing its symbols, which would be larger than the
corpus.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, explode, lit, sequence, split

from flowloom.llm.arrays import Batches, slice_text_batches
from flowloom.llm.columns import select_texts_with_id
from flowloom.llm.repeats import fragments, recompression
from flowloom.llm.repeats.passages import find_passage_repeats
from flowloom.llm.repeats.spans import group_spans_by_document, remove_spans
from flowloom.llm.steps import as_one_step, store
from flowloom.llm.tasks import map_batches
from flowloom.llm.words import Words

# Every round widens a symbol's context by at least this many words.
CONTEXT_PER_ROUND = 3

# Maximum occurrences of a passage sent to one task. Larger groups are reduced before the shuffle.
MAX_RARE = 64


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove word sequences that also occur in an earlier document.

    Adds `size` (word count), `removed` (maximal word ranges), `n_removed` and `kept` (the remaining
    words joined by single spaces).

    A word is removed if it lies within `window` consecutive words that also occur in a document
    with a smaller ID; repeats within a document are preserved. Windows are matched against the
    original input. Null text is treated as empty. Duplicate rows count as one document and get the
    same result. Rows with a null ID keep all their words.
    """
    deduped_df = remove_spans(docs, repeated_spans(docs, window), Words)
    return deduped_df.withColumn("kept", F.col("kept").cast("string"))


@as_one_step
def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the possibly overlapping `spans` that cover the repeated windows of each `doc_id`."""
    texts = select_texts_with_id(docs)
    # Longer contexts reduce chance anchor matches; shorter ones let more windows share an anchor.
    reach = math.ceil(window * 2 / 3)
    splits = choose_splits(texts, reach)
    anchor_fn = partial(
        recompression.highest_symbols, splits=splits, reach=reach, window=window
    )
    config = fragments.AnchorConfig(
        window, Words, anchor_fn, earlier=("doc_id",), max_rare=MAX_RARE
    )
    duplicates, originals, passages = fragments.candidate_fragments(texts, config)
    collisions = store(fragments.find_anchor_collisions(originals))
    frequent_spans = duplicates.union(_find_repeated_windows(collisions, window))
    return group_spans_by_document(
        frequent_spans.union(find_passage_repeats(passages, window))
    )


def choose_splits(texts: DataFrame, reach: int) -> tuple[int, ...]:
    """Choose the best split for each round until no more symbols form within `reach` words."""
    splits = ()
    while CONTEXT_PER_ROUND * (len(splits) + 1) < reach:
        pair_counts = _count_pairs(texts, splits, reach)
        if not any(pair_counts):
            break
        splits += (pair_counts.index(max(pair_counts)),)
    return splits


def _count_pairs(texts: DataFrame, splits: tuple[int, ...], reach: int) -> list[int]:
    cols = [f"bit{bit}" for bit in range(recompression.SPLIT_BITS)]

    def count(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            pair_counts = recompression.count_pairs(
                words.symbols(), words.bounds, splits, reach
            )
            yield pa.record_batch([[int(n)] for n in pair_counts], cols)

    counts_df = map_batches(
        texts.select("text"), count, ", ".join(f"{col} long" for col in cols)
    )
    return list(counts_df.groupBy().sum().first())


def _find_repeated_windows(collisions: DataFrame, window: int) -> DataFrame:
    """Find repeated windows across distinct fragments by comparing their words exactly."""
    offsets = sequence(lit(0), (F.col("length") - window).cast("int"))
    windows = (
        collisions.withColumn("words", split(F.col("content").cast("string"), " "))
        .withColumn("step", explode(offsets))
        .withColumn(
            "words", array_join(F.slice("words", F.col("step") + 1, window), " ")
        )
    )
    doc_id_ranges = windows.groupBy("words").agg(F.min("doc_id"), F.max("doc_id"))
    shared_windows = store(
        doc_id_ranges.toDF("words", "owner", "last").where("owner < last")
    )
    return (
        windows.join(shared_windows, "words")
        .where("doc_id > owner")
        .select("doc_id", "step", fragments.explode_starts())
        .selectExpr("doc_id", "start + step AS start", f"{window}L AS length")
    )
