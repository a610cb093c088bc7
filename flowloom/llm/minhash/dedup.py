"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Exact duplicates are collapsed to one representative. Texts that share a band key form a bucket, and
each is first compared with the bucket's hub, the text with the smallest id. This resolves a cluster
of near duplicates of any size in linear time. Buckets that still contain several components then
get an all-pairs comparison, split into tiles. Both stages prefilter on the b-bit signatures, so
texts are fetched only for likely matches.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, sha2, unhex, when

from flowloom.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    iter_row_slices,
    slice_text_batches,
)
from flowloom.llm.columns import select_texts_with_id, doc_id_as_long, text_or_empty
from flowloom.llm.minhash import tiles
from flowloom.llm.minhash.components import find_component_roots
from flowloom.llm.minhash.crowds import prune_large_buckets
from flowloom.llm.minhash.signatures import MinHash
from flowloom.llm.steps import (
    as_one_step,
    drop_documents,
    store,
    store_and_count,
    lookup_texts,
)
from flowloom.llm.tasks import batch_column, map_batches

# Above this many blocks, pruning a bucket by its shingles is cheaper than comparing all its tiles.
CROWDED_BLOCKS = 16

SKETCH_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, bands array<long>, signature binary"
)


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = tiles.BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` per row.

    Words are compared after ASCII lowercasing. A text shorter than the shingle size forms a single
    shingle. Null texts and texts without words match nothing. Duplicate rows get the same result.
    A row with a null id is never compared, belongs to no component and is kept.
    """
    sketches = store(_compute_sketches(docs, minhash))
    distinct = store(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "bands", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    roots = _find_roots(distinct, select_texts_with_id(docs), minhash, block_documents)
    digest_roots = distinct.join(roots, "doc_id", "left")
    digest_roots = digest_roots.select(
        "digest", coalesce("parent", "doc_id").alias("root")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return sketches.join(digest_roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one unchanged copy of each row that `near_duplicate_groups` marks as kept."""
    return drop_documents(docs, _find_duplicate_ids(docs, minhash))


@as_one_step
def _find_duplicate_ids(docs: DataFrame, minhash: MinHash) -> DataFrame:
    return near_duplicate_groups(docs, minhash).where("NOT kept").select("doc_id")


@as_one_step
def _find_roots(
    distinct: DataFrame, texts: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Map each non-root document in `distinct` to its component's smallest id, as `parent`."""
    doc_buckets = distinct.select("doc_id", explode("bands").alias("bucket"))
    hubs = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("parent"), F.count("*").alias("size")
    )
    spokes = store(
        doc_buckets.join(store(hubs.where("size > 1")), "bucket").where(
            "doc_id != parent"
        )
    )
    signatures = distinct.select("doc_id", "signature")

    roots = find_component_roots(_verify_hub_links(spokes, signatures, texts, minhash))
    members = (
        spokes.where("size > 2")
        .select("bucket", "doc_id")
        .join(roots, "doc_id", "left")
    )
    members = members.select(
        "bucket", "doc_id", coalesce("parent", "doc_id").alias("component")
    )
    members = prune_large_buckets(
        store(members), texts, minhash, CROWDED_BLOCKS * block_documents
    )
    assignments = tiles.assign_tiles(members, block_documents).join(
        signatures, "doc_id"
    )
    candidates, count = store_and_count(tiles.filter_candidates(assignments, minhash))
    if count:
        with_texts = candidates.join(lookup_texts(texts, candidates), "doc_id")
        tile_links, count = store_and_count(
            tiles.find_spanning_links(with_texts, minhash)
        )
        roots = find_component_roots(roots.union(tile_links)) if count else roots
    return roots


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingle_counts, band_keys, signatures = minhash.sketch(batch["text"])
            offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": shingle_counts,
                    "bands": list_array(
                        band_keys.view(np.int64).ravel(), offsets * minhash.bands
                    ),
                    "signature": binary_array(
                        signatures.ravel().view(np.uint8),
                        offsets * signatures[0].nbytes,
                    ),
                }
            )

    texts = docs.select(doc_id_as_long(), text_or_empty().alias("text"))
    return map_batches(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        sketch_batches,
        SKETCH_SCHEMA,
    )


@as_one_step
def _verify_hub_links(
    spokes: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def is_candidate(doc_signatures: pa.Array, hub_signatures: pa.Array) -> pa.Array:
        return pa.array(
            minhash.plausible(
                tiles.signature_words(doc_signatures),
                tiles.signature_words(hub_signatures),
            )
        )

    def is_near_duplicate(doc_texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        matches = []
        for rows in iter_row_slices(doc_texts):
            shingle_sets = minhash.exact_sets(
                pa.concat_arrays([doc_texts[rows], hub_texts[rows]])
            )
            matches += map(
                minhash.linked, shingle_sets, shingle_sets[len(shingle_sets) // 2 :]
            )
        return pa.array(matches, pa.bool_())

    candidates = store(
        _filter_pairs(
            spokes.select("doc_id", "parent").distinct(), signatures, is_candidate
        )
    )
    candidate_ids = candidates.select(
        explode(array("doc_id", "parent")).alias("doc_id")
    )
    return _filter_pairs(
        candidates, lookup_texts(texts, candidate_ids), is_near_duplicate
    )


def _filter_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Callable[..., pa.Array]
) -> DataFrame:
    """Return the pairs whose values satisfy `predicate`. `values` is an (id, value) table."""
    joined = pairs.join(values.toDF("doc_id", "own"), "doc_id")
    joined = joined.join(values.toDF("parent", "hub"), "parent")
    flagged = joined.withColumn(
        "passes", batch_column(predicate, "boolean", col("own"), col("hub"))
    )
    return flagged.where("passes").select("doc_id", "parent")
