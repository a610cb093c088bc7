"""Tests for MinHash near-duplicate detection, checked against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flowloom.llm.minhash import tiles
from flowloom.llm.minhash.components import find_component_roots
from flowloom.llm.minhash.crowds import prune_large_buckets
from flowloom.llm.minhash.dedup import drop_near_duplicates, near_duplicate_groups
from flowloom.llm.minhash.signatures import MinHash
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    words_of,
)


def shingles(text: str | None, length: int) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - length + 1, min(len(words), 1)))
    return {tuple(words[start : start + length]) for start in starts}


def reference_connected_components(ids, edges) -> dict:
    components = {doc_id: {doc_id} for doc_id in ids}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def make_near_duplicate_chains(seed: int) -> dict:
    """Build clusters of successively edited texts, so many pairs fall just below the threshold."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2 + ["ONE", "É a", "é a", "a b", "a\n\nB"]
    for cluster_id, size in enumerate([2, 2, 3, 5, 25, 60]):
        members = [random_text(cluster_id, 90).split()]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = random_text(rng.random(), 1)
            members.append(words)
        texts += map(" ".join, members)
    # Threshold boundary cases: pairs sharing exactly 80 and 79 of 100 shingles.
    for seed, overlap in (20, 80), (21, 79):
        words = random_text(seed, 103).split()
        texts += [" ".join(words), " ".join(words[: overlap + 3])]
    texts += [random_text(30, 60_000), random_text(30, 59_000)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_documents", [4, 256])
def test_groups_match_all_pairs_comparison(
    spark, tiny_batches, monkeypatch, block_documents
):
    monkeypatch.setattr("flowloom.llm.minhash.dedup.CROWDED_BLOCKS", 1)
    texts = make_near_duplicate_chains(block_documents)
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if 0
        < 180 * len(shingle_sets[left] & shingle_sets[right])
        >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]))
    ]
    roots = reference_connected_components(shingle_sets, edges)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]
    docs = make_documents(spark, texts, list(texts.items())[40], (None, "one"))
    groups_df = near_duplicate_groups(docs, MinHash(shingle_words=4), block_documents)
    assert collect_sorted_rows(groups_df) == [
        (None, 1, None, True),
        *sorted([*expected, expected[40]]),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    docs = make_documents(
        spark, {5: text, 3: f"{text} end", 9: None, 8: ""}, (3, f"{text} end")
    )
    docs = docs.withColumns(dict.fromkeys(["kept", "identity", "digest"], lit("mine")))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (3, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, {})).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap, jaccard in (0, 0.0), (100, 1 / 3), (180, 9 / 11):
        signatures = []
        for offset in 0, 200 - overlap:
            texts = [
                " ".join(f"{n}-{offset + k}" for k in range(200)) for n in range(150)
            ]
            signatures.append(minhash.sketch(pa.array(texts))[2])
        assert signatures[0].shape[1] == np.ceil(160 * bits / 64)
        assert minhash.estimate(*signatures).mean() == pytest.approx(jaccard, abs=0.02)
    assert minhash.plausible(*signatures).all()


def test_connected_components_match_reference_on_long_chain_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(300, 700), 2) for _ in range(250)),
    ]
    roots = reference_connected_components(range(700), edges)
    edges_df = table(
        spark, "doc_id long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        item for item in sorted(roots.items()) if item[0] != item[1]
    ]


def test_large_component_is_not_tiled_against_itself(spark):
    members = [(1, doc_id, min(doc_id, 2)) for doc_id in range(2000)]
    assignments_df = tiles.assign_tiles(
        table(spark, "bucket long, doc_id long, component long", members), 50
    )
    sizes = [size for _, size in assignments_df.groupBy("tile").count().collect()]
    assert max(sizes) < 100 and sum(sizes) < 2200


def test_prunes_documents_sharing_only_boilerplate_from_large_bucket(spark):
    texts = {
        doc_id: f"{random_text(0, 70)} {random_text(doc_id, 30)}"
        for doc_id in range(1, 300)
    }
    texts[300] = f"{texts[7]} more"
    rows = [(1, doc_id, doc_id) for doc_id in texts] + [(2, 8, 8), (2, 9, 9)]
    members_df = table(spark, "bucket long, doc_id long, component long", rows)
    remaining_df = prune_large_buckets(
        members_df, make_documents(spark, texts), MinHash(), crowd=10
    )
    assert collect_sorted_rows(remaining_df, "bucket", "doc_id") == [
        (1, 7),
        (1, 300),
        (2, 8),
        (2, 9),
    ]


def test_tile_of_long_texts_is_compared_in_chunks(monkeypatch):
    texts = pa.array(
        [f"{random_text(doc_id % 3, 400)} {doc_id}" for doc_id in range(40)]
    )
    ids = range(len(texts))
    minhash = MinHash()
    original_exact_sets = MinHash.exact_sets
    chunk_sizes = []
    signatures = [signature.tobytes() for signature in minhash.sketch(texts)[2]]
    tile = pa.record_batch(
        {
            "side": [0] * 40,
            "doc_id": ids,
            "component": ids,
            "signature": signatures,
            "text": texts,
        }
    )

    def spy_exact_sets(self, chunk):
        chunk_sizes.append(chunk.nbytes)
        return original_exact_sets(self, chunk)

    monkeypatch.setattr(MinHash, "exact_sets", spy_exact_sets)
    monkeypatch.setattr(tiles, "PORTION_BYTES", texts.nbytes // 10)
    edges = list(tiles._tile_spanning_links(tile, minhash))
    assert reference_connected_components(ids, edges) == {
        doc_id: doc_id % 3 for doc_id in ids
    }
    assert len(edges) == 37 and max(chunk_sizes) < texts.nbytes / 4
