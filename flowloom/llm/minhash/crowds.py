"""Pruning of oversized LSH buckets caused by many distinct texts sharing a passage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor

from flowloom.llm.arrays import Batches, slice_text_batches
from flowloom.llm.minhash.signatures import MinHash
from flowloom.llm.steps import store, store_and_count, lookup_texts
from flowloom.llm.tasks import map_batches


def prune_large_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHash, crowd: int
) -> DataFrame:
    """Drop members that cannot form a new edge from buckets with more than `crowd` components.

    A text can reach the similarity threshold with another component only if at least that fraction
    of its shingles occurs in other components. The check takes linear time and loses no edges.
    """
    sizes = members.groupBy("bucket").agg(
        count_distinct("component").alias("components")
    )
    large_buckets, count = store_and_count(sizes.where(col("components") > crowd))
    if not count:
        return members
    large_bucket_members = members.join(large_buckets, "bucket", "left_semi")
    components = store(large_bucket_members.select("doc_id", "component").distinct())
    shingles = _shingles(
        lookup_texts(texts, components).join(components, "doc_id"), minhash
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = store(
        shingles.groupBy("shingle").agg(is_common).where("is_common")
    )
    candidates = (
        shingles.join(common_shingles, "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
        .where(col("count") >= floor(col("size") * minhash.threshold))
    )
    retained = large_bucket_members.join(candidates, "doc_id", "left_semi")
    return store(
        members.join(large_buckets, "bucket", "left_anti").unionByName(retained)
    )


def _shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a row per distinct `shingle` in each text, with `doc_id`, `component`, set `size`."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingle_sets = minhash.hashed_sets(batch["text"])
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            row_ids = np.arange(len(shingle_sets)).repeat(sizes)
            columns = {
                name: batch[name].take(row_ids) for name in ("doc_id", "component")
            }
            columns |= {
                "size": sizes[row_ids],
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
            yield pa.record_batch(columns)

    return map_batches(
        docs, explode_shingles, "doc_id long, component long, size long, shingle long"
    )
