"""Modularity-based community detection for weighted, undirected graphs with numeric vertex IDs.

Modularity rewards communities with more internal weight than expected from their volumes. The
algorithm first merges communities in parallel, then refines them by moving individual vertices.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from flowloom.functions.volumes import safe_divide, total, total_if
from flowloom.graph.links import (
    join_vertex_values,
    join_both_endpoints,
    symmetrize_edges,
)
from flowloom.operators.lookup import LookupTable
from flowloom.session import release, materialize_with_metric, write_through

# Stop moving vertices once an iteration improves modularity by less than this.
MIN_IMPROVEMENT = 0.002


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each vertex's `community` (its highest-volume member's ID) and `members` count.

    `inside_share` is the fraction of the vertex's edge weight within its community, and
    `community_inside_share` is the same over all members. A higher `resolution` gives smaller
    communities.
    """
    arcs = symmetrize_edges(edges)
    volumes = LookupTable.of(_weighted_degrees(arcs))
    total_volume = volumes.rows.agg(F.sum("volume")).first()[0] or 1.0
    null_model_scale = resolution / total_volume
    membership = _merge_communities(arcs, volumes, null_model_scale)
    scores = _move_vertices(
        arcs, volumes, membership, null_model_scale, MIN_IMPROVEMENT * total_volume
    )
    community_stats = scores.groupBy("community").agg(
        F.max(struct("volume", "vertex"))["vertex"].alias("busiest"),
        count("*").alias("members"),
        safe_divide(F.sum("inside"), F.sum("volume")).alias("community_inside_share"),
    )
    return (
        volumes.like(community_stats)
        .join_to(scores, "community")
        .withColumns(
            {
                "community": col("busiest"),
                "inside_share": safe_divide("inside", "volume"),
            }
        )
        .select(
            "vertex", "community", "members", "inside_share", "community_inside_share"
        )
    )


def _weighted_degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy(col("src").alias("vertex")).agg(F.sum("weight").alias("volume"))


def _coin_flip(vertex_col: str, seed: int) -> Column:
    return xxhash64(vertex_col, lit(seed)) > 0


def _merge_communities(
    arcs: DataFrame, volumes: LookupTable, null_model_scale: float
) -> DataFrame:
    """Merge communities and contract the graph until no merge improves modularity.

    Every iteration increases modularity. Each vertex is tracked in the `member` column of a
    self-loop on its community, so one DataFrame holds both the graph and the membership.
    """
    member_loops = volumes.rows.selectExpr(
        "vertex src", "vertex dst", "volume weight", "vertex member"
    )
    graph = member_loops.unionByName(arcs, allowMissingColumns=True)
    for seed in itertools.count():
        arcs = graph.where("member IS NULL")
        proposals = _propose_merges(
            arcs, volumes.like(_weighted_degrees(arcs)), null_model_scale
        )
        decisions, num_proposals = materialize_with_metric(
            _resolve_proposals(proposals, volumes, null_model_scale, seed), count("*")
        )
        if not num_proposals:
            members = graph.where("member IS NOT NULL")
            return members.selectExpr(
                "member AS vertex", "weight AS volume", "src AS community"
            )
        moves = volumes.like(decisions)
        merged = _apply_moves(_apply_moves(graph, moves, "src"), moves, "dst").groupBy(
            "src", "dst", "member"
        )
        contracted = write_through(merged.agg(F.sum("weight").alias("weight")))
        release(graph, decisions)
        graph = contracted


def _propose_merges(
    arcs: DataFrame, volumes: LookupTable, null_model_scale: float
) -> DataFrame:
    """Return the best merge and its `gain` for each community `src`, where `dst` is larger."""
    gain = col("weight") - null_model_scale * (col("src_volume") * col("dst_volume"))
    return (
        join_both_endpoints(arcs, volumes)
        .withColumn("gain", gain)
        .where("src != dst AND gain > 0")
        .groupBy("src", "src_volume")
        .agg(F.max(struct("gain", "dst_volume", "dst")).alias("best"))
        .where("(src_volume, src) < (best.dst_volume, best.dst)")
        .selectExpr("src", "best.dst", "best.gain", "src_volume AS volume")
    )


def _resolve_proposals(
    proposals: DataFrame, volumes: LookupTable, null_model_scale: float, seed: int
) -> DataFrame:
    """Resolve conflicting merges; return each proposing `vertex` and `target` (null if rejected).

    A community that is both a source and a target is assigned one role by a seeded coin flip.
    Sources with the same target also merge with each other, so each one's gain must exceed its half
    of the potential modularity loss. The highest-gain source is exempt; the others cover its half.
    """
    candidates = proposals.selectExpr(
        "dst AS vertex", "struct(gain, src, volume) AS bid"
    )
    proposal_stats = volumes.like(
        candidates.unionByName(
            proposals.selectExpr("src AS vertex"), allowMissingColumns=True
        )
        .groupBy("vertex")
        .agg(
            F.sum("bid.volume").alias("crowd"),
            F.max("bid").alias("best"),
            bool_or(isnull("bid")).alias("applies"),
        )
    )
    src_can_move = isnull("src_crowd") | ~_coin_flip("src", seed)
    dst_is_fixed = ~col("dst_applies") | _coin_flip("dst", seed)
    competing_volume = expr("dst_crowd - volume + dst_best.volume")
    has_net_gain = col("gain") > null_model_scale * col("volume") * competing_volume / 2
    is_accepted = (
        src_can_move & dst_is_fixed & (has_net_gain | expr("src = dst_best.src"))
    )
    target = when(is_accepted, col("dst")).alias("target")
    return join_both_endpoints(proposals, proposal_stats).select(
        col("src").alias("vertex"), target
    )


def _apply_moves(graph: DataFrame, moves: LookupTable, column: str) -> DataFrame:
    target = coalesce(f"{column}_target", column)
    return (
        join_vertex_values(graph, moves, column, "left")
        .withColumn(column, target)
        .select(*graph.columns)
    )


def _move_vertices(
    arcs: DataFrame,
    volumes: LookupTable,
    membership: DataFrame,
    null_model_scale: float,
    min_gain: float,
) -> DataFrame:
    """Try moving a random half of the vertices per pass; return the best `_score_memberships`."""
    best_scores, best_modularity = None, float("-inf")
    for seed in itertools.count():
        scores = _score_memberships(arcs, volumes.like(membership), null_model_scale)
        scores, modularity = materialize_with_metric(scores, total("quality"))
        if modularity < best_modularity + min_gain:
            return scores if modularity > best_modularity else best_scores
        best_scores, best_modularity = scores, modularity
        community = coalesce(
            when(_coin_flip("vertex", seed), col("better")), "community"
        )
        membership = scores.select("vertex", "volume", community.alias("community"))


def _score_memberships(
    arcs: DataFrame, membership: LookupTable, null_model_scale: float
) -> DataFrame:
    """Score each vertex's membership and suggest a `better` community if it improves modularity.

    `inside` is its intra-community edge weight; `quality` is its unscaled modularity contribution.
    """
    members = membership.rows.groupBy(col("community").alias("vertex"))
    community_volumes = membership.like(members.agg(F.sum("volume").alias("size")))
    community_weights = (
        join_both_endpoints(arcs, membership)
        .withColumnsRenamed({"src_community": "own", "dst_community": "other"})
        .groupBy("src", col("src_volume").alias("volume"), "own", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    is_internal = col("own") == col("other")
    scaled_volume = null_model_scale * col("volume")
    candidate = struct(
        (col("weight") - scaled_volume * col("other_size")).alias("gain"), "other"
    )
    current_gain = col("inside") - scaled_volume * (col("own_size") - col("volume"))
    return (
        join_vertex_values(
            join_vertex_values(community_weights, community_volumes, "own"),
            community_volumes,
            "other",
        )
        .groupBy("src", "volume", "own", "own_size")
        .agg(
            total_if(is_internal, "weight").alias("inside"),
            F.max(when(~is_internal, candidate)).alias("offer"),
        )
        .select(
            col("src").alias("vertex"),
            col("own").alias("community"),
            "volume",
            "inside",
            (col("inside") - scaled_volume * col("own_size")).alias("quality"),
            when(col("offer.gain") > current_gain, col("offer.other")).alias("better"),
        )
    )
