"""Suggest new research partners using link prediction.

Institutions mostly link to partners that are already popular, especially when they have neighbours
in common. A candidate's score is therefore its reciprocal rank by degree, plus a vote of 1 / degree
from each common neighbour (the resource allocation index). The largest vote is excluded because a
single common neighbour is usually coincidental.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, least, lit, sequence

from flowloom.functions.volumes import coalesce_zero
from flowloom.graph.links import join_both_endpoints, symmetrize_edges, degrees
from flowloom.operators.lookup import LookupTable
from flowloom.operators.ranking import add_row_number, top_n_per_group
from flowloom.session import write_through

# Fixed-point scale for scores, so that sums don't depend on the order of addition.
SCORE_UNIT = 10**12

RANKS_PER_ROW = 1000


def predict_links(edges: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` highest-scoring non-adjacent vertices `dst` for each vertex `src`.

    The result is the same as scoring all pairs. Each vertex's highest-degree candidates are scored
    first, followed by any that could outscore one of them. Internally, vertices are identified by
    degree rank rather than label.
    """
    ranks = LookupTable.of(add_row_number(degrees(edges), [desc("partners"), "vertex"]))
    vertices = ranks.view(lambda df: df.selectExpr("place AS vertex", "partners"))
    ranked = join_both_endpoints(symmetrize_edges(edges.select("src", "dst")), ranks)
    arcs = LookupTable.of(
        ranked.selectExpr(
            "src_place AS src", "dst_place AS dst", "src_partners", "dst_partners"
        )
    )
    voters = _weighted_neighbours(arcs)
    popular_scores = write_through(
        _scored(_top_popular_candidates(vertices, arcs, top_n), vertices, voters)
    )
    other_scores = _scored(
        _candidates_above_threshold(popular_scores, voters, arcs, top_n),
        vertices,
        voters,
    )
    top_links = top_n_per_group(
        popular_scores.union(other_scores), top_n, [desc("score"), "dst"], ["src"]
    )
    labels = ranks.view(lambda df: df.selectExpr("place AS vertex", "vertex AS label"))
    return join_both_endpoints(top_links, labels).selectExpr(
        "src_label AS src", "place", "dst_label AS dst"
    )


def _weighted_neighbours(arcs: LookupTable) -> LookupTable:
    """Return each `src` with its potential common neighbours (`voter`) and their weights (`vote`).

    `so_far` is the running total of votes in degree-rank order, so no earlier vote exceeds the
    current one. A vertex's sole neighbour is omitted, as its vote would always be the one excluded.
    """
    neighbours = arcs.rows.where("src_partners > 1 AND dst_partners > 1").selectExpr(
        "src", "dst AS voter", f"{SCORE_UNIT} DIV dst_partners AS vote"
    )
    running_totals = add_row_number(
        neighbours, ["voter"], ["src"], {"so_far": col("vote")}
    )
    return LookupTable.of(running_totals.drop("place"))


def _top_popular_candidates(
    vertices: LookupTable, arcs: LookupTable, top_n: int
) -> DataFrame:
    """Return each vertex's `top_n` highest-degree candidates.

    For a vertex of degree d, they fall within the first d + top_n + 1 ranks.
    """
    max_rank = least(col("partners") + top_n + 1, lit(vertices.rows.count()))
    pairs = _explode_ranks(vertices.rows, max_rank).selectExpr(
        "vertex AS src", "place AS dst"
    )
    return top_n_per_group(
        _exclude_existing_edges(pairs, arcs), top_n, ["dst"], ["src"]
    ).drop("place")


def _candidates_above_threshold(
    popular_scores: DataFrame, voters: LookupTable, arcs: LookupTable, top_n: int
) -> DataFrame:
    """Return other candidates that may score above `bar`, the per-`src` minimum of `popular_scores`.

    Prefix filtering avoids pairing all of a hub's neighbours: each endpoint's highest-degree voters
    are skipped while their votes total at most `half` of what the pair needs. The remaining common
    voters must then contribute more than that half, which prunes most pairs. `most` is an upper
    bound on the votes of any pair with that `src`.
    """
    thresholds = (
        popular_scores.unionByName(voters.rows, allowMissingColumns=True)
        .groupBy("src")
        .agg(
            F.min("score").alias("bar"),
            F.max("dst").alias("last"),
            count("dst").alias("found"),
            F.max(col("so_far") - col("vote")).alias("most"),
        )
        .withColumn("needed", expr(f"bar - {SCORE_UNIT} DIV (last + 1)"))
        .where(f"found = {top_n} AND most > needed")
    )
    src_voters = voters.join_to(thresholds, "src").where("so_far > needed DIV 2")
    dst_voters = voters.view(
        lambda df: df.selectExpr("voter", "src dst", "so_far dst_so_far")
    )
    pairs = (
        dst_voters.join_to(src_voters, "voter")
        .withColumn("needed", expr(f"bar - {SCORE_UNIT} DIV dst"))
        .withColumn("half", expr("needed DIV 2"))
        .where("dst > last AND most > needed AND least(so_far, dst_so_far) > half")
        .groupBy("src", "dst", "half")
        .agg((F.sum("vote") - F.max("vote")).alias("votes"))
        .where("votes > half")
    )
    return _exclude_existing_edges(pairs.select("src", "dst"), arcs)


def _exclude_existing_edges(pairs: DataFrame, arcs: LookupTable) -> DataFrame:
    return arcs.join_to(pairs.where("src != dst"), ["src", "dst"], "left_anti")


def _explode_ranks(vertices: DataFrame, max_rank: Column) -> DataFrame:
    """Explode ranks 1 to `max_rank` in two steps, to spread a hub's rows across many tasks."""
    chunk_start = explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW)))
    rank = explode(
        sequence("first", least(col("first") + (RANKS_PER_ROW - 1), max_rank))
    )
    return (
        vertices.withColumn("first", chunk_start)
        .hint("rebalance")
        .withColumn("place", rank)
    )


def _scored(pairs: DataFrame, vertices: LookupTable, voters: LookupTable) -> DataFrame:
    """Compute each pair's `score`, finding common neighbours from the lower-degree endpoint."""
    endpoints = join_both_endpoints(pairs, vertices).selectExpr(
        "src",
        "dst",
        "if(src_partners <= dst_partners, src, dst) AS smaller",
        "if(src_partners <= dst_partners, dst, src) AS larger",
    )
    smaller_side = voters.view(lambda df: df.selectExpr("src AS smaller", "voter"))
    larger_side = voters.view(
        lambda df: df.selectExpr("src AS larger", "voter", "vote")
    )
    candidate_voters = smaller_side.join_to(endpoints, "smaller", "left")
    score = expr(f"{SCORE_UNIT} DIV dst") + coalesce_zero(F.sum("vote") - F.max("vote"))
    votes = larger_side.join_to(candidate_voters, ["larger", "voter"], "left")
    return votes.groupBy("src", "dst").agg(score.alias("score"))


def mark_hits(suggestions: DataFrame, later_edges: DataFrame) -> DataFrame:
    """Add a `hit` column indicating whether each suggested edge appears in `later_edges`."""
    actual_edges = symmetrize_edges(later_edges).select(
        "src", "dst", lit(True).alias("hit")
    )
    marked = suggestions.join(actual_edges, ["src", "dst"], "left").fillna(
        {"hit": False}
    )
    return marked.select(*suggestions.columns, "hit")
