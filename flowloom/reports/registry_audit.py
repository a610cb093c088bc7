"""Registry audits covering missing entries, label collisions, keywords and pinned labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    length,
    levenshtein,
    lit,
    nullif,
    nullifzero,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from flowloom.functions.addresses import address_block
from flowloom.functions.names import contains_any, contains_at_word_start
from flowloom.functions.volumes import coalesce_zero, total, total_if, estimated_bytes
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import explode_both_directions
from flowloom.operators.registry import Registry
from flowloom.schemas import AS_PAIR, TEXT, build_schema
from flowloom.settings import RESEARCH_KEYWORDS, SAMPLING_RATE


def _sent_per_network(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(col("sas").alias("as_number")).agg(
        F.sum("ibyt").alias("ibyt")
    )


def unregistered_networks(
    flows: DataFrame, registry: Registry, sampling_rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return volumes, peer count and first and last day seen for each unregistered AS number."""
    as_number = col("as_number")
    is_sender = col("is_sender")
    registry_lookup = registry.keeping().lookup
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    traffic = flows.withColumns(
        dict.fromkeys(("first_day", "last_day"), col("capture_day"))
    )
    if not registry_lookup.is_small:
        traffic = traffic.groupBy(*AS_PAIR).agg(
            F.sum("ibyt").alias("ibyt"), *date_range_aggs
        )
    endpoints = explode_both_directions(
        as_number=("sas", "das"), peer=("das", "sas"), is_sender=(lit(True), lit(False))
    )
    endpoints_with_as = traffic.select(
        endpoints, "ibyt", "first_day", "last_day"
    ).where(as_number.isNotNull())
    return (
        registry_lookup.join_to(endpoints_with_as, "as_number", "left_anti")
        .groupBy("as_number")
        .agg(
            (total_if(is_sender, "ibyt") * sampling_rate).alias("sent"),
            (total_if(~is_sender, "ibyt") * sampling_rate).alias("received"),
            count_distinct(nullif("peer", as_number)).alias("peers"),
            *date_range_aggs,
        )
    )


def infer_prefix_owners(
    flows: DataFrame,
    min_agreement: float = 0.9,
    min_evidence: int = 3,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Infer the likely AS of each address block that has traffic with an unknown AS (null or 0).

    The matrix drops this traffic, but other records usually identify the block's AS. `evidence`
    counts those records. `as_number` is set only if there are at least `min_evidence` of them and
    the fraction that agree on one AS is at least `min_agreement`.
    """
    as_number = col("as_number")
    record_count = col("records")
    zero_bytes = lit(0).cast("long")
    endpoints = explode_both_directions(
        address=("sa", "da"),
        as_number=("sas", "das"),
        sent=("ibyt", zero_bytes),
        received=(zero_bytes, "ibyt"),
    )
    evidence = when(as_number.isNotNull(), record_count)
    most_frequent_as = F.max(
        when(as_number.isNotNull(), struct(record_count, as_number))
    )["as_number"]
    meets_thresholds = (F.sum(evidence) >= min_evidence) & (
        F.max(evidence) >= min_agreement * F.sum(evidence)
    )
    return (
        flows.select(endpoints)
        .withColumns(
            {"block": address_block(col("address")), "as_number": nullifzero(as_number)}
        )
        .groupBy("block", "as_number")
        .agg(
            count("*").alias("records"),
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
        )
        .groupBy("block")
        .agg(
            when(meets_thresholds, most_frequent_as).alias("as_number"),
            total(evidence).alias("evidence"),
            total_if(as_number.isNull(), "records").alias("unknown_records"),
            (total_if(as_number.isNull(), "sent") * sampling_rate).alias("sent"),
            (total_if(as_number.isNull(), "received") * sampling_rate).alias(
                "received"
            ),
        )
        .where(col("unknown_records") > 0)
    )


def find_label_collisions(entries: DataFrame) -> DataFrame:
    """Find labels shared by several names (`merged`) and names with several labels (`split`)."""
    collision_candidates = explode_both_directions(
        kind=(lit("merged"), lit("split")),
        subject=("label", "as_name"),
        variant=("as_name", "label"),
    )
    return (
        entries.groupBy("label", "as_name")
        .count()
        .select(collision_candidates, "count")
        .groupBy("kind", "subject")
        .agg(
            sort_array(collect_list("variant")).alias("variants"),
            F.sum("count").alias("as_count"),
        )
        .where(size("variants") > 1)
    )


def keyword_matches(
    resolved_lines: DataFrame,
    traffic: DataFrame,
    keywords: Sequence[str] = RESEARCH_KEYWORDS,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Compute match statistics per keyword over the output of `resolve_registry_lines`.

    A high `inside_word` count suggests false positives, such as "uni" in "Communications".
    `sole` and `sole_bytes` cover networks that match only this keyword, showing the impact of
    removing it.
    """
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    raw_name = col("raw_name")
    match_exprs = [
        when(
            contains_any(raw_name, [keyword]),
            struct(
                lit(keyword).alias("keyword"),
                contains_at_word_start(raw_name, keyword).alias("starts"),
            ),
        )
        for keyword in keywords
    ]
    match_stats = (
        resolved_lines.where(contains_any(raw_name, keywords))
        .select("as_number", array_compact(array(*match_exprs)).alias("matches"))
        .join(_sent_per_network(traffic), "as_number", "left")
        .select(
            inline_outer("matches"), (size("matches") == 1).alias("is_sole"), "ibyt"
        )
        .groupBy("keyword")
        .agg(
            count("*").alias("matched"),
            count_if(~col("starts")).alias("inside_word"),
            count_if("is_sole").alias("sole"),
            (total_if(col("is_sole"), "ibyt") * sampling_rate).alias("sole_bytes"),
        )
    )
    keywords_df = create_literal_df(
        resolved_lines.sparkSession, zip(keywords), build_schema(("keyword", TEXT))
    )
    return keywords_df.join(match_stats, "keyword", "left").fillna(0)


def retagging_effect(
    old_entries: DataFrame,
    new_entries: DataFrame,
    traffic: DataFrame,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Compare each AS number's research flag and research bytes sent between two registries."""
    old_flags = old_entries.select("as_number", col("research_flag").alias("old_flag"))
    flags = new_entries.withColumnRenamed("research_flag", "new_flag").join(
        old_flags, "as_number", "left"
    )
    destination_flags = flags.selectExpr(
        "as_number AS das", "old_flag = 'Y' AS was", "new_flag = 'Y' AS now"
    )
    sent_to_research = (
        LookupTable.of(destination_flags.where("was OR now"))
        .join_to(traffic.groupBy(*AS_PAIR).agg(F.sum("ibyt").alias("ibyt")), "das")
        .groupBy(col("sas").alias("as_number"))
        .agg(
            *(
                total_if(col(col_name), "ibyt").alias(col_name)
                for col_name in ("was", "now")
            )
        )
    )
    return flags.join(sent_to_research, "as_number", "left").select(
        *("as_number", "label", "old_flag", "new_flag"),
        coalesce_zero(when(col("old_flag") == "Y", col("was") * sampling_rate)).alias(
            "old_sent"
        ),
        coalesce_zero(when(col("new_flag") == "Y", col("now") * sampling_rate)).alias(
            "new_sent"
        ),
    )


def check_pins(
    pinned: Sequence[str],
    registry: Registry,
    traffic: DataFrame,
    max_edits: int = 3,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Return each pinned label's AS count and bytes sent, or its closest match if unregistered."""
    pinned_df = create_literal_df(
        traffic.sparkSession, zip(pinned), build_schema(("label", TEXT))
    )
    match_stats = (
        registry.entries.where(col("label").isin(list(pinned)))
        .join(_sent_per_network(traffic), "as_number", "left")
        .groupBy("label")
        .agg(count("*").alias("as_count"), estimated_bytes(sampling_rate).alias("sent"))
    )
    fuzzy_matches = _nearest_labels(pinned_df, registry.entries, max_edits).where(
        col("edits") > 0
    )
    return (
        pinned_df.join(match_stats, "label", "left")
        .fillna(0)
        .join(fuzzy_matches, "label", "left")
    )


def _nearest_labels(
    pinned_df: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Find each pinned label's closest registry label within Levenshtein distance `max_edits`.

    Length is the join key because only labels whose lengths differ by at most `max_edits` can match.
    """
    label_length = length("label")
    candidate_lengths = sequence(label_length - max_edits, label_length + max_edits)
    pinned_by_length = pinned_df.withColumn("length", explode(candidate_lengths))
    return (
        entries.select(
            col("label").alias("nearest_label"), label_length.alias("length")
        )
        .join(broadcast(pinned_by_length), "length")
        .withColumn("edits", levenshtein("label", "nearest_label", max_edits))
        .where(col("edits") >= 0)
        .groupBy("label")
        .agg(F.min(struct("edits", "nearest_label")).alias("best"))
        .select("label", "best.nearest_label", "best.edits")
    )
