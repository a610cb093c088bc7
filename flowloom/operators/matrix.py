"""Build the directed traffic matrix between selected institutions and a catch-all node.

`traffic` is any table with `sas`, `das` and `ibyt`: the history, the pair summary or daily
summaries. With `group_cols`, each group gets its own nodes and its own matrix.
A matrix has at most `len(pinned) + ranked_senders + 1` nodes, regardless of input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from flowloom.functions.names import home_first_key, institution_label
from flowloom.functions.volumes import suppress_noise, total, estimated_bytes
from flowloom.operators.pairs import is_research_pair, involves_countries
from flowloom.operators.ranking import add_row_number_single_partition, top_n_per_group
from flowloom.operators.registry import Registry
from flowloom.schemas import CELLS
from flowloom.session import materialize
from flowloom.settings import (
    CATCH_ALL,
    HOME_COUNTRIES,
    NOISE_THRESHOLD,
    RANKED_SENDERS,
    SAMPLING_RATE,
)


@dataclass(frozen=True)
class MatrixOptions:
    """Node selection and traffic filter options. Filters do not affect node selection.

    Attributes:
        pinned: Labels that always get a node, in this order, even without traffic.
        ranked_senders: Number of top senders that get a node, including any that are also pinned.
        min_bytes: Cells below this scaled volume are set to 0.
        sampling_rate: Multiplier that converts sampled bytes to estimated actual bytes.
        research_only: Include only traffic between two research networks.
        countries: If non-empty, include only traffic from or to one of these country codes.
        excluded_senders: AS numbers whose outbound traffic is excluded.
    """

    pinned: Sequence[str] = ()
    ranked_senders: int = RANKED_SENDERS
    min_bytes: int = NOISE_THRESHOLD
    sampling_rate: int = SAMPLING_RATE
    research_only: bool = False
    countries: Sequence[str] = ()
    excluded_senders: Sequence[int] = ()

    @property
    def pinned_nodes(self) -> list[str]:
        return [label for label in dict.fromkeys(self.pinned) if label != CATCH_ALL]

    def counts(self) -> Column:
        """Build the filter condition for registry-enriched traffic rows."""
        condition = ~col("sas").isin(list(self.excluded_senders))
        if self.research_only:
            condition &= is_research_pair()
        if self.countries:
            condition &= involves_countries(self.countries)
        return condition


def top_senders(
    traffic: DataFrame,
    registry: Registry,
    limit: int = RANKED_SENDERS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top AS names by bytes sent, aggregated across AS numbers and countries.

    Traffic to unregistered receivers is included.
    """
    totals_by_asn = traffic.groupBy(*group_cols, "sas").agg(total("ibyt").alias("ibyt"))
    totals_by_name = (
        registry.name_senders(totals_by_asn)
        .groupBy(*group_cols, col("src_name").alias("as_name"))
        .agg(
            F.min("src_country").alias("country_code"),
            count("*").alias("as_count"),
            F.sum("ibyt").alias("ibyt"),
        )
    )
    ranked_df = top_n_per_group(
        totals_by_name, limit, [desc("ibyt"), "as_name"], group_cols
    )
    return ranked_df.select(
        *group_cols, "place", "as_name", "country_code", "as_count", "ibyt"
    )


def _build_node_lists(
    traffic: DataFrame,
    registry: Registry,
    options: MatrixOptions,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per matrix with ordered `labels`: pinned, top senders by label, catch-all."""
    pinned_labels = lit(options.pinned_nodes).cast("array<string>")
    catch_all = lit([CATCH_ALL])
    sender_labels = collect_set(institution_label(col("country_code"), col("as_name")))
    ranked_labels = sort_array(
        array_except(sender_labels, concat(pinned_labels, catch_all))
    )
    return (
        top_senders(traffic, registry, options.ranked_senders, group_cols)
        .groupBy(*group_cols)
        .agg(concat(pinned_labels, ranked_labels, catch_all).alias("labels"))
    )


def select_nodes(
    traffic: DataFrame, registry: Registry, options: MatrixOptions
) -> DataFrame:
    """Return each node's 0-based `idx`, `label` and `tier` (pinned, ranked or other)."""
    tier = (
        when(col("idx") < len(options.pinned_nodes), "pinned")
        .when(col("label") != CATCH_ALL, "ranked")
        .otherwise("other")
    )
    return (
        _build_node_lists(traffic, registry, options)
        .select(posexplode("labels").alias("idx", "label"))
        .withColumn("tier", tier)
    )


def order_home_first(
    nodes: DataFrame, home_countries: Sequence[str] = HOME_COUNTRIES
) -> DataFrame:
    """Assign a `new_idx` that orders one matrix's nodes by country, with home countries first."""
    keyed_df = nodes.select(
        "idx", "label", home_first_key(col("label"), home_countries).alias("sort_key")
    )
    ranked_df = add_row_number_single_partition(keyed_df, ["sort_key", "label"])
    return ranked_df.select(*keyed_df.columns, (col("place") - 1).alias("new_idx"))


def assign_nodes(
    labeled_df: DataFrame,
    nodes: DataFrame,
    group_cols: Sequence[str] = (),
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Replace values in the `ends` columns that match no node `label` with the catch-all label."""
    for endpoint_col in ends:
        node_lookup = nodes.select(
            *group_cols, col("label").alias(endpoint_col), col("label").alias("node")
        )
        labeled_df = (
            labeled_df.join(broadcast(node_lookup), [*group_cols, endpoint_col], "left")
            .withColumn(endpoint_col, coalesce("node", lit(CATCH_ALL)))
            .drop("node")
        )
    return labeled_df


def index_registry_by_node(registry: Registry, nodes: DataFrame) -> Registry:
    """Return a registry with each label replaced by its node's `idx` to reduce shuffle size."""

    def index_labels(entries: DataFrame) -> DataFrame:
        return (
            assign_nodes(entries, nodes, ends=["label"])
            .join(broadcast(nodes.select("label", "idx")), "label")
            .drop("label")
            .withColumnRenamed("idx", "label")
        )

    return Registry(registry.lookup.view(index_labels))


def raw_matrix(
    traffic: DataFrame,
    registry: Registry,
    options: MatrixOptions,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return every cell's scaled bytes before noise suppression, or 0 if it has no traffic."""
    node_lists = materialize(_build_node_lists(traffic, registry, options, group_cols))
    nodes = node_lists.select(*group_cols, explode("labels").alias("label"))
    empty_cells = node_lists.select(
        *group_cols,
        posexplode("labels").alias("src_idx", "src"),
        posexplode("labels").alias("dst_idx", "dst"),
    )
    pruned_registry = registry.keeping("label", "country_code", "research_flag")
    filtered_traffic = pruned_registry.name_sums(traffic, group_cols).where(
        options.counts()
    )
    return (
        assign_nodes(
            filtered_traffic.select(*group_cols, "src", "dst", "ibyt"),
            nodes,
            group_cols,
        )
        .unionByName(empty_cells, allowMissingColumns=True)
        .groupBy(*group_cols, "src", "dst")
        .agg(
            F.max("src_idx").alias("src_idx"),
            F.max("dst_idx").alias("dst_idx"),
            estimated_bytes(options.sampling_rate).alias("bytes"),
        )
        .select(*group_cols, *CELLS.names)
    )


def traffic_matrix(
    traffic: DataFrame,
    registry: Registry,
    options: MatrixOptions,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all cells for publishing, applying the noise threshold to each direction's total."""
    cells = raw_matrix(traffic, registry, options, group_cols)
    return cells.withColumn("bytes", suppress_noise(col("bytes"), options.min_bytes))


def transpose(cells: DataFrame) -> DataFrame:
    """Transpose the matrix to show downloads: rows are receivers and columns are senders."""
    return cells.select("dst_idx", "src_idx", "dst", "src", "bytes").toDF(*CELLS.names)


def matrix_rows(cells: DataFrame) -> DataFrame:
    """Return each node's `idx`, `label`, `cells` in node order, and their sum as `bytes`."""
    sorted_cells = sort_array(collect_list(struct("dst_idx", "bytes")))
    return cells.groupBy(col("src_idx").alias("idx"), col("src").alias("label")).agg(
        sorted_cells["bytes"].alias("cells"), F.sum("bytes").alias("bytes")
    )
