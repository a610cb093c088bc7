"""Chord diagram data: links, node totals, partner rankings and tooltips.

All reports take the cells of one matrix, whose size depends on its options, not on data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    format_string,
    greatest,
    least,
    max_by,
    min_by,
    row_number,
    when,
)

from flowloom.functions.names import label_country, label_name
from flowloom.functions.volumes import format_bytes, safe_divide, suppress_noise
from flowloom.operators.ranking import add_row_number_single_partition
from flowloom.settings import NOISE_THRESHOLD


def with_reverse_bytes(cells: DataFrame) -> DataFrame:
    """Add `reverse_bytes`, the opposite direction's volume. Diagonal cells use their own value."""
    link_window = Window.partitionBy(
        least("src_idx", "dst_idx"), greatest("src_idx", "dst_idx")
    )
    upper_bytes, lower_bytes = (
        agg_fn("bytes", "src_idx").over(link_window) for agg_fn in (min_by, max_by)
    )
    is_upper_triangle = col("src_idx") < col("dst_idx")
    return cells.withColumn(
        "reverse_bytes", when(is_upper_triangle, lower_bytes).otherwise(upper_bytes)
    )


def two_way_links(cells: DataFrame) -> DataFrame:
    """Return one chord per node pair with traffic, ranked by ascending total bytes.

    `src` is the node that sent more.
    """
    sent = col("bytes")
    received = col("reverse_bytes")
    is_dominant_direction = (sent > received) | (
        (sent == received) & (col("src_idx") <= col("dst_idx"))
    )
    title = concat_ws(
        "\n",
        _format_tooltip_line("src", "dst", sent),
        _format_tooltip_line("dst", "src", received),
    )
    links = with_reverse_bytes(cells).where(is_dominant_direction & (sent != 0))
    return add_row_number_single_partition(
        links, [sent + received, "src_idx", "dst_idx"]
    ).select(
        "src",
        "dst",
        sent.alias("src_bytes"),
        received.alias("dst_bytes"),
        "place",
        title.alias("title"),
    )


def _format_tooltip_line(src_col: str, dst_col: str, num_bytes: Column) -> Column:
    endpoint_names = [label_name(col(col_name)) for col_name in (src_col, dst_col)]
    return format_string("%s → %s: %s", *endpoint_names, format_bytes(num_bytes))


def outbound_totals(cells: DataFrame) -> DataFrame:
    """Return the total bytes sent by each node (its arc), including traffic to itself."""
    label = col("label")
    title = format_string("%s: %s of source traffic", label, format_bytes(col("bytes")))
    return (
        cells.groupBy(col("src_idx").alias("idx"), col("src").alias("label"))
        .agg(F.sum("bytes").alias("bytes"))
        .select(
            "idx",
            "label",
            label_country(label).alias("country"),
            label_name(label).alias("display_name"),
            "bytes",
            title.alias("title"),
        )
    )


def links_for_node(cells: DataFrame, label: str) -> DataFrame:
    """Return the given node's links, with the bytes sent and received on each."""
    sent = col("bytes")
    received = col("reverse_bytes")
    return (
        with_reverse_bytes(cells)
        .where((col("src") == label) & ((sent != 0) | (received != 0)))
        .select(
            col("dst").alias("partner"),
            sent.alias("sent"),
            received.alias("received"),
            format_bytes(sent, "GB").alias("sent_text"),
            format_bytes(received, "GB").alias("received_text"),
        )
    )


def ranked_destinations(cells: DataFrame) -> DataFrame:
    """Rank each node's destinations by volume and add their share of its outbound traffic."""
    src_window = Window.partitionBy("src")
    return cells.where(col("bytes") != 0).select(
        "src",
        "dst",
        "bytes",
        row_number().over(src_window.orderBy(desc("bytes"), "dst_idx")).alias("place"),
        safe_divide("bytes", F.sum("bytes").over(src_window)).alias("share"),
    )


def hidden_reverse_traffic(
    raw_cells: DataFrame, min_bytes: int = NOISE_THRESHOLD
) -> DataFrame:
    """Return links visible in only one direction, with their suppressed reverse traffic.

    `raw_cells` must not have the noise threshold applied yet.
    """
    visible_bytes, visible_reverse_bytes = (
        suppress_noise(col(c), min_bytes) for c in ("bytes", "reverse_bytes")
    )
    return (
        with_reverse_bytes(raw_cells)
        .where((visible_bytes != 0) & (visible_reverse_bytes == 0))
        .select("src", "dst", "bytes", col("reverse_bytes").alias("hidden_bytes"))
    )
