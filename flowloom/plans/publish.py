"""Job that writes the chord diagram files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from flowloom.days import DayRange
from flowloom.operators.matrix import MatrixOptions, traffic_matrix, transpose
from flowloom.operators.registry import Registry
from flowloom.operators.sieve import sieve
from flowloom.schemas import AS_PAIR
from flowloom.session import materialize, release, write_through
from flowloom.sources.site import write_site
from flowloom.sources.warehouse import Warehouse


def publish_matrix(
    traffic: DataFrame,
    registry: Registry,
    options: MatrixOptions,
    site_dir: str,
    by_receiver: bool = False,
) -> DataFrame:
    """Overwrite the matrix files in `site_dir` and return the published cells.

    Rows are senders, or receivers with `by_receiver`. Nodes are always ranked by bytes sent.
    """
    cells = traffic_matrix(traffic, registry, options)
    cells = materialize(transpose(cells) if by_receiver else cells)
    write_site(cells, site_dir)
    return cells


def publish_from_warehouse(
    warehouse: Warehouse,
    options: MatrixOptions,
    site_dir: str | None = None,
    days: DayRange | None = None,
    by_receiver: bool = False,
) -> DataFrame:
    """Publish the matrix from a warehouse's pair summary, or from the given `days` of its history.

    This runs after every load, so the registry is scanned only once and pre-filtered to the
    networks present in the traffic before any shuffle or broadcast.
    """
    if not warehouse.registry.exists():
        raise ValueError(f"the warehouse {warehouse.root} has no registry yet")
    if days is None:
        traffic = warehouse.pair_summary.read()
    else:
        traffic = warehouse.history.read().where(days.covers())
    as_numbers = traffic.select(explode(array(*AS_PAIR)))
    entries = write_through(
        sieve(warehouse.registry.read(), col("as_number"), as_numbers)
    )
    registry = Registry.of_stored(entries)
    cells = publish_matrix(
        traffic, registry, options, site_dir or warehouse.site, by_receiver
    )
    release(entries)
    return cells
