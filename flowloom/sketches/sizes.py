"""Flow size quantiles and heavy-hitter AS pairs by byte volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from flowloom.functions.volumes import estimated_bytes
from flowloom.schemas import AS_PAIR
from flowloom.session import materialize
from flowloom.settings import SAMPLING_RATE

PERCENTILES = (50, 90, 99)

# Hash buckets per potential heavy hitter. More buckets mean fewer collisions with low-volume pairs.
COUNTERS_PER_PAIR = 64


def size_quantiles(flows: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate `ibyt` quantiles per router and protocol, within the relative `rank_error`."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("ibyt", fractions, int(1 / rank_error))
    return flows.groupBy("router", "pr").agg(
        count("*").alias("records"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(PERCENTILES)
        ),
        F.max("ibyt").alias("max_ibyt"),
    )


def heavy_pairs(
    flows: DataFrame, min_share: float = 0.001, sampling_rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return the AS pairs with at least `min_share` of all bytes, without aggregating every pair.

    The first pass hashes pairs into a fixed number of buckets. A heavy hitter's bucket must also
    meet the threshold, and at most `1 / min_share` buckets can. The second pass aggregates only the
    pairs in those buckets, so the returned volumes are exact.
    """
    bucket = pmod(xxhash64(*AS_PAIR), lit(int(COUNTERS_PER_PAIR / min_share)))
    bucketed = (
        flows.where("ibyt > 0")
        .dropna(subset=list(AS_PAIR))
        .withColumn("counter", bucket)
    )
    bucket_totals = materialize(
        bucketed.groupBy("counter").agg(estimated_bytes(sampling_rate).alias("bytes"))
    )
    is_heavy_hitter = (
        col("bytes") >= bucket_totals.agg(floor(F.sum("bytes") * min_share)).scalar()
    )
    return (
        bucketed.join(
            broadcast(bucket_totals.where(is_heavy_hitter)), "counter", "left_semi"
        )
        .groupBy(*AS_PAIR)
        .agg(estimated_bytes(sampling_rate).alias("bytes"))
        .where(is_heavy_hitter)
    )
