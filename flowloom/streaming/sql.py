"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from flowloom.operators.sql import named_traffic_cte, registry
from flowloom.plans.sql import PUBLISH_TRAFFIC_MATRIX

STREAM_TRAFFIC_MATRIX = PUBLISH_TRAFFIC_MATRIX

STREAM_DAILY_SUMMARIES = """
    SELECT router, capture_day, ra, sas, das, min(ts) AS ts, max(te) AS te,
           sum(coalesce(ipkt, 0))::BIGINT AS ipkt, sum(coalesce(ibyt, 0))::BIGINT AS ibyt,
           sum(coalesce(opkt, 0))::BIGINT AS opkt, sum(coalesce(obyt, 0))::BIGINT AS obyt
    FROM flows GROUP BY router, capture_day, ra, sas, das
"""

STREAM_RESEARCH_HOURLY = f"""
    WITH {registry()}, {named_traffic_cte("flows")}
    SELECT date_trunc('hour', te) AS hour_start, src AS label, count(*) AS records,
           sum(volume)::BIGINT AS bytes, max(ibyt) AS largest_ibyt
    FROM named WHERE is_research GROUP BY ALL
"""

STREAM_SLIDING_RATES = """
    SELECT router, time_bucket(INTERVAL 15 MINUTE, te) - range * INTERVAL 15 MINUTE AS period_start,
           count(*) AS records, (100 * sum(ibyt))::BIGINT AS bytes, 800 * sum(ibyt) / 3600 AS bps
    FROM flows, range(4) GROUP BY 1, 2
"""

STREAM_DROP_REPEATS = """
    SELECT router, capture_day, count(*) AS records, sum(ibyt)::BIGINT AS ibyt
    FROM (SELECT DISTINCT * FROM flows) GROUP BY router, capture_day
"""

STREAM_THRESHOLD_ALERTS = """
    WITH running AS (
        SELECT sas, das, capture_day AS crossed_on,
               (100 * sum(sum(ibyt)) OVER (PARTITION BY sas, das ORDER BY capture_day))::BIGINT
                   AS bytes_then,
               (100 * sum(sum(ibyt)) OVER (PARTITION BY sas, das))::BIGINT AS bytes
        FROM flows WHERE sas IS NOT NULL AND das IS NOT NULL GROUP BY sas, das, capture_day
    )
    SELECT * FROM running WHERE bytes_then >= 100000000000
    QUALIFY row_number() OVER (PARTITION BY sas, das ORDER BY crossed_on) = 1
"""

STREAM_CAPTURE_GAPS = """
    WITH steps AS (
        SELECT router, lag(tr) OVER (PARTITION BY router ORDER BY tr) AS gap_start, tr AS gap_end
        FROM flows WHERE tr IS NOT NULL
    )
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM steps WHERE gap_seconds > 1800
"""

STREAM_ROUTER_OVERLAP = """
    SELECT a.router AS router_a, a.in_if AS in_if_a, b.router AS router_b, b.in_if AS in_if_b,
           count(*) AS matches, sum(b.ibyt)::BIGINT AS ibyt_b
    FROM flows a JOIN flows b USING (sa, da, sp, dp, pr)
    WHERE a.router < b.router AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 2000000
    GROUP BY ALL
"""
