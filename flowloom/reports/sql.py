"""DuckDB SQL reference queries that define the expected output of each report."""

from flowloom.operators.sql import (
    CAPTURE_CTES,
    DELIVERY_CTES,
    FILE_NAME_SQL,
    matrix_ctes,
    named_traffic_cte,
    registry,
    summaries,
)
from flowloom.settings import RESEARCH_KEYWORDS

_MATRIX = f"{registry()}, {matrix_ctes('flow_history')}"
_NAMED_HISTORY = f"{registry()}, {named_traffic_cte('flow_history')}"


def _format_one_decimal_sql(size: str, unit: int) -> str:
    tenths = f"(({size} + {unit // 20}) // {unit // 10})"
    return f"({tenths} // 10 || '.' || {tenths} % 10)"


def _region(country: str) -> str:
    return f"""CASE WHEN lower({country}) = 'au' THEN 'australia'
        WHEN lower({country}) IN ('nz', 'ca') THEN 'nz_canada'
        WHEN lower({country}) = 'us' THEN 'usa'
        WHEN lower({country}) = 'jp' THEN 'japan'
        WHEN lower({country}) IN ('ch', 'it', 'nl', 'se', 'gb', 'de', 'fr', 'dk', 'pl')
            THEN 'europe'
        WHEN lower({country}) = 'in' THEN 'india'
        WHEN lower({country}) = 'za' THEN 'south_africa' ELSE 'other' END"""


def _pair_report_sql(predicate: str) -> str:
    return f"""
    WITH {_NAMED_HISTORY}
    SELECT sas AS src_as, das AS dst_as, src_country, src_name, dst_country, dst_name,
           sum(coalesce(ibyt, 0))::BIGINT AS bytes
    FROM named WHERE {predicate} GROUP BY ALL
"""


TOP_SOURCE_ORGS = f"""
    WITH {_MATRIX}
    SELECT row_number() OVER (ORDER BY sent DESC, as_name)::INT AS place,
           as_name, country_code, as_count, sent AS ibyt
    FROM senders
"""

SELECT_INSTITUTIONS = f"WITH {_MATRIX} SELECT * FROM nodes"

HOME_FIRST_NODES = f"""
    WITH {_MATRIX},
    keyed AS (
        SELECT idx, label, CASE WHEN left(label, 2) IN ('AU', 'NZ', 'au', 'nz')
                                THEN 'aa:' ELSE 'bb:' END || left(label, 2) AS sort_key
        FROM nodes
    )
    SELECT *, (row_number() OVER (ORDER BY sort_key, label) - 1)::INT AS new_idx FROM keyed
"""

MATRIX_WITHOUT_OPERATOR = f"""
    WITH {registry()}, {matrix_ctes("flow_history", counts="sas <> 64496")} SELECT * FROM cells
"""

CUSTOM_RANGE_MATRIX = f"""
    WITH chosen AS (FROM flow_history WHERE capture_day BETWEEN '2023-11-20' AND '2024-01-10'),
    {registry()}, {matrix_ctes("chosen", pins="starts_with(label, 'au.')", ranked=10)}
    SELECT * FROM cells
"""

MONTHLY_MATRICES = f"""
    WITH {registry()},
    months AS (
        SELECT DISTINCT date_trunc('month', capture_day)::DATE AS month_start FROM flow_history
    )
    SELECT * FROM months, LATERAL (
        WITH chosen AS (
            SELECT sas, das, ibyt FROM flow_history
            WHERE date_trunc('month', capture_day) = months.month_start
        ),
        {matrix_ctes("chosen")}
        SELECT * FROM cells WHERE bytes <> 0
    )
"""

_TWO_WAY = """
    two_way AS (
        SELECT a.*, b.bytes AS back
        FROM cells a JOIN cells b ON a.src_idx = b.dst_idx AND a.dst_idx = b.src_idx
    )"""

CHORD_LINKS = f"""
    WITH {_MATRIX}, {_TWO_WAY}
    SELECT src, dst, bytes AS src_bytes, back AS dst_bytes,
           row_number() OVER (ORDER BY bytes + back, src_idx, dst_idx)::INT AS place,
           src[4:] || ' → ' || dst[4:] || ': ' || {_format_one_decimal_sql("bytes", 10**12)} || 'TB' || chr(10)
           || dst[4:] || ' → ' || src[4:] || ': ' || {_format_one_decimal_sql("back", 10**12)} || 'TB' AS title
    FROM two_way
    WHERE (bytes <> 0 OR back <> 0) AND (bytes > back OR (bytes = back AND src_idx <= dst_idx))
"""

NODE_OUTBOUND_TOTALS = f"""
    WITH {_MATRIX}
    SELECT src_idx AS idx, src AS label, left(src, 2) AS country, src[4:] AS display_name,
           sum(bytes)::BIGINT AS bytes,
           src || ': ' || {_format_one_decimal_sql("sum(bytes)", 10**12)} || 'TB of source traffic' AS title
    FROM cells GROUP BY src_idx, src
"""

FOCUS_INSTITUTION = f"""
    WITH {_MATRIX}, {_TWO_WAY}
    SELECT dst AS partner, bytes AS sent, back AS received,
           {_format_one_decimal_sql("bytes", 10**9)} || 'GB' AS sent_text,
           {_format_one_decimal_sql("back", 10**9)} || 'GB' AS received_text
    FROM two_way WHERE src = 'au.Marrowick University' AND (bytes <> 0 OR back <> 0)
"""

RANK_PARTNERS = f"""
    WITH {_MATRIX}
    SELECT src, dst, bytes,
           row_number() OVER (PARTITION BY src ORDER BY bytes DESC, dst_idx)::INT AS place,
           bytes / sum(bytes) OVER (PARTITION BY src) AS share
    FROM cells WHERE bytes <> 0
"""

ONE_WAY_LINKS = f"""
    WITH {_MATRIX}, {_TWO_WAY}
    SELECT a.src, a.dst, a.bytes, b.bytes AS hidden_bytes
    FROM two_way a JOIN raw_cells b ON a.src = b.dst AND a.dst = b.src
    WHERE a.bytes <> 0 AND a.back = 0
"""

PAIR_TRAFFIC_REPORT = f"""
    SELECT *, row_number() OVER (ORDER BY bytes DESC, src_as, dst_as) AS place
    FROM ({_pair_report_sql("true")})
"""

RESEARCH_PAIR_REPORT = _pair_report_sql("is_research")

HOME_COUNTRY_PAIR_REPORT = _pair_report_sql(
    "src_country IN ('AU', 'NZ') OR dst_country IN ('AU', 'NZ')"
)

PAIR_TOTAL_LOOKUP = """
    SELECT a::BIGINT AS src_as, b::BIGINT AS dst_as, coalesce(sum(ibyt), 0)::BIGINT AS bytes
    FROM (VALUES (64496, 64497), (64497, 64496), (64511, 64500), (64496, 0), (64511, 64511))
         AS requests(a, b)
    LEFT JOIN flow_history ON sas = a AND das = b
    GROUP BY a, b
"""

REGION_TRAFFIC = f"""
    WITH {_NAMED_HISTORY}
    SELECT {_region("src_country")} AS src_region, {_region("dst_country")} AS dst_region,
           sum(volume)::BIGINT AS bytes, count(DISTINCT (sas, das)) AS as_pairs
    FROM named GROUP BY 1, 2
"""

COUNTRY_TRAFFIC_ROLLUP = f"""
    WITH {_NAMED_HISTORY},
    keyed AS (
        SELECT date_trunc('month', capture_day)::DATE AS month_start,
               coalesce(lower(src_country), '__') AS src_country,
               coalesce(lower(dst_country), '__') AS dst_country, sas, volume, is_research
        FROM named
    )
    SELECT (3 - grouping(month_start) - grouping(src_country) - grouping(dst_country))::INT
               AS depth,
           month_start, src_country, dst_country, sum(volume)::BIGINT AS bytes,
           coalesce(sum(volume) FILTER (is_research), 0)::BIGINT AS research_bytes,
           count(DISTINCT sas) AS senders
    FROM keyed GROUP BY ROLLUP (month_start, src_country, dst_country) HAVING count(*) > 0
"""

SAMPLING_ERROR_BOUNDS = f"""
    WITH {_NAMED_HISTORY},
    links AS (
        SELECT src, dst, sum(coalesce(ipkt, 0))::BIGINT AS packets, sum(volume)::BIGINT AS bytes
        FROM named GROUP BY ALL
    )
    SELECT *, CASE WHEN packets > 0 THEN 1.96 * sqrt(0.99 / packets) END AS margin,
           CASE WHEN packets > 0 THEN greatest(bytes * (1 - margin), 0) END AS low_bytes,
           bytes * (1 + margin) AS high_bytes
    FROM links
"""

THRESHOLD_SWEEP = f"""
    WITH {_NAMED_HISTORY},
    totals AS (SELECT src, dst, sum(volume) AS total FROM named GROUP BY ALL),
    levels AS (SELECT (10 ** range)::BIGINT AS min_bytes FROM range(9, 14))
    SELECT min_bytes, count(src) AS links, coalesce(sum(total), 0)::BIGINT AS bytes,
           list_unique(list(src) || list(dst))::BIGINT AS institutions
    FROM levels LEFT JOIN totals ON total >= min_bytes GROUP BY min_bytes
"""

_ENDS = """
    ends AS (
        SELECT src AS label, dst AS partner, volume AS outgoing, 0 AS incoming FROM named
        UNION ALL
        SELECT dst, src, 0, volume FROM named
    )"""

ALL_OTHER_BREAKDOWN = f"""
    WITH {_MATRIX}, {_ENDS},
    unlisted AS (
        SELECT label, sum(outgoing)::BIGINT AS sent, sum(incoming)::BIGINT AS received
        FROM ends ANTI JOIN nodes USING (label) GROUP BY label
    )
    SELECT *, row_number() OVER by_volume AS place,
           (sum(sent + received) OVER by_volume)::BIGINT AS running_bytes
    FROM unlisted WINDOW by_volume AS (ORDER BY sent + received DESC, label)
"""

INSTITUTION_BALANCE = f"""
    WITH {_NAMED_HISTORY}, {_ENDS},
    exchanges AS (
        SELECT label, partner, label <> partner AS is_external,
               sum(outgoing) AS outgoing, sum(incoming) AS incoming
        FROM ends GROUP BY label, partner
    )
    SELECT label, coalesce(sum(outgoing) FILTER (is_external), 0)::BIGINT AS sent,
           coalesce(sum(incoming) FILTER (is_external), 0)::BIGINT AS received,
           coalesce(sum(outgoing) FILTER (NOT is_external), 0)::BIGINT AS internal,
           count(*) FILTER (is_external) AS partners,
           coalesce(list(partner ORDER BY outgoing + incoming DESC, partner) FILTER (is_external),
                    [])[:5] AS top_partners
    FROM exchanges GROUP BY label
"""

RESEARCH_SHARE_DAILY = f"""
    WITH {registry()},
    totals AS (
        SELECT capture_day,
               CASE s.research_flag || d.research_flag
                   WHEN 'YY' THEN 'both' WHEN 'YN' THEN 'sender_only'
                   WHEN 'NY' THEN 'receiver_only' WHEN 'NN' THEN 'neither'
                   ELSE 'unknown' END AS category,
               count(*) AS records, (100 * sum(ibyt))::BIGINT AS bytes
        FROM flows
        LEFT JOIN registry s ON s.as_number = sas LEFT JOIN registry d ON d.as_number = das
        GROUP BY 1, 2
    )
    SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY capture_day), 0) AS share FROM totals
"""

_SENT_DAILY = f"""{registry()},
    daily AS (
        SELECT label, capture_day, (100 * sum(ibyt))::BIGINT AS bytes
        FROM flows JOIN registry ON as_number = sas GROUP BY ALL
    )"""

WEEKLY_INSTITUTION_TREND = f"""
    WITH {_SENT_DAILY},
    weekly AS (
        SELECT l.label, week_start, coalesce(sum(bytes), 0)::BIGINT AS bytes
        FROM (SELECT DISTINCT label FROM daily) l
        CROSS JOIN (SELECT DISTINCT date_trunc('week', capture_day)::DATE AS week_start FROM flows)
        LEFT JOIN daily ON daily.label = l.label AND date_trunc('week', capture_day) = week_start
        GROUP BY ALL
    )
    SELECT *, bytes - lag(bytes) OVER so_far AS change_bytes,
           (sum(bytes) OVER so_far)::BIGINT AS running_bytes
    FROM weekly WINDOW so_far AS (PARTITION BY label ORDER BY week_start)
"""

TRAFFIC_SPIKES = f"""
    WITH {_SENT_DAILY}
    SELECT a.label, a.capture_day, a.bytes, coalesce(sum(b.bytes), 0)::BIGINT AS previous_bytes
    FROM daily a LEFT JOIN daily b
      ON a.label = b.label AND b.capture_day BETWEEN a.capture_day - 7 AND a.capture_day - 1
    WHERE a.bytes >= 100000000000 AND a.capture_day >= (SELECT min(capture_day) + 7 FROM flows)
    GROUP BY a.label, a.capture_day, a.bytes HAVING a.bytes > previous_bytes
"""

PARTNER_CHURN = f"""
    WITH {_NAMED_HISTORY},
    links AS (
        SELECT src, dst, date_trunc('month', capture_day)::DATE AS month_start
        FROM named WHERE is_research AND ibyt > 0 AND src <> dst
    ),
    now AS (
        SELECT src AS label, dst AS partner, month_start FROM links
        UNION SELECT dst, src, month_start FROM links
    ),
    earlier AS (
        SELECT label, partner, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM now
    ),
    compared AS (
        SELECT label, month_start, now.label IS NOT NULL AS is_now,
               earlier.label IS NOT NULL AS was_before
        FROM now FULL JOIN earlier USING (label, partner, month_start)
    )
    SELECT label, month_start, count(*) FILTER (NOT was_before) AS gained,
           count(*) FILTER (is_now AND was_before) AS kept, count(*) FILTER (NOT is_now) AS lost
    FROM compared
    WHERE month_start IN (SELECT date_trunc('month', capture_day)::DATE FROM flow_history)
    GROUP BY ALL
"""

RESEARCH_SERVICE_MIX = f"""
    WITH {registry()}, {named_traffic_cte("flows")},
    services AS (
        SELECT src AS label, pr, least(sp, dp) AS port, sum(volume)::BIGINT AS bytes
        FROM named WHERE is_research GROUP BY ALL
    )
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY bytes DESC, pr, port)::INT AS place,
           pr, port, bytes, bytes / nullif(sum(bytes) OVER (PARTITION BY label), 0) AS share
    FROM services QUALIFY place <= 5
"""

PENDING_ROUTER_DAYS = f"""
    WITH {CAPTURE_CTES}
    SELECT router, capture_day, {FILE_NAME_SQL} AS file_name,
           count(*) FILTER (is_used) AS records, bool_or(is_complete) AS ready
    FROM captured WHERE {FILE_NAME_SQL} NOT IN (SELECT file_name FROM loaded_files)
    GROUP BY router, capture_day
"""

SUMMARY_DELIVERY_REPORT = f"""
    WITH {DELIVERY_CTES},
    judged AS (
        SELECT *, starts_with(line_text, 'ts,te,')
                  OR trim(line_text, ' ' || chr(13)) = '' AS is_ignored,
               CASE WHEN capture_day IS NULL THEN 'bad_name'
                    WHEN file_name IN (SELECT file_name FROM loaded_files) THEN 'already_loaded'
                    WHEN NOT is_first THEN 'redelivered' ELSE 'new' END AS status
        FROM lines
    )
    SELECT file_name, delivered_at, status, count(*) FILTER (is_good) AS good_lines,
           count(*) FILTER (is_ignored) AS ignored_lines,
           count(*) FILTER (NOT is_good AND NOT is_ignored) AS bad_lines
    FROM judged GROUP BY ALL
"""

CAPTURE_COVERAGE = f"""
    WITH {CAPTURE_CTES}
    SELECT router, capture_day, count(slot) AS records, count(DISTINCT slot) AS slots,
           count(slot) > 0 AS has_data, count(*) FILTER (slot = '0000') > 0 AS has_first_slot
    FROM (SELECT DISTINCT router FROM flows)
    CROSS JOIN (SELECT DATE '2024-02-01' + range::INT AS capture_day FROM range(29))
    LEFT JOIN (FROM captured WHERE is_used) USING (router, capture_day)
    GROUP BY router, capture_day
"""

LATE_FLOW_REPORT = """
    SELECT router, (capture_day - te::DATE)::INT AS days_late, count(*) AS records,
           (100 * sum(ibyt))::BIGINT AS bytes,
           count(*) / sum(count(*)) OVER (PARTITION BY router) AS share,
           max(epoch_us(tr) - epoch_us(te)) / 1e6 AS max_delay_seconds
    FROM flows GROUP BY 1, 2
"""

INTERFACE_PEAK_RATES = """
    WITH slots AS (
        SELECT router, in_if, 800 * sum(ibyt) / 300 AS bps
        FROM flows WHERE capture_day BETWEEN '2024-02-01' AND '2024-02-29'
        GROUP BY router, in_if, capture_day, slot
    ),
    padded AS (
        SELECT router, in_if, count(*) AS active_slots,
               list_reverse_sort(list_resize(list(bps), 8352, 0)) AS rates
        FROM slots GROUP BY router, in_if
    )
    SELECT router, in_if, active_slots, list_avg(rates) AS mean_bps, rates[418] AS p95_bps,
           rates[1] AS peak_bps
    FROM padded
"""

FIVE_MINUTE_TRAFFIC = """
    WITH records AS (
        SELECT router, ts, te, 100.0::DOUBLE * ibyt AS volume,
               te > ts AND te <= ts + INTERVAL 1 HOUR AS is_spread
        FROM flows
    ),
    pieces AS (
        SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, ts), te, INTERVAL 5 MINUTE)) AS start
        FROM records WHERE is_spread
    ),
    shares AS (
        SELECT router, start,
               volume * (epoch_us(least(te, start + INTERVAL 5 MINUTE))
                         - epoch_us(greatest(ts, start))) / (epoch_us(te) - epoch_us(ts)) AS part
        FROM pieces
        UNION ALL
        SELECT router, time_bucket(INTERVAL 5 MINUTE, te), volume FROM records WHERE NOT is_spread
    )
    SELECT router, start AS interval_start, sum(part) AS bytes FROM shares GROUP BY ALL
"""

BULK_TRANSFERS = """
    WITH instants AS (
        SELECT router, sa, da, sp, dp, pr, ts, max(greatest(ts, te)) AS stop, count(*) AS n,
               max(sas) AS sas, max(das) AS das, sum(ibyt) AS ibyt
        FROM flows GROUP BY router, sa, da, sp, dp, pr, ts
    ),
    marked AS (
        SELECT *, ts > INTERVAL 60 SECOND + max(stop) OVER (
                      PARTITION BY router, sa, da, sp, dp, pr ORDER BY ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS starts_anew
        FROM instants
    ),
    numbered AS (
        SELECT *, count(*) FILTER (starts_anew) OVER (
                      PARTITION BY router, sa, da, sp, dp, pr ORDER BY ts) AS transfer
        FROM marked
    )
    SELECT router, sa, da, sp, dp, pr, min(ts) AS started, max(stop) AS ended,
           sum(n)::BIGINT AS records, max(sas) AS sas, max(das) AS das,
           (100 * sum(ibyt))::BIGINT AS bytes
    FROM numbered GROUP BY router, sa, da, sp, dp, pr, transfer HAVING bytes >= 100000000000
"""

MATRIX_BYTE_ACCOUNTING = f"""
    WITH {summaries()}, {registry()}, {matrix_ctes("summaries")},
    node_of AS (
        SELECT as_number, coalesce(nodes.label, 'zz.All Other') AS node
        FROM registry LEFT JOIN nodes ON nodes.label = registry.label
    ),
    followed AS (
        SELECT f.ibyt,
               CASE WHEN NOT is_used THEN 'other_folder' WHEN NOT is_complete THEN 'no_first_slot'
                    WHEN place > 1000 THEN 'daily_cut'
                    WHEN s.node IS NULL OR d.node IS NULL THEN 'unregistered'
                    WHEN cells.bytes = 0 THEN 'under_threshold'
                    WHEN 'zz.All Other' IN (s.node, d.node) THEN 'all_other'
                    ELSE 'named' END AS fate
        FROM captured f
        LEFT JOIN merged m ON m.router = f.router AND m.capture_day = f.capture_day
            AND m.ra IS NOT DISTINCT FROM f.ra AND m.sas IS NOT DISTINCT FROM f.sas
            AND m.das IS NOT DISTINCT FROM f.das
        LEFT JOIN node_of s ON s.as_number = f.sas
        LEFT JOIN node_of d ON d.as_number = f.das
        LEFT JOIN cells ON src = s.node AND dst = d.node
    )
    SELECT fate, count(ibyt) AS records, coalesce(100 * sum(ibyt), 0)::BIGINT AS bytes
    FROM unnest(['other_folder', 'no_first_slot', 'daily_cut', 'unregistered', 'under_threshold',
                 'all_other', 'named']) AS fates(fate)
    LEFT JOIN followed USING (fate) GROUP BY fate
"""

DAILY_CUT_LOSS = f"""
    WITH {summaries()}
    SELECT router, capture_day, count(*) AS merged_rows, sum(ibyt)::BIGINT AS total_ibyt,
           coalesce(sum(ibyt) FILTER (place > 1000), 0)::BIGINT AS lost_ibyt,
           max(ibyt) FILTER (place = 1000) AS cutoff_ibyt,
           lost_ibyt / nullif(total_ibyt, 0) AS lost_share
    FROM merged GROUP BY router, capture_day
"""

HISTORY_DRIFT = f"""
    WITH {summaries()},
    stored AS (
        SELECT router, capture_day, (ra, sas, das) AS pair, count(*) AS n,
               coalesce(sum(ibyt), 0) AS total
        FROM flow_history GROUP BY ALL
    ),
    fresh AS (SELECT router, capture_day, (ra, sas, das) AS pair, ibyt FROM summaries),
    days AS (
        SELECT DISTINCT router, capture_day, is_complete,
               {FILE_NAME_SQL} IN (SELECT file_name FROM loaded_files) AS is_recorded
        FROM captured
    )
    SELECT router, capture_day,
           CASE WHEN NOT is_complete THEN 'no_first_slot'
                WHEN count(n) = 0 THEN 'not_stored'
                WHEN count(*) FILTER (total = n * ibyt) < count(*) THEN 'differs'
                WHEN max(n) > 1 THEN 'doubled'
                WHEN NOT is_recorded THEN 'unrecorded' ELSE 'ok' END AS status,
           coalesce(sum(n), 0)::BIGINT AS stored_rows,
           coalesce(sum(total), 0)::BIGINT AS stored_ibyt,
           count(ibyt) AS fresh_rows, coalesce(sum(ibyt), 0)::BIGINT AS fresh_ibyt,
           count(coalesce(n, ibyt)) - count(*) FILTER (n = 1 AND total = ibyt) AS differing_rows
    FROM days LEFT JOIN (FROM stored FULL JOIN fresh USING (router, capture_day, pair))
         USING (router, capture_day)
    GROUP BY router, capture_day, is_complete, is_recorded HAVING is_recorded OR stored_rows > 0
"""

TRACE_MATRIX_CELLS = f"""
    WITH {_MATRIX},
    parts AS (
        SELECT coalesce(s.label, 'zz.All Other') AS src_node,
               coalesce(d.label, 'zz.All Other') AS dst_node, router, capture_day,
               {FILE_NAME_SQL} AS name, count(*) AS history_rows, sum(volume)::BIGINT AS part
        FROM named LEFT JOIN nodes s ON s.label = src LEFT JOIN nodes d ON d.label = dst
        GROUP BY ALL
    )
    SELECT src, dst, router, capture_day, name AS file_name,
           (SELECT min(load_date) FROM loaded_files WHERE file_name = name) AS load_date,
           history_rows, part AS bytes, cells.bytes - part < 100000000000 AS decisive
    FROM parts JOIN cells ON src = src_node AND dst = dst_node WHERE cells.bytes > 0
"""

CROSS_ROUTER_DEDUP = """
    WITH copies AS (SELECT *, count(*) AS n FROM flows GROUP BY ALL),
    judged AS (
        SELECT sas, das, ibyt, n, NOT EXISTS (
            FROM flows b
            WHERE b.router < a.router AND b.sa = a.sa AND b.da = a.da AND b.sp = a.sp
              AND b.dp = a.dp AND b.pr = a.pr AND abs(epoch_us(b.ts) - epoch_us(a.ts)) <= 2000000
        ) AS is_kept
        FROM copies a
    )
    SELECT sas, das, sum(n)::BIGINT AS records, sum(n * ibyt)::BIGINT AS ibyt,
           count(*) FILTER (is_kept) AS kept_records,
           coalesce(sum(ibyt) FILTER (is_kept), 0)::BIGINT AS kept_ibyt
    FROM judged GROUP BY sas, das
"""

UNREGISTERED_AS_TRAFFIC = """
    WITH ends AS (
        SELECT sas AS as_number, das AS peer, ibyt AS outgoing, 0 AS incoming, capture_day
        FROM flows
        UNION ALL
        SELECT das, sas, 0, ibyt, capture_day FROM flows
    )
    SELECT as_number, (100 * sum(outgoing))::BIGINT AS sent,
           (100 * sum(incoming))::BIGINT AS received,
           count(DISTINCT peer) FILTER (peer <> as_number) AS peers,
           min(capture_day) AS first_day, max(capture_day) AS last_day
    FROM ends ANTI JOIN as_public USING (as_number) ANTI JOIN as_private USING (as_number)
    WHERE as_number IS NOT NULL GROUP BY as_number
"""

UNKNOWN_AS_OWNERS = r"""
    WITH ends AS (
        SELECT sa AS address, nullif(sas, 0) AS owner, ibyt AS outgoing, 0 AS incoming FROM flows
        UNION ALL
        SELECT da, nullif(das, 0), 0, ibyt FROM flows
    ),
    blocks AS (
        SELECT *, CASE WHEN address LIKE '%.%'
                       THEN regexp_extract(address, '(\d+\.){3}') || '0/24'
                       ELSE regexp_extract(regexp_replace(
                                replace('0' || lower(address), '::', ':0:0:'),
                                '(^|:)0+(\w)', '\1\2', 'g'), '^(\w*:){3}') || ':/48' END AS block
        FROM ends
    ),
    votes AS (
        SELECT block, owner, count(*) AS n, sum(count(*)) OVER (PARTITION BY block) AS all_votes
        FROM blocks WHERE owner IS NOT NULL GROUP BY block, owner
    ),
    elected AS (
        SELECT block, owner AS as_number FROM votes WHERE 10 * n >= 9 * all_votes AND all_votes >= 3
    )
    SELECT block, as_number, count(owner) AS evidence, count(*) - count(owner) AS unknown_records,
           (100 * sum(outgoing) FILTER (owner IS NULL))::BIGINT AS sent,
           (100 * sum(incoming) FILTER (owner IS NULL))::BIGINT AS received
    FROM blocks LEFT JOIN elected USING (block)
    GROUP BY block, as_number HAVING unknown_records > 0
"""

LABEL_COLLISIONS = f"""
    WITH {registry()}
    SELECT 'merged' AS kind, label AS subject, list_sort(list(DISTINCT as_name)) AS variants,
           count(*) AS as_count
    FROM registry GROUP BY label HAVING count(DISTINCT as_name) > 1
    UNION ALL
    SELECT 'split', as_name, list_sort(list(DISTINCT label)), count(*)
    FROM registry GROUP BY as_name HAVING count(DISTINCT label) > 1
"""

KEYWORD_IMPACT = f"""
    WITH {registry()},
    keywords AS (SELECT unnest({list(RESEARCH_KEYWORDS)}) AS keyword),
    matches AS (
        SELECT keyword, as_number, count(*) OVER (PARTITION BY as_number) = 1 AS is_sole,
               NOT regexp_matches(lower(raw_name), '(^|[^a-z])' || keyword) AS is_inside
        FROM registry JOIN keywords ON contains(lower(raw_name), keyword)
    ),
    sent AS (SELECT sas AS as_number, sum(ibyt) AS ibyt FROM flow_history GROUP BY sas)
    SELECT keyword, count(as_number) AS matched, count(*) FILTER (is_inside) AS inside_word,
           count(*) FILTER (is_sole) AS sole,
           coalesce(100 * sum(ibyt) FILTER (is_sole), 0)::BIGINT AS sole_bytes
    FROM keywords LEFT JOIN matches USING (keyword) LEFT JOIN sent USING (as_number)
    GROUP BY keyword
"""

# DuckDB computes edit distance on bytes, so replace each non-ASCII character with one byte first.
PINNED_INSTITUTION_CHECK = rf"""
    WITH {registry()},
    matched AS (
        SELECT label, count(DISTINCT as_number) AS as_count,
               coalesce(100 * sum(ibyt), 0)::BIGINT AS sent
        FROM pinned_institutions
        LEFT JOIN registry USING (label) LEFT JOIN flow_history ON sas = as_number
        GROUP BY label
    ),
    nearest AS (
        SELECT m.label, r.label AS nearest_label,
               levenshtein(regexp_replace(m.label, '[^\x00-\x7f]', '~', 'g'),
                           regexp_replace(r.label, '[^\x00-\x7f]', '~', 'g'))::INT AS edits
        FROM matched m, registry r WHERE as_count = 0 AND edits <= 3
        QUALIFY row_number() OVER (PARTITION BY m.label ORDER BY edits, r.label) = 1
    )
    SELECT * FROM matched LEFT JOIN nearest USING (label)
"""
