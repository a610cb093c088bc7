"""DuckDB SQL reference queries for the batch job results."""

from string import ascii_lowercase, ascii_uppercase

from flowloom.operators.sql import (
    CAPTURE_CTES,
    COUNTER_SUMS_SQL,
    DELIVERY_CTES,
    FILE_NAME_SQL,
    matrix_ctes,
    registry,
    summaries,
)
from flowloom.plans.queries import OWN_KEYWORDS


def history_after_load_ctes(load_condition: str) -> str:
    """Build the CTEs `loaded` (summaries matching `load_condition`) and the updated `history`."""
    return f"""{summaries()},
    loaded AS (SELECT * FROM summaries WHERE {load_condition}),
    history AS (
        SELECT router, capture_day, sas, das, ibyt
        FROM flow_history ANTI JOIN loaded USING (router, capture_day)
        UNION ALL
        SELECT router, capture_day, sas, das, ibyt FROM loaded
    )"""


def unloaded_between_sql(first: str, last: str) -> str:
    return f"""capture_day BETWEEN '{first}' AND '{last}'
        AND {FILE_NAME_SQL} NOT IN (SELECT file_name FROM loaded_files)"""


SCAN_FLOWS = f"""
    WITH {CAPTURE_CTES}
    SELECT router, capture_day, slot, ts, te, sa, da, sp, dp, pr, ra, sas, das, ipkt, ibyt
    FROM captured
    WHERE is_used AND router IN ('bdr1.velm', 'bdr2.velm', 'pe1.tarn')
      AND capture_day BETWEEN '2024-02-01' AND '2024-02-07'
"""

VALIDATE_FLOWS = """
    SELECT router, capture_day,
           CASE WHEN te < ts THEN 'end_before_start'
                WHEN ts::DATE > capture_day OR ts::DATE < capture_day - 7 THEN 'bad_clock'
                WHEN ipkt <= 0 OR ibyt <= 0 THEN 'bad_counter'
                WHEN sas IS NULL OR das IS NULL OR sas = 0 OR das = 0 THEN 'no_as'
                ELSE 'ok' END AS verdict,
           count(*) AS records, sum(ibyt)::BIGINT AS ibyt
    FROM flows GROUP BY ALL
"""

SUMMARIZE_ROUTER_DAYS = f"WITH {summaries()} SELECT * FROM summaries"

_LISTED_INTERFACE = """router NOT IN (SELECT router FROM interface_filters)
    OR EXISTS (FROM interface_filters f WHERE f.router = captured.router AND if_index = in_if)"""

INTERFACE_FILTERED_SUMMARIES = (
    f"WITH {summaries(_LISTED_INTERFACE)} SELECT * FROM summaries"
)

LOAD_LEDGER = f"""
    WITH {DELIVERY_CTES}
    SELECT file_name, false AS is_new, min(load_date) AS load_date, NULL::BIGINT AS rows_loaded
    FROM loaded_files GROUP BY file_name
    UNION ALL
    SELECT file_name, true, '2024-03-04',
           (SELECT count(*) FROM parsed WHERE parsed.file_name = accepted.file_name)
    FROM accepted ANTI JOIN loaded_files USING (file_name)
"""

REBUILD_PAIR_SUMMARY = (
    f"SELECT sas, das, {COUNTER_SUMS_SQL} FROM flow_history GROUP BY sas, das"
)

MERGE_PAIR_SUMMARY = f"""
    SELECT sas, das,
           CASE WHEN min(capture_day) >= '2024-01-01' THEN 'inserted'
                WHEN max(capture_day) >= '2024-01-01' THEN 'updated' ELSE 'kept' END AS action,
           {COUNTER_SUMS_SQL}
    FROM flow_history GROUP BY sas, das
"""

MERGE_PRIVATE_REGISTRY = f"""
    WITH {registry("corrected")}, {registry("plain", "(FROM as_private WHERE false)")}
    SELECT as_number,
           CASE WHEN o.label IS NULL THEN 'inserted'
                WHEN o.as_name = n.as_name AND o.research_flag = n.research_flag
                     AND o.country_code IS NOT DISTINCT FROM n.country_code THEN 'unchanged'
                ELSE 'updated' END AS action,
           o.label AS old_label, o.research_flag AS old_flag,
           n.label AS new_label, n.research_flag AS new_flag
    FROM corrected n LEFT JOIN plain o USING (as_number)
    WHERE as_number IN (SELECT as_number FROM as_private)
"""

REPAIR_DOUBLE_LOADS = f"""
    WITH copies AS (SELECT *, count(*) AS n FROM flow_history GROUP BY ALL),
    stored AS (
        SELECT {FILE_NAME_SQL} AS file_name, sum(n) AS all_rows, count(*) AS unique_rows,
               sum((n - 1) * ibyt) AS removed
        FROM copies GROUP BY 1
    ),
    listed AS (SELECT file_name, count(*) AS entries FROM loaded_files GROUP BY 1)
    SELECT file_name, coalesce(entries, 0) AS ledger_rows,
           coalesce(all_rows, 0)::BIGINT AS history_rows, coalesce(unique_rows, 0) AS distinct_rows,
           coalesce(removed, 0)::BIGINT AS removed_ibyt,
           CASE WHEN all_rows IS NULL THEN 'empty' WHEN all_rows > unique_rows THEN 'doubled'
                WHEN entries IS NULL THEN 'unmarked' ELSE 'ok' END AS status
    FROM stored FULL JOIN listed USING (file_name)
"""

PUBLISH_TRAFFIC_MATRIX = (
    f"WITH {registry()}, {matrix_ctes('flow_history')} SELECT * FROM cells"
)

_HOME_RESEARCH = """is_research AND sas <> 64496
    AND (src_country IN ('AU', 'NZ') OR dst_country IN ('AU', 'NZ'))"""

RESEARCH_MATRIX = f"WITH {registry()}, {matrix_ctes('flow_history', _HOME_RESEARCH)} SELECT * FROM cells"

DOWNLOAD_MATRIX = f"""
    SELECT dst_idx AS idx, dst AS label, list(bytes ORDER BY src_idx) AS cells,
           sum(bytes)::BIGINT AS received
    FROM ({PUBLISH_TRAFFIC_MATRIX}) GROUP BY dst_idx, dst
"""

RUN_DAY = f"""
    WITH {history_after_load_ctes(unloaded_between_sql("2024-02-05", "2024-02-05"))},
    {registry()}, {matrix_ctes("history")}
    SELECT * FROM cells
"""

BACKFILL_MONTH = f"""
    WITH {history_after_load_ctes(unloaded_between_sql("2024-02-01", "2024-02-29"))},
    {registry()}, {matrix_ctes("history")}
    SELECT * FROM cells
"""

REDO_LOADED_DAYS = f"""
    WITH {history_after_load_ctes("capture_day BETWEEN '2024-01-29' AND '2024-02-07'")},
    earlier AS (
        SELECT router, capture_day, count(*) AS n, sum(ibyt) AS total
        FROM flow_history GROUP BY ALL
    ),
    later AS (
        SELECT router, capture_day, count(*) AS n, sum(ibyt) AS total FROM history GROUP BY ALL
    ),
    rerun AS (SELECT DISTINCT router, capture_day, true AS was_rerun FROM loaded)
    SELECT router, capture_day,
           CASE WHEN was_rerun AND earlier.n > 0 THEN 'replaced'
                WHEN was_rerun THEN 'added' ELSE 'kept' END AS action,
           coalesce(earlier.n, 0) AS old_rows, coalesce(earlier.total, 0)::BIGINT AS old_ibyt,
           later.n AS new_rows, coalesce(later.total, 0)::BIGINT AS new_ibyt
    FROM later
    LEFT JOIN earlier USING (router, capture_day)
    LEFT JOIN rerun USING (router, capture_day)
"""

REBUILD_FROM_CAPTURES = f"""
    WITH {summaries()}, {registry()}, {matrix_ctes("summaries")} SELECT * FROM cells
"""

_OWN_KEYWORDS = "|".join(OWN_KEYWORDS).lower()

APPLY_OWN_KEYWORDS = f"""
    WITH {registry()},
    flags AS (
        SELECT as_number, label, research_flag AS old_flag,
               CASE WHEN regexp_matches(
                        translate(raw_name, '{ascii_uppercase}', '{ascii_lowercase}'),
                        '{_OWN_KEYWORDS}') THEN 'Y' ELSE 'N' END AS new_flag
        FROM registry
    )
    SELECT s.*,
           coalesce(sum(100 * ibyt) FILTER (s.old_flag || d.old_flag = 'YY'), 0)::BIGINT old_sent,
           coalesce(sum(100 * ibyt) FILTER (s.new_flag || d.new_flag = 'YY'), 0)::BIGINT new_sent
    FROM flags s LEFT JOIN flow_history ON sas = s.as_number LEFT JOIN flags d ON das = d.as_number
    GROUP BY ALL
"""
