"""The pipeline's steps in plain DuckDB SQL, as common table expressions (CTEs).

The `sql` modules are unoptimised reference implementations of each query; the tests compare the
Spark jobs against them. They refer to the tables of a dataset folder by name.
"""

from flowloom.settings import RESEARCH_KEYWORDS


def label_sql(country: str, name: str) -> str:
    return f"coalesce(lower({country}), '__') || '.' || {strip_handle_sql(name)}"


def strip_handle_sql(name: str) -> str:
    return f"regexp_replace({name}, '^[A-Z][A-Z-]+ -? ?', '')"


def registry(name: str = "registry", private_table: str = "as_private") -> str:
    """Build the registry CTE `<name>`, which also includes each entry's `raw_name`."""
    return f"""
    {name}_lines AS (
        SELECT as_number, coalesce(nullif(as_name, ''), 'nan') AS raw_name,
               nullif(country_code, '') AS country_code
        FROM (SELECT 0 AS file, line_no, as_number, as_name, country_code FROM as_public
              UNION ALL
              SELECT 1, line_no, as_number, as_name, country_code FROM {private_table})
        QUALIFY row_number() OVER (PARTITION BY as_number ORDER BY file DESC, line_no DESC) = 1
    ),
    {name} AS (
        SELECT as_number, raw_name, {strip_handle_sql("raw_name")} AS as_name, country_code,
               CASE WHEN regexp_matches(lower(raw_name), '{"|".join(RESEARCH_KEYWORDS)}')
                    THEN 'Y' ELSE 'N' END AS research_flag,
               {label_sql("country_code", strip_handle_sql("raw_name"))} AS label
        FROM {name}_lines
    )"""


def named_traffic_cte(traffic_table: str) -> str:
    """Build the `named` CTE: traffic whose source and destination AS are both in `registry`."""
    return f"""
    named AS (
        SELECT t.*, 100 * coalesce(t.ibyt, 0) AS volume,
               s.label AS src, s.as_name AS src_name, s.country_code AS src_country,
               d.label AS dst, d.as_name AS dst_name, d.country_code AS dst_country,
               s.research_flag = 'Y' AND d.research_flag = 'Y' AS is_research
        FROM {traffic_table} t
        JOIN registry s ON s.as_number = t.sas
        JOIN registry d ON d.as_number = t.das
    )"""


def matrix_ctes(
    traffic_table: str, counts: str = "true", pins: str = "true", ranked: int = 40
) -> str:
    """Build the `senders`, `nodes`, `named`, `raw_cells` and `cells` CTEs. Requires `registry`."""
    return f"""
    senders AS (
        SELECT as_name, min(country_code) AS country_code, count(DISTINCT sas) AS as_count,
               sum(coalesce(ibyt, 0))::BIGINT AS sent
        FROM {traffic_table} JOIN registry ON as_number = sas
        GROUP BY as_name ORDER BY sent DESC, as_name LIMIT {ranked}
    ),
    pins AS (SELECT * FROM pinned_institutions WHERE {pins} AND label <> 'zz.All Other'),
    nodes AS (
        SELECT (row_number() OVER (ORDER BY part, pin_order, label) - 1)::INT AS idx, label, tier
        FROM (SELECT 1 AS part, pin_order, label, 'pinned' AS tier FROM pins
              UNION ALL
              SELECT DISTINCT 2, 0, label, 'ranked'
              FROM (SELECT {label_sql("country_code", "as_name")} AS label FROM senders)
              WHERE label <> 'zz.All Other' AND label NOT IN (SELECT label FROM pins)
              UNION ALL
              SELECT 3, 0, 'zz.All Other', 'other')
    ),
    {named_traffic_cte(traffic_table)},
    node_traffic AS (
        SELECT coalesce(s.label, 'zz.All Other') AS src_node,
               coalesce(d.label, 'zz.All Other') AS dst_node, sum(volume) AS bytes
        FROM named LEFT JOIN nodes s ON s.label = src LEFT JOIN nodes d ON d.label = dst
        WHERE {counts} GROUP BY ALL
    ),
    raw_cells AS (
        SELECT s.idx AS src_idx, d.idx AS dst_idx, s.label AS src, d.label AS dst,
               coalesce(bytes, 0)::BIGINT AS bytes
        FROM nodes s CROSS JOIN nodes d
        LEFT JOIN node_traffic ON src_node = s.label AND dst_node = d.label
    ),
    cells AS (
        SELECT * REPLACE (CASE WHEN bytes >= 100000000000 THEN bytes ELSE 0 END AS bytes)
        FROM raw_cells
    )"""


FILE_NAME_SQL = "'aggregated_netflow.' || router || '.' || strftime(capture_day, '%Y%m%d') || '.csv'"

# Defines `captured`: all flows, flagged by whether their folder is used and router-day is complete.
CAPTURE_CTES = """
    foldered AS (
        SELECT *, folder = CASE WHEN router IN (SELECT router FROM flows WHERE folder = 'ipv4')
                                THEN 'ipv4' ELSE '.' END AS is_used
        FROM flows
    ),
    captured AS (
        SELECT *, bool_or(is_used AND slot = '0000')
                      OVER (PARTITION BY router, capture_day) AS is_complete
        FROM foldered
    )"""


def summaries(predicate: str = "true") -> str:
    """Build the CTEs `captured`, `merged` (before the daily row limit) and `summaries` (after it)."""
    return f"""{CAPTURE_CTES},
    merged AS (
        SELECT router, capture_day, ra, sas, das,
               date_trunc('second', min(ts)) AS ts, date_trunc('second', max(te)) AS te,
               sum(coalesce(ipkt, 0))::BIGINT AS ipkt, sum(coalesce(ibyt, 0))::BIGINT AS ibyt,
               sum(coalesce(opkt, 0))::BIGINT AS opkt, sum(coalesce(obyt, 0))::BIGINT AS obyt,
               row_number() OVER (
                   PARTITION BY router, capture_day
                   ORDER BY sum(coalesce(ibyt, 0)) DESC, sas NULLS LAST, das NULLS LAST,
                            ra NULLS LAST)::INT AS place
        FROM captured WHERE is_used AND is_complete AND ({predicate})
        GROUP BY router, capture_day, ra, sas, das
    ),
    summaries AS (SELECT * FROM merged WHERE place <= 1000)"""


# Defines `lines` (all lines, with validation flags), `accepted` (validly named files) and `parsed`
# (their valid lines).
DELIVERY_CTES = r"""
    split_lines AS (
        SELECT *, list_transform(string_split(line_text, ','),
                                 lambda x: nullif(trim(x, ' ' || chr(13)), '')) AS f,
               regexp_extract(file_name, '^aggregated_netflow\.(.+)\.([0-9]{8})\.csv$',
                              ['router', 'day']) AS name
        FROM summary_lines
    ),
    lines AS (
        SELECT *, name.router AS router, try_strptime(name.day, '%Y%m%d')::DATE AS capture_day,
               delivered_at = min(delivered_at) OVER (PARTITION BY file_name) AS is_first,
               coalesce(
                   len(f) = 48
                   AND strftime(try_cast(f[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[1]
                   AND strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[2]
                   AND len(list_filter([f[12], f[13], f[14], f[15], f[18], f[19]],
                                       lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0,
                   false) AS is_good
        FROM split_lines
    ),
    accepted AS (
        SELECT DISTINCT file_name, router, capture_day FROM lines WHERE capture_day IS NOT NULL
    ),
    parsed AS (
        SELECT file_name, router, capture_day, f[45] AS ra,
               try_cast(f[18] AS BIGINT) AS sas, try_cast(f[19] AS BIGINT) AS das,
               try_cast(f[1] AS TIMESTAMP) AS ts, try_cast(f[2] AS TIMESTAMP) AS te,
               try_cast(f[12] AS BIGINT) AS ipkt, try_cast(f[13] AS BIGINT) AS ibyt,
               try_cast(f[14] AS BIGINT) AS opkt, try_cast(f[15] AS BIGINT) AS obyt
        FROM lines WHERE is_first AND is_good AND capture_day IS NOT NULL
    )"""

COUNTER_SUMS_SQL = """sum(ibyt)::BIGINT AS ibyt, sum(obyt)::BIGINT AS obyt,
    sum(ipkt)::BIGINT AS ipkt, sum(opkt)::BIGINT AS opkt"""
