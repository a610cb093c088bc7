"""DuckDB reference queries for the graph analyses that have a unique correct result."""

from flowloom.operators.sql import named_traffic_cte, registry

COLLABORATION_LINKS = f"""
    WITH {registry()}, {named_traffic_cte("flow_history")}
    SELECT least(src, dst) AS label_a, greatest(src, dst) AS label_b,
           coalesce(sum(volume) FILTER (src < dst), 0)::BIGINT AS a_to_b,
           coalesce(sum(volume) FILTER (src > dst), 0)::BIGINT AS b_to_a,
           count(DISTINCT capture_day) AS active_days,
           a_to_b >= 100000000000 OR b_to_a >= 100000000000 AS strong
    FROM named WHERE is_research AND ibyt > 0 AND src <> dst GROUP BY 1, 2
"""

_ARCS = f"""
    links AS MATERIALIZED ({COLLABORATION_LINKS}),
    arcs AS MATERIALIZED (
        SELECT label_a AS label, label_b AS partner, strong FROM links
        UNION ALL
        SELECT label_b, label_a, strong FROM links
    )"""

COLLABORATION_TRIANGLES = f"""
    WITH {_ARCS},
    closed AS (
        SELECT a.label, count(*) AS n
        FROM links
        JOIN arcs a ON a.partner = label_a
        JOIN arcs b ON b.partner = label_b AND b.label = a.label
        GROUP BY a.label
    )
    SELECT label, count(*) AS partners, coalesce(n, 0) AS triangles,
           CASE WHEN partners < 2 THEN 0
                ELSE 2 * triangles / (partners * (partners - 1)) END AS clustering
    FROM arcs LEFT JOIN closed USING (label) GROUP BY label, n
"""

COLLABORATION_COMPONENTS = f"""
    WITH RECURSIVE {_ARCS},
    connected(label, other) AS (
        SELECT label, label FROM arcs WHERE strong
        UNION
        SELECT connected.label, partner FROM connected JOIN arcs ON arcs.label = other WHERE strong
    )
    SELECT label, min(other) AS component, count(*) AS members FROM connected GROUP BY label
"""

HOPS_FROM_PINNED = f"""
    WITH RECURSIVE {_ARCS},
    reached(label, hops, pin_order) USING KEY (label) AS (
        SELECT label, 0, pin_order FROM pinned_institutions SEMI JOIN arcs USING (label)
        UNION ALL
        SELECT partner, min(hops) + 1, min(pin_order) FROM reached JOIN arcs USING (label)
        WHERE partner NOT IN (SELECT label FROM recurring.reached) GROUP BY partner
    )
    SELECT v.label, hops, p.label AS nearest_pinned
    FROM (SELECT DISTINCT label FROM arcs) v
    LEFT JOIN reached USING (label) LEFT JOIN pinned_institutions p USING (pin_order)
"""
