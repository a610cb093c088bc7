"""Reference DuckDB SQL for the corpus queries that have a single correct result."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DEDUP_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
        FROM documents
    )
    SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size, keep_id = doc_id AS kept,
           sha256(bare) AS text_sha256
    FROM texts
"""

SUBSTRING_DEDUP_SQL = f"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM documents)
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 13 AS is_whole
        FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ),
    repeats AS (
        SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
        FROM windows
    ),
    covered AS (
        SELECT *,
               bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) goes
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""
