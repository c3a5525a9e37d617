"""Reference DuckDB queries that define the expected output of the deterministic corpus jobs.

The queries compare every window and shingle by brute force, so they only suit small tables.
"""

_BYTES_EXPR = "regexp_extract_all(hex(encode(text)), '..')"
_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_windows_sql(symbols_expr: str, table: str, width: int) -> str:
    """Build a sliding-window subquery over a list expression.

    Each row has a ``symbol``, its position (``place``) and the ``phrase`` of up to ``width``
    symbols starting there.
    """
    return f"""(
    SELECT *, place + {width - 1} <= n AS is_whole, string_agg(symbol, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS phrase
    FROM (
        SELECT doc_id, len(list) AS n, unnest(list) AS symbol, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {symbols_expr} AS list FROM {table})
    )
)"""


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, phrase AS shingle
    FROM {_build_windows_sql(_WORDS_EXPR, "lowered", 4)}
    WHERE is_whole OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY 1, 2
), links AS (
    SELECT a, b
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""

REPEATED_BYTES_SQL = f"""
WITH windows AS (
    SELECT *, if(is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id, place, NULL) AS start
    FROM {_build_windows_sql(_BYTES_EXPR, "documents", 50)}
), judged AS (
    SELECT doc_id, place, symbol AS byte,
        coalesce(max(start) OVER (PARTITION BY doc_id ORDER BY place) > place - 50, false) AS goes
    FROM windows
), spanned AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM documents LEFT JOIN spanned USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS_SQL = f"""
WITH windows AS (
    SELECT *, if(is_whole AND count(*) OVER (PARTITION BY phrase) > 1, place, NULL) AS start
    FROM {_build_windows_sql(_WORDS_EXPR, "documents", 35)}
), judged AS (
    SELECT doc_id, place, symbol AS word,
        coalesce(max(start) OVER (PARTITION BY doc_id ORDER BY place) > place - 35, false) AS goes
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LINE_QUALITY_SQL = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words FROM documents
), windows AS (
    FROM {_build_windows_sql(_WORDS_EXPR, "documents", 5)} WHERE is_whole
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY 1
), lines AS (
    SELECT *, len({_WORDS_EXPR}) AS words,
        regexp_replace(lower(array_to_string({_WORDS_EXPR}, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (
        SELECT doc_id, source, md5(whole) AS digest, unnest(string_split(whole, chr(10))) AS text
        FROM texts
    )
    WHERE words > 0
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT text) AS duplicates,
        count(*) FILTER (holders > 5) AS removed,
        sum(words) FILTER (holders > 5) AS lost
    FROM (SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normal) AS holders FROM lines)
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * (n_words - coalesce(lost, 0)) >= greatest(1000, 30 * n_words) AS kept,
    coalesce(removed, 0) AS n_removed_lines, coalesce(lost, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""
