"""DuckDB reference SQL for the results of `queries`, or for their exactly reproducible columns."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD})"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_windows_sql(width: int) -> str:
    """Build SQL that selects a `passage` of up to `width` words at each position in `split`."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS passage, place + {width} <= n AS is_whole
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
        FROM split
    )"""


REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
        AS is_repeat
    FROM ({_word_windows_sql(20)})
),
covered AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
item_windows AS (
    SELECT item_id, width, words[first] AS word,
        array_to_string(words[first : first + width - 1], ' ') AS wanted
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS first
        FROM items WHERE len(words) > 0
    )
),
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM ({_word_windows_sql(13)}) JOIN item_windows USING (word)
    WHERE starts_with(passage || ' ', wanted || ' ')
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_count, count(DISTINCT item) AS item_count,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit,
    coalesce(item_count, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""

TEXT_METRICS = f"""
WITH split AS (
    SELECT doc_id, {_WORDS} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, place FROM ({_word_windows_sql(3)}) WHERE is_whole
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents
),
shingles AS (SELECT DISTINCT doc_id, passage FROM ({_word_windows_sql(3)}) WHERE is_whole OR place = 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b USING (passage)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id, n
"""
