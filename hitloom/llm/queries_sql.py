"""DuckDB reference implementations of the corpus queries expressible in SQL. They favour readability over speed."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_NORMAL_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _sliding_windows_sql(table: str, size: str) -> str:
    """Build SQL for sliding windows over each row's ``parts``, with a 1-based ``start``, ``size`` and ``content``."""
    return f"""
        SELECT id, start, size, string_agg(part, chr(10)) OVER (
            PARTITION BY id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS content
        FROM (SELECT id, {size} AS size, len(parts) AS total, unnest(parts) AS part,
                  generate_subscripts(parts, 1) AS start FROM {table})
        QUALIFY start + size - 1 <= total"""


def _remove_windows_sql(windows_sql: str, separator: str) -> str:
    """Build SQL that removes windows from ``split``, returning total and removed part counts and a hash of the rest."""
    return f"""
        SELECT id AS doc_id, len(parts) AS total, total - coalesce(kept, 0) AS removed,
            sha256(coalesce(rest, '')) AS kept_sha256
        FROM split LEFT JOIN (
            SELECT id, count(*) AS kept, string_agg(part, {separator} ORDER BY place) AS rest
            FROM (SELECT id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM split)
            ANTI JOIN (SELECT id, unnest(range(start, start + size)) AS place FROM ({windows_sql}))
                USING (id, place)
            GROUP BY id) USING (id)"""


_LATER_LINES = rf"""
    FROM ({_sliding_windows_sql("split", "3")}) WHERE regexp_matches(content, '{_WORD}')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY id, start) > 1"""

REPEATED_LINES = f"""
    WITH split AS (SELECT doc_id AS id, if(text <> '', string_split(text, chr(10)), []) AS parts FROM documents)
    SELECT doc_id, total AS n_lines, removed AS n_removed_lines, kept_sha256
    FROM ({_remove_windows_sql(_LATER_LINES, "chr(10)")})"""

_REPEATED_WORDS = f"FROM ({_sliding_windows_sql('split', '35')}) QUALIFY count(*) OVER (PARTITION BY content) > 1"

REPEATED_PASSAGES = f"""
    WITH split AS (SELECT doc_id AS id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS parts FROM documents)
    SELECT doc_id, total AS n_words, removed AS n_removed, kept_sha256 FROM ({_remove_windows_sql(_REPEATED_WORDS, "' '")})"""

BENCHMARK_OVERLAP = f"""
    WITH split AS (SELECT doc_id AS id, regexp_extract_all({_LOWERED}, '{_NORMAL_WORD}') AS parts FROM documents),
    items AS (SELECT item_id::VARCHAR AS id, regexp_extract_all({_LOWERED}, '{_NORMAL_WORD}') AS parts FROM benchmark),
    wanted AS (SELECT id AS item, size AS width, content FROM ({_sliding_windows_sql("items", "least(13, len(parts))")})),
    hits AS (
        SELECT id, item, unnest(range(start, start + size)) AS place
        FROM ({_sliding_windows_sql("split, (SELECT DISTINCT width FROM wanted)", "width")}) JOIN wanted USING (content))
    SELECT id AS doc_id, any_value(len(parts)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN hits USING (id) GROUP BY id"""

NEAR_DUPLICATE_TEXTS = f"""
    WITH RECURSIVE split AS (SELECT doc_id AS id, regexp_extract_all({_LOWERED}, '{_WORD}') AS parts FROM documents),
    shingles AS (SELECT DISTINCT id, content AS shingle FROM ({_sliding_windows_sql("split", "least(5, len(parts))")})),
    sizes AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
    links AS MATERIALIZED (
        SELECT a, b, 2 * shared = x.size + y.size AS equal
        FROM (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
              GROUP BY ALL)
        JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
        WHERE a <> b AND 100 * shared >= 75 * (x.size + y.size - shared)),
    reach AS (SELECT id, id AS origin FROM sizes UNION SELECT b, origin FROM reach JOIN links ON a = id)
    SELECT id AS doc_id, size AS n_shingles, min(origin) AS component_id,
        1 + (SELECT count(*) FROM links WHERE a = id AND equal) AS copies, id = component_id AS kept
    FROM sizes JOIN reach USING (id) GROUP BY id, size"""
