"""DuckDB reference SQL for the ``hopweave.llm.queries`` reports that do not depend on a model or sampling.

These queries compare all n-grams as plain strings, without hashing, anchors or prefix filtering, so
they are only suitable for small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_ctes(
    table: str, id_column: str, text_expr: str, word_pattern: str
) -> str:
    """Build two CTEs: ``<table>_rows`` numbers the rows; ``<table>_words`` has their words indexed by ``place``."""
    return f"""
{table}_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, len(words) AS n_words
    FROM (SELECT {id_column}, regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}') AS words FROM {table})),
{table}_words AS MATERIALIZED (
    SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(n_words)) AS place FROM {table}_rows)"""


def _ngrams_sql(table: str, ngram_size: int) -> str:
    """Build a subquery that adds ``run``, the n-gram of up to ``ngram_size`` words starting at each word."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(ngram_size)
    )
    return f"""(
    SELECT *, concat_ws(' ', {lead_exprs}) AS run
    FROM {table}_words WINDOW in_text AS (PARTITION BY row_no ORDER BY place))"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_tokenize_ctes("documents", "doc_id", _LOWERED, _WORD)},
shingles AS (SELECT DISTINCT row_no, run FROM {_ngrams_sql("documents", 4)} WHERE place = 0 OR place + 4 <= n_words),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row_no) AS n_shingles FROM shingles),
links AS MATERIALIZED (
    SELECT one.row_no AS via, other.row_no AS partner FROM sized one JOIN sized other USING (run)
    GROUP BY one.row_no, other.row_no, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reach AS (
    SELECT doc_id, row_no AS via FROM documents_rows
    UNION SELECT doc_id, partner FROM reach JOIN links USING (via))
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id
FROM documents_rows
JOIN (SELECT via AS row_no, min(doc_id) AS component_id FROM reach GROUP BY via) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, n_shingles FROM sized) USING (row_no)"""

BENCHMARK_OVERLAP = f"""
WITH {_tokenize_ctes("documents", "doc_id", _LOWERED, _ALPHANUMERIC_WORD)},
{_tokenize_ctes("benchmark", "item_id", _LOWERED, _ALPHANUMERIC_WORD)},
item_windows AS MATERIALIZED (
    SELECT DISTINCT item_id::VARCHAR AS item, least(n_words, 10) AS width, run
    FROM {_ngrams_sql("benchmark", 10)} WHERE place = 0 OR place + 10 <= n_words),
windows AS (
    SELECT row_no, place, array_to_string(string_split(run, ' ')[:width], ' ') AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM {_ngrams_sql("documents", 10)})),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item, unnest(range(place, place + width)) AS hit FROM windows JOIN item_windows USING (run))
    GROUP BY row_no)
SELECT doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM documents_rows LEFT JOIN hits USING (row_no)"""

REPEATED_PASSAGES = f"""
WITH {_tokenize_ctes("documents", "doc_id", "text", _WORD)},
repeats AS (
    SELECT row_no, place FROM {_ngrams_sql("documents", 13)} WHERE place + 13 <= n_words
    QUALIFY doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT row_no, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM documents_words ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
SELECT doc_id, n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM documents_rows LEFT JOIN kept USING (row_no)"""
