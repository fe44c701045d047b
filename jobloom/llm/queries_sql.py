"""Brute-force DuckDB reference implementations of `jobloom.llm.queries`, where SQL allows."""

from string import ascii_lowercase, ascii_uppercase

from jobloom.queries.sql_text import with_ctes


def _tokenize_sql(table: str, word_pattern: str) -> str:
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"SELECT *, regexp_extract_all({lowercase_text}, '{word_pattern}') AS words FROM {table}"


def _runs(width: int) -> str:
    starts = f"range(1, greatest(len(words) - {width - 1}, least(len(words), 1)) + 1)"
    return f"[words[n:n + {width - 1}] FOR n IN {starts}]"


_NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, first(doc_id) OVER fullest_first AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
          FROM documents)
    WINDOW fullest_first AS (
        PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)"""

NEAR_DUPLICATE_COMPONENTS = with_ctes(
    """
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size""",
    shingles=f"""
    SELECT DISTINCT doc_id, unnest({_runs(5)}) AS shingle
    FROM ({_tokenize_sql("documents", _NON_WHITESPACE)})""",
    sizes="SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id",
    held="FROM shingles JOIN sizes USING (doc_id)",
    links="""
    SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))""",
    reachable="""
    WITH RECURSIVE paths AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM paths JOIN links ON a = other)
    FROM paths""",
)

BENCHMARK_CONTAMINATION = with_ctes(
    """
    SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id""",
    texts=_tokenize_sql("documents", _ALPHANUMERIC),
    windows=f"""
    SELECT item_id::VARCHAR AS item, unnest({_runs(10)}) AS run
    FROM ({_tokenize_sql("benchmark", _ALPHANUMERIC)})""",
    runs="""
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([words[n + 1:n + width] FOR n IN range(len(words))]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)""",
    hits="""
    SELECT doc_id, item, unnest(range(start, start + len(run))) AS place
    FROM runs JOIN windows USING (run)""",
)

ADD_ONE_SCORES = with_ctes(
    """
    SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id""",
    tokens=f"""
    SELECT doc_id, unnest(list_append(words, '')) AS token
    FROM ({_tokenize_sql("documents", _NON_WHITESPACE)})""",
    counts="""
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token""",
)
