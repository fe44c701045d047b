"""DuckDB reference SQL for the queries in `jobloom.queries.keywords`."""

from jobloom.queries.sql_text import with_ctes

_DESCRIPTIONS = (
    "SELECT description_path AS doc, description AS html FROM job_descriptions"
)
_RESUMES = "SELECT resume_id AS doc, resume_text AS html FROM resumes"
_BY_PATH = "SELECT doc AS description_path, * EXCLUDE (doc) FROM result"


def clean_html_sql(html: str) -> str:
    """Build a SQL expression that strips tags from `html` and normalizes whitespace."""
    without_tags = f"regexp_replace(coalesce({html}, ''), '<.*?>', ' ', 'g')"
    return rf"trim(regexp_replace({without_tags}, '[\s\x0b\x85\pZ]+', ' ', 'g'), ' ')"


def _is_term_sql(word: str) -> str:
    return f"""(length({word}) >= 3 AND NOT regexp_full_match({word}, '[0-9]+') AND {word} NOT IN (
        'about', 'all', 'and', 'are', 'can', 'for', 'from', 'has', 'have', 'into', 'our', 'that',
        'the', 'there', 'this', 'was', 'who', 'will', 'with', 'you', 'your'))"""


def _sentences_sql(documents_sql: str) -> str:
    return with_ctes(
        r"""
        SELECT doc, sentence_no, regexp_extract_all(sentence, '[\pL\pN]+') AS tokens,
               [lower(token) FOR token IN tokens] AS words
        FROM (SELECT doc, unnest(range(len(pieces)))::INT AS sentence_no, unnest(pieces) AS sentence
              FROM split)""",
        split=f"""
        SELECT doc, [piece FOR piece IN regexp_split_to_array({clean_html_sql("html")}, '[.!?]+ ')
                     IF trim(piece) <> ''] AS pieces
        FROM ({documents_sql})""",
    )


_STATISTICS = rf"""
    SELECT doc, term, count(*) AS tf,
           count(*) FILTER (n > 1 AND regexp_matches(token, '^\p{{Lu}}')) AS tf_cap,
           count(*) FILTER (regexp_matches(token, '\p{{Lu}}')
                            AND NOT regexp_matches(token, '\p{{Ll}}')) AS tf_acr,
           count(DISTINCT sentence_no) AS sentence_count,
           median(DISTINCT sentence_no::DOUBLE) AS median_sentence,
           count(DISTINCT before) / greatest(count(before), 1) AS left_diversity,
           count(DISTINCT after) / greatest(count(after), 1) AS right_diversity
    FROM (SELECT *, lag(term) OVER sentence AS before, lead(term) OVER sentence AS after
          FROM tokens WINDOW sentence AS (PARTITION BY doc, sentence_no ORDER BY n))
    WHERE {_is_term_sql("term")} GROUP BY doc, term"""

_WEIGHTS = """
    SELECT doc, term, greatest(tf_cap, tf_acr) / (1 + ln(tf)) AS casing,
           ln(ln(3 + median_sentence)) AS placement, tf / (mean + sd) AS frequency,
           1 + (left_diversity + right_diversity) * tf / top AS relatedness,
           sentence_count / total AS spread,
           relatedness * placement / (casing + frequency / relatedness + spread / relatedness)
               AS weight
    FROM statistics
    JOIN (SELECT doc, avg(tf) AS mean, stddev_pop(tf) AS sd, max(tf) AS top
          FROM statistics GROUP BY doc) USING (doc)
    JOIN (SELECT doc, count(*) AS total FROM sentences GROUP BY doc) USING (doc)"""


def _steps(documents_sql: str) -> dict[str, str]:
    return {
        "sentences": _sentences_sql(documents_sql),
        "tokens": """
        SELECT doc, sentence_no, generate_subscripts(tokens, 1) AS n, unnest(tokens) AS token,
               unnest(words) AS term
        FROM sentences""",
        "statistics": _STATISTICS,
        "weights": _WEIGHTS,
    }


def _candidates_sql(
    documents_sql: str, max_terms: int = 3, threshold: float = 0.6
) -> str:
    ngram_queries = (
        f"""
        SELECT doc, sentence_no, {length} AS term_count, string_agg(term, ' ') OVER run AS keyword,
               product(weight) OVER run AS product, sum(weight) OVER run AS total
        FROM tokens LEFT JOIN weights USING (doc, term)
        WINDOW run AS (PARTITION BY doc, sentence_no ORDER BY n
                       ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
        QUALIFY count(weight) OVER run = {length}"""
        for length in range(1, max_terms + 1)
    )
    return with_ctes(
        f"""
        SELECT doc, keyword, term_count, count(*) AS occurrences, min(sentence_no) AS sentence,
               round(min(product) / (count(*) * (1 + min(total))), 6) AS score
        FROM phrases GROUP BY doc, keyword, term_count HAVING score <= {threshold}""",
        **_steps(documents_sql),
        phrases=" UNION ALL ".join(ngram_queries),
    )


def keyword_lists_sql(
    documents_sql: str = _DESCRIPTIONS,
    max_terms: int = 3,
    threshold: float = 0.6,
    limit: int = 20,
) -> str:
    """Build a query returning `doc` and ranked `keywords` from a query with `doc` and `html`."""
    return with_ctes(
        f"""
        SELECT doc, coalesce(ranked[:{limit}], []) AS keywords
        FROM ({documents_sql}) LEFT JOIN lists USING (doc)""",
        candidates=_candidates_sql(documents_sql, max_terms, threshold),
        lists="""
        SELECT doc, list(struct_pack(keyword, score, sentence) ORDER BY score, keyword) AS ranked
        FROM candidates GROUP BY doc""",
    )


def _flatten_keywords_sql(lists: str, id_column: str) -> str:
    return f"""
    SELECT {id_column}, coalesce(place, 0)::INT AS keyword_rank, unnest(keywords[place])
    FROM (SELECT *, unnest(if(len(keywords) = 0, [NULL], range(1, len(keywords) + 1))) AS place
          FROM ({lists}))"""


CLEAN_DESCRIPTIONS = f"""
    SELECT description_path, {clean_html_sql("description")} AS clean_text,
           length(clean_text)::INT AS clean_chars
    FROM job_descriptions"""

DESCRIPTION_TOKENS = f"""
    SELECT doc AS description_path, sentence_no, tokens,
           [word FOR word IN words IF {_is_term_sql("word")}] AS terms
    FROM ({_sentences_sql(_DESCRIPTIONS)})"""

TERM_STATISTICS = with_ctes(_BY_PATH, **_steps(_DESCRIPTIONS), result="FROM statistics")

TERM_WEIGHTS = with_ctes(_BY_PATH, **_steps(_DESCRIPTIONS), result="FROM weights")

KEYWORD_CANDIDATES = with_ctes(_BY_PATH, result=_candidates_sql(_DESCRIPTIONS))

DESCRIPTION_KEYWORDS = with_ctes(
    """
    SELECT id AS job_id, keywords, len(keywords)::INT AS keyword_count
    FROM jobs JOIN lists ON description_path = doc WHERE description_path <> ''""",
    lists=keyword_lists_sql(),
)

JOB_KEYWORD_ROWS = _flatten_keywords_sql(DESCRIPTION_KEYWORDS, "job_id")

RESUME_KEYWORDS = _flatten_keywords_sql(keyword_lists_sql(_RESUMES), "doc AS resume_id")

SCORING_QUEUE = """
    SELECT id AS job_id, j.description_path, d.description_path IS NOT NULL AS readable,
           description, (row_number() OVER (ORDER BY id) - 1) // 50 AS batch_no
    FROM jobs j LEFT JOIN job_descriptions d ON j.description_path = d.description_path
    WHERE score = -1 AND j.description_path <> ''"""

EXTRACT_AND_SCORE_JOBS = with_ctes(
    """
    SELECT id, if(job_id IS NULL, score, least(1, keyword_count / 20)) AS score,
           job_id IS NOT NULL AS scored, keyword_count
    FROM jobs LEFT JOIN extracted ON id = job_id AND score = -1""",
    extracted=DESCRIPTION_KEYWORDS,
)

RESCORE_ALL_JOBS = with_ctes(
    """
    SELECT id AS job_id, [entry.keyword FOR entry IN lists.keywords] AS keywords,
           score AS old_score, least(1, len(lists.keywords) / 12) AS new_score
    FROM jobs JOIN lists ON description_path = doc WHERE description_path <> ''""",
    lists=keyword_lists_sql(max_terms=2, threshold=0.2, limit=15),
)
