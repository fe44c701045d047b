"""DuckDB reference SQL for the queries in `jobloom.queries.matching`, scoring every pair."""

from jobloom.queries.collection_sql import COLLECTED_JOBS
from jobloom.queries.keywords_sql import (
    DESCRIPTION_KEYWORDS,
    RESUME_KEYWORDS,
    keyword_lists_sql,
)
from jobloom.queries.sql_text import with_ctes

HELD_KEYWORDS = (
    "SELECT job_id, keyword_count, unnest(keywords).keyword AS keyword FROM extracted"
)

_PAIRS = {
    "extracted": DESCRIPTION_KEYWORDS,
    "held": HELD_KEYWORDS,
    "offered": RESUME_KEYWORDS,
    "pairs": """
    SELECT resume_id, job_id, count(*)::INT AS shared,
           count(*) / any_value(keyword_count) AS match_score,
           list_sort(list(keyword)) AS shared_keywords
    FROM held JOIN offered USING (keyword) GROUP BY resume_id, job_id""",
}

_BEST_TEN = """
    SELECT resume_id,
           (row_number() OVER (PARTITION BY resume_id ORDER BY match_score DESC, job_id))::INT
               AS match_rank,
           * EXCLUDE (resume_id)
    FROM pairs QUALIFY match_rank <= 10"""

ALL_MATCHING_PAIRS = with_ctes(
    "SELECT * EXCLUDE (shared_keywords) FROM pairs", **_PAIRS
)

MATCH_RESUMES = with_ctes(_BEST_TEN, **_PAIRS)

NEW_JOB_ALERTS = with_ctes(
    """
    SELECT resume_id, company_id, platform_job_id, title, url, shared, match_score, score_to_beat
    FROM new_pairs JOIN inserted USING (doc) WHERE match_score > score_to_beat""",
    **_PAIRS,
    tenth=f"SELECT resume_id, match_score AS bar FROM ({_BEST_TEN}) WHERE match_rank = 10",
    inserted=f"SELECT *, company_id || '/' || platform_job_id AS doc FROM ({COLLECTED_JOBS})",
    new_lists=keyword_lists_sql("SELECT doc, description AS html FROM inserted"),
    new_pairs="""
    SELECT resume_id, doc, count(*)::INT AS shared, count(*) / any_value(size) AS match_score,
           coalesce(any_value(bar), 0) AS score_to_beat
    FROM (SELECT doc, len(keywords) AS size, unnest(keywords).keyword AS keyword FROM new_lists)
    JOIN offered USING (keyword) LEFT JOIN tenth USING (resume_id) GROUP BY resume_id, doc""",
)

MATCH_ONE_RESUME = with_ctes(
    """
    SELECT job_id, resume_id, keyword_count AS job_keywords, coalesce(shared, 0) AS shared,
           coalesce(match_score, 0) AS match_score
    FROM against_latest LEFT JOIN pairs USING (job_id, resume_id) WHERE resume_id IS NOT NULL""",
    **_PAIRS,
    against_latest="""
    SELECT *, (SELECT last(resume_id ORDER BY uploaded_at, resume_id) FROM resumes) AS resume_id
    FROM extracted""",
)

BEST_RESUME_PER_JOB = with_ctes(
    """
    SELECT job_id, count(*) AS good_resumes,
           first(resume_id ORDER BY shared DESC, resume_id) AS resume_id,
           max(match_score) AS match_score
    FROM pairs WHERE match_score >= 0.2 GROUP BY job_id""",
    **_PAIRS,
)

RESUME_KEYWORD_GAPS = with_ctes(
    """
    SELECT resume_id,
           (row_number() OVER (PARTITION BY resume_id ORDER BY count(*) DESC, keyword))::INT
               AS gap_rank,
           keyword, count(*) AS job_count
    FROM best JOIN held USING (job_id) ANTI JOIN offered USING (resume_id, keyword)
    GROUP BY resume_id, keyword QUALIFY gap_rank <= 5""",
    **_PAIRS,
    best=_BEST_TEN,
)
