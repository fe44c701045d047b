"""DuckDB reference SQL for the final results of `jobloom.queries.streams` over the full input."""

from jobloom.queries.collection_sql import IDENTIFIED_POSTINGS
from jobloom.queries.discovery_sql import SEARCH_RESULT_LINKS
from jobloom.queries.keywords_sql import DESCRIPTION_KEYWORDS
from jobloom.queries.postings_sql import FETCHES
from jobloom.queries.sql_text import with_ctes
from jobloom.queries.store_sql import BULK_UPDATE_JOBS, DELETED_IDS

_POSTING = "platform, company_code, platform_job_id"
_IN_TIME = f"(PARTITION BY {_POSTING} ORDER BY fetched_at)"

STREAM_DEDUPE_POSTINGS = with_ctes(
    f"""
    SELECT {_POSTING}, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM numbered GROUP BY {_POSTING}, episode""",
    gaps=f"""
    SELECT *, fetched_at > lag(fetched_at) OVER {_IN_TIME} + INTERVAL 168 HOURS AS after_gap
    FROM ({IDENTIFIED_POSTINGS})""",
    numbered=f"SELECT *, count(*) FILTER (after_gap) OVER {_IN_TIME} AS episode FROM gaps",
)

STREAM_FETCH_HEALTH = f"""
    SELECT platform, fetched_at::DATE AS fetch_date, count(*) AS fetches,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'broken') AS broken,
           count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
           sum(posting_count)::BIGINT AS postings
    FROM ({FETCHES}) GROUP BY ALL"""

# New companies can be assigned any unused ID, so their IDs are left null here.
SIGHTED_COMPANIES = with_ctes(
    """
    SELECT id, name, platform, greatest(updated_at, seen_at) AS updated_at,
           coalesce(sightings, 0) AS sightings, id IS NULL AS is_new
    FROM companies FULL JOIN boards USING (name, platform)""",
    boards=f"""
    SELECT slug AS name, platform, max(fetched_at) AS seen_at, count(*) AS sightings
    FROM ({SEARCH_RESULT_LINKS}) WHERE slug IS NOT NULL GROUP BY ALL""",
)

STREAM_SCORE_JOBS = f"""
    SELECT job_id, keyword_count, keywords[1].keyword AS top_keyword,
           least(1, keyword_count / 20) AS score
    FROM ({DESCRIPTION_KEYWORDS}) WHERE job_id IN (SELECT id FROM jobs WHERE score = -1)"""

STREAM_JOB_CHANGES = (
    f"SELECT * FROM ({BULK_UPDATE_JOBS}) WHERE id NOT IN ({DELETED_IDS})"
)
