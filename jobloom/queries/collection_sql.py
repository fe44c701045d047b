"""DuckDB reference SQL for the queries in `jobloom.queries.collection`.

Generated ids and file paths are non-deterministic, so these statements omit them.
"""

from jobloom.queries.discovery_sql import COMPANIES_AFTER_DISCOVERY
from jobloom.queries.keywords_sql import keyword_lists_sql
from jobloom.queries.postings_sql import (
    ADDED_PLATFORM_POSTINGS,
    EMPLOYMENT_RULE,
    FETCHES,
    PAYLOAD_POSTINGS,
    PLATFORMS,
    SELECTED_POSTINGS,
    first_matching_role_sql,
    location_rule,
)
from jobloom.queries.sql_text import with_ctes

COLLECTION_WORK_LIST = f"""
    SELECT id, name, platform, row_number() OVER (PARTITION BY platform ORDER BY id) - 1 queue_no,
           queue_no // 10 AS batch_no, queue_no < 5 AS in_trial
    FROM companies WHERE platform IN {PLATFORMS}"""


def _join_companies_sql(companies_table: str) -> str:
    return f"""
    SELECT s.*, c.id AS company_id, c.updated_at
    FROM ({SELECTED_POSTINGS}) s
    JOIN {companies_table} c ON c.name = s.company_code AND c.platform = s.platform"""


def _new_jobs_sql(companies_table: str) -> str:
    return f"""
    SELECT company_id, platform_job_id, title, employment_type, location,
           coalesce(published_date, fetched_at) AS published_date,
           if(regexp_full_match(compensation, '[0-9]{{1,9}}'), compensation, '-1')::INT
               AS compensation,
           concat('descriptions/', lower(platform), '/', company_code, '/', platform_job_id,
                  '.parquet') AS description_path,
           url, -1::DOUBLE AS score, description
    FROM ({_join_companies_sql(companies_table)}) ANTI JOIN jobs USING (company_id, platform_job_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company_id, platform_job_id ORDER BY fetched_at, fetch_id, posting_no)"""


COLLECTED_JOBS = _new_jobs_sql("companies")

EXPORTED_POSTING_TOTALS = f"""
    SELECT company_id, company_code, platform, count(*) AS job_count,
           sum(length(description))::BIGINT AS description_chars,
           max(published_date) AS latest_published,
           greatest(max(updated_at), max(fetched_at)) AS updated_at
    FROM ({_join_companies_sql("companies")}) GROUP BY ALL"""

COLLECT_CHOSEN_PLATFORMS = with_ctes(
    """
    SELECT id AS company_id, name, platform,
           (SELECT count(*) FROM chosen WHERE chosen.company_id = c.id) AS job_count,
           (SELECT count(*) FROM inserted WHERE inserted.company_id = c.id) AS jobs_added,
           (SELECT count(*) FROM (SELECT company_id FROM jobs UNION ALL BY NAME FROM inserted) j
            WHERE j.company_id = c.id) AS jobs_total,
           (SELECT coalesce(sum(length(inserted.description)), 0)::BIGINT FROM inserted
            WHERE inserted.company_id = c.id) AS description_chars,
           greatest(c.updated_at, (SELECT max(fetched_at) FROM chosen
                                   WHERE chosen.company_id = c.id)) AS updated_at
    FROM companies c""",
    postings=f"""
    SELECT * FROM ({SELECTED_POSTINGS}) WHERE platform = 'Ashby'
    UNION ALL BY NAME
    SELECT * FROM ({ADDED_PLATFORM_POSTINGS})
    JOIN (SELECT DISTINCT fetch_id, platform, fetched_at FROM board_payloads) USING (fetch_id)""",
    chosen="""
    SELECT p.*, c.id AS company_id
    FROM postings p JOIN companies c ON c.name = p.company_code AND c.platform = p.platform""",
    inserted="""
    SELECT company_id, description FROM chosen ANTI JOIN jobs USING (company_id, platform_job_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company_id, platform_job_id ORDER BY fetched_at, fetch_id, posting_no)""",
)

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD = f"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$"

COLLECT_LISTED_COMPANIES = with_ctes(
    """
    SELECT company_code, platform, fetch_id, coalesce(kept, 0) AS job_count
    FROM boards LEFT JOIN latest USING (company_code, platform)
    LEFT JOIN wanted USING (fetch_id)""",
    records=f"""
    SELECT [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN [regexp_extract(line, '{_CSV_RECORD}', 1),
                          regexp_extract(line, '{_CSV_RECORD}', 3)]] AS plain
    FROM company_lists""",
    boards=f"""
    SELECT DISTINCT plain[1] AS company_code, plain[2] AS platform
    FROM records WHERE company_code <> '' AND platform IN {PLATFORMS}""",
    latest=f"""
    SELECT company_code, platform, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM ({FETCHES}) WHERE outcome IN ('ok', 'empty') GROUP BY ALL""",
    wanted=f"""
    SELECT fetch_id, count(*) AS kept FROM ({PAYLOAD_POSTINGS})
    WHERE {location_rule()} AND {EMPLOYMENT_RULE} AND {first_matching_role_sql()} IS NOT NULL GROUP BY ALL""",
)

COLLECTION_RESTART = with_ctes(
    """
    SELECT week_start, count(*) AS fetches,
           (SELECT count(*) FROM chosen c WHERE c.week_start = w.week_start) AS selected,
           (SELECT count(*) FROM inserted WHERE week = w.week_start) AS jobs_added,
           (SELECT count(*) FROM inserted WHERE week <= w.week_start)
               + (SELECT count(*) FROM jobs) AS jobs_total
    FROM weeks w GROUP BY week_start""",
    weeks="""
    SELECT DISTINCT fetch_id, date_trunc('week', landed_at)::DATE AS week_start
    FROM board_payloads""",
    chosen=f"SELECT * FROM ({_join_companies_sql('companies')}) JOIN weeks USING (fetch_id)",
    inserted="""
    SELECT min(week_start) AS week FROM chosen ANTI JOIN jobs USING (company_id, platform_job_id)
    GROUP BY company_id, platform_job_id""",
)

# New companies get fractional placeholder ids (n + 0.5), so no existing job can reference them.
WEEKLY_FULL_RUN = with_ctes(
    """
    SELECT name, platform, outcome = 'added' AS is_new, count(*) FILTER (added) AS jobs_added,
           count(added) AS jobs_total, count(doc) AS jobs_scored,
           count(*) FILTER (score = -1 AND doc IS NULL) AS jobs_unscored,
           coalesce(sum(len(keywords)), 0)::BIGINT AS keyword_total
    FROM discovered LEFT JOIN all_jobs ON id = company_id
    LEFT JOIN lists ON doc = if(score = -1, nullif(description_path, ''), NULL)
    GROUP BY ALL""",
    discovered=f"""
    SELECT * REPLACE (coalesce(id, row_number() OVER (ORDER BY name, platform) + 0.5) AS id)
    FROM ({COMPANIES_AFTER_DISCOVERY})""",
    collected=_new_jobs_sql("discovered"),
    all_jobs="""
    SELECT company_id, description_path, score, false AS added FROM jobs
    UNION ALL SELECT company_id, description_path, score, true FROM collected""",
    texts="""
    SELECT description_path AS doc, description AS html FROM collected
    UNION ALL SELECT description_path, description
    FROM job_descriptions ANTI JOIN collected USING (description_path)""",
    lists=keyword_lists_sql("FROM texts"),
)

IDENTIFIED_POSTINGS = (
    f"SELECT * FROM ({PAYLOAD_POSTINGS}) WHERE platform_job_id IS NOT NULL"
)

POSTING_LIFECYCLE = with_ctes(
    """
    SELECT platform, company_code, platform_job_id, first_seen, last_seen,
           len(listed_by) AS fetches_seen,
           count(*) FILTER (fetched_at > first_seen AND fetched_at < last_seen
                            AND NOT list_contains(listed_by, fetch_id)) AS fetches_missed,
           min(fetched_at) FILTER (fetched_at > last_seen) AS closed_at
    FROM spans JOIN good USING (platform, company_code) GROUP BY ALL""",
    good=f"""
    SELECT platform, company_code, fetch_id, fetched_at
    FROM ({FETCHES}) WHERE outcome IN ('ok', 'empty')""",
    spans=f"""
    SELECT platform, company_code, platform_job_id, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen, list(DISTINCT fetch_id) AS listed_by
    FROM ({IDENTIFIED_POSTINGS}) GROUP BY ALL""",
)

_POSTING_WINDOW = """WINDOW posting AS (
    PARTITION BY platform, company_code, platform_job_id
    ORDER BY fetched_at, fetch_id, posting_no)"""
_DIFFERENCES = ", ".join(
    f"if({column} IS DISTINCT FROM lag({column}) OVER posting, '{column}', NULL)"
    for column in ("title", "location", "employment", "description")
)

POSTING_VERSIONS = with_ctes(
    f"""
    SELECT platform, company_code, platform_job_id, (row_number() OVER posting)::INT AS version_no,
           title, location, employment,
           [name FOR name IN differences IF name IS NOT NULL AND NOT is_first] AS changed,
           fetched_at AS valid_from, lead(fetched_at) OVER posting AS valid_to
    FROM compared WHERE is_first OR list_count(differences) > 0 {_POSTING_WINDOW}""",
    compared=f"""
    SELECT *, row_number() OVER posting = 1 AS is_first, [{_DIFFERENCES}] AS differences
    FROM ({IDENTIFIED_POSTINGS}) {_POSTING_WINDOW}""",
)

EXACT_DISTINCT_POSTINGS = with_ctes(
    """
    SELECT platform, coalesce(monday, 'all') AS week, count(*) AS sightings,
           count(DISTINCT (company_code, platform_job_id)) AS distinct_postings
    FROM dated GROUP BY platform, ROLLUP (monday)""",
    dated=f"""
    SELECT *, strftime(date_trunc('week', fetched_at), '%Y-%m-%d') AS monday
    FROM ({IDENTIFIED_POSTINGS})""",
)
