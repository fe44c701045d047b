"""DuckDB reference SQL for the queries in `jobloom.queries.store`."""

from jobloom.queries.sql_text import with_ctes
from jobloom.schemas import CORE_TABLES, REQUIRED_TABLES

INITIALIZE_STORE = """
    SELECT * REPLACE (coalesce(employment_type, 'IDK') AS employment_type,
                      coalesce(published_date, TIMESTAMP '2025-04-01') AS published_date,
                      coalesce(compensation, -1) AS compensation, coalesce(score, -1) AS score)
    FROM jobs"""

CONSTRAINED_STORE_LOAD = with_ctes(
    """
    SELECT table_name, id, reason IS NULL AS accepted, reason
    FROM (SELECT 'companies' AS table_name, * FROM firms
          UNION ALL SELECT 'jobs', * FROM offers
          UNION ALL SELECT 'applications', * FROM letters)""",
    firms="""
    SELECT id, CASE WHEN name IS NULL OR platform IS NULL THEN 'null_value'
                    WHEN long THEN 'too_long'
                    WHEN id > min(id) FILTER (long IS NOT TRUE) OVER (PARTITION BY name, platform)
                    THEN 'duplicate_key' END AS reason
    FROM (SELECT *, length(name) > 255 OR length(type) > 100 OR length(platform) > 50 AS long
          FROM companies)""",
    offers="""
    SELECT id, CASE WHEN title IS NULL OR url IS NULL THEN 'null_value'
                    WHEN greatest(length(title), length(platform_job_id), length(location),
                                  length(description_path)) > 255
                         OR length(employment_type) > 50 THEN 'too_long'
                    WHEN company_id IS NOT NULL
                         AND company_id NOT IN (SELECT id FROM firms WHERE reason IS NULL)
                    THEN 'unknown_parent' END AS reason
    FROM jobs""",
    letters="""
    SELECT id, CASE WHEN length(status) > 50 THEN 'too_long'
                    WHEN job_id IS NOT NULL
                         AND job_id NOT IN (SELECT id FROM offers WHERE reason IS NULL)
                    THEN 'unknown_parent' END AS reason
    FROM applications""",
)

STORE_HEALTH_REPORT = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table in REQUIRED_TABLES} AS required,
           count(*) AS row_count,
           (SELECT list(column_name) FROM (DESCRIBE {table.name})) AS column_names,
           if(row_count > 0, 'OK', 'Empty') AS status
    FROM {table.name}""" for table in CORE_TABLES)

STORE_COLUMN_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{data_type}' AS column_type,
           {name in table.required} AS required,
           {table.max_lengths.get(name, "NULL")}::INT AS max_length,
           count(*) - count({name}) AS null_count,
           {f"max(length({name}))" if data_type == "string" else "NULL"}::INT AS longest,
           count(*) FILTER ({name} IS NULL AND {name in table.required}
               OR length({name}::VARCHAR) > {table.max_lengths.get(name, "NULL")}) AS violations
    FROM {table.name}"""
    for table in REQUIRED_TABLES
    for name, data_type in table.columns.items()
)

DUPLICATE_JOB_KEYS = """
    SELECT company_id, platform_job_id, name AS company_name, count(*) AS job_count,
           min(j.id) AS keep_id, list(j.id ORDER BY j.id) AS job_ids
    FROM jobs j LEFT JOIN companies c ON c.id = company_id
    WHERE company_id IS NOT NULL AND platform_job_id IS NOT NULL
    GROUP BY ALL HAVING job_count > 1"""

ORPHAN_ROWS = """
    SELECT 'job_without_company' AS kind, id::VARCHAR AS row_key, company_id::VARCHAR AS missing_key
    FROM jobs WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies)
    UNION ALL
    SELECT 'application_without_job', id::VARCHAR, job_id::VARCHAR
    FROM applications WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs)
    UNION ALL
    SELECT 'job_without_description', id::VARCHAR, description_path
    FROM jobs ANTI JOIN job_descriptions USING (description_path) WHERE description_path <> ''
    UNION ALL
    SELECT 'description_without_job', description_path, NULL
    FROM job_descriptions ANTI JOIN jobs USING (description_path)"""

_ACCEPTED_UPDATES = """
    SELECT * FROM (SELECT *, if(json_valid(attributes), attributes, NULL)::JSON AS given
                   FROM job_changes WHERE change_kind = 'update')
    WHERE json_type(given) = 'OBJECT'
      AND coalesce(json_type(given, '$.title'), 'VARCHAR') = 'VARCHAR'
      AND coalesce(json_type(given, '$.employment_type'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(given, '$.location'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(given, '$.score'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      AND (coalesce(json_type(given, '$.compensation'), 'NULL') = 'NULL'
           OR json_type(given, '$.compensation') IN ('BIGINT', 'UBIGINT')
              AND try_cast(given ->> '$.compensation' AS INT) IS NOT NULL)"""

_UPDATABLE = {
    "title": "VARCHAR",
    "employment_type": "VARCHAR",
    "location": "VARCHAR",
    "compensation": "INT",
    "score": "DOUBLE",
}
_UPDATED_COLUMNS = ", ".join(f"""
    if(bool_or(json_exists(given, '$.{name}')),
       (last(given ->> '$.{name}' ORDER BY changed_at, change_id)
        FILTER (json_exists(given, '$.{name}')))::{data_type},
       any_value({name})) AS {name}""" for name, data_type in _UPDATABLE.items())

BULK_UPDATE_JOBS = with_ctes(
    f"""
    SELECT id, {_UPDATED_COLUMNS}, count(change_id) > 0 AS updated
    FROM jobs LEFT JOIN accepted ON id = job_id GROUP BY id""",
    accepted=_ACCEPTED_UPDATES,
)

EDIT_JOBS_BY_ID = with_ctes(
    f"""
    SELECT request AS change_id, target AS job_id, outcome, {_UPDATED_COLUMNS}
    FROM answered
    LEFT JOIN jobs ON id = if(outcome IN ('updated', 'refused'), target, NULL)
    LEFT JOIN accepted ON id = accepted.job_id
                      AND (changed_at, accepted.change_id) <= (asked_at, request)
    GROUP BY request, target, outcome""",
    accepted=f"""
    SELECT * FROM ({_ACCEPTED_UPDATES})
    WHERE (length(given ->> '$.title') > 255 OR length(given ->> '$.location') > 255
           OR length(given ->> '$.employment_type') > 50) IS NOT TRUE""",
    answered="""
    SELECT DISTINCT change_id AS request, job_id AS target, changed_at AS asked_at,
           CASE WHEN job_id NOT IN (SELECT id FROM jobs) OR EXISTS (
                    FROM job_changes d WHERE d.change_kind = 'delete' AND d.job_id = r.job_id
                    AND (d.changed_at, d.change_id) < (r.changed_at, r.change_id)) THEN 'not_found'
                WHEN change_kind = 'delete' THEN 'deleted'
                WHEN change_id IN (SELECT change_id FROM accepted) THEN 'updated'
                ELSE 'refused' END AS outcome
    FROM job_changes r WHERE change_kind IN ('update', 'delete')""",
)

CLOSE_MOST_APPLIED_JOB = with_ctes(
    """
    SELECT id, name, platform,
           if(id IN (SELECT company_id FROM jobs SEMI JOIN closed USING (id)),
              TIMESTAMP '2025-04-01', updated_at) AS updated_at,
           (SELECT count(*) FROM jobs ANTI JOIN closed USING (id)
            WHERE company_id = c.id) AS job_count
    FROM companies c""",
    closed="""
    SELECT job_id AS id FROM applications WHERE job_id IS NOT NULL
    GROUP BY job_id ORDER BY count(*) DESC, job_id LIMIT 1""",
)

DELETED_IDS = "SELECT job_id FROM job_changes WHERE change_kind = 'delete'"

BULK_DELETE_JOBS = f"SELECT * FROM jobs WHERE id NOT IN ({DELETED_IDS})"

COMPACT_DESCRIPTION_STORE = """
    SELECT platform, company_code, count(*) AS description_count,
           count(*) FILTER (description IS NULL) AS null_count,
           count(*) FILTER (description = '') AS empty_count,
           coalesce(sum(length(description)), 0)::BIGINT AS total_chars,
           first(description_path ORDER BY coalesce(length(description), 0) DESC, description_path)
               AS longest_path
    FROM job_descriptions GROUP BY ALL"""

FIND_JOBS_BY_FILTER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS filter_name, id, title, url, id = min(id) OVER () AS is_first
    FROM jobs WHERE {condition}"""
    for name, condition in {
        "unscored_full_time": "employment_type = 'FT' AND score = -1",
        "no_location": "location IS NULL AND compensation = -1",
        "no_company": "company_id IS NULL",
    }.items()
)

FETCH_JOBS_BY_IDS = "SELECT * FROM jobs WHERE id IN (SELECT job_id FROM applications)"

COMPANY_JOBS_BY_SQL = """
    SELECT c.id AS company_id, name, count(j.id) AS job_count,
           count(*) FILTER (score = -1) AS unscored_count,
           avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score,
           max(published_date) AS latest_published
    FROM companies c LEFT JOIN jobs j ON c.id = j.company_id AND published_date >= '2024-07-01'
    WHERE platform = 'Ashby' GROUP BY c.id, name"""

JOBS_WITH_COMPANIES = """
    SELECT j.*, name AS company_name, platform
    FROM jobs j LEFT JOIN companies c ON c.id = company_id"""

APPLICATION_DETAILS = f"""
    SELECT a.id AS application_id, job_id, status, applied_date, title, url, score, company_name,
           platform, (applied_date::DATE - published_date::DATE)::INT AS days_after_publication
    FROM applications a LEFT JOIN ({JOBS_WITH_COMPANIES}) j ON j.id = job_id"""

APPLICATION_FUNNEL = f"""
    SELECT coalesce(platform, 'unknown') AS platform,
           date_trunc('month', applied_date)::DATE AS month_start, count(*) AS applications,
           count(DISTINCT job_id) AS jobs_applied,
           count(*) FILTER (lower(trim(status, ' ')) = 'interview') AS interviews,
           count(*) FILTER (lower(trim(status, ' ')) = 'offer') AS offers,
           count(*) FILTER (lower(trim(status, ' ')) = 'rejected') AS rejections,
           (interviews + offers) / nullif(interviews + offers + rejections, 0) AS response_rate
    FROM ({APPLICATION_DETAILS}) WHERE applied_date IS NOT NULL GROUP BY 1, 2"""

RECENT_LOG_LINES = """
    SELECT log_id, line_no, (row_number() OVER (PARTITION BY log_id ORDER BY line_no))::INT tail_no,
           line
    FROM (SELECT * FROM operation_logs
          QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC) <= 20)"""

OPERATION_LOG_STATS = with_ctes(
    """
    SELECT log_date, operation, count(*) FILTER (event = 'started') AS started,
           count(*) FILTER (event = 'completed') AS completed,
           count(*) FILTER (event = 'failed') AS failed,
           sum(seconds)::DOUBLE AS total_seconds, max(seconds)::DOUBLE AS max_seconds
    FROM events WHERE log_date IS NOT NULL AND operation <> '' GROUP BY ALL""",
    messages=r"""
    SELECT try_strptime(line[:19], '%Y-%m-%d %H:%M:%S')::DATE AS log_date,
           regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [A-Z]+ - (.*)', 1) message
    FROM operation_logs""",
    events=" UNION ALL ".join(
        f"""
        SELECT log_date, '{event}' AS event, regexp_extract(message, '{pattern}', 1) AS operation,
               try_cast(regexp_extract(message, '{pattern}', 2) AS DECIMAL(30, 2)) AS seconds
        FROM messages"""
        for event, pattern in {
            "started": r"^Starting (\w+) - args:()",
            "completed": r"^Completed (\w+) in (\d+\.\d\d)s",
            "failed": r"^(?:Database error|Error) in (\w+) after (\d+\.\d\d)s:",
        }.items()
    ),
)
