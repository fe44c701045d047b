"""DuckDB reference SQL for the queries in `jobloom.queries.market`."""

from jobloom.queries.keywords_sql import CLEAN_DESCRIPTIONS, DESCRIPTION_KEYWORDS
from jobloom.queries.matching_sql import HELD_KEYWORDS
from jobloom.queries.postings_sql import first_matching_role_sql
from jobloom.queries.sql_text import with_ctes

KEYWORD_DEMAND_BY_MONTH = with_ctes(
    """
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY job_count DESC, keyword))::INT
               AS keyword_rank,
           keyword, job_count, job_count / month_jobs AS share,
           coalesce(previous_count, 0) AS previous_count
    FROM counts LEFT JOIN a_month_on USING (month_start, keyword) QUALIFY keyword_rank <= 100""",
    dated=f"""
    SELECT keywords, date_trunc('month', published_date)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS month_jobs
    FROM ({DESCRIPTION_KEYWORDS}) JOIN jobs ON id = job_id WHERE published_date IS NOT NULL""",
    counts="""
    SELECT month_start, month_jobs, keyword, count(*) AS job_count
    FROM (SELECT *, unnest(keywords).keyword AS keyword FROM dated) GROUP BY ALL""",
    a_month_on="""
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, keyword,
           job_count AS previous_count
    FROM counts""",
)

_KEYWORD_COUNTS = {
    "extracted": DESCRIPTION_KEYWORDS,
    "held": HELD_KEYWORDS,
    "counts": """
    SELECT keyword, count(*) AS job_count, (SELECT count(*) FROM extracted) AS total_jobs
    FROM held GROUP BY keyword""",
}

APPROX_FREQUENT_KEYWORDS = with_ctes(
    "SELECT * FROM counts WHERE job_count * 50 >= total_jobs", **_KEYWORD_COUNTS
)

KEYWORD_PAIRS = with_ctes(
    """
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS job_count,
           count(*) * any_value(a.total_jobs) / any_value(a.job_count * b.job_count) AS lift
    FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.keyword < b.keyword
    GROUP BY a.keyword, b.keyword
    HAVING count(*) >= 5 AND NOT list_has_any(split(a.keyword, ' '), split(b.keyword, ' '))""",
    **_KEYWORD_COUNTS,
    counted="SELECT * FROM held JOIN counts USING (keyword)",
)

KEYWORD_CENTRALITY = with_ctes(
    "SELECT keyword, neighbours, centrality FROM nodes JOIN ranks20 USING (keyword)",
    pairs=KEYWORD_PAIRS,
    arcs="""
    SELECT unnest([keyword_a, keyword_b]) AS keyword, unnest([keyword_b, keyword_a]) AS target,
           job_count AS weight
    FROM pairs""",
    nodes="""
    SELECT keyword, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n
    FROM arcs GROUP BY keyword""",
    ranks0="SELECT keyword, 1 / n AS centrality FROM nodes",
    **{
        f"ranks{iteration + 1}": f"""
        SELECT target AS keyword,
               0.15 / any_value(n) + 0.85 * sum(centrality * weight / strength) AS centrality
        FROM arcs JOIN nodes USING (keyword) JOIN ranks{iteration} USING (keyword) GROUP BY target"""
        for iteration in range(20)
    },
)

_AMOUNT = r"(\d+(?:,\d{3})*(?:\.\d+)?)([Kk]?)"
_RANGES = "|".join(
    f"[{symbol}]{_AMOUNT} ?(?:-|–|to) ?[{symbol}]{_AMOUNT}" for symbol in "$€£"
)

EXTRACT_PAY_RANGES = with_ctes(
    """
    SELECT job_id, passage[1] AS currency, amounts[1] AS pay_from, amounts[2] AS pay_to,
           if(regexp_matches(passage, '( per hour|/hr)$'), 'hour', 'year') AS pay_period
    FROM passages WHERE passage <> ''""",
    passages=f"""
    SELECT id AS job_id, regexp_extract(clean_text, '(?:{_RANGES})(?: per hour|/hr)?') AS passage,
           [(rtrim(replace(amount, ',', ''), 'Kk')::DECIMAL(30, 6)
             * if(amount ILIKE '%k', 1000, 1))::DOUBLE
            FOR amount IN regexp_extract_all(passage, '{_AMOUNT}')] AS amounts
    FROM jobs JOIN ({CLEAN_DESCRIPTIONS}) USING (description_path)
    WHERE coalesce(compensation, -1) = -1 AND description_path <> ''""",
)

SORTED_PAY_PER_ROLE_AND_COUNTRY = f"""
    SELECT coalesce({first_matching_role_sql()}, 'other') AS matched_role,
           coalesce(country_code, 'unknown') AS country_code, list_sort(list(compensation)) AS pay
    FROM jobs LEFT JOIN gazetteer USING (location) WHERE compensation > 0 GROUP BY 1, 2"""

COMPANY_IDENTITY_GROUPS = """
    WITH RECURSIVE
    clues AS (
        SELECT id, [lower(name)] AS clue FROM companies
        UNION
        SELECT company_id, [title, description]
        FROM jobs JOIN job_descriptions USING (description_path)
        WHERE length(description) >= 200 AND company_id IN (SELECT id FROM companies)),
    links AS (
        SELECT DISTINCT a.id AS source, b.id AS target FROM clues a JOIN clues b USING (clue)),
    reach AS (
        SELECT id, id AS reached FROM companies
        UNION
        SELECT id, target FROM reach JOIN links ON source = reached),
    members AS (
        SELECT id, platform, min(reached) AS group_id FROM reach JOIN companies USING (id)
        GROUP BY ALL)
    SELECT id AS company_id, group_id, count(*) OVER firm AS group_size,
           count(DISTINCT platform) OVER firm AS platform_count
    FROM members WINDOW firm AS (PARTITION BY group_id)"""
