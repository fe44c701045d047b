"""DuckDB reference SQL for the queries in `jobloom.queries.discovery`.

Generated ids can be any unused values, so these statements return null for them.
"""

from jobloom.queries.postings_sql import PLATFORMS, ROLES
from jobloom.queries.sql_text import with_ctes

_PAGES = "SELECT DISTINCT * FROM search_pages"
_SLUG = """if(starts_with(href, url_pattern),
              nullif(string_split(href[length(url_pattern) + 1:], '/')[2], ''), NULL)"""

SEARCH_RESULT_LINKS = with_ctes(
    rf"""
    SELECT search_id, page_no, result_no, platform, fetched_at,
           regexp_extract_all(block, '<a\s(?:[^>]*?\s)?href="([^"]*)"', 1)[1] AS href,
           {_SLUG} AS slug
    FROM (SELECT *, unnest(range(len(blocks)))::INT AS result_no, unnest(blocks) AS block
          FROM cut)""",
    cut=rf"""
    SELECT * EXCLUDE (html),
           regexp_extract_all(html, '(?s)<article\s[^>]*data-testid="result".*?</article>') blocks
    FROM ({_PAGES})""",
)

SEARCH_PAGE_BUDGET = with_ctes(
    f"""
    SELECT search_id, p.page_no, count(*) FILTER (l.page_no = p.page_no) AS results,
           count(*) FILTER (l.page_no < p.page_no) AS seen_before,
           count(DISTINCT (slug, l.platform))
               FILTER (l.page_no < p.page_no AND slug IS NOT NULL AND c.id IS NULL) AS new_before,
           new_before < 100 AND seen_before < 200 AS kept
    FROM ({_PAGES}) p LEFT JOIN links l USING (search_id)
    LEFT JOIN companies c ON c.name = l.slug AND c.platform = l.platform
    GROUP BY search_id, p.page_no""",
    links=SEARCH_RESULT_LINKS,
)

SEARCH_COVERAGE = with_ctes(
    """
    SELECT platform, search_role, coalesce(planned, false) AS planned,
           coalesce(searches, 0) AS searches, coalesce(pages, 0) AS pages,
           coalesce(results, 0)::BIGINT AS results, last_searched,
           replace('search ' || platform || ' ' || search_role, ' ', '_') AS task_name
    FROM plan FULL JOIN run USING (platform, search_role)""",
    plan=f"""
    SELECT platform, unnest({ROLES}) AS search_role, true AS planned
    FROM (SELECT unnest(list_value{PLATFORMS}) AS platform)""",
    run=f"""
    SELECT platform, lower(search_role) AS search_role, count(DISTINCT search_id) AS searches,
           count(*) AS pages, sum(results) AS results, max(fetched_at) AS last_searched
    FROM ({_PAGES}) JOIN ({SEARCH_PAGE_BUDGET}) USING (search_id, page_no) GROUP BY 1, 2""",
)

_SIGHTINGS = with_ctes(
    """
    SELECT links.*, slug AS name FROM links JOIN budget USING (search_id, page_no)
    WHERE kept AND slug IS NOT NULL""",
    links=SEARCH_RESULT_LINKS,
    budget=SEARCH_PAGE_BUDGET,
)

COMPANIES_AFTER_DISCOVERY = with_ctes(
    """
    SELECT id, name, type, description, platform, greatest(updated_at, seen_at) AS updated_at,
           CASE WHEN id IS NULL THEN 'added' WHEN seen_at IS NULL THEN 'kept' ELSE 'updated' END
               AS outcome
    FROM companies FULL JOIN boards USING (name, platform)""",
    boards=f"SELECT name, platform, max(fetched_at) AS seen_at FROM ({_SIGHTINGS}) GROUP BY ALL",
)

DISCOVERY_REPORT = with_ctes(
    """
    SELECT false AS is_total, *,
           format('Platform: {}, Role: {}, Companies Added: {}, Companies Updated: {}',
                  platform, search_role, companies_added, companies_updated) AS line,
           NULL::BIGINT AS companies_in_store, NULL::BOOLEAN AS notify
    FROM tally
    UNION ALL
    SELECT true, '', '', coalesce(sum(companies_added), 0)::BIGINT AS added,
           coalesce(sum(companies_updated), 0)::BIGINT, NULL,
           (SELECT count(*) FROM companies) + added, added > 0
    FROM tally""",
    judged=f"""
    SELECT search_id, page_no, id IS NULL AND 1 = row_number() OVER (
        PARTITION BY name, platform ORDER BY fetched_at, search_id, page_no, result_no) AS adds
    FROM ({_SIGHTINGS}) LEFT JOIN companies USING (name, platform)""",
    tally=f"""
    SELECT platform, search_role, count(*) FILTER (adds) AS companies_added,
           count(*) FILTER (NOT adds) AS companies_updated
    FROM ({_PAGES}) LEFT JOIN judged USING (search_id, page_no) GROUP BY ALL""",
)

EXPORT_CLASSIFIED_COMPANIES = with_ctes(
    f"""
    SELECT {_SLUG} AS company, min(href) AS url, patterns.platform
    FROM links JOIN patterns ON starts_with(href, url_pattern)
    WHERE company IS NOT NULL GROUP BY ALL""",
    links=SEARCH_RESULT_LINKS,
    patterns="SELECT DISTINCT platform, url_pattern FROM search_pages",
)

COMPANIES_OF_FETCHED_BOARDS = with_ctes(
    """
    SELECT id, name, platform, if(id IS NULL, first_fetch, updated_at) AS updated_at,
           id IS NULL AS created
    FROM boards LEFT JOIN companies USING (name, platform)""",
    boards="""
    SELECT company_code AS name, platform, min(fetched_at) AS first_fetch
    FROM board_payloads GROUP BY ALL""",
)
