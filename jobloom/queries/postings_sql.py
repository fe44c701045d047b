"""DuckDB reference SQL for the queries in `jobloom.queries.postings`."""

from jobloom.queries.keywords_sql import clean_html_sql
from jobloom.queries.sql_text import with_ctes

ROLES = """['software engineer', 'ai engineer', 'machine learning engineer', 'backend engineer',
            'data scientist', 'data engineer']"""
PLATFORMS = "('Ashby', 'Greenhouse', 'Lever', 'Workable', 'Rippling')"


def first_matching_role_sql(roles: str = ROLES) -> str:
    """Build a SQL expression for the first role contained in the `title` column."""
    return f"list_filter({roles}, lambda role: contains(lower(title), role))[1]"


def _platform_field_sql(**json_paths: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN posting ->> '$.{path}'"
        for name, path in json_paths.items()
    )
    return f"CASE platform {cases} END"


def _wanted(text: str, country: str) -> str:
    return f"""({text} IN (SELECT g.location FROM gazetteer g WHERE g.country_code = '{country}')
        OR contains(lower({text}), 'remote')
           AND (contains({text}, 'United States') OR contains({text}, '{country}')))"""


def location_rule(country: str = "US") -> str:
    """Build a SQL predicate that checks whether a raw posting is located in `country`."""
    return f"""coalesce(CASE platform
        WHEN 'Ashby' THEN {_wanted("location", country)} OR {_wanted("country", country)}
        WHEN 'Greenhouse' THEN location IS NULL OR {_wanted("location", country)}
        WHEN 'Lever' THEN country_code = '{country}'
        WHEN 'Workable' THEN country_code = '{country}' OR {_wanted("country", country)}
        WHEN 'Rippling' THEN {_wanted("location", country)} END, false)"""


EMPLOYMENT_RULE = """CASE platform
    WHEN 'Ashby' THEN coalesce(employment, '') IN ('', 'FullTime')
    WHEN 'Workable' THEN coalesce(employment, '') IN ('', 'Full-time')
    WHEN 'Lever' THEN employment IS NULL OR contains(employment, 'Full-time')
    ELSE NOT regexp_matches(lower(coalesce(title, '')), 'intern|contract|temporary') END"""

_PUBLISHED_DATE = r"""CASE
    WHEN regexp_full_match(published, '\d{1,13}') THEN epoch_ms(try_cast(published AS BIGINT))
    WHEN regexp_full_match(published,
        '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(regexp_replace(published, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
         - coalesce(try_cast(ltrim(regexp_extract(published, '[+-]\d\d:\d\d$'), '+') || ':00'
                             AS INTERVAL), INTERVAL 0 MINUTE) END"""

FETCHES = with_ctes(
    """
    SELECT *, CASE
        WHEN NOT supported THEN 'unsupported'
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'failed'
        WHEN json_type(document) IS DISTINCT FROM if(bare, 'ARRAY', 'OBJECT') THEN 'broken'
        WHEN coalesce(json_type(list), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(list) <> 'ARRAY' THEN 'broken'
        WHEN json_array_length(list) = 0 THEN 'empty'
        ELSE 'ok' END AS outcome,
        if(outcome = 'ok', json_array_length(list), 0)::INT AS posting_count
    FROM parsed""",
    parsed=f"""
    SELECT *, platform IN {PLATFORMS} AS supported, platform IN ('Lever', 'Rippling') AS bare,
           if(json_valid(body), body, NULL)::JSON AS document,
           if(bare, document, document -> '$.jobs') AS list
    FROM (SELECT DISTINCT * FROM board_payloads)""",
)

PAYLOAD_OUTCOMES = with_ctes(
    "SELECT fetch_id, platform, company_code, outcome, posting_count FROM fetches",
    fetches=FETCHES,
)

_UNNESTED = """
    SELECT fetch_id, unnest(range(json_array_length(list)::INT))::INT AS posting_no, platform,
           company_code, fetched_at, unnest(json_extract(list, '$[*]')) AS posting"""
_ELEMENTS = with_ctes(f"{_UNNESTED} FROM fetches WHERE outcome = 'ok'", fetches=FETCHES)

_ID = _platform_field_sql(
    Ashby="id", Greenhouse="id", Lever="id", Workable="shortcode", Rippling="uuid"
)
_TITLE = _platform_field_sql(
    Ashby="title", Greenhouse="title", Lever="text", Workable="title", Rippling="name"
)
_URL = _platform_field_sql(
    Ashby="jobUrl",
    Greenhouse="absolute_url",
    Lever="hostedUrl",
    Workable="url",
    Rippling="url",
)
_LOCATION = _platform_field_sql(
    Ashby="location",
    Greenhouse="location.name",
    Lever="categories.location",
    Workable="locations[0].location",
    Rippling="workLocation.label",
)
_EMPLOYMENT = _platform_field_sql(
    Ashby="employmentType", Lever="categories.commitment", Workable="employment_type"
)
_DESCRIPTION = _platform_field_sql(
    Ashby="descriptionHtml",
    Greenhouse="content",
    Lever="descriptionPlain",
    Workable="description",
)
_PUBLISHED = _platform_field_sql(
    Ashby="publishedAt",
    Greenhouse="updated_at",
    Lever="createdAt",
    Workable="published_on",
)
_COUNTRY = _platform_field_sql(
    Ashby="address.postalAddress.addressCountry", Workable="country"
)
_COUNTRY_CODE = _platform_field_sql(
    Lever="country", Workable="locations[0].countryCode"
)

PAYLOAD_POSTINGS = with_ctes(
    f"""
    SELECT fetch_id, posting_no, platform, company_code, fetched_at, {_ID} AS platform_job_id,
           {_TITLE} AS title, {_URL} AS url, {_LOCATION} AS location, {_EMPLOYMENT} AS employment,
           {_DESCRIPTION} AS description, {_PUBLISHED} AS published, {_COUNTRY} AS country,
           {_COUNTRY_CODE} AS country_code
    FROM elements""",
    elements=_ELEMENTS,
)

_CHECKED = with_ctes(
    f"""
    SELECT *, {_PUBLISHED_DATE} AS published_date, CASE
        WHEN platform_job_id IS NULL AND platform <> 'Workable' THEN 'missing_id'
        WHEN title IS NULL THEN 'missing_title'
        WHEN url IS NULL THEN 'missing_url'
        WHEN published IS NOT NULL AND published_date IS NULL THEN 'bad_date' END AS reason
    FROM raw""",
    raw=PAYLOAD_POSTINGS,
)

_ORIGIN = "fetch_id, posting_no, platform, company_code"

POSTING_QUARANTINE = with_ctes(
    f"SELECT {_ORIGIN}, platform_job_id, published, reason FROM checked WHERE reason IS NOT NULL",
    checked=_CHECKED,
)

PAYLOAD_FIELD_PROFILE = with_ctes(
    """
    SELECT platform, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS postings, count(*) / any_value(total) AS share,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM members GROUP BY 1, 2, 3""",
    elements=_ELEMENTS,
    objects="""
    SELECT *, count(*) OVER (PARTITION BY platform) AS total
    FROM elements WHERE json_type(posting) = 'OBJECT'""",
    members="""
    SELECT platform, fetched_at, total, unnest(json_keys(posting)) AS field,
           unnest(json_type(posting, '$.*')) AS kind
    FROM objects""",
)

CANONICAL_POSTINGS = with_ctes(
    f"""
    SELECT {_ORIGIN}, fetched_at, coalesce(platform_job_id, '') AS platform_job_id, title,
           coalesce(location, '') AS location,
           CASE WHEN platform = 'Ashby' AND employment <> 'FullTime' THEN employment
                WHEN platform = 'Workable' AND employment <> 'Full-time' THEN employment
                ELSE 'FT' END AS employment_type,
           coalesce(if(platform = 'Rippling', page_text, description), '') AS description,
           published_date, coalesce(pay, '-1') AS compensation, url
    FROM checked LEFT JOIN shown USING (fetch_id, posting_no) LEFT JOIN latest_pages USING (url)
    WHERE reason IS NULL""",
    checked=_CHECKED,
    elements=_ELEMENTS,
    shown="""
    SELECT fetch_id, posting_no, posting ->> '$.compensation.compensationTierSummary' AS pay
    FROM elements
    WHERE platform = 'Ashby'
      AND json_extract(posting, '$.shouldDisplayCompensationOnJobPostings')::VARCHAR = 'true'""",
    latest_pages=f"""
    SELECT url, {clean_html_sql("arg_max(html, fetched_at)")} AS page_text
    FROM posting_pages WHERE html IS NOT NULL GROUP BY url""",
)


def _normalized_postings_sql(platform: str) -> str:
    return with_ctes(
        f"SELECT * EXCLUDE (platform, fetched_at) FROM canonical WHERE platform = '{platform}'",
        canonical=CANONICAL_POSTINGS,
    )


NORMALIZE_ASHBY = _normalized_postings_sql("Ashby")
NORMALIZE_GREENHOUSE = _normalized_postings_sql("Greenhouse")
NORMALIZE_LEVER = _normalized_postings_sql("Lever")
NORMALIZE_WORKABLE = _normalized_postings_sql("Workable")
NORMALIZE_RIPPLING = _normalized_postings_sql("Rippling")

ADDED_PLATFORM_POSTINGS = with_ctes(
    f"""
    SELECT fetch_id, posting_no, company_code, platform_job_id, title, location,
           'FT' AS employment_type, coalesce(posting ->> '$.body', '') AS description,
           {_PUBLISHED_DATE} AS published_date, '-1' AS compensation, url
    FROM fields
    WHERE platform_job_id IS NOT NULL AND url IS NOT NULL AND {first_matching_role_sql()} IS NOT NULL
      AND (published IS NULL OR published_date IS NOT NULL) AND {_wanted("location", "US")}""",
    lists="""
    SELECT DISTINCT *, json_extract(if(json_valid(body), body, NULL), '$.data.openings') AS list
    FROM board_payloads WHERE platform = 'Hirequill' AND http_status = 200""",
    elements=f"{_UNNESTED} FROM lists WHERE json_type(list) = 'ARRAY'",
    fields="""
    SELECT *, posting ->> '$.ref' AS platform_job_id, posting ->> '$.headline' AS title,
           posting ->> '$.link' AS url, posting ->> '$.office.city' AS location,
           posting ->> '$.posted' AS published
    FROM elements""",
)

POSTING_BOUND_VIOLATIONS = with_ctes(
    """
    SELECT fetch_id, posting_no, column_name, platform, length(value)::INT AS value_length,
           if(column_name = 'employment_type', 50, 255) AS max_length
    FROM canonical UNPIVOT (
        value FOR column_name IN (platform_job_id, title, location, company_code, employment_type))
    WHERE value_length > max_length""",
    canonical=CANONICAL_POSTINGS,
)

FILTER_ROLE_TITLES = with_ctes(
    f"SELECT {_ORIGIN}, title, {first_matching_role_sql()} AS matched_role FROM raw WHERE matched_role NOTNULL",
    raw=PAYLOAD_POSTINGS,
)

FILTER_EMPLOYMENT_TYPE = with_ctes(
    f"SELECT {_ORIGIN}, title, employment FROM raw WHERE {EMPLOYMENT_RULE}",
    raw=PAYLOAD_POSTINGS,
)

FILTER_LOCATIONS = with_ctes(
    f"SELECT {_ORIGIN}, title, location, country, country_code FROM raw WHERE {location_rule()}",
    raw=PAYLOAD_POSTINGS,
)

RECENT_POSTINGS = with_ctes(
    f"""
    SELECT {_ORIGIN}, title, fetched_at, published_date FROM checked
    WHERE reason IS NULL AND published_date >= fetched_at - INTERVAL 168 HOURS""",
    checked=_CHECKED,
)

FILTER_FUNNEL = with_ctes(
    """
    SELECT platform, company_code, count(*) AS postings,
           count(*) FILTER (placed) AS after_location,
           count(*) FILTER (placed AND full_time) AS after_employment,
           count(*) FILTER (placed AND full_time AND named) AS after_title,
           count(*) FILTER (placed AND full_time AND named AND reason IS NULL) AS selected
    FROM judged GROUP BY ALL""",
    checked=_CHECKED,
    judged=f"""
    SELECT *, {location_rule()} AS placed, {EMPLOYMENT_RULE} AS full_time,
           {first_matching_role_sql()} IS NOT NULL AS named
    FROM checked""",
)


def _selected_postings_sql(country: str, roles: str) -> str:
    return with_ctes(
        "SELECT * FROM canonical SEMI JOIN wanted USING (fetch_id, posting_no)",
        canonical=CANONICAL_POSTINGS,
        raw=PAYLOAD_POSTINGS,
        wanted=f"""
        SELECT * FROM raw
        WHERE {location_rule(country)} AND {EMPLOYMENT_RULE} AND {first_matching_role_sql(roles)} IS NOT NULL""",
    )


SELECTED_POSTINGS = _selected_postings_sql("US", ROLES)

REQUESTED_JOB_ROWS = with_ctes(
    "SELECT * REPLACE ('DE' AS location, 'FT' AS employment_type) FROM selected",
    selected=_selected_postings_sql("DE", "['engineer', 'scientist', 'designer']"),
)

RESOLVE_LOCATIONS = with_ctes(
    """
    SELECT location, job_count, country_code,
           CASE WHEN remote THEN 'remote' WHEN country_code IS NOT NULL THEN 'gazetteer'
                ELSE 'unknown' END AS decided_by,
           remote OR country_code IS NOT DISTINCT FROM 'US' AS wanted
    FROM places LEFT JOIN gazetteer USING (location)""",
    places="""
    SELECT location, count(*) AS job_count,
           location ILIKE '%remote%' AND regexp_matches(location, 'United States|US') AS remote
    FROM jobs WHERE location IS NOT NULL GROUP BY location""",
)

# DuckDB's levenshtein counts bytes, so replace each non-ASCII character with a single '?'.
# This preserves the character-level edit distance because the roles are all ASCII.
FUZZY_ROLE_TITLES = with_ctes(
    f"""
    SELECT title, {ROLES}[list_position(distances, list_min(distances))] AS matched_role,
           list_min(distances)::INT AS distance, job_count
    FROM measured WHERE distance <= 2""",
    titles=rf"""
    SELECT title, count(*) AS job_count,
           [regexp_replace(lower(word), '[^[:ascii:]]', '?', 'g')
            FOR word IN regexp_extract_all(title, '[\pL\pN]+')] AS words
    FROM jobs WHERE {first_matching_role_sql()} IS NULL GROUP BY title""",
    phrased="""
    SELECT *, [array_to_string(words[n // 4 + 1 : n // 4 + 1 + n % 4], ' ')
               FOR n IN range(4 * len(words))] AS phrases
    FROM titles""",
    measured=f"""
    SELECT *, [list_min([levenshtein(role, phrase) FOR phrase IN phrases])
               FOR role IN {ROLES}] AS distances
    FROM phrased""",
)
