"""Parse saved job board responses into raw postings.

All platforms are parsed in one scan and without a shuffle. Responses are deduplicated last,
once filters and column pruning have made the rows small, so response bodies are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from jobloom.functions.json_text import (
    get_parsed_value,
    json_type,
    parse_json_strict,
    escape_literals,
    unescape_literals,
)
from jobloom.functions.times import parse_published
from jobloom.operators.rows import with_columns_no_pushdown
from jobloom.platforms import STANDARD_PLATFORMS, Platform
from jobloom.platforms.spec import RAW_FIELDS, is_platform_in

BOARD_KEY = ["platform", "company_code"]
POSTING_KEY = [*BOARD_KEY, "platform_job_id"]
FETCH_ORDER = ["fetched_at", "fetch_id", "posting_no"]


def parse_responses(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Add each response's `outcome`, its `posting_count` and the `elements` of its posting list.

    The outcome is 'unsupported' for an unlisted platform, 'failed' without a 200 status and a body,
    'broken' when the body isn't JSON matching the platform's schema, otherwise 'empty' or 'ok'.
    """
    has_ok_response = (col("http_status") == 200) & col("body").isNotNull()
    escaped = payloads.withColumn(
        "_json", when(has_ok_response, escape_literals(col("body")))
    )
    posting_count = array_size("elements")
    outcome = (
        when(~is_platform_in(platforms), "unsupported")
        .when(posting_count > 0, "ok")
        .when(posting_count == 0, "empty")
        .when(has_ok_response, "broken")
        .otherwise("failed")
    )
    return _with_posting_elements(escaped, platforms).withColumns(
        {"outcome": outcome, "posting_count": coalesce(posting_count, lit(0))}
    )


def _with_posting_elements(
    payloads: DataFrame, platforms: Sequence[Platform]
) -> DataFrame:
    """Replace `_json` with `elements`, each posting's JSON string; null on a schema mismatch."""
    platforms_by_schema: dict[str, list[Platform]] = {}
    for platform in platforms:
        platforms_by_schema.setdefault(platform.response_schema, []).append(platform)

    document_columns, posting_arrays = {}, []
    for schema, schema_platforms in platforms_by_schema.items():
        name = f"_document{len(document_columns)}"
        document_columns[name] = when(
            is_platform_in(schema_platforms), parse_json_strict(col("_json"), schema)
        )
        response = get_parsed_value(col(name))
        posting_array = coalesce(schema_platforms[0].posting_list(response), array())
        posting_arrays.append(when(response.isNotNull(), posting_array))
    parsed = with_columns_no_pushdown(
        payloads.withColumns(document_columns), elements=coalesce(*posting_arrays)
    )
    return parsed.drop("_json", *document_columns)


def is_successful_fetch() -> Column:
    """Check whether a parsed response contains a valid posting list, even an empty one."""
    return col("outcome").isin("ok", "empty")


def explode_postings(
    responses: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Explode parsed responses into one row per posting, or one row of nulls if there are none.

    Adds `posting_no`, the posting's own JSON as `posting`, its raw fields, its `published_date`,
    and the `reason` it failed validation, if any.
    """
    exploded = responses.select(
        "*", posexplode_outer("elements").alias("posting_no", "_element")
    )
    element = col("_element")
    struct_names = {
        platform.name: f"_posting{index}" for index, platform in enumerate(platforms)
    }
    is_object = element.startswith("{")
    structs = {
        struct_names[p.name]: when(
            is_platform_in([p]) & is_object, from_json(element, p.posting_schema)
        )
        for p in platforms
    }

    def coalesce_field(name: str) -> Column:
        field_exprs = [
            p.field_sql(struct_names[p.name], name)
            for p in platforms
            if name in p.fields
        ]
        return expr(
            f"CAST(coalesce({', '.join([*field_exprs, 'NULL'])}) AS {RAW_FIELDS[name]})"
        )

    escaped_fields = {f"_{name}": coalesce_field(name) for name in RAW_FIELDS}
    fields = {
        name: (
            unescape_literals(col(f"_{name}"))
            if data_type == "string"
            else col(f"_{name}")
        )
        for name, data_type in RAW_FIELDS.items()
    }
    extracted = (
        exploded.drop("elements").withColumns(structs).withColumns(escaped_fields)
    )
    return (
        with_columns_no_pushdown(
            extracted, **fields, published_date=parse_published(col("_published"))
        )
        .withColumns(
            {
                "posting": unescape_literals(element),
                "reason": _invalid_reason(platforms),
            }
        )
        .drop("_element", *structs, *escaped_fields)
    )


def _invalid_reason(platforms: Sequence[Platform]) -> Column:
    requires_id = is_platform_in(
        [platform for platform in platforms if not platform.id_is_optional]
    )
    return (
        when(col("posting_no").isNull(), None)
        .when(requires_id & col("platform_job_id").isNull(), "missing_id")
        .when(col("title").isNull(), "missing_title")
        .when(col("url").isNull(), "missing_url")
        .when(col("published").isNotNull() & col("published_date").isNull(), "bad_date")
    )


def parse_postings_with_duplicates(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Parse all postings without deduplicating responses. Supports streaming DataFrames."""
    ok_payloads = payloads.filter(
        is_platform_in(platforms) & (col("http_status") == 200)
    )
    responses = parse_responses(ok_payloads, platforms).drop("body")
    return explode_postings(responses, platforms).filter(col("posting_no").isNotNull())


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Drop the duplicate postings produced by repeated copies of a response."""
    return postings.dropDuplicates(["fetch_id", "posting_no"])


def parse_raw_postings(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Return one row per (fetch_id, posting_no), valid or not, with `explode_postings` columns."""
    return deduplicate_postings(parse_postings_with_duplicates(payloads, platforms))


def profile_fields(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Profile how often and when each top-level posting field had each JSON type, per platform."""
    responses = parse_responses(payloads.filter(is_platform_in(platforms)), platforms)
    json_objects = responses.select(
        "fetch_id",
        "platform",
        "fetched_at",
        posexplode("elements").alias("posting_no", "text"),
    ).filter(col("text").startswith("{"))
    field_entries = map_entries(
        from_json(unescape_literals(col("text")), "MAP<STRING, VARIANT>")
    )
    field_types = transform(
        field_entries,
        lambda entry: struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    posting_schemas = deduplicate_postings(
        json_objects.withColumn("shape", array_distinct(field_types))
    )
    # Prepend a null entry so that the same aggregation also counts the total postings.
    field_stats = (
        posting_schemas.select(
            "platform", "fetched_at", inline(concat(array(lit(None)), "shape"))
        )
        .groupBy("platform", "field", "json_type")
        .agg(
            count("*").alias("postings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    share = col("postings") / F.max("postings").over(Window.partitionBy("platform"))
    return field_stats.select(
        "platform",
        "field",
        "json_type",
        "postings",
        share.alias("share"),
        "first_seen",
        "last_seen",
    ).filter(col("field").isNotNull())
