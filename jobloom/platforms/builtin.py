"""The five default platforms, with field mappings for their public APIs."""

from jobloom.platforms import rules
from jobloom.platforms.spec import Platform
from jobloom.schemas import FULL_TIME

ASHBY = Platform(
    name="Ashby",
    postings_at="jobs",
    fields={
        "platform_job_id": "id",
        "title": "title",
        "url": "jobUrl",
        "location": "location",
        "employment": "employmentType",
        "description": "descriptionHtml",
        "published": "publishedAt",
        "country": "address.postalAddress.addressCountry",
        "pay": "compensation.compensationTierSummary",
        "pay_is_public": "shouldDisplayCompensationOnJobPostings",
    },
    location_rule=rules.location_or_country_is_wanted,
    employment_rule=rules.employment_equals({FULL_TIME: "FullTime"}),
    full_time_word="FullTime",
)

GREENHOUSE = Platform(
    name="Greenhouse",
    postings_at="jobs",
    fields={
        "platform_job_id": "id",
        "title": "title",
        "url": "absolute_url",
        "location": "location.name",
        "description": "content",
        "published": "updated_at",
    },
    location_rule=rules.location_is_wanted_or_absent,
    employment_rule=rules.title_has_no_excluded_word,
)

LEVER = Platform(
    name="Lever",
    postings_at="",
    fields={
        "platform_job_id": "id",
        "title": "text",
        "url": "hostedUrl",
        "location": "categories.location",
        "employment": "categories.commitment",
        "description": "descriptionPlain",
        "published": "createdAt",
        "country_code": "country",
    },
    location_rule=rules.country_code_matches,
    employment_rule=rules.employment_contains({FULL_TIME: "Full-time"}),
)

WORKABLE = Platform(
    name="Workable",
    postings_at="jobs",
    fields={
        "platform_job_id": "shortcode",
        "title": "title",
        "url": "url",
        "location": "locations[0].location",
        "employment": "employment_type",
        "description": "description",
        "published": "published_on",
        "country": "country",
        "country_code": "locations[0].countryCode",
    },
    location_rule=rules.country_code_or_name_matches,
    employment_rule=rules.employment_equals({FULL_TIME: "Full-time"}),
    full_time_word="Full-time",
    id_is_optional=True,
)

RIPPLING = Platform(
    name="Rippling",
    postings_at="",
    fields={
        "platform_job_id": "uuid",
        "title": "name",
        "url": "url",
        "location": "workLocation.label",
    },
    employment_rule=rules.title_has_no_excluded_word,
    description_on_page=True,
)

STANDARD_PLATFORMS = (ASHBY, GREENHOUSE, LEVER, WORKABLE, RIPPLING)
