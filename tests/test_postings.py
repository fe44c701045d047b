"""Tests for parsing, filtering and normalizing postings. The malformed bodies are synthetic."""

import json
from datetime import timedelta

import pytest

from jobloom.operators import canonical, filters, locations, payloads
from jobloom.platforms import STANDARD_PLATFORMS, Criteria, Platform
from jobloom.schemas import GAZETTEER, JOBS, PAYLOADS, POSTING_PAGES
from tests.samples import (
    make_ashby_posting,
    day,
    make_fetch,
    make_job,
    collect_sorted_rows,
)


@pytest.fixture
def gazetteer(frame):
    return frame(
        GAZETTEER, ("Austin", "US"), ("USA", "US"), ("Berlin", "DE"), ("Atlantis", None)
    )


def test_classifies_response_outcomes(frame):
    cases = [
        ("ok", make_fetch(0, [None, make_ashby_posting("a")])),
        ("ok", make_fetch(1, '[\n{"id": {"odd": []}, "categories": 5}\n]', "Lever")),
        ("empty", make_fetch(2, '{"jobs": null}')),
        ("empty", make_fetch(3, '{"error": "no such board"}')),
        ("empty", make_fetch(4, "[]", "Rippling")),
        ("broken", make_fetch(5, "")),
        ("broken", make_fetch(6, '{"jobs": [{"id": "a"}')),
        ("broken", make_fetch(7, '{"jobs": []} <html>')),
        ("broken", make_fetch(8, '{"jobs": "hidden"}')),
        ("broken", make_fetch(9, '[{"jobs": []}]')),
        ("broken", make_fetch(10, '{"jobs": []}', "Lever")),
        ("broken", make_fetch(11, "null", "Lever")),
        ("failed", make_fetch(12, None)),
        ("failed", make_fetch(13, [make_ashby_posting("a")], http_status=None)),
        ("failed", make_fetch(14, [make_ashby_posting("a")], http_status=429)),
        ("unsupported", make_fetch(15, [make_ashby_posting("a")], "ashby")),
    ]
    parsed = payloads.parse_responses(
        frame(PAYLOADS, *(response for _, response in cases))
    )
    assert collect_sorted_rows(parsed, "fetch_id", "outcome") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]
    assert collect_sorted_rows(
        parsed.filter("posting_count > 0"), "fetch_id", "posting_count"
    ) == [(0, 2), (1, 1)]


def test_non_object_elements_yield_null_rows_without_affecting_valid_postings(frame):
    elements = [
        None,
        5,
        [make_ashby_posting("nested")],
        json.dumps(make_ashby_posting("quoted")),
        make_ashby_posting("a"),
        make_ashby_posting("a"),
    ]
    response = make_fetch(1, elements)
    postings = payloads.parse_raw_postings(frame(PAYLOADS, response, response))
    assert collect_sorted_rows(postings, "posting_no", "platform_job_id", "reason") == [
        *((posting_no, None, "missing_id") for posting_no in range(4)),
        (4, "a", None),
        (5, "a", None),
    ]


def test_mistyped_fields_are_coerced_to_string_or_null(frame):
    body = '{"jobs": [{"id": 12345678.50, "title": {"b": 1, "a": [true]}, "location": "Austin"}]}'
    location_values = [
        [],
        [7, {"location": "later"}],
        {"location": "no list"},
        [{"location": "Austin"}],
    ]
    workable_postings = [
        {"locations": value, "title": "kept"} for value in location_values
    ]
    responses = frame(
        PAYLOADS,
        make_fetch(1, body, "Greenhouse"),
        make_fetch(2, workable_postings, "Workable"),
    )
    actual = collect_sorted_rows(
        payloads.parse_raw_postings(responses), "platform_job_id", "title", "location"
    )
    assert actual == [
        *[(None, "kept", None)] * 3,
        (None, "kept", "Austin"),
        ("12345678.50", '{"b":1,"a":[true]}', None),
    ]


def test_first_rejection_reason_is_reported_and_workable_id_is_optional(frame):
    postings = [
        make_ashby_posting(None, title=None),
        make_ashby_posting("a", title=None, jobUrl=None),
        make_ashby_posting("b", jobUrl=None, publishedAt="soon"),
        make_ashby_posting("c", publishedAt=""),
        make_ashby_posting("", title="", jobUrl=""),
    ]
    responses = frame(
        PAYLOADS,
        make_fetch(1, postings),
        make_fetch(2, [{"title": "t", "url": "u"}], "Workable"),
    )
    actual = collect_sorted_rows(
        payloads.parse_raw_postings(responses), "fetch_id", "posting_no", "reason"
    )
    reasons = [reason for *_, reason in actual]
    assert reasons == [
        "missing_id",
        "missing_title",
        "missing_url",
        "bad_date",
        None,
        None,
    ]


def test_compensation_is_populated_only_when_display_flag_is_true(frame):
    def make_posting_with_pay(job_id, summary, should_display):
        pay = {"compensationTierSummary": summary}
        return make_ashby_posting(
            job_id,
            compensation=pay,
            shouldDisplayCompensationOnJobPostings=should_display,
        )

    postings = [
        make_posting_with_pay("a", "$1K", True),
        make_posting_with_pay("b", {"min": 2, "max": 3}, True),
        make_posting_with_pay("c", None, True),
        make_posting_with_pay("d", 90_000, False),
        make_posting_with_pay("e", 90_000, "true"),
    ]
    normalized = canonical.parse_canonical_postings(
        frame(PAYLOADS, make_fetch(1, postings))
    )
    actual = [
        pay
        for _, pay in collect_sorted_rows(normalized, "platform_job_id", "compensation")
    ]
    assert actual == ["$1K", '{"min":2,"max":3}', "-1", "-1", "-1"]


def test_rippling_uses_latest_page_with_content(frame):
    postings = [{"uuid": url, "name": "Role", "url": url} for url in ("seen", "unseen")]
    latest = ("seen", day(2), "<p>New\n text</p>")
    pages = frame(
        POSTING_PAGES, ("seen", day(1), "Old"), latest, latest, ("seen", day(3), None)
    )
    normalized = canonical.parse_canonical_postings(
        frame(PAYLOADS, make_fetch(1, postings, "Rippling")), pages
    )
    assert collect_sorted_rows(normalized, "url", "description") == [
        ("seen", "New text"),
        ("unseen", ""),
    ]


def evaluate_cases(frame, add_flag, cases):
    responses = [
        make_fetch(n, [posting], platform)
        for n, (platform, posting, _) in enumerate(cases)
    ]
    flagged = add_flag(payloads.parse_raw_postings(frame(PAYLOADS, *responses)))
    return [
        flag
        for _, flag in collect_sorted_rows(flagged, "fetch_id", flagged.columns[-1])
    ]


def test_location_rules_are_platform_specific(frame, gazetteer):
    address = {"postalAddress": {"addressCountry": "USA"}}
    cases = [
        ("Ashby", {"location": "Berlin", "address": address}, True),
        ("Ashby", {"location": "REMOTE AUSTRIA"}, True),
        ("Ashby", {"location": "remote united states"}, False),
        ("Ashby", {"location": "Austin "}, False),
        ("Greenhouse", {"location": "Berlin"}, True),
        ("Greenhouse", {"location": {"name": ""}}, False),
        ("Lever", {"country": "US"}, True),
        ("Lever", {"categories": {"location": "Austin"}}, False),
        ("Workable", {"locations": [{"countryCode": "US"}], "country": "Berlin"}, True),
        ("Workable", {"locations": [], "country": "USA"}, True),
        ("Rippling", {"workLocation": {"label": "Austin"}}, True),
        ("Rippling", {}, False),
    ]
    actual = evaluate_cases(
        frame, lambda df: filters.add_location_flag(df, gazetteer), cases
    )
    assert actual == [flag for *_, flag in cases]


def test_employment_rules_are_platform_specific(frame):
    cases = [
        ("Ashby", {"employmentType": ""}, True),
        ("Ashby", {"employmentType": "Full-time"}, False),
        ("Workable", {"employment_type": "Full-time"}, True),
        ("Lever", {"categories": {"commitment": "Remote Full-time"}}, True),
        ("Lever", {"categories": {"commitment": ""}}, False),
        ("Greenhouse", {"title": "Internal Tools Engineer"}, False),
        ("Rippling", {}, True),
    ]
    assert evaluate_cases(frame, filters.judge_employment, cases) == [
        flag for *_, flag in cases
    ]


def test_job_type_and_excluded_words_are_configurable(frame):
    criteria = Criteria(
        job_type="Contract", excluded_words=("intern",), whole_words=True
    )
    cases = [
        ("Ashby", {"employmentType": "Contract"}, True),
        ("Ashby", {"employmentType": "FullTime"}, False),
        ("Greenhouse", {"title": "Internal Tools (Contract)"}, True),
        ("Greenhouse", {"title": "Data Engineer/Intern"}, False),
    ]
    actual = evaluate_cases(
        frame, lambda df: filters.judge_employment(df, criteria), cases
    )
    assert actual == [flag for *_, flag in cases]


def test_publish_cutoff_is_inclusive_across_utc_offsets(frame):
    published = {
        "at the bound": "2025-03-02T19:00:00-05:00",
        "just before": "2025-03-02T23:59:59.999Z",
        "after the fetch": "2025-04-01",
        "undated": None,
    }
    elements = [
        make_ashby_posting(name, publishedAt=timestamp)
        for name, timestamp in published.items()
    ]
    postings = payloads.parse_raw_postings(
        frame(PAYLOADS, make_fetch(1, elements, at=7))
    )
    recent = filters.filter_published_within(postings, timedelta(days=7))
    assert collect_sorted_rows(recent, "platform_job_id") == [
        "after the fetch",
        "at the bound",
    ]


def test_custom_platform_works_alongside_standard_platforms(frame, gazetteer):
    paths = {
        "platform_job_id": "key",
        "title": "role.name",
        "url": "links[0]",
        "pay": "salary",
    }
    custom_platform = Platform(
        "Extra", "page.items", paths | {"location": "sites[0].address.town"}
    )
    item = {"key": 1, "role": {"name": "AI Engineer"}, "links": ["u"], "salary": 5}
    items = [
        item | {"sites": [{"address": {"town": town}}]} for town in ("Austin", "Berlin")
    ]
    body = json.dumps({"page": {"items": items}})
    responses = frame(
        PAYLOADS, make_fetch(1, body, "Extra"), make_fetch(2, [make_ashby_posting("a")])
    )
    selected = canonical.select_postings(
        responses, gazetteer, platforms=(*STANDARD_PLATFORMS, custom_platform)
    )
    assert collect_sorted_rows(
        selected, "platform", "platform_job_id", "location", "compensation"
    ) == [
        ("Ashby", "a", "Remote US", "-1"),
        ("Extra", "1", "Austin", "5"),
    ]
    assert collect_sorted_rows(
        canonical.select_postings(responses, gazetteer), "platform"
    ) == ["Ashby"]


def test_platform_rejects_unknown_fields():
    with pytest.raises(ValueError, match="salary"):
        Platform("Extra", "", {"salary": "pay"})


def test_field_profile_distinguishes_missing_from_null_and_counts_empty_objects(frame):
    response = make_fetch(
        1, [{"a": 1.5, "b": None}, {"a": "1", "A": []}, {}, {"a": 2}, None, "text"]
    )
    profile = payloads.profile_fields(frame(PAYLOADS, response, response))
    assert collect_sorted_rows(profile, "field", "json_type", "postings", "share") == [
        ("A", "array", 1, 0.25),
        ("a", "number", 2, 0.5),
        ("a", "string", 1, 0.25),
        ("b", "null", 1, 0.25),
    ]


def test_finds_near_miss_titles(frame):
    titles = [
        "Back-End Engineer",
        "Data  Engineer",
        "Data  Engineer",
        "Dätä Scientist II",
        "🚀",
    ]
    titles += ["Senior Data Engineer", "Dxtx Sxientist", "Learning Machine Engineer"]
    jobs = frame(
        JOBS, *(make_job(job_id, title=title) for job_id, title in enumerate(titles))
    )
    assert collect_sorted_rows(filters.find_near_miss_titles(jobs)) == [
        ("Back-End Engineer", "backend engineer", 1, 1),
        ("Data  Engineer", "data engineer", 0, 2),
        ("Dätä Scientist II", "data scientist", 2, 1),
    ]


def test_known_locations_are_flagged_by_country(gazetteer):
    known_locations = locations.get_known_locations(gazetteer, "DE")
    assert collect_sorted_rows(known_locations, "location", "in_country") == [
        ("Austin", False),
        ("Berlin", True),
        ("USA", False),
    ]


def test_body_with_unmatched_closing_brackets_is_malformed(frame):
    valid_body = '{"jobs":[{"id":"a"}]}'
    suffixes = ['],"x":[1', '],"closed":true} junk']
    responses = frame(
        PAYLOADS,
        *(
            make_fetch(fetch_id, valid_body + suffix)
            for fetch_id, suffix in enumerate(suffixes)
        ),
    )
    assert collect_sorted_rows(payloads.parse_responses(responses), "outcome") == [
        "broken",
        "broken",
    ]


def test_double_encoded_json_is_not_parsed_as_posting(frame):
    quoted = json.dumps(json.dumps(make_ashby_posting("a")))
    escaped = quoted.replace("{", "\\u007b")
    postings = payloads.parse_raw_postings(
        frame(PAYLOADS, make_fetch(1, f'{{"jobs": [{quoted}, {escaped}]}}'))
    )
    assert (
        collect_sorted_rows(postings, "platform_job_id", "title", "url")
        == [(None, None, None)] * 2
    )
