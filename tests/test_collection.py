"""Tests for collection, scoring and the full run on synthetic boards, with crashes and reruns."""

import json

import pytest

from jobloom.operators import history
from jobloom.plans import (
    alerts,
    analysis,
    collection,
    editing,
    full_run,
    listed_collection,
)
from jobloom.plans.administration import create_tables, get_max_id
from jobloom.plans.collection import Collector
from jobloom.plans.incremental_collection import WeeklyCollection, get_completed_runs
from jobloom.plans.posting_files import POSTING_FILES, read_company_postings
from jobloom.plans.quarantine import QUARANTINE
from jobloom.schemas import (
    APPLICATIONS,
    COMPANIES,
    CORE_TABLES,
    DESCRIPTIONS,
    GAZETTEER,
    JOBS,
    PAYLOADS,
    RESUMES,
    SEARCH_PAGES,
)
from jobloom.sources.files import read_lines
from jobloom.sources.store import MissingTablesError, Snapshot
from tests.samples import (
    make_ashby_posting,
    make_company,
    day,
    make_description,
    make_fetch,
    make_job,
    collect_sorted_rows,
    make_search_page,
)

TEXT = "Spark runs SQL. We tune Spark."


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a run."""


def stop(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def collector(frame):
    return Collector(frame(GAZETTEER))


@pytest.fixture
def tables_read(monkeypatch):
    """Record the table name of every Snapshot.read call."""
    table_names, original_read = [], Snapshot.read

    def recording_read(snapshot, table):
        table_names.append(table.name)
        return original_read(snapshot, table)

    monkeypatch.setattr(Snapshot, "read", recording_read)
    return table_names


def test_collection_inserts_first_seen_postings_and_is_idempotent(
    store, fill, frame, collector
):
    fill(COMPANIES, make_company(1), make_company(2, "idle"))
    existing_jobs = [
        make_job(1, company_id=1, platform_job_id="stored"),
        make_job(2, platform_job_id="new"),
    ]
    fill(JOBS, *existing_jobs)
    path = "descriptions/ashby/acme/new.parquet"
    fill(DESCRIPTIONS, make_description(path, "left over"))
    responses = frame(
        PAYLOADS,
        make_fetch(
            1,
            [
                make_ashby_posting("new", descriptionHtml="later"),
                make_ashby_posting("stored"),
            ],
            at=2,
        ),
        make_fetch(
            2,
            [
                make_ashby_posting("new", descriptionHtml="first"),
                make_ashby_posting("new"),
                make_ashby_posting(None),
            ],
            at=1,
        ),
        make_fetch(3, [make_ashby_posting("unwanted", title="Baker")], at=5),
        make_fetch(4, [make_ashby_posting("unknown board")], company_code="Acme"),
        make_fetch(5, '{"jobs": ['),
    )
    result = collection.run_collection(store, responses, collector)

    assert result.jobs_added == 1
    assert collect_sorted_rows(
        result.jobs, "company_id", "published_date", "score"
    ) == [(1, day(1), -1)]
    assert collect_sorted_rows(
        store.read(JOBS).filter("id <= 2")
    ) == collect_sorted_rows(frame(JOBS, *existing_jobs))
    assert collect_sorted_rows(store.read(DESCRIPTIONS)) == [
        (path, "ashby", "acme", "new", "first")
    ]
    assert collect_sorted_rows(store.read(COMPANIES), "id", "updated_at") == [
        (1, day(2)),
        (2, None),
    ]
    quarantine = collect_sorted_rows(store.read(QUARANTINE), "reason", "content")
    assert quarantine[0] == ("broken_response", '{"jobs": [')
    assert [(reason, json.loads(text)) for reason, text in quarantine[1:]] == [
        ("missing_id", make_ashby_posting(None))
    ]
    assert read_company_postings(store.snapshot(), "Ashby", "acme").count() == 4

    assert collection.run_collection(store, responses, collector).jobs_added == 0
    assert store.read(JOBS).count() == 3
    assert store.read(POSTING_FILES).count() == 4
    assert store.read(QUARANTINE).count() == 2


def test_crashed_week_commits_nothing_and_completes_on_restart(
    store, fill, frame, collector, monkeypatch
):
    fill(COMPANIES, make_company(1))
    fill(JOBS, make_job(1))
    responses = frame(
        PAYLOADS,
        make_fetch(1, [make_ashby_posting("a")], at=1),
        make_fetch(
            2,
            [make_ashby_posting("a"), make_ashby_posting("b")],
            at=0,
            landed_at=day(7),
        ),
        *[make_fetch(3, None, at=14)] * 2,
        make_fetch(4, [make_ashby_posting("still landing")], at=21),
    )
    first_attempt = WeeklyCollection(store, responses, collector, until=day(21).date())
    first_attempt.run(max_weeks=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "publish", stop)
        first_attempt.run()
    assert (store.read(JOBS).count(), store.read(DESCRIPTIONS).count()) == (2, 1)

    restart = WeeklyCollection(store, responses, collector, until=day(21).date())
    assert restart.open_weeks() == [day(7).date(), day(14).date()]
    restart.run()
    assert collect_sorted_rows(get_completed_runs(store)) == [
        (day(0).date(), 1, 1, 1, 2),
        (day(7).date(), 1, 2, 1, 3),
        (day(14).date(), 1, 0, 0, 3),
    ]
    assert collect_sorted_rows(store.read(DESCRIPTIONS), "platform_job_id") == [
        "a",
        "b",
    ]


def test_response_arriving_later_in_incomplete_week_is_collected(
    store, fill, frame, collector
):
    fill(COMPANIES, make_company(1))
    fill(JOBS)
    tuesday = make_fetch(1, [make_ashby_posting("a")], at=1)
    thursday = make_fetch(2, [make_ashby_posting("b")], at=3)
    WeeklyCollection(store, frame(PAYLOADS, tuesday), collector, day(2).date()).run()
    WeeklyCollection(
        store, frame(PAYLOADS, tuesday, thursday), collector, day(7).date()
    ).run()
    for table in (JOBS, POSTING_FILES):
        assert collect_sorted_rows(store.read(table), "platform_job_id") == ["a", "b"]


def test_listed_boards_are_saved_from_latest_successful_fetch(
    spark, store, frame, collector, tmp_path
):
    csv_path = tmp_path / "companies.csv"
    csv_path.write_text(
        'Company,URL,Platform\nacme,,Ashby\n"acme","u,v","Ashby"\n"a ""b""",u,Lever\n'
        ' acme,u,Ashby\nacme,u,ashby\n,u,Ashby\nshort,Ashby\nlong,u,Ashby,x\n"stray"x,u,Ashby\n\n'
    )
    expected_postings = [
        make_ashby_posting(None, extra={"pay": 1.5}),
        make_ashby_posting("a"),
    ]
    responses = frame(
        PAYLOADS,
        make_fetch(1, [make_ashby_posting("outdated")], at=0),
        make_fetch(
            2, [*expected_postings, make_ashby_posting("b", title="Baker")], at=1
        ),
        make_fetch(3, "<html>", at=2),
    )
    lines = read_lines(spark, str(csv_path))
    boards = listed_collection.run_listed_collection(store, lines, responses, collector)
    assert collect_sorted_rows(boards) == [
        (" acme", "Ashby", None, 0),
        ('a "b"', "Lever", None, 0),
        ("acme", "Ashby", 2, 2),
    ]
    saved_lines = collect_sorted_rows(
        store.read(listed_collection.RAW_POSTINGS), "value"
    )
    assert [json.loads(line)["posting"] for line in saved_lines] == expected_postings
    assert (
        store.read(listed_collection.SKIPPED_LINES)
        .filter("reason = 'malformed'")
        .count()
        == 4
    )


def test_scoring_updates_only_pending_jobs_with_a_description(store, fill):
    pending_job_paths = {1: "text", 2: "text", 3: "null", 4: "lost", 5: ""}
    fill(
        JOBS,
        *(
            make_job(job_id, description_path=path, score=-1)
            for job_id, path in pending_job_paths.items()
        ),
        make_job(6, description_path="text", score=0.9),
        make_job(7, description_path="text"),
    )
    fill(
        DESCRIPTIONS,
        make_description("text", TEXT),
        make_description("null", None),
        make_description("", TEXT),
    )
    jobs_before = collect_sorted_rows(store.read(JOBS).drop("score"))
    result = analysis.run_scoring(store, day(0))

    keyword_counts = {
        row.job_id: len(row.keywords) for row in result.keywords.collect()
    }
    assert (
        result.jobs_updated == 3
        and keyword_counts[1] == keyword_counts[2] > keyword_counts[3] == 0
    )
    scores = [
        score for _, score in collect_sorted_rows(store.read(JOBS), "id", "score")
    ]
    assert scores == [
        keyword_counts[1] / 20,
        keyword_counts[1] / 20,
        0,
        -1,
        -1,
        0.9,
        None,
    ]
    assert collect_sorted_rows(store.read(JOBS).drop("score")) == jobs_before
    assert set(collect_sorted_rows(store.read(analysis.JOB_KEYWORDS), "run_stamp")) == {
        "20250303_000000"
    }
    assert analysis.run_scoring(store, day(1)).jobs_updated == 0


def test_rescored_job_has_one_row_per_run_and_one_latest_row(store, fill):
    fill(JOBS, make_job(1, description_path="text"))
    fill(DESCRIPTIONS, make_description("text", TEXT))
    for day_offset in (0, 1, 1):
        editing.update(store, JOBS, 1, score=-1)
        analysis.run_scoring(store, day(day_offset))
    assert store.read(analysis.JOB_KEYWORDS).count() == 2
    assert collect_sorted_rows(
        analysis.get_latest_keywords(store.snapshot()), "run_stamp"
    ) == ["20250304_000000"]


def test_matching_extracts_keywords_only_for_uncached_texts(store, fill, frame):
    fill(
        JOBS,
        make_job(1, description_path="a", score=-1),
        make_job(2, description_path="copy"),
    )
    fill(DESCRIPTIONS, make_description("a", TEXT), make_description("copy", TEXT))
    analysis.run_scoring(store, day(0))
    # Seed the cache with a keyword that extraction could not produce from this text.
    (digest,) = collect_sorted_rows(store.read(analysis.DESCRIPTION_KEYWORDS), "digest")
    fill(analysis.DESCRIPTION_KEYWORDS, (digest, [("yeast", 0.1, 0)]))
    matches = analysis.run_matching(store, frame(RESUMES, (7, day(0), "Yeast")))
    assert collect_sorted_rows(matches, "job_id", "shared_keywords") == [
        (1, ["yeast"]),
        (2, ["yeast"]),
    ]
    assert store.read(analysis.DESCRIPTION_KEYWORDS).count() == 1


def test_cached_keywords_result_does_not_rescan_jobs_or_existing_cache_files(
    store, fill, frame
):
    fill(JOBS, make_job(1, description_path="a"))
    fill(analysis.DESCRIPTION_KEYWORDS, (b"another text", []))
    transaction = store.begin()
    cache_table = analysis.DESCRIPTION_KEYWORDS
    jobs = transaction.read(JOBS).select("id", "description_path")
    existing_files = {*jobs.inputFiles(), *transaction.read(cache_table).inputFiles()}
    texts = frame("description_path string, text string", ("a", "Spark"))
    result = analysis.with_cached_keywords(transaction, cache_table, jobs, texts)
    assert collect_sorted_rows(result, "id", "keywords.keyword") == [(1, ["spark"])]
    assert existing_files.isdisjoint(result.inputFiles())


def test_keyword_cache_handles_nulls_and_duplicate_ids_and_texts(store, frame):
    transaction = store.begin()
    cache_table = analysis.DESCRIPTION_KEYWORDS

    def get_keywords(jobs, texts):
        inputs = frame("id int, path string", *jobs), frame(
            "path string, text string", *texts
        )
        result = analysis.with_cached_keywords(transaction, cache_table, *inputs)
        return collect_sorted_rows(result, "id", "keywords.keyword")

    jobs = [
        (1, "a"),
        (1, "a"),
        (2, "null"),
        (3, "twice"),
        (4, "copy"),
        (5, None),
        (6, "lost"),
    ]
    texts = [("a", "Spark"), ("null", None), ("copy", "Spark"), (None, "Kafka")]
    texts += [("twice", "Flink")] * 2
    expected_rows = [
        *[(1, ["spark"])] * 2,
        (2, []),
        *[(3, ["flink"])] * 4,
        (4, ["spark"]),
    ]
    assert get_keywords(jobs[:3], texts) == expected_rows[:3]
    assert get_keywords(jobs, texts) == expected_rows
    assert get_keywords([], texts) == []
    assert transaction.read(cache_table).count() == 4


def test_alerts_record_max_job_id_without_rereading_the_store(
    store, fill, frame, collector, tables_read
):
    fill(COMPANIES, make_company(1))
    fill(JOBS, make_job(1))
    fill(APPLICATIONS, {"id": 1, "job_id": 900_000})
    for postings in ([], [make_ashby_posting("a"), make_ashby_posting("b")]):
        tables_read.clear()
        responses = frame(PAYLOADS, make_fetch(1, postings))
        alerts.run_alerts(store, responses, collector, frame(RESUMES), day(0))
        assert tables_read.count(APPLICATIONS.name) == 1
        snapshot = store.snapshot()
        assert snapshot.progress("resume_matches")["last_job"] == get_max_id(
            snapshot, JOBS
        )


def test_alerts_compare_against_saved_matches_across_runs(
    store, fill, frame, collector
):
    def collect_alerts(resumes, **descriptions):
        postings = [
            make_ashby_posting(posting_id, descriptionHtml=text)
            for posting_id, text in descriptions.items()
        ]
        inputs = (
            frame(PAYLOADS, make_fetch(1, postings)),
            collector,
            frame(RESUMES, *resumes),
        )
        new_alerts = alerts.run_alerts(store, *inputs, day(0), limit=1)
        return collect_sorted_rows(
            new_alerts, "resume_id", "platform_job_id", "match_score", "score_to_beat"
        )

    fill(COMPANIES, make_company(1))
    fill(JOBS, make_job(1, description_path="old"))
    fill(DESCRIPTIONS, make_description("old", "Spark and Kafka"))
    first_resume = (1, day(0), "Spark")
    second_resume = (2, day(0), "Yeast")
    assert collect_alerts(
        [first_resume, second_resume],
        tie="Spark and Flink",
        better="Spark",
        any="Yeast and Dough",
    ) == [
        (1, "better", 1, 0.5),
        (2, "any", 0.5, 0),
    ]
    updated_resume = (2, day(1), "Kafka")
    assert collect_alerts(
        [first_resume, updated_resume], better="Spark", repost="Spark", new="Kafka"
    ) == [(2, "new", 1, 0.5)]


@pytest.fixture
def weekly_run(store, frame, collector):
    posting = {"id": "a", "text": "AI Engineer", "hostedUrl": "u", "country": "US"}
    responses = frame(
        PAYLOADS, make_fetch(1, [posting | {"descriptionPlain": TEXT}], "Lever")
    )
    pages = frame(SEARCH_PAGES, make_search_page(1, 1, "acme"))
    return full_run.FullRun(store, pages, responses, collector, day(0))


def test_full_run_writes_nothing_when_tables_are_missing(store, fill, weekly_run):
    fill(COMPANIES)
    with pytest.raises(MissingTablesError, match="applications, jobs"):
        weekly_run.run()
    assert store.snapshot().version == 1


def test_full_run_computes_max_ids_once(store, weekly_run, tables_read):
    create_tables(store, CORE_TABLES)
    weekly_run.run()
    # One read for the health check and one for the max job id.
    assert tables_read.count(APPLICATIONS.name) == 2
    # The same two, plus the max company id, existing keys, pending jobs and the summary.
    assert tables_read.count(JOBS.name) == 6


def test_full_run_summary_excludes_jobs_with_null_or_unknown_company(fill, weekly_run):
    fill(COMPANIES, make_company(1, "old"))
    fill(
        JOBS,
        *[make_job(1, company_id=1, score=-1)] * 2,
        make_job(2),
        make_job(3, company_id=900_000),
    )
    fill(APPLICATIONS, {"id": 1}, {"id": 2, "job_id": 900_000})
    new_company, existing_company = collect_sorted_rows(
        weekly_run.run().drop("keyword_total")
    )
    assert new_company == ("acme", "Lever", True, 1, 1, 1, 0)
    assert existing_company == ("old", "Ashby", False, 0, 2, 0, 2)


def test_interrupted_full_run_resumes_from_incomplete_stage(
    store, fill, weekly_run, monkeypatch
):
    fill(JOBS, *(make_job(job_id, company_id=job_id) for job_id in range(1, 70_000, 7)))
    create_tables(store)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(full_run, "score_waiting_jobs", stop)
        weekly_run.run()
    monkeypatch.setattr(full_run, "discover", stop)
    monkeypatch.setattr(full_run, "collect", stop)
    ((*summary, keyword_total),) = collect_sorted_rows(weekly_run.run())
    assert summary == ["acme", "Lever", True, 1, 1, 1, 0] and keyword_total > 0


def test_only_successful_fetches_mark_a_posting_missing_or_closed(frame):
    responses = frame(
        PAYLOADS,
        *[
            make_fetch(
                1,
                [
                    make_ashby_posting("a"),
                    make_ashby_posting("a"),
                    make_ashby_posting("once"),
                ],
                at=0,
            )
        ]
        * 2,
        make_fetch(2, [], at=0),
        make_fetch(3, "<html>", at=0.5),
        make_fetch(4, [], at=1),
        make_fetch(5, [make_ashby_posting("a")], at=1),
        make_fetch(6, [make_ashby_posting(None)], at=2),
        make_fetch(7, [make_ashby_posting("a")], at=3),
        make_fetch(8, None, at=4),
    )
    assert collect_sorted_rows(
        history.compute_posting_lifecycles(responses).drop("platform", "company_code")
    ) == [
        ("a", day(0), day(3), 3, 2, None),
        ("once", day(0), day(0), 1, 0, day(1)),
    ]


def test_reverting_to_earlier_values_creates_a_new_version(frame):
    edited_posting = make_ashby_posting("a", location=None, descriptionHtml="")
    observations = [
        (0, make_ashby_posting("a")),
        (1, make_ashby_posting("a")),
        (1.5, edited_posting),
        (3, edited_posting),
        (4, make_ashby_posting("a")),
    ]
    responses = frame(
        PAYLOADS,
        *(
            make_fetch(fetch_id, [posting], at=day_offset)
            for fetch_id, (day_offset, posting) in enumerate(observations)
        ),
    )
    assert collect_sorted_rows(
        history.build_posting_versions(responses),
        "version_no",
        "changed",
        "valid_from",
        "valid_to",
    ) == [
        (1, [], day(0), day(1.5)),
        (2, ["location", "description"], day(1.5), day(4)),
        (3, ["location", "description"], day(4), None),
    ]
