"""Streaming tests for late, duplicate and replayed batches, restarting the query per delivery."""

import pytest
from pyspark.errors import StreamingQueryException

from jobloom.plans.analysis import JOB_KEYWORDS
from jobloom.plans.collection import Collector
from jobloom.plans.editing import REJECTED_CHANGES, update
from jobloom.schemas import (
    COMPANIES,
    DESCRIPTIONS,
    GAZETTEER,
    JOB_CHANGES,
    JOBS,
    PAYLOADS,
    SEARCH_PAGES,
)
from jobloom.sources.landing import Landing
from jobloom.streaming import companies, jobs, postings
from jobloom.streaming.sink import backfill, run_available_now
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


@pytest.fixture
def deliver(spark, frame, store, tmp_path):
    """Return a helper that writes rows to the landing zone and runs a streaming job over them."""

    def run(table, streaming_job, *rows):
        landing = Landing(spark, table, str(tmp_path / "landing"))
        landing.deliver(frame(table, *rows))
        run_available_now(streaming_job(landing.stream(), store))

    return run


def test_late_earlier_fetch_updates_only_rows_inserted_by_stream(
    store, fill, frame, deliver
):
    def build_collection_writer(stream_df, target_store):
        return postings.collect_stream(
            stream_df, target_store, Collector(frame(GAZETTEER))
        )

    def make_payload(fetch_id, at):
        fields = {"title": f"Data Engineer {at}", "descriptionHtml": f"day {at}"}
        return make_fetch(
            fetch_id,
            [
                make_ashby_posting("stored", **fields),
                make_ashby_posting("new", **fields),
            ],
            at=at,
        )

    fill(COMPANIES, make_company(1))
    fill(JOBS, make_job(1, company_id=1, platform_job_id="stored"))
    deliver(PAYLOADS, build_collection_writer, make_payload(1, at=5))
    ids = collect_sorted_rows(store.read(JOBS), "id")
    deliver(
        PAYLOADS, build_collection_writer, make_payload(1, at=5), make_payload(2, at=2)
    )
    deliver(PAYLOADS, build_collection_writer, make_payload(3, at=3))
    assert collect_sorted_rows(store.read(JOBS), "id", "title") == list(
        zip(ids, ["Data Engineer", "Data Engineer 2"])
    )
    assert collect_sorted_rows(store.read(DESCRIPTIONS), "description") == ["day 2"]


def test_late_fetch_merges_two_episodes(store, deliver):
    def read_episodes():
        stored_df = store.read(postings.POSTING_EPISODES)
        return collect_sorted_rows(
            postings.episodes(stored_df), "first_seen", "last_seen"
        )

    fetches = [
        make_fetch(n, [make_ashby_posting("a")], at=at)
        for n, at in enumerate([0, 14, 21.01, 7])
    ]
    deliver(PAYLOADS, postings.episode_stream, *fetches[:3])
    assert read_episodes() == [(day(at), day(at)) for at in (0, 14, 21.01)]
    deliver(PAYLOADS, postings.episode_stream, fetches[0], fetches[3])
    assert read_episodes() == [(day(0), day(14)), (day(21.01), day(21.01))]


def test_postings_are_deduplicated_within_retention_period(spark, deliver, tmp_path):
    def build_alerts_writer(stream_df, _store):
        sink_options = {
            "path": str(tmp_path / "alerts"),
            "checkpointLocation": str(tmp_path / "progress"),
        }
        return (
            postings.deduplicate_postings_stream(stream_df)
            .writeStream.format("parquet")
            .options(**sink_options)
        )

    deliver(
        PAYLOADS,
        build_alerts_writer,
        make_fetch(1, [make_ashby_posting("a"), make_ashby_posting("a")]),
    )
    deliver(
        PAYLOADS,
        build_alerts_writer,
        make_fetch(2, [make_ashby_posting("a"), make_ashby_posting("b")], at=3),
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert collect_sorted_rows(alerts_df, "platform_job_id", "fetch_id") == [
        ("a", 1),
        ("b", 2),
    ]


def test_batch_replayed_after_crash_is_counted_once(store, deliver, monkeypatch):
    original_publish = store.publish

    def publish_and_crash(transaction):
        original_publish(transaction)
        raise RuntimeError("made-up crash before the stream's own checkpoint")

    late_fetch = make_fetch(1, [make_ashby_posting("a")], landed_at=day(3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "publish", publish_and_crash)
        deliver(PAYLOADS, postings.health_stream, late_fetch, make_fetch(2, None))
    deliver(PAYLOADS, postings.health_stream, late_fetch, make_fetch(3, "<html>"))
    assert collect_sorted_rows(store.read(postings.FETCH_HEALTH)) == [
        ("Ashby", day(0).date(), 3, 1, 1, 1, 1)
    ]


def test_duplicate_page_is_counted_once_and_late_page_keeps_latest_timestamp(
    store, fill, deliver
):
    fill(COMPANIES, make_company(1, "unseen"))
    page = make_search_page(1, 2, "new", "new", at=5)
    deliver(SEARCH_PAGES, companies.discovery_stream, page)
    deliver(
        SEARCH_PAGES,
        companies.discovery_stream,
        page,
        make_search_page(1, 1, "new", at=1),
    )
    assert collect_sorted_rows(
        companies.get_companies_with_sightings(store),
        "name",
        "updated_at",
        "sightings",
        "is_new",
    ) == [
        ("new", day(5), 3, True),
        ("unseen", None, 0, False),
    ]


def test_no_job_is_scored_twice(store, fill, deliver):
    fill(
        JOBS,
        make_job(1, description_path="a", score=-1),
        make_job(2, description_path="never", score=-1),
    )
    description = make_description("a", "Spark runs SQL. We tune Spark.")
    deliver(
        DESCRIPTIONS,
        jobs.scoring_stream,
        description,
        description,
        make_description("stray", "Text"),
    )
    deliver(DESCRIPTIONS, jobs.scoring_stream, description)
    ((job_id, keywords),) = collect_sorted_rows(
        store.read(JOB_KEYWORDS), "job_id", "keywords"
    )
    assert collect_sorted_rows(store.read(JOBS), "id", "score") == [
        (job_id, len(keywords) / 20),
        (2, -1),
    ]


def test_latest_change_wins_per_column_and_deletes_are_final(store, fill, deliver):
    fill(JOBS, make_job(1), make_job(2))
    malformed_change = (3, 1, "update", day(9), "{")
    newer_change = (1, 1, "update", day(5), '{"title": "newer", "score": null}')
    deliver(
        JOB_CHANGES,
        jobs.change_stream,
        newer_change,
        (2, 2, "delete", day(0), None),
        malformed_change,
    )
    older_change = (
        4,
        1,
        "update",
        day(1),
        '{"title": "older", "score": 1, "location": "Oslo"}',
    )
    deliver(
        JOB_CHANGES,
        jobs.change_stream,
        older_change,
        (5, 2, "update", day(9), "{}"),
        malformed_change,
    )
    assert collect_sorted_rows(
        store.read(JOBS), "id", "title", "score", "location"
    ) == [(1, "newer", None, "Oslo")]
    assert collect_sorted_rows(store.read(REJECTED_CHANGES), "change_id") == [3]


def test_replayed_change_does_not_overwrite_later_external_update(store, fill, deliver):
    fill(JOBS, make_job(1))
    score_reset = (1, 1, "update", day(0), '{"score": -1}')
    deliver(JOB_CHANGES, jobs.change_stream, score_reset)
    update(store, JOBS, 1, score=0.4)
    deliver(
        JOB_CHANGES,
        jobs.change_stream,
        score_reset,
        (2, 1, "update", day(1), '{"title": "New"}'),
    )
    assert collect_sorted_rows(store.read(JOBS), "title", "score") == [("New", 0.4)]


def test_backfill_distributes_duplicates_across_batches(spark, frame, tmp_path):
    batches = []

    def record_batches(stream_df):
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        return writer.foreachBatch(
            lambda batch_df, _: batches.append(
                collect_sorted_rows(batch_df, "fetch_id")
            )
        )

    history_df = frame(PAYLOADS, *[make_fetch(1, [])] * 3)
    backfill(
        history_df, Landing(spark, PAYLOADS, str(tmp_path / "landing")), record_batches
    )
    assert batches == [[1], [1], [1]]
