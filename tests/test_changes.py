"""Tests for update and delete requests. The malformed requests are synthetic."""

from jobloom.operators.changes import parse_change_requests
from jobloom.plans import editing
from jobloom.schemas import JOB_CHANGES, JOBS
from tests.samples import day, make_job, collect_sorted_rows


def test_rejects_entire_invalid_request_with_reason(frame):
    expected_reasons = {
        "{}": None,
        '{"score": 1, "location": null, "other": [1], "Title": 5}': None,
        '{"compensation": -2147483648, "score": 1e-3}': None,
        None: "not_a_json_object",
        "[]": "not_a_json_object",
        "null": "not_a_json_object",
        '{"title": "cut': "not_a_json_object",
        "{} {}": "not_a_json_object",
        '{"title":"x"}],"y":[1': "not_a_json_object",
        '{"title":"x"},"y":1': "not_a_json_object",
        '{"title":"x"}} junk': "not_a_json_object",
        '{"title": null}': "null_title",
        '{"location": 5}': "wrong_type_location",
        '{"compensation": 2147483648}': "wrong_type_compensation",
        '{"compensation": 5.5}': "wrong_type_compensation",
        '{"compensation": "5"}': "wrong_type_compensation",
        '{"score": true, "title": "fine"}': "wrong_type_score",
    }
    changes = frame(
        JOB_CHANGES,
        *(
            (n, 1, "update", day(0), payload)
            for n, payload in enumerate(expected_reasons)
        ),
    )
    assert (
        dict(
            collect_sorted_rows(parse_change_requests(changes), "attributes", "reason")
        )
        == expected_reasons
    )


def test_updates_are_last_write_wins_per_column(store, fill, frame):
    fill(JOBS, *(make_job(n, location="Austin", score=0.5) for n in (1, 2, 3)))
    invalid_change = (5, 3, "update", day(0), '{"location": "Oslo", "score": "high"}')
    changes = frame(
        JOB_CHANGES,
        (1, 1, "update", day(2), '{"location": null}'),
        (3, 1, "update", day(1), '{"location": "Berlin", "title": "wins the tie"}'),
        (2, 1, "update", day(1), '{"title": "loses the tie"}'),
        (4, 2, "update", day(0), "{}"),
        invalid_change,
        invalid_change,
        (6, 3, "Update", day(0), '{"score": 0}'),
        (7, 404, "update", day(0), '{"score": 0}'),
    )
    result = editing.update_jobs(store, changes)
    assert collect_sorted_rows(
        result.jobs, "id", "title", "location", "score", "updated"
    ) == [
        (1, "wins the tie", None, 0.5, True),
        (2, "Data Engineer", "Austin", 0.5, True),
        (3, "Data Engineer", "Austin", 0.5, False),
    ]
    assert result.jobs_matched == 2
    assert collect_sorted_rows(store.read(JOBS)) == collect_sorted_rows(
        result.jobs.drop("updated")
    )
    assert collect_sorted_rows(store.read(editing.REJECTED_CHANGES), "change_id") == [5]


def test_delete_counts_only_existing_jobs(store, fill, frame):
    fill(JOBS, make_job(1), make_job(2))
    ids_df = frame("job_id bigint", (1,), (1,), (404,), (None,))
    assert [editing.delete(store, JOBS, ids_df) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.read(JOBS), "id") == [2]


def test_edit_jobs_returns_job_state_after_each_change(store, fill, frame):
    fill(JOBS, make_job(1, location="Austin"), make_job(2))
    title_change = (1, 1, "update", day(-1), '{"title": "Renamed"}')
    changes = frame(
        JOB_CHANGES,
        (3, 1, "update", day(0), '{"location": null}'),
        (
            2,
            1,
            "update",
            day(0),
            f'{{"title": "Lost", "employment_type": "{"x" * 51}"}}',
        ),
        title_change,
        title_change,
        (4, 2, "delete", day(0), "{"),
        (5, 2, "update", day(0), "{}"),
        (6, 2, "delete", day(3), None),
        (7, 404, "update", day(0), "{"),
        (8, 1, "archive", day(0), None),
    )
    assert collect_sorted_rows(
        editing.edit_jobs(store, changes), "change_id", "outcome", "title", "location"
    ) == [
        (1, "updated", "Renamed", "Austin"),
        (2, "refused", "Renamed", "Austin"),
        (3, "updated", "Renamed", None),
        (4, "deleted", None, None),
        (5, "not_found", None, None),
        (6, "not_found", None, None),
        (7, "not_found", None, None),
    ]
    assert collect_sorted_rows(store.read(JOBS), "id", "title", "location") == [
        (1, "Renamed", None)
    ]
