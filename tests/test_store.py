"""Tests for the store's guarantees: atomic commits, no data loss, no changes to external files."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom.operators import lookup
from jobloom.operators.integrity import ConstraintError, DuplicateKeyError
from jobloom.plans import administration, editing, loading
from jobloom.schemas import (
    APPLICATIONS,
    COMPANIES,
    COMPANY_KEY,
    DESCRIPTIONS,
    JOBS,
    Table,
)
from jobloom.sources.company_lists import COMPANY_CSV
from jobloom.sources.store import MissingTablesError, Store, WriteConflictError
from tests.samples import (
    make_company,
    day,
    make_description,
    make_job,
    collect_sorted_rows,
)

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))


def test_failed_transaction_commits_nothing(store, fill, frame):
    fill(NOTES, (1, "kept"))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace(NOTES, frame(NOTES, (2, "lost")))
        transaction.append(JOBS, frame(JOBS, make_job(1)))
        assert collect_sorted_rows(transaction.read(NOTES)) == [(2, "lost")]
        raise ZeroDivisionError
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "kept")]
    assert not store.snapshot().has(JOBS)


def test_second_concurrent_writer_raises_write_conflict(spark, store, frame):
    first_txn = store.begin()
    second_txn = Store(spark, store.root).begin()
    first_txn.append(NOTES, frame(NOTES, (1, "first")))
    second_txn.append(NOTES, frame(NOTES, (1, "second")))
    store.publish(first_txn)
    with pytest.raises(WriteConflictError):
        store.publish(second_txn)
    assert collect_sorted_rows(Store(spark, store.root).read(NOTES)) == [(1, "first")]
    assert store.unused_folders() == list(second_txn.parts(NOTES))


def test_changes_apply_in_order_and_preserve_older_snapshots(store, fill, frame):
    fill(NOTES, (1, "a"), (2, "b"), (3, "c"))
    initial_snapshot = store.snapshot()
    steps = [
        ("upsert", (1, "a2"), [(1, "a2"), (2, "b"), (3, "c")]),
        ("delete", (2, None), [(1, "a2"), (3, "c")]),
        ("append", (2, "b2"), [(1, "a2"), (2, "b2"), (3, "c")]),
        ("delete", (1, None), [(2, "b2"), (3, "c")]),
    ]
    for operation, row, expected in steps:
        with store.transaction() as transaction:
            getattr(transaction, operation)(NOTES, frame(NOTES, row))
        assert collect_sorted_rows(store.read(NOTES)) == expected
    assert collect_sorted_rows(initial_snapshot.read(NOTES), "text") == ["a", "b", "c"]


def test_upsert_rewrites_only_the_affected_file(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path / "100% a+b store"))
    platforms = ["ashby", "a%/b [x] {y}", "lever"]
    with store.transaction() as transaction:
        initial_rows = (make_description(name, "old", name) for name in platforms)
        transaction.append(DESCRIPTIONS, frame(DESCRIPTIONS, *initial_rows))
    for updated_key in platforms:
        files_before = set(store.read(DESCRIPTIONS).inputFiles())
        with store.transaction() as transaction:
            transaction.upsert(
                DESCRIPTIONS, frame(DESCRIPTIONS, make_description(updated_key, "new"))
            )
        assert len(files_before - set(store.read(DESCRIPTIONS).inputFiles())) == 1
    assert collect_sorted_rows(store.read(DESCRIPTIONS), "description") == ["new"] * 3


def test_small_batches_are_compacted_and_read_in_a_single_scan(spark, store, frame):
    with store.transaction() as transaction:
        transaction.append(
            NOTES, spark.range(1000, 50_000).selectExpr("id", "uuid() AS text")
        )
    (base_part,) = store.snapshot().parts(NOTES)
    for batch_id in range(40):
        with store.transaction() as transaction:
            transaction.append(NOTES, frame(NOTES, (batch_id, "new")))
            if batch_id % 4 == 0:
                transaction.upsert(NOTES, frame(NOTES, (batch_id, "changed")))
    parts = store.snapshot().parts(NOTES)
    assert base_part in parts and len(parts) <= 12
    plan = store.read(NOTES)._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Window" not in plan
    )
    assert collect_sorted_rows(store.read(NOTES).filter("id < 1000")) == [
        (batch_id, "new" if batch_id % 4 else "changed") for batch_id in range(40)
    ]


def test_csv_and_json_round_trip_special_characters(store, fill):
    special_strings = [
        'a,"b"',
        " padded ",
        "",
        "line\nbreak\r\n",
        "back\\slash\\",
        "#hash",
        "%2F 検索 🚀",
        '""',
    ]
    fill(COMPANY_CSV, *((text, text, "P") for text in special_strings))
    assert collect_sorted_rows(store.read(COMPANY_CSV), "Company", "URL") == sorted(
        zip(special_strings, special_strings)
    )
    json_table = Table(
        "stamped", {"text": "string", "at": "timestamp_ntz"}, format="json"
    )
    rows = [(text, datetime(2025, 3, 9, 2, 30, 0, 123_456)) for text in special_strings]
    fill(json_table, *rows)
    assert collect_sorted_rows(store.read(json_table)) == sorted(rows)


def test_compaction_overwrites_table_and_preserves_edge_case_partition_values(
    store, fill, frame
):
    fill(DESCRIPTIONS, make_description("stale", "gone after the rerun"))
    expected = [
        make_description(f"p{n}", None, name)
        for n, name in enumerate(["", "007", "a%/b", "A", "a"])
    ]
    administration.compact(store, DESCRIPTIONS, frame(DESCRIPTIONS, *expected))
    assert collect_sorted_rows(store.read(DESCRIPTIONS)) == expected
    (part_dir,) = store.snapshot().parts(DESCRIPTIONS)
    assert len(list(Path(part_dir).glob("platform=*"))) == 5


def test_external_files_report_their_own_schema_and_are_never_modified(
    store, frame, tmp_path
):
    source_path = tmp_path / "notes.parquet"
    pq.write_table(pa.table({"text": ["a"], "id": [1], "extra": [True]}), source_path)
    original_bytes = source_path.read_bytes()
    store.adopt_inputs(str(tmp_path), [NOTES, JOBS])
    assert collect_sorted_rows(
        administration.build_health_report(store, []), "column_names"
    ) == [["text", "id", "extra"]]
    editing.update(store, NOTES, 1, text="b")
    assert collect_sorted_rows(administration.compact(store, NOTES)) == [(1, "b")]
    assert source_path.read_bytes() == original_bytes


def test_create_tables_is_idempotent_and_import_fills_nulls_with_defaults(store, frame):
    assert administration.create_tables(store) == ["companies", "jobs", "applications"]
    jobs_df = frame(JOBS, make_job(1), make_job(2, employment_type="", score=0.5))
    loading.import_rows(store, [(JOBS, jobs_df)], day(0))
    with pytest.raises(DuplicateKeyError):
        loading.import_rows(store, [(JOBS, jobs_df)], day(0))
    assert administration.create_tables(store) == []
    columns_with_defaults = [
        "employment_type",
        "compensation",
        "score",
        "published_date",
    ]
    assert collect_sorted_rows(store.read(JOBS), "id", *columns_with_defaults) == [
        (1, "IDK", -1, -1, day(0)),
        (2, "", -1, 0.5, day(0)),
    ]


def test_health_check_reports_missing_tables(store, fill):
    fill(COMPANIES)
    fill(NOTES, (1, "a"))
    assert collect_sorted_rows(administration.build_health_report(store)) == [
        ("applications", True, None, None, "Missing"),
        ("companies", True, 0, list(COMPANIES.columns), "Empty"),
        ("jobs", True, None, None, "Missing"),
        ("notes", False, 1, ["id", "text"], "OK"),
    ]
    with pytest.raises(MissingTablesError, match="applications, jobs"):
        administration.check_health(store)


def test_run_sql_binds_parameters_and_preserves_temp_views(spark, store, fill, frame):
    # Sample SQL injection string that must be treated as a literal.
    injection = "x' OR '1' = '1"
    fill(NOTES, (1, injection), (2, "other"))
    frame(NOTES, (9, "the caller's own")).createOrReplaceTempView("notes")
    result_df = administration.run_sql(
        store, "SELECT id FROM notes WHERE text = :t", {"t": injection}
    )
    assert collect_sorted_rows(result_df, "id") == [1]
    assert collect_sorted_rows(spark.table("notes"), "id") == [9]


def test_single_rows_can_be_inserted_updated_and_deleted(store, fill, frame):
    fill(COMPANIES, make_company(1))
    fill(JOBS, make_job(1, company_id=5_000_000))
    new_company_df = frame("name string, platform string", ("new", "Lever"))
    inserted_row = editing.insert(
        store, COMPANIES, new_company_df, COMPANY_KEY, day(1)
    ).first()
    assert inserted_row.id > 5_000_000 and inserted_row.updated_at == day(1)
    with pytest.raises(ConstraintError, match="duplicate_key.*new"):
        editing.insert(store, COMPANIES, new_company_df, COMPANY_KEY, day(2))
    assert editing.update(store, COMPANIES, 404, type="none").isEmpty()
    editing.update(store, COMPANIES, inserted_row.id, type="startup", updated_at=None)
    assert [editing.delete(store, COMPANIES, ids) for ids in (1, [1, 404])] == [1, 0]
    assert collect_sorted_rows(store.read(COMPANIES)) == [
        (inserted_row.id, "new", "startup", None, "Lever", None)
    ]


@pytest.mark.parametrize(
    ("table", "values", "reason"),
    [
        (JOBS, {"title": None}, "null_value"),
        (JOBS, {"company_id": 404}, "unknown_parent"),
        (COMPANIES, {"name": "x" * 256}, "too_long"),
        (COMPANIES, {"name": "other"}, "repeated keys"),
    ],
)
def test_update_violating_constraint_commits_nothing(
    store, fill, table, values, reason
):
    fill(COMPANIES, make_company(1), make_company(2, "other"))
    fill(JOBS, make_job(1))
    version = store.snapshot().version
    row = editing.get(store, table, 1)
    with pytest.raises(ConstraintError, match=reason):
        editing.update(store, table, 1, **values)
    assert (store.snapshot().version, editing.get(store, table, 1)) == (version, row)
    assert editing.get(store, table, 404) is None


def test_bulk_load_matches_row_by_row_inserts_and_is_idempotent(store, frame):
    companies = [
        make_company(1, "a", type="x" * 101),
        make_company(2, "a"),
        make_company(2, "a"),
        make_company(3, "a"),
        make_company(3, "b"),
        make_company(4, "A"),
        make_company(5, None),
    ]
    jobs = [
        make_job(1, company_id=1),
        make_job(2, company_id=3),
        make_job(3),
        make_job(4, company_id=1, title=None),
    ]
    loads = [
        (COMPANIES, frame(COMPANIES, *companies)),
        (JOBS, frame(JOBS, *jobs)),
        (APPLICATIONS, frame(APPLICATIONS, (1, 1), (2, 2), (3, None))),
    ]
    outcomes_df = loading.load_valid_rows(store, loads, day(0))
    assert collect_sorted_rows(
        outcomes_df.filter("NOT accepted"), "table_name", "id", "reason"
    ) == [
        ("applications", 1, "unknown_parent"),
        ("companies", 1, "too_long"),
        ("companies", 2, "duplicate_key"),
        ("companies", 3, "duplicate_key"),
        ("companies", 5, "null_value"),
        ("jobs", 1, "unknown_parent"),
        ("jobs", 4, "null_value"),
    ]
    quarantined_rows = collect_sorted_rows(store.read(loading.REJECTED_ROWS))
    assert loading.load_valid_rows(store, loads, day(0)).filter("accepted").isEmpty()
    # Every rejected row is quarantined except the exact duplicate of an accepted row.
    assert (
        len(quarantined_rows) == 6
        and collect_sorted_rows(store.read(loading.REJECTED_ROWS)) == quarantined_rows
    )
    assert collect_sorted_rows(store.read(COMPANIES), "id", "name") == [
        (2, "a"),
        (3, "b"),
        (4, "A"),
    ]
    assert collect_sorted_rows(store.read(JOBS), "id", "score") == [(2, -1), (3, -1)]


def test_one_invalid_row_fails_entire_batch(store, frame):
    loading.insert_rows(store, [(COMPANIES, frame(COMPANIES, make_company(1)))], day(0))
    batch_df = frame(JOBS, make_job(1, company_id=1), make_job(2, company_id=2))
    with pytest.raises(ConstraintError, match="unknown_parent"):
        loading.insert_rows(store, [(JOBS, batch_df)], day(0))
    assert [table.name for table in store.snapshot().tables()] == ["companies"]


def test_lookup_filters_by_column_values_and_ids(frame):
    applications_df = frame(
        APPLICATIONS,
        (3, None, "", day(0)),
        (2, None, None, day(1)),
        (1, 7, None, day(0)),
    )
    assert collect_sorted_rows(
        lookup.filter_rows(applications_df, status=None), "id"
    ) == [1, 2]
    assert collect_sorted_rows(
        lookup.filter_rows(applications_df, job_id=None, applied_date=day(0)), "id"
    ) == [3]
    assert collect_sorted_rows(
        lookup.find_first(applications_df, job_id=None), "id"
    ) == [2]
    with pytest.raises(ValueError, match="state"):
        lookup.filter_rows(applications_df, state="offer")
    id_filters = [
        2,
        [],
        [3, 3, None, 9],
        range(2, 5000),
        frame("wanted bigint", (1,), (1,), (None,)),
    ]
    assert [
        collect_sorted_rows(lookup.filter_by_ids(applications_df, ids), "id")
        for ids in id_filters
    ] == [[2], [], [3], [2, 3], [1]]
