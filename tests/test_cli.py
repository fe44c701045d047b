"""End-to-end CLI tests, from initializing an empty store to querying it."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom import cli
from jobloom.plans.discovery import DISCOVERY_NOTICES, DISCOVERY_REPORT
from jobloom.plans.posting_files import POSTING_FILES
from jobloom.schemas import COMPANIES, JOB_CHANGES, JOBS
from jobloom.sources.landing import Landing
from tests.samples import day, make_job, collect_sorted_rows


@pytest.fixture
def command(spark, store, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main([*args, "--store", store.root])
        return capsys.readouterr().out

    return run_cli


def test_health_check_fails_until_store_is_initialized(command):
    with pytest.raises(SystemExit, match="applications, companies, jobs"):
        command("health")
    assert command("init") == "created empty: companies, jobs, applications\n"
    assert command("health").count("Empty") == 3


def test_collects_with_custom_criteria_and_queries_result(
    spark, command, data_dir, expected, tmp_path
):
    command("init", "--inputs", data_dir)
    stdout = command(
        "collect", "--inputs", data_dir, "--country", "DE", "--role", "designer"
    )
    last_id = expected("SELECT max(id) FROM jobs")[0][0]
    output_path = str(tmp_path / "new")
    command(
        "sql",
        "SELECT title FROM jobs WHERE id > :id",
        "--set",
        f"id={last_id}",
        "--output",
        output_path,
    )
    titles = [row.title.lower() for row in spark.read.parquet(output_path).collect()]
    assert stdout == f"jobs added: {len(titles)}\n"
    assert titles and all("designer" in title for title in titles)


def test_scores_imported_descriptions(command, fill, tmp_path):
    company_dir = tmp_path / "tree" / "ashby" / "acme"
    company_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"job_id": ["a"], "description": ["Spark"]}), company_dir / "a.parquet"
    )
    fill(
        JOBS,
        make_job(1, description_path="descriptions/ashby/acme/a.parquet", score=-1),
    )
    assert command("import-descriptions", str(tmp_path / "tree")) == "descriptions: 1\n"
    assert command("score") == "jobs scored: 1\n"


def test_streams_changes_and_compacts_table(
    spark, command, store, fill, frame, tmp_path
):
    fill(JOBS, make_job(1), make_job(2))
    landing_zone = Landing(spark, JOB_CHANGES, str(tmp_path / "landing"))
    landing_zone.deliver(frame(JOB_CHANGES, (1, 2, "delete", day(0), None)))
    command("stream", "job-changes", landing_zone.folder)
    old_parts = store.snapshot().parts(JOBS)
    assert set(command("compact", "jobs").split()) >= {
        part.split("/part-")[0] for part in old_parts
    }
    assert collect_sorted_rows(store.read(JOBS), "id") == [1]


def test_collecting_one_platform_preserves_files_of_other_platforms(
    command, store, data_dir
):
    command("init", "--inputs", data_dir)
    command("collect", "--inputs", data_dir, "--platform", "ashby")
    ashby_files = set(store.read(POSTING_FILES).inputFiles())
    command(
        "collect",
        "--inputs",
        data_dir,
        "--platform",
        "jobloom.platforms.hirequill:HIREQUILL",
    )
    assert ashby_files < set(store.read(POSTING_FILES).inputFiles())
    assert set(collect_sorted_rows(store.read(POSTING_FILES), "platform")) == {
        "Ashby",
        "Hirequill",
    }
    with pytest.raises(SystemExit):
        command("collect", "--inputs", data_dir, "--platform", "nowhere")


def test_discovery_publishes_companies_report_and_notice_in_one_commit(
    command, store, data_dir
):
    command("init", "--inputs", data_dir)
    before = store.snapshot()
    command("discover", "--inputs", data_dir)
    after = store.snapshot()
    assert after.version == before.version + 1 and after.has(DISCOVERY_NOTICES)
    added_count = after.read(COMPANIES).count() - before.read(COMPANIES).count()
    assert collect_sorted_rows(
        after.read(DISCOVERY_REPORT).filter("is_total"), "companies_added"
    ) == [added_count]


def test_updates_gets_and_deletes_row_by_id(command, fill):
    fill(JOBS, make_job(1))
    assert "Oslo" in command("update", "jobs", "1", '{"location": "Oslo"}')
    with pytest.raises(SystemExit, match="null_value"):
        command("update", "jobs", "1", '{"title": null}')
    assert "Data Engineer" in command("get", "jobs", "1")
    assert [command("delete", "jobs", "1") for _ in range(2)] == [
        "deleted\n",
        "not found\n",
    ]
