"""Tests for small-file directory readers, landing zones and scratch storage."""

import json
import os
from dataclasses import replace
from datetime import timezone
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom.operators.payloads import parse_raw_postings
from jobloom.schemas import PAYLOADS
from jobloom.sources.board_folders import read_description_files, read_response_files
from jobloom.sources.files import exists
from jobloom.sources.landing import Landing
from jobloom.sources.scratch import materialize, release, materialize, new_scratch_path
from tests.samples import make_ashby_posting, day, make_fetch, collect_sorted_rows


def test_reads_per_job_parquet_files_as_descriptions(spark, tmp_path):
    for board, job_id, text in [("a%20b", "1", "<p>One</p>"), ("_c+d é", "x-2", None)]:
        board_dir = tmp_path / "ashby" / board
        board_dir.mkdir(parents=True)
        columns = {"job_id": [job_id], "description": pa.array([text], pa.string())}
        pq.write_table(pa.table(columns), board_dir / f"{job_id}.parquet")
    assert collect_sorted_rows(read_description_files(spark, str(tmp_path))) == [
        ("descriptions/ashby/_c+d é/x-2.parquet", "ashby", "_c+d é", "x-2", None),
        ("descriptions/ashby/a%20b/1.parquet", "ashby", "a%20b", "1", "<p>One</p>"),
    ]


def test_reads_saved_response_files_as_payloads(spark, tmp_path):
    response_path = tmp_path / "Ashby" / "acme" / "monday.json"
    response_path.parent.mkdir(parents=True)
    response_path.write_text(json.dumps({"jobs": [make_ashby_posting("a")]}, indent=2))
    os.utime(response_path, (0, day(0).replace(tzinfo=timezone.utc).timestamp()))
    postings_df = parse_raw_postings(read_response_files(spark, str(tmp_path)))
    actual = collect_sorted_rows(
        postings_df, "platform", "company_code", "fetched_at", "platform_job_id"
    )
    assert actual == [("Ashby", "acme", day(0), "a")]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_landing_zone_round_trips_responses(spark, frame, tmp_path, file_format):
    landing = Landing(spark, replace(PAYLOADS, format=file_format), str(tmp_path))
    responses = [
        make_fetch(1, '{\n "jobs": ["🚀', at=0.123456789),
        make_fetch(2, None, http_status=None),
    ]
    for response in responses:
        landing.deliver(frame(PAYLOADS, response))
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(
        frame(PAYLOADS, *responses)
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file_path, *_ = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    file_path, *_ = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        release(spark.read.parquet(file_path))
    assert exists(spark, file_path)
    release(materialized_df)
    assert not exists(spark, file_path)
