"""Tests for physical plans: predicate pushdown, shuffles and repeated computation."""

import os
import re

import pytest

from jobloom.operators import demand
from jobloom.operators.rows import union_for_partitioned_write
from jobloom.queries import discovery, keywords, postings, store
from jobloom.session import shuffle_partitions, estimate_partition_count


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "query",
    [
        postings.selected_postings,
        postings.fuzzy_role_titles,
        keywords.description_keywords,
        discovery.search_result_links,
        store.application_funnel,
        store.orphan_rows,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, query
):
    slow_operators = (
        r"Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition"
    )
    assert not re.search(slow_operators, get_physical_plan(query(spark, data_dir)))


def test_tokens_are_not_shuffled_and_text_is_cleaned_once(spark, data_dir):
    plan = get_physical_plan(keywords.keyword_candidates(spark, data_dir))
    assert count_shuffles(plan) == 1
    assert plan.rindex("Generate") < plan.index("Exchange")
    assert plan.count("(?U)") == plan.count("lower(") == 1


def test_platforms_share_one_scan_and_filter_does_not_reparse_json(spark, data_dir):
    plan = get_physical_plan(postings.filter_role_titles(spark, data_dir))
    assert plan.count("FileScan") == count_shuffles(plan) == 1
    assert not re.search(r"Filter .*from_json", plan)


def test_keyword_lists_shuffle_text_once_when_broadcast_is_disabled(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(keywords.description_keywords(session, data_dir))
    # Two joins, two shuffles each: texts with the required buckets, then keyword lists with jobs.
    assert count_shuffles(plan) == 4 and plan.count("description:string") == 1
    assert "ShuffledHashJoin" not in plan and "REPARTITION_BY_NUM" not in plan


def test_keyword_pairs_are_counted_by_numeric_id_without_shuffling_arrays(frame):
    jobs = frame("job_id bigint, keywords array<string>", (1, ["sql", "spark"]))
    plan = get_physical_plan(demand.count_co_occurrences(jobs, min_jobs=1))
    assert re.search(
        r"keys=\[\w+#\d+L, \w+#\d+L\], functions=\[partial_count\(1\)\]", plan
    )
    assert plan.rindex("hashpartitioning(job_id") < plan.index("explode(keywords")


def test_union_is_not_sorted_by_constant_column(spark):
    df = union_for_partitioned_write(spark.range(2), spark.range(3)).selectExpr(
        "id", "'today' AS stamp"
    )
    assert "Sort" not in get_physical_plan(df.sortWithinPartitions("stamp"))


def test_partition_count_scales_with_scanned_bytes_not_optimizer_estimates(
    spark, data_dir, monkeypatch
):
    path = f"{data_dir}/job_descriptions.parquet"
    monkeypatch.setattr(
        "jobloom.session._MOST_BYTES_PER_TASK", os.path.getsize(path) // 1000
    )
    texts = spark.read.parquet(path)
    num_partitions = estimate_partition_count(texts)
    assert num_partitions >= 1000
    assert (
        estimate_partition_count(texts.join(texts, "description_path"))
        <= 2 * num_partitions + 1
    )
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "text string"
    )
    default_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    assert estimate_partition_count(unknown_size_df) == default_partitions


def test_page_lookup_does_not_reparse_responses_and_cleans_only_needed_pages(
    spark, data_dir
):
    plan = get_physical_plan(postings.selected_postings(spark, data_dir))
    assert "from_json" not in plan
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_platform_filter_is_pushed_down(spark, data_dir):
    assert "EqualTo(platform,Lever)" in get_physical_plan(
        postings.normalize_lever(spark, data_dir)
    )


def test_scoring_queue_reads_only_unscored_jobs(spark, data_dir):
    assert "EqualTo(score,-1" in get_physical_plan(
        keywords.scoring_queue(spark, data_dir)
    )


def test_log_tail_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(store.recent_log_lines(spark, data_dir)),
    )
