"""Job market analytics on stored jobs: skill demand, pay and company entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import demand, firms, graphs, pay
from jobloom.operators.scoring import with_keywords
from jobloom.schemas import COMPANIES, DESCRIPTIONS, GAZETTEER, JOBS
from jobloom.sources.inputs import read_for_parsing, read_input


def _extract_job_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = read_input(spark, data_dir, JOBS)
    job_keywords = with_keywords(jobs, read_input(spark, data_dir, DESCRIPTIONS))
    return job_keywords.selectExpr(
        "id AS job_id", "published_date", "keywords.keyword AS keywords"
    )


def keyword_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 keywords by job count, with the previous month's count."""
    return demand.compute_monthly_demand(_extract_job_keywords(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that appear in at least 2% of jobs and so add little signal to a match."""
    return demand.find_frequent_keywords(_extract_job_keywords(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in jobs, with their job count and lift."""
    return demand.count_co_occurrences(_extract_job_keywords(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's PageRank in the keyword co-occurrence graph."""
    pairs = keyword_pairs(spark, data_dir)
    edges = pairs.selectExpr("keyword_a AS a", "keyword_b AS b", "job_count AS weight")
    return graphs.page_rank(edges).withColumnRenamed("node", "keyword")


def extract_pay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pay ranges from the descriptions of jobs with no platform-provided compensation."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    return pay.ranges_from_text(read_input(spark, data_dir, JOBS), descriptions)


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of annual pay per role and country."""
    return pay.compute_pay_quantiles(
        read_input(spark, data_dir, JOBS), read_input(spark, data_dir, GAZETTEER)
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job boards that belong to the same firm, across platforms and name changes."""
    tables = (
        read_input(spark, data_dir, table) for table in (COMPANIES, JOBS, DESCRIPTIONS)
    )
    return firms.group_companies_into_firms(*tables)
