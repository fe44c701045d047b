"""The end-to-end pipeline: health check, discovery, collection and scoring."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from jobloom.functions.times import run_stamp
from jobloom.operators.keywords import KeywordSettings
from jobloom.operators.search import MAX_COMPANIES_PER_SEARCH
from jobloom.plans.administration import check_health
from jobloom.plans.analysis import JOB_KEYWORDS, score_waiting_jobs
from jobloom.plans.collection import Collector, collect
from jobloom.plans.discovery import discover
from jobloom.schemas import COMPANIES, DESCRIPTIONS, JOBS, UNSCORED
from jobloom.sources.store import Store, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRun:
    """One run of all pipeline stages, identified by its `run_time`.

    Each stage is committed atomically with a checkpoint that marks it complete. Restarting with
    the same `run_time` resumes from the first incomplete stage.
    """

    store: Store
    search_pages: DataFrame
    payloads: DataFrame
    collector: Collector
    run_time: datetime
    max_companies: int = MAX_COMPANIES_PER_SEARCH
    settings: KeywordSettings = KeywordSettings()

    def run(self) -> DataFrame:
        """Run the pending stages and return a per-company summary of the whole run."""
        for health in check_health(self.store).collect():
            log.info(
                "%s: %s, %d rows", health.table_name, health.status, health.row_count
            )
        stages = {
            "discovery": self._discover,
            "collection": self._collect,
            "scoring": self._score,
        }
        for name, stage in stages.items():
            if self.store.snapshot().progress(self._note(name)) is not None:
                log.info("%s is already done", name)
                continue
            with self.store.transaction() as transaction:
                transaction.record(self._note(name), stage(transaction))
        return self._summary()

    def _note(self, stage: str) -> str:
        return f"full_run/{run_stamp(self.run_time)}/{stage}"

    def _discover(self, transaction: Transaction) -> dict[str, int]:
        result = discover(
            transaction, self.search_pages, self.run_time, self.max_companies
        )
        return {"new_ids_above": result.ids_above}

    def _collect(self, transaction: Transaction) -> dict[str, int]:
        result = collect(transaction, self.payloads, self.collector)
        return {"new_ids_above": result.ids_above, "jobs_added": result.jobs_added}

    def _score(self, transaction: Transaction) -> dict[str, int]:
        descriptions = transaction.read(DESCRIPTIONS)
        result = score_waiting_jobs(
            transaction, descriptions, self.run_time, self.settings
        )
        return {"jobs_scored": result.jobs_updated}

    def _summary(self) -> DataFrame:
        snapshot = self.store.snapshot()
        prev_max_company_id = snapshot.progress(self._note("discovery"))[
            "new_ids_above"
        ]
        prev_max_job_id = snapshot.progress(self._note("collection"))["new_ids_above"]
        keyword_counts = (
            snapshot.read(JOB_KEYWORDS)
            .filter(col("run_stamp") == run_stamp(self.run_time))
            .selectExpr("job_id AS id", "size(keywords) AS keyword_count")
        )
        metrics = {
            "jobs_added": count_if(col("id") > prev_max_job_id),
            "jobs_total": count("*"),
            "jobs_scored": count("keyword_count"),
            "jobs_unscored": count_if(col("score") == UNSCORED),
            "keyword_total": F.sum("keyword_count"),
        }
        company_metrics = (
            snapshot.read(JOBS)
            .join(keyword_counts, "id", "left")
            .groupBy(col("company_id").alias("id"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        is_new = (col("id") > prev_max_company_id).alias("is_new")
        companies = snapshot.read(COMPANIES).join(company_metrics, "id", "left")
        return companies.select("name", "platform", is_new, *metrics).fillna(
            0, list(metrics)
        )
