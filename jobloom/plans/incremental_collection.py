"""Scheduled, resumable collection that runs one batch per week of landed responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from jobloom.functions.times import week_of
from jobloom.plans.collection import Collector, save_collection
from jobloom.schemas import JOBS, Table
from jobloom.session import run_concurrently
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction

_WEEKLY_PROGRESS_KEY = "weekly_collection"
_RUNS_TABLE = Table(
    "collection_runs",
    {
        "week_start": "date",
        "fetches": "bigint",
        "selected": "bigint",
        "jobs_added": "bigint",
        "jobs_total": "bigint",
    },
)


class WeeklyCollection:
    """Incrementally collect the unprocessed weeks of `payloads` in chronological order.

    A week's checkpoint is committed atomically with its jobs, so no week is partially loaded.
    Responses for all pending weeks are parsed in one pass; completed weeks are skipped.
    `until` is the first day on which responses may still land. Its week and all later ones are
    deferred to another run, because a completed week is never reprocessed.
    """

    def __init__(
        self, store: Store, payloads: DataFrame, config: Collector, until: date
    ):
        self._store, self._collector = store, config
        completed = [
            date.fromisoformat(week)
            for week in store.snapshot().progress(_WEEKLY_PROGRESS_KEY) or {}
        ]
        week = week_of("landed_at")
        cutoff_week = until - timedelta(days=until.weekday())
        pending = payloads.filter(~week.isin(completed) & (week < lit(cutoff_week)))
        screened = config.screen(pending).withColumn("week", week)
        self._screened, self._fetches = run_concurrently(
            store.spark,
            lambda: materialize(screened, "screened", "week"),
            lambda: _count_rows_per_week(
                pending.select("fetch_id", "landed_at").distinct()
            ),
        )

    def open_weeks(self) -> list[date]:
        """Return the start date (Monday) of each pending week."""
        completed = self._store.snapshot().progress(_WEEKLY_PROGRESS_KEY) or {}
        return [week for week in self._fetches if week.isoformat() not in completed]

    def write_week(self, week: date) -> Transaction:
        """Stage one week's writes and its checkpoint, and return the uncommitted transaction."""
        transaction = self._store.begin()
        screened = self._screened.filter(col("week") == week)
        jobs_before, result = run_concurrently(
            transaction.spark,
            transaction.read(JOBS).count,
            lambda: save_collection(transaction, screened, self._collector),
        )
        selected_count = result.postings.count()
        jobs_added = result.jobs_added
        checkpoint = {
            week.isoformat(): [
                self._fetches[week],
                selected_count,
                jobs_added,
                jobs_before + jobs_added,
            ]
        }
        transaction.record(
            _WEEKLY_PROGRESS_KEY,
            (transaction.progress(_WEEKLY_PROGRESS_KEY) or {}) | checkpoint,
        )
        return transaction

    def run(self, max_weeks: int | None = None) -> None:
        """Collect and commit the pending weeks sequentially."""
        for week in self.open_weeks()[:max_weeks]:
            self._store.publish(self.write_week(week))


def _count_rows_per_week(df: DataFrame) -> dict[date, int]:
    """Count rows per calendar week, in chronological order."""
    return dict(sorted(df.groupBy(week_of("landed_at")).count().collect()))


def get_completed_runs(store: Store) -> DataFrame:
    """Return counts of fetches, selected postings, new jobs and total jobs per completed week."""
    checkpoints = store.snapshot().progress(_WEEKLY_PROGRESS_KEY) or {}
    runs = [
        struct(*map(lit, [week, *counts]))
        for week, counts in sorted(checkpoints.items())
    ]
    runs_array = array(*runs).cast(f"ARRAY<STRUCT<{_RUNS_TABLE.ddl}>>")
    return store.spark.range(0, 1, 1, 1).select(inline(runs_array))
