"""Analysis: keywords and a score for every job that waits for one, and matches for résumés."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

from jobloom.functions.text import digest
from jobloom.functions.times import run_stamp
from jobloom.operators.keywords import KeywordSettings, extract_keywords
from jobloom.operators.matching import (
    MATCHES_PER_RESUME,
    find_top_jobs,
    union_keyword_sets,
)
from jobloom.operators.rows import (
    first_per_group,
    skew_join,
    union_for_partitioned_write,
)
from jobloom.operators.scoring import (
    KEYWORDS_FOR_FULL_SCORE,
    DESCRIPTION_PATH_COLUMN,
    keyword_score,
    filter_pending_jobs,
    filter_jobs_with_description_path,
)
from jobloom.schemas import DESCRIPTIONS, JOBS, Table
from jobloom.session import run_concurrently
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

_KEYWORDS_TYPE = "array<struct<keyword:string,score:double,sentence:int>>"
# What each run found for the jobs that it scored; see `latest_keywords`.
JOB_KEYWORDS = Table(
    "job_keywords",
    {"job_id": "bigint", "keywords": _KEYWORDS_TYPE, "run_stamp": "string"},
    key=("job_id", "run_stamp"),
    format="json",
    partition_by=("run_stamp",),
)
# The keywords of every text analysed so far, by a digest of the settings and the text.
DESCRIPTION_KEYWORDS = Table(
    "description_keywords",
    {"digest": "binary", "keywords": _KEYWORDS_TYPE},
    key=("digest",),
)
RESUME_KEYWORDS = replace(DESCRIPTION_KEYWORDS, name="resume_keywords")

_LATEST_STAMP_KEY = "scoring/latest_stamp"
MATCH_COLUMNS = [
    "resume_id",
    "match_rank",
    "job_id",
    "shared",
    "match_score",
    "shared_keywords",
]


@dataclass(frozen=True)
class ScoringResult:
    """The keywords that a run wrote, as read back, and the number of jobs that it scored."""

    keywords: DataFrame
    jobs_updated: int


def with_cached_keywords(
    transaction: Transaction,
    saved: Table,
    rows: DataFrame,
    texts: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    with_scores: bool = True,
) -> DataFrame:
    """The rows that name one of the `texts` (an id and a text), with its `digest` and `keywords`.

    Only texts that have none in the table `saved` are analysed, equal ones once, and added to it.
    The rows and that table are read once, so give the rows only the columns that are needed.
    Unless `with_scores`, the returned lists hold just the texts of the keywords.
    """
    id_col, text_col = texts.columns
    content = digest(concat_ws("\n", lit(repr(settings)), text_col)).alias("digest")
    keywords = col("keywords" if with_scores else "keywords.keyword").alias("keywords")

    def lists(table: DataFrame) -> DataFrame:
        # Keyword lists compress so well that their size on disk would tempt Spark into a broadcast.
        return table.select("digest", keywords, lit(True).alias("is_saved")).hint(
            "merge"
        )

    transaction.create(saved)
    named = rows.join(texts.select(id_col, content), id_col)
    looked_up = skew_join(named, lists(transaction.read(saved)), "digest", "left")
    looked_up = materialize(looked_up.fillna({"is_saved": False}), "digests")
    lacking = looked_up.filter("NOT is_saved").drop("keywords", "is_saved")
    unsaved = lacking.groupBy("digest").agg(F.min(id_col).alias(id_col))
    extracted = extract_keywords(texts, id_col, text_col, settings, wanted=unsaved)
    analysed = skew_join(lacking, lists(transaction.append(saved, extracted)), "digest")
    return union_for_partitioned_write(looked_up.filter("is_saved"), analysed).drop(
        "is_saved"
    )


def get_latest_keywords(snapshot: Snapshot) -> DataFrame:
    """Per scored job, its row of `JOB_KEYWORDS` from the last run that scored it."""
    return first_per_group(snapshot.read(JOB_KEYWORDS), ["job_id"], [desc("run_stamp")])


def score_waiting_jobs(
    transaction: Transaction,
    descriptions: DataFrame,
    run_time: datetime,
    settings: KeywordSettings = KeywordSettings(),
    full_at: int = KEYWORDS_FOR_FULL_SCORE,
) -> ScoringResult:
    """Write keywords and scores for the waiting jobs whose description is among `descriptions`."""
    jobs = filter_pending_jobs(transaction.read(JOBS)).select(
        col("id").alias("job_id"), DESCRIPTION_PATH_COLUMN
    )
    texts = descriptions.select(DESCRIPTION_PATH_COLUMN, "description")
    stamp = run_stamp(run_time)
    found = with_cached_keywords(
        transaction, DESCRIPTION_KEYWORDS, jobs, texts, settings
    )
    # Only a run that is no later than an earlier one can meet rows under its own stamp.
    latest = transaction.progress(_LATEST_STAMP_KEY) or ""
    transaction.record(_LATEST_STAMP_KEY, max(stamp, latest))
    save = transaction.append if stamp > latest else transaction.upsert
    keywords = save(JOB_KEYWORDS, found.withColumn("run_stamp", lit(stamp)))
    scores = keywords.select("job_id", keyword_score("keywords", full_at)).toDF(
        "id", "new_score"
    )
    scores = materialize(scores, "scores")

    def rescored(rows: DataFrame) -> DataFrame:
        return rows.join(scores, "id", "left").withColumn(
            "score", coalesce("new_score", "score")
        )

    updated, _ = run_concurrently(
        transaction.spark,
        scores.count,
        lambda: transaction.rewrite(
            JOBS, lambda rows: filter_pending_jobs(rows).join(scores, "id"), rescored
        ),
    )
    log.info("jobs scored: %d", updated)
    return ScoringResult(keywords, updated)


def run_scoring(
    store: Store,
    run_time: datetime,
    settings: KeywordSettings = KeywordSettings(),
    full_at: int = KEYWORDS_FOR_FULL_SCORE,
) -> ScoringResult:
    """Score the waiting jobs. One whose description is missing keeps waiting for the next run."""
    with store.transaction() as transaction:
        descriptions = transaction.read(DESCRIPTIONS)
        return score_waiting_jobs(
            transaction, descriptions, run_time, settings, full_at
        )


def get_cached_keyword_sets(
    transaction: Transaction,
    resumes: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> tuple[DataFrame, DataFrame]:
    """The stored jobs and the résumés, each with the `digest` of its text and its `keywords`."""

    def sets(saved: Table, rows: DataFrame, texts: DataFrame) -> DataFrame:
        return with_cached_keywords(
            transaction, saved, rows, texts, settings, with_scores=False
        )

    jobs = filter_jobs_with_description_path(transaction.read(JOBS)).select(
        col("id").alias("job_id"), DESCRIPTION_PATH_COLUMN
    )
    descriptions = transaction.read(DESCRIPTIONS).select(
        DESCRIPTION_PATH_COLUMN, "description"
    )
    texts = resumes.select("resume_id", "resume_text")
    job_sets, resume_sets = run_concurrently(
        transaction.spark,
        lambda: sets(DESCRIPTION_KEYWORDS, jobs, descriptions),
        lambda: sets(RESUME_KEYWORDS, resumes.select("resume_id"), texts),
    )
    return job_sets, resume_sets


def run_matching(
    store: Store,
    resumes: DataFrame,
    limit: int = MATCHES_PER_RESUME,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Each résumé's best stored jobs, with the keywords that they share.

    Keywords are saved in the store, so a text that scoring or matching has seen is not analysed.
    """
    with store.transaction() as transaction:
        documents = union_keyword_sets(
            *get_cached_keyword_sets(transaction, resumes, settings)
        )
    return find_top_jobs(documents, limit).select(*MATCH_COLUMNS)
