"""Job and resume matching. A pair's score is the fraction of the job's keywords in the resume.

The all-pairs functions take `documents`, the keywords of both sides in one table
(`is_job`, `id`, `keywords`), and count overlaps in bounded tiles (`tiled_overlap`). With
`max_rests` they compute the same rows using prefix groups instead (`overlap`), which needs no
Python workers but only suits documents with few distinct combinations of common keywords.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from jobloom.operators.keywords import KeywordSettings
from jobloom.operators.overlap import group_entries, threshold_weight
from jobloom.operators.rows import with_columns_no_pushdown, skew_join, top_per_group
from jobloom.operators.scoring import (
    extract_job_keyword_sets,
    extract_resume_keyword_sets,
)
from jobloom.operators.tiled_overlap import (
    aggregate_qualifying_matches,
    find_top_pairs,
    find_pairs_above_threshold,
)
from jobloom.sources.scratch import materialize

MATCHES_PER_RESUME = 10
GOOD_MATCH = 0.2


def keyword_documents(
    jobs: DataFrame,
    descriptions: DataFrame,
    resumes: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Extract job and resume keywords once, with the same settings, for all downstream steps."""
    job_sets = extract_job_keyword_sets(jobs, descriptions, settings)
    return union_keyword_sets(job_sets, extract_resume_keyword_sets(resumes, settings))


def union_keyword_sets(job_sets: DataFrame, resume_sets: DataFrame) -> DataFrame:
    """Union the job and resume keyword sets into one materialized table of documents."""
    documents = job_sets.selectExpr("true AS is_job", "job_id AS id", "keywords").union(
        resume_sets.selectExpr("false", "resume_id", "keywords")
    )
    return materialize(documents, "keyword-documents")


def overlap_columns(
    job_keywords: Column | str, resume_keywords: Column | str
) -> dict[str, Column]:
    """Build `shared`, `match_score` and `shared_keywords` from two arrays of distinct keywords."""
    shared_keywords = array_intersect(job_keywords, resume_keywords)
    return {
        "shared": size(shared_keywords),
        "match_score": size(shared_keywords) / greatest(size(job_keywords), lit(1)),
        "shared_keywords": sort_array(shared_keywords),
    }


def match_single_resume(job_sets: DataFrame, resume_set: DataFrame) -> DataFrame:
    """Score every job against the single resume in `resume_set`; return no rows if it is empty."""
    resume = resume_set.select(struct("resume_id", "keywords")).scalar()
    pairs = job_sets.withColumn("resume", resume).filter(col("resume").isNotNull())
    return pairs.withColumns(overlap_columns("keywords", "resume.keywords")).select(
        "job_id",
        "resume.resume_id",
        size("keywords").alias("job_keywords"),
        "shared",
        "match_score",
    )


def find_top_jobs(
    documents: DataFrame, limit: int = MATCHES_PER_RESUME, max_rests: int | None = None
) -> DataFrame:
    """Return each resume's top jobs by score, then by id, ranked from 1 in `match_rank`."""
    if max_rests is None:
        pairs = find_top_pairs(documents, limit)
    else:
        pairs = _top_pairs_by_groups(documents, limit, max_rests)
    return _scored(_rank_matches(pairs, limit), documents)


def _rank_matches(pairs: DataFrame, limit: int) -> DataFrame:
    pairs = pairs.groupBy("resume_id", "job_id").agg(
        F.max("match_score").alias("match_score")
    )
    by_score = [desc("match_score"), "job_id"]
    return top_per_group(pairs, ["resume_id"], by_score, limit, "match_rank")


def _top_pairs_by_groups(documents: DataFrame, limit: int, max_rests: int) -> DataFrame:
    entries, _ = group_entries(documents, max_rests)
    # Among jobs with the same suffix, those with fewer keywords score higher against every resume.
    jobs = top_per_group(
        entries.filter("is_job"),
        ["group", "rest"],
        ["keyword_count", "id"],
        limit,
        "place",
    ).selectExpr("group", "rest AS job_rest", "id AS job_id", "keyword_count")
    resumes = entries.filter("NOT is_job").selectExpr(
        "group", "rest", "id AS resume_id"
    )

    overlap_size = size("group") + size(array_intersect("job_rest", "rest"))
    by_score = [desc("match_score"), "job_id"]
    candidates = skew_join(
        jobs, resumes.select("group", "rest").distinct(), "group"
    ).select(
        "group",
        "rest",
        "job_id",
        (overlap_size / col("keyword_count")).alias("match_score"),
    )
    # A group never overestimates a score, so each true top match is a top match in some group.
    top_in_group = top_per_group(
        candidates, ["group", "rest"], by_score, limit, "place"
    )
    return skew_join(top_in_group, resumes, ["group", "rest"])


def approx_top_jobs(
    documents: DataFrame, limit: int = MATCHES_PER_RESUME, effort: float = 0.3
) -> DataFrame:
    """Return each resume's top jobs with exact scores, breaking ties arbitrarily.

    For each keyword, the distinct job keyword sets containing it are ranked by expected score
    against a resume with that keyword, based on how many resumes have each of their other keywords.
    A resume is first compared with the top `effort * limit * jobs ** 0.25` sets for each of its
    keywords. If a pruned set could still outscore its lowest-ranked match, the resume falls back
    to `find_top_jobs`, so `effort` only shifts work between the two passes.
    """
    jobs = documents.filter("is_job").select(
        "id", sort_array("keywords").alias("keywords")
    )
    # Jobs with identical keywords have identical scores, so only the first `limit` are needed.
    keyword_sets = top_per_group(jobs, ["keywords"], ["id"], limit, "place").groupBy(
        "keywords"
    )
    keyword_sets = keyword_sets.agg(
        F.min("id").alias("set_id"), collect_list("id").alias("job_ids")
    )
    keyword_sets = materialize(keyword_sets, "keyword-sets")
    resumes = documents.filter("NOT is_job").selectExpr("id AS resume_id", "keywords")
    resumes = resumes.select("resume_id", explode("keywords").alias("keyword"))
    job_count, document_count = documents.agg(count_if("is_job"), count("*")).first()
    keyword_probs = resumes.groupBy("keyword").agg(
        (count("*") / max(document_count - job_count, 1)).alias("p")
    )
    set_keywords = keyword_sets.select("set_id", size("keywords"), explode("keywords"))
    set_keywords = (
        set_keywords.toDF("set_id", "size", "keyword")
        .join(keyword_probs, "keyword", "left")
        .fillna({"p": 0})
    )
    # Drop keywords that appear in no resume, as they can't contribute. A plain filter would make
    # this an inner join, where Spark underestimates the exploded side and might broadcast it.
    set_keywords = (
        with_columns_no_pushdown(set_keywords, asked=col("p") > 0)
        .filter("asked")
        .drop("asked")
    )
    other_probs_sum = F.sum("p").over(Window.partitionBy("set_id")) - col("p")
    set_keywords = set_keywords.withColumn(
        "expected", floor((1 + other_probs_sum) / col("size") * 1e6 + 0.5)
    )

    sets_per_keyword = max(limit, math.ceil(effort * limit * job_count**0.25))
    by_expected_score = [desc("expected"), "set_id"]
    top_sets = top_per_group(
        set_keywords, ["keyword"], by_expected_score, sets_per_keyword, "place"
    )
    top_sets = materialize(top_sets.select("keyword", "set_id"), "leading-sets")
    index_keywords = top_sets.groupBy("set_id").agg(
        collect_list("keyword").alias("leads")
    )
    candidate_jobs = keyword_sets.join(index_keywords, "set_id").select(
        lit(True).alias("is_job"), explode("job_ids").alias("id"), "keywords", "leads"
    )
    candidate_documents = candidate_jobs.unionByName(
        documents.filter("NOT is_job"), allowMissingColumns=True
    )
    pairs = find_top_pairs(
        materialize(candidate_documents, "offers"), limit, through="leads"
    )
    by_score = [desc("match_score"), "job_id"]
    scored = _scored(
        _rank_matches(pairs, limit).select("resume_id", "job_id"), documents
    )
    initial_matches = top_per_group(
        scored, ["resume_id"], by_score, limit, "match_rank"
    )
    initial_matches = materialize(initial_matches, "first-matches")

    cutoff_scores = initial_matches.filter(col("match_rank") == limit).select(
        "resume_id", "match_score"
    )
    bounds = _score_upper_bounds(
        resumes, set_keywords.join(top_sets, ["keyword", "set_id"], "left_anti")
    )
    fallback_ids = bounds.join(cutoff_scores, "resume_id", "left").filter(
        "coalesce(match_score, 0) < bound"
    )
    fallback_ids = materialize(fallback_ids.select("resume_id"), "unsure-resumes")
    fallback_resumes = documents.filter("NOT is_job").join(
        fallback_ids.toDF("id"), "id", "left_semi"
    )
    exact_matches = find_top_jobs(
        documents.filter("is_job").unionByName(fallback_resumes), limit
    )
    return initial_matches.join(fallback_ids, "resume_id", "left_anti").unionByName(
        exact_matches
    )


def _score_upper_bounds(resumes: DataFrame, pruned_sets: DataFrame) -> DataFrame:
    """Compute each resume's upper `bound` on the score of any set pruned for all shared keywords.

    A set that shares n keywords is at least as large as the smallest pruned set for each of
    them, and so at least as large as the nth smallest of those sizes.
    """
    min_sizes = pruned_sets.groupBy("keyword").agg(F.min("size").alias("size"))
    shared_count = row_number().over(Window.partitionBy("resume_id").orderBy("size"))
    possible_scores = resumes.join(min_sizes, "keyword").withColumn(
        "score", shared_count / col("size")
    )
    return possible_scores.groupBy("resume_id").agg(
        least(F.max("score"), lit(1.0)).alias("bound")
    )


def find_jobs_above_threshold(
    documents: DataFrame, thresholds: DataFrame, max_rests: int | None = None
) -> DataFrame:
    """Return all pairs that score strictly above their resume's `score_to_beat` in `thresholds`."""
    if max_rests is None:
        pairs = find_pairs_above_threshold(documents, thresholds).drop("match_score")
    else:
        pairs = _pairs_above_threshold_by_groups(documents, thresholds, max_rests)
    return _scored(pairs.distinct(), documents)


def _pairs_above_threshold_by_groups(
    documents: DataFrame, thresholds: DataFrame, max_rests: int
) -> DataFrame:
    """Compare equivalence classes of documents, expanding only those that exceed a threshold."""
    entries, _ = group_entries(documents, max_rests)
    job_class_key = ["group", "job_rest", "keyword_count"]
    jobs = entries.filter("is_job").withColumnsRenamed(
        {"rest": "job_rest", "id": "job_id"}
    )
    resumes = entries.filter("NOT is_job").selectExpr(
        "group", "rest", "id AS resume_id"
    )
    resumes = resumes.join(thresholds, "resume_id")
    min_thresholds = resumes.groupBy("group", "rest").agg(
        F.min("score_to_beat").alias("lowest_bar")
    )
    overlap_size = size("group") + size(array_intersect("job_rest", "rest"))
    candidates = skew_join(
        jobs.select(*job_class_key).distinct(), min_thresholds, "group"
    )
    candidates = candidates.withColumn(
        "seen", overlap_size / col("keyword_count")
    ).filter("seen > lowest_bar")
    above_threshold = skew_join(candidates, resumes, ["group", "rest"]).filter(
        "seen > score_to_beat"
    )
    return skew_join(above_threshold, jobs, job_class_key).select(
        "resume_id", "job_id", "score_to_beat"
    )


def _scored(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join both keyword arrays onto each pair and add their `overlap_columns`."""
    jobs = documents.filter("is_job").selectExpr(
        "id AS job_id", "keywords AS job_keywords"
    )
    resumes = documents.filter("NOT is_job").selectExpr(
        "id AS resume_id", "keywords AS resume_keywords"
    )
    # Hint a sort-merge join: keyword arrays compress so well that Spark might broadcast them.
    pairs = pairs.join(resumes, "resume_id").join(jobs.hint("merge"), "job_id")
    return pairs.withColumns(overlap_columns("job_keywords", "resume_keywords"))


def find_best_resumes(
    documents: DataFrame, min_score: float = GOOD_MATCH, max_rests: int | None = None
) -> DataFrame:
    """For each job with resumes scoring at least `min_score`, return their count and the best."""
    if min_score <= 0:
        raise ValueError("min_score must be above 0")
    if max_rests is not None:
        return _best_resumes_by_groups(documents, min_score, max_rests)
    per_job = aggregate_qualifying_matches(documents, min_score).groupBy("job_id")
    return per_job.agg(
        F.sum("good_resumes").alias("good_resumes"),
        min_by("resume_id", struct(-col("match_score"), "resume_id")).alias(
            "resume_id"
        ),
        F.max("match_score").alias("match_score"),
    )


def _best_resumes_by_groups(
    documents: DataFrame, min_score: float, max_rests: int
) -> DataFrame:
    entries, max_depth = group_entries(documents, max_rests)
    keyword_count = col("keyword_count")
    rounded_down = floor(keyword_count * min_score).cast("int")
    min_overlap = rounded_down + (rounded_down / keyword_count < min_score).cast("int")
    depth = size("group")
    job_class_key = ["group", "rest", "needed"]
    jobs = (
        entries.filter("is_job")
        .withColumn("needed", min_overlap)
        .filter(depth + size("rest") >= col("needed"))
    )
    resumes = (
        entries.filter("NOT is_job")
        .groupBy("group", col("rest").alias("resume_rest"))
        .agg(count("*").alias("resumes"), F.min("id").alias("resume_id"))
    )
    suffix_overlap = col("in_rests")
    weight = threshold_weight(depth, suffix_overlap, col("needed"), max_depth)
    per_class = (
        skew_join(jobs.select(*job_class_key).distinct(), resumes, "group")
        .withColumn("in_rests", size(array_intersect("rest", "resume_rest")))
        .filter(depth + suffix_overlap >= col("needed"))
        .groupBy(*job_class_key)
        .agg(
            F.sum(weight * col("resumes")).alias("good_resumes"),
            F.min(
                struct((-depth - suffix_overlap).alias("minus_shared"), "resume_id")
            ).alias("best"),
        )
    )
    per_job = (
        skew_join(jobs, per_class, job_class_key)
        .groupBy(col("id").alias("job_id"), "keyword_count")
        .agg(F.sum("good_resumes").alias("good_resumes"), F.min("best").alias("best"))
    )
    score = (-col("best.minus_shared") / keyword_count).alias("match_score")
    return per_job.select("job_id", "good_resumes", "best.resume_id", score)


def find_keyword_gaps(matches: DataFrame, limit: int = 5) -> DataFrame:
    """Return each resume's most frequently missing keywords across its `find_top_jobs` matches."""
    missing_keyword = explode(array_except("job_keywords", "resume_keywords")).alias(
        "keyword"
    )
    missing_counts = (
        matches.select("resume_id", missing_keyword)
        .groupBy("resume_id", "keyword")
        .agg(count("*").alias("job_count"))
    )
    by_job_count = [desc("job_count"), "keyword"]
    gaps = top_per_group(missing_counts, ["resume_id"], by_job_count, limit, "gap_rank")
    return gaps.select("resume_id", "gap_rank", "keyword", "job_count")
