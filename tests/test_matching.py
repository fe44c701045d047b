"""Tests that compare keyword matching with a brute-force reference that scores every pair."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from jobloom.operators import matching, overlap, tiled_overlap, tiles
from tests.samples import collect_sorted_rows


def random_keyword_sets(count, seed):
    """Generate keyword sets with skewed frequencies, including duplicates and an empty set."""
    rng = random.Random(seed)
    words = [f"k{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    sets = [
        set(rng.choices(words, weights, k=rng.randint(1, 14))) for _ in range(count)
    ]
    return dict(enumerate([*sets, *[sets[0]] * (count // 2), set(), {f"only{seed}"}]))


JOBS = random_keyword_sets(200, seed=1)
RESUMES = random_keyword_sets(40, seed=2)
EXPECTED_SCORES = {
    (resume_id, job_id): len(job & resume) / len(job)
    for job_id, job in JOBS.items()
    for resume_id, resume in RESUMES.items()
    if job & resume
}


def brute_force_top_jobs(resume_id, limit):
    candidates = [
        (-score, job_id)
        for (pair_resume_id, job_id), score in EXPECTED_SCORES.items()
        if pair_resume_id == resume_id
    ]
    return [job_id for _, job_id in sorted(candidates)[:limit]]


@pytest.fixture(scope="module")
def documents(frame):
    return frame(
        "is_job boolean, id bigint, keywords array<string>",
        *((True, job_id, sorted(words)) for job_id, words in JOBS.items()),
        *((False, resume_id, sorted(words)) for resume_id, words in RESUMES.items()),
    )


@pytest.mark.parametrize(
    "max_rests", [overlap.MAX_SUFFIXES, 2], ids=["unsplit", "split"]
)
def test_top_jobs_match_brute_force(documents, max_rests):
    matches = matching.find_top_jobs(documents, limit=5, max_rests=max_rests)
    assert collect_sorted_rows(
        matches, "resume_id", "match_rank", "job_id", "match_score", "shared_keywords"
    ) == [
        (
            resume_id,
            rank,
            job_id,
            EXPECTED_SCORES[resume_id, job_id],
            sorted(JOBS[job_id] & words),
        )
        for resume_id, words in RESUMES.items()
        for rank, job_id in enumerate(brute_force_top_jobs(resume_id, 5), start=1)
    ]


@pytest.mark.parametrize(
    ("min_score", "max_rests"), [(0.2, overlap.MAX_SUFFIXES), (0.2, 2), (0.7, 3)]
)
def test_qualifying_resume_counts_match_brute_force(documents, min_score, max_rests):
    matches_by_job = {}
    for (resume_id, job_id), score in EXPECTED_SCORES.items():
        if score >= min_score:
            matches_by_job.setdefault(job_id, []).append((-score, resume_id))
    expected_rows = [
        (job_id, len(matches), min(matches)[1], -min(matches)[0])
        for job_id, matches in sorted(matches_by_job.items())
    ]
    assert (
        collect_sorted_rows(matching.find_best_resumes(documents, min_score, max_rests))
        == expected_rows
    )


def test_no_group_exceeds_suffix_limit_on_both_sides(documents):
    entries, depth = overlap.group_entries(documents, max_rests=4)
    suffix_counts = entries.groupBy("group", "is_job").agg(
        count_distinct("rest").alias("rests")
    )
    groups = suffix_counts.groupBy("group").agg(
        F.min("rests").alias("rests"), F.count("*").alias("sides")
    )
    assert depth > 1
    assert groups.filter("sides = 2 AND rests > 4").isEmpty()


def test_approx_top_jobs_have_exact_scores_and_high_recall(documents):
    matches = matching.approx_top_jobs(documents, limit=5, effort=1)
    rows = collect_sorted_rows(matches, "resume_id", "job_id", "match_score")
    assert all(
        score == EXPECTED_SCORES[resume_id, job_id] for resume_id, job_id, score in rows
    )
    top_jobs = {resume_id: brute_force_top_jobs(resume_id, 5) for resume_id in RESUMES}
    hits = sum(
        score >= EXPECTED_SCORES[resume_id, top_jobs[resume_id][-1]]
        for resume_id, _, score in rows
    )
    assert hits >= 0.9 * sum(map(len, top_jobs.values()))


def test_approx_top_jobs_are_found_despite_duplicates_and_higher_priority_candidates(
    frame,
):
    jobs = [*[["a", "x"], ["b", "x"]] * 20, ["a", "b"], ["c", "d"], ["e"], ["e"], ["e"]]
    jobs += [[rare, common] for rare in "cd" for common in "xyz"]
    resumes = [["a", "b"], ["c", "d"], ["e"], *[["x", "y", "z"]] * 5]
    documents = frame(
        "is_job boolean, id bigint, keywords array<string>",
        *((True, job_id, words) for job_id, words in enumerate(jobs)),
        *((False, resume_id, words) for resume_id, words in enumerate(resumes)),
    )
    assert collect_sorted_rows(
        matching.approx_top_jobs(documents, limit=2), "resume_id", "match_score"
    ) == [
        (resume_id, score)
        for resume_id, words in enumerate(resumes)
        for score in sorted(len({*job} & {*words}) / len(job) for job in jobs)[-2:]
    ]


@pytest.mark.parametrize(
    "max_rests", [overlap.MAX_SUFFIXES, 2], ids=["unsplit", "split"]
)
def test_finds_all_jobs_above_per_resume_threshold(documents, frame, max_rests):
    thresholds = {resume_id: resume_id % 4 / 4 for resume_id in RESUMES}
    thresholds_df = frame("resume_id bigint, score_to_beat double", *thresholds.items())
    assert collect_sorted_rows(
        matching.find_jobs_above_threshold(documents, thresholds_df, max_rests),
        "resume_id",
        "job_id",
    ) == sorted(
        pair for pair, score in EXPECTED_SCORES.items() if score > thresholds[pair[0]]
    )


def test_no_matches_when_either_side_is_empty(documents):
    assert matching.find_top_jobs(documents.filter("is_job")).isEmpty()
    assert matching.find_best_resumes(documents.filter("NOT is_job")).isEmpty()


def test_single_resume_is_scored_against_every_job(frame):
    keyword_lists = [["data", "sql"], ["data engineer"], []]
    jobs = frame(
        "job_id bigint, keywords array<string>", *enumerate(keyword_lists, start=1)
    )
    schema = "resume_id bigint, keywords array<string>"
    assert collect_sorted_rows(
        matching.match_single_resume(jobs, frame(schema, (7, ["data"])))
    ) == [
        (1, 7, 2, 1, 0.5),
        (2, 7, 1, 0, 0.0),
        (3, 7, 0, 0, 0.0),
    ]
    assert collect_sorted_rows(
        matching.match_single_resume(jobs, frame(schema, (7, []))), "match_score"
    ) == [0, 0, 0]
    assert matching.match_single_resume(jobs, frame(schema)).isEmpty()


@pytest.fixture
def small_tiles(monkeypatch):
    """Split both sides into several blocks; fail if documents are replicated by keyword group."""
    monkeypatch.setattr(tiled_overlap, "TILE_SIZE", 50)
    monkeypatch.setattr(
        matching, "group_entries", lambda *_: pytest.fail("groups were formed")
    )


def test_each_pair_is_assigned_to_one_tile_of_bounded_size(documents):
    ids_by_tile = {}
    for tile, is_job, doc_id in collect_sorted_rows(
        tiles.assign_tiles(documents, 50).documents, "tile", "is_job", "id"
    ):
        ids_by_tile.setdefault(tile, ([], []))[is_job].append(doc_id)
    pairs = [
        (resume, job)
        for resumes, jobs in ids_by_tile.values()
        for resume in resumes
        for job in jobs
    ]
    assert sorted(pairs) == [(resume, job) for resume in RESUMES for job in JOBS]
    assert max(len(side) for sides in ids_by_tile.values() for side in sides) < 75


def test_finds_jobs_above_threshold_across_tiles(documents, frame, small_tiles):
    thresholds = {resume_id: resume_id % 8 / 5 - 0.2 for resume_id in RESUMES}
    thresholds_df = frame("resume_id bigint, score_to_beat double", *thresholds.items())
    assert collect_sorted_rows(
        matching.find_jobs_above_threshold(documents, thresholds_df),
        "resume_id",
        "job_id",
    ) == sorted(
        pair for pair, score in EXPECTED_SCORES.items() if score > thresholds[pair[0]]
    )


@pytest.mark.parametrize("limit", [1, 20])
def test_top_jobs_are_merged_across_tiles(documents, small_tiles, limit):
    assert collect_sorted_rows(
        matching.find_top_jobs(documents, limit), "resume_id", "match_rank", "job_id"
    ) == [
        (resume_id, rank, job_id)
        for resume_id in RESUMES
        for rank, job_id in enumerate(brute_force_top_jobs(resume_id, limit), start=1)
    ]


def test_large_overlap_counts_do_not_overflow(frame):
    words = [f"k{i}" for i in range(300)]
    rows = [(True, 1, ["k0", "other"]), (True, 2, words), (False, 1, words[:260])]
    documents = frame("is_job boolean, id bigint, keywords array<string>", *rows)
    assert collect_sorted_rows(
        matching.find_top_jobs(documents, limit=1), "job_id", "shared"
    ) == [(2, 260)]


def test_keyword_gaps_do_not_require_keyword_groups(documents, small_tiles):
    expected_rows = []
    for resume_id, words in RESUMES.items():
        missing_counts = Counter(
            word
            for job in brute_force_top_jobs(resume_id, 10)
            for word in JOBS[job] - words
        )
        gaps = sorted(missing_counts.items(), key=lambda gap: (-gap[1], gap[0]))[:5]
        expected_rows += [
            (resume_id, rank, *gap) for rank, gap in enumerate(gaps, start=1)
        ]
    assert (
        collect_sorted_rows(
            matching.find_keyword_gaps(matching.find_top_jobs(documents))
        )
        == expected_rows
    )


@pytest.mark.parametrize("min_score", [0.2, 1.0])
def test_qualifying_resumes_are_aggregated_across_tiles(
    documents, small_tiles, min_score
):
    matches_by_job = {}
    for (resume_id, job_id), score in EXPECTED_SCORES.items():
        if score >= min_score:
            matches_by_job.setdefault(job_id, []).append((-score, resume_id))
    expected_rows = [
        (job_id, len(matches), min(matches)[1], -min(matches)[0])
        for job_id, matches in sorted(matches_by_job.items())
    ]
    assert (
        collect_sorted_rows(matching.find_best_resumes(documents, min_score))
        == expected_rows
    )


def test_approx_top_jobs_fetch_keyword_lists_only_for_selected_pairs(
    documents, monkeypatch
):
    pair_counts = []
    original_scored = matching._scored

    def spy_scored(pairs, documents):
        pair_counts.append(pairs.count())
        return original_scored(pairs, documents)

    monkeypatch.setattr(matching, "_scored", spy_scored)
    matches = matching.approx_top_jobs(documents, limit=3, effort=2)
    assert collect_sorted_rows(matches, "resume_id", "match_score") == sorted(
        (resume, EXPECTED_SCORES[resume, job])
        for resume in RESUMES
        for job in brute_force_top_jobs(resume, 3)
    )
    assert max(pair_counts) <= 3 * len(RESUMES)
