"""Tests for the ML models, including their accuracy on holdout data."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from jobloom.learning import (
    families,
    models,
    neighbours,
    predictions,
    semantic,
    vectors,
)
from jobloom.queries import keywords_sql, learning, matching, postings_sql
from jobloom.schemas import DESCRIPTIONS, GAZETTEER, JOBS, RESUMES
from jobloom.sources.inputs import read_input
from tests.comparing import create_duckdb_connection
from tests.samples import day, make_description, make_job, collect_sorted_rows

KEYWORDS_BY_ROLE = {
    "Data Engineer": "spark kafka flink parquet warehouse streaming python scala".split(),
    "Baker": "dough oven yeast pastry sourdough flour croissant icing".split(),
    "Nurse": "ward triage patient dosage clinic bandage shift vitals".split(),
}


def area_under_curve(scored: pd.DataFrame) -> float:
    scored = scored.dropna(subset="label")
    is_positive = scored.label.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    rank_sum = scored.probability.rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.fixture(scope="module")
def trades(frame):
    """Build synthetic jobs for three roles, one per day. The last has a null description."""
    rng = random.Random(4)
    titles = [rng.choice(list(KEYWORDS_BY_ROLE)) for _ in range(91)]
    texts = [
        " ".join(rng.sample(KEYWORDS_BY_ROLE[title], 3)) for title in titles[:-1]
    ] + [None]
    jobs = (
        make_job(i, title=title, description_path=str(i), published_date=day(i))
        for i, title in enumerate(titles)
    )
    descriptions = (make_description(str(i), text) for i, text in enumerate(texts))
    return frame(JOBS, *jobs), frame(DESCRIPTIONS, *descriptions), titles, texts


JOBS_WITH_DESCRIPTION_SQL = "FROM jobs JOIN job_descriptions USING (description_path) WHERE description_path <> ''"
HOLDOUT_PREDICATE = "(published_date < '2024-12-01' AND label IS NOT NULL) IS NOT TRUE"
ROLE_LABELS_SQL = f"SELECT id, {postings_sql.first_matching_role_sql()} IS NOT NULL AS label {JOBS_WITH_DESCRIPTION_SQL} AND {HOLDOUT_PREDICATE}"
EMPLOYMENT_LABELS_SQL = f"""
    SELECT id, if(employment_type IN ('IDK', ''), NULL, employment_type = 'FT') AS label
    {JOBS_WITH_DESCRIPTION_SQL} AND {HOLDOUT_PREDICATE}"""
RESPONSE_LABELS_SQL = """
    SELECT a.id, lower(trim(status)) <> 'rejected' FROM applications a JOIN jobs j ON j.id = job_id
    WHERE lower(trim(status)) IN ('interview', 'offer', 'rejected')
      AND (applied_date < '2024-12-01') IS NOT TRUE"""


@pytest.mark.parametrize(
    ("query", "labels", "floor"),
    [
        (learning.learn_role_from_description, ROLE_LABELS_SQL, 0.8),
        (learning.learn_employment_type, EMPLOYMENT_LABELS_SQL, 0.8),
        (learning.learn_application_response, RESPONSE_LABELS_SQL, 0.63),
    ],
    ids=["role", "employment", "response"],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, large_data_dir, query, labels, floor
):
    scored = query(spark, large_data_dir).toPandas()
    actual_labels = Counter(zip(scored.iloc[:, 0], scored.label))
    assert actual_labels == Counter(
        create_duckdb_connection(large_data_dir).sql(labels).fetchall()
    )
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored) >= floor


def test_fit_logs_when_max_iterations_is_reached(trades, caplog):
    settings = models.ModelSettings(max_iterations=1, tolerance=0)
    predictions.predict_role(*trades[:2], day(60), settings=settings)
    assert "limit of 1 iterations" in caplog.text


def test_pay_estimates_beat_median_baseline(spark, large_data_dir):
    train_filter = (
        "compensation BETWEEN 10000 AND 1000000 AND published_date < '2024-12-01'"
    )
    aggregates = f"median(compensation) FILTER ({train_filter}), count_if(({train_filter}) IS NOT TRUE)"
    ((median, holdout_count),) = (
        create_duckdb_connection(large_data_dir)
        .sql(f"SELECT {aggregates} FROM jobs")
        .fetchall()
    )
    estimates = learning.learn_compensation(spark, large_data_dir).toPandas()
    assert (
        len(estimates) == holdout_count
        and estimates.predicted_pay.between(1e4, 1e6).all()
    )
    mae = (estimates.known_pay - estimates.predicted_pay).abs().mean()
    assert mae <= 0.7 * (estimates.known_pay - median).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(trades):
    jobs, descriptions, *_ = trades
    holdout = jobs.where("id >= 60").withColumn("title", jobs.id.cast("string"))
    relabeled_jobs = jobs.where("id < 60").union(holdout)
    original_scores, relabeled_scores = (
        dict(
            collect_sorted_rows(
                predictions.predict_role(df, descriptions, day(60)),
                "job_id",
                "probability",
            )
        )
        for df in (jobs, relabeled_jobs)
    )
    assert list(original_scores) == list(range(60, 91))
    assert original_scores == pytest.approx(relabeled_scores)


def test_models_predict_constants_for_degenerate_training_data(frame, trades):
    jobs, descriptions, *_ = trades
    assert set(
        collect_sorted_rows(
            predictions.predict_full_time(jobs, descriptions, day(60)), "probability"
        )
    ) == {0.5}
    single_class = predictions.predict_role(
        jobs, descriptions, day(60), roles=["astronaut"]
    )
    assert set(collect_sorted_rows(single_class, "probability", "predicted")) == {
        (0, False)
    }
    pay = collect_sorted_rows(
        predictions.predict_pay(jobs, frame(GAZETTEER), day(60)), "predicted_pay"
    )
    assert pay == pytest.approx([100_000] * 91)


def test_large_vocabulary_has_no_term_collisions(frame):
    # Document n contains 90,000 consecutive synthetic terms, starting at 30,000 * n.
    doc_terms = [range(30_000 * i, 30_000 * i + 90_000) for i in range(8)]
    texts = (" ".join(f"term{term}" for term in terms) for terms in doc_terms)
    term_vectors = vectors.build_term_vectors(
        frame("id int, text string", *enumerate(texts)), ["id"], "text", 1
    )
    doc_freq = Counter(term for terms in doc_terms for term in terms)
    terms_by_id = term_vectors.vocabulary.toPandas().set_index("term_id").term
    assert len(terms_by_id) == len(doc_freq) == 300_000
    for row in term_vectors.documents.collect():
        terms = [int(name.removeprefix("term")) for name in terms_by_id[row.term_ids]]
        weights = np.array([math.log(8 / doc_freq[term]) for term in terms])
        assert sorted(terms) == list(doc_terms[row.id])
        assert np.allclose(row["values"], weights / np.linalg.norm(weights))


def test_clusters_are_compact_on_exact_idf_vectors(spark, data_dir, expected):
    clusters = dict(learning.cluster_descriptions(spark, data_dir).collect())
    term_stats = expected(keywords_sql.TERM_STATISTICS).to_pandas()
    doc_freq = term_stats.groupby("term").term.transform("size")
    term_stats["weight"] = np.log(len(clusters) / doc_freq)
    term_stats = term_stats[doc_freq.between(5, len(clusters) - 1)]
    matrix = term_stats.pivot(
        index="description_path", columns="term", values="weight"
    ).fillna(0)
    assert set(matrix.index) == {
        path for path, cluster in clusters.items() if cluster is not None
    }

    points = matrix.to_numpy() / np.linalg.norm(matrix, axis=1, keepdims=True)
    cluster_ids, assignments = np.unique(
        [clusters[path] for path in matrix.index], return_inverse=True
    )
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    assert len(cluster_ids) >= 10 and set(cluster_ids) <= set(range(12))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9
    assert distances[
        np.arange(len(assignments)), assignments
    ].sum() <= 0.97 * points.var(axis=0).sum() * len(assignments)


def test_family_summaries_include_size_and_top_terms(store, trades):
    settings = families.FamilySettings(families=3)
    sizes = Counter(
        collect_sorted_rows(
            families.cluster_job_families(store, trades[1], settings), "cluster"
        )
    )
    summaries = collect_sorted_rows(store.read(families.JOB_FAMILIES))
    assert sizes.pop(None) == 1
    assert {cluster: size for cluster, size, _ in summaries} == sizes
    words = {word for vocabulary in KEYWORDS_BY_ROLE.values() for word in vocabulary}
    assert all(terms and set(terms) <= words for *_, terms in summaries)


def test_clustering_above_max_spread_is_retried_and_logged(store, trades, caplog):
    settings = families.FamilySettings(
        families=2, max_iterations=1, max_spread=0.01, attempts=2
    )
    families.cluster_job_families(store, trades[1], settings)
    assert (
        caplog.text.count("limit of 1 iterations") == 2
        and "spread of 0.01" in caplog.text
    )


def test_descriptions_without_common_terms_have_no_family(store, frame):
    descriptions = frame(
        DESCRIPTIONS, make_description("a", "unique words"), make_description("b", None)
    )
    assert collect_sorted_rows(families.cluster_job_families(store, descriptions)) == [
        ("a", None),
        ("b", None),
    ]


def test_related_skills_match_without_shared_terms(frame, trades):
    jobs, descriptions, titles, texts = trades
    resumes = frame(
        RESUMES, (1, day(0), "Yeast!"), (2, day(0), "kafka"), (3, day(0), None)
    )
    matches = collect_sorted_rows(
        semantic.find_semantic_matches(jobs, descriptions, resumes, limit=18)
    )
    matched_roles = {(resume_id, titles[job_id]) for resume_id, _, job_id, _ in matches}
    assert len(matches) == 36 and matched_roles == {(1, "Baker"), (2, "Data Engineer")}
    assert any(
        "yeast" not in texts[job_id]
        for resume_id, _, job_id, _ in matches
        if resume_id == 1
    )


def test_semantic_matches_are_empty_without_jobs(frame, trades):
    resumes = frame(RESUMES, (1, day(0), "yeast"))
    assert semantic.find_semantic_matches(frame(JOBS), trades[1], resumes).isEmpty()


def assert_neighbours_match_brute_force(embeddings, limit):
    pdf = embeddings.toPandas().sort_values("id")
    jobs, resumes = pdf[pdf.is_job], pdf[~pdf.is_job]
    similarity = (
        np.stack(resumes.embedding).astype(float) @ np.stack(jobs.embedding).T
    ).round(6)
    nearest = jobs.id.to_numpy()[
        np.argsort(-similarity, axis=1, kind="stable")[:, :limit]
    ]
    assert collect_sorted_rows(
        neighbours.find_nearest_jobs(embeddings, limit),
        "resume_id",
        "match_rank",
        "job_id",
    ) == [
        (resume_id, rank, job_id)
        for resume_id, job_ids in zip(resumes.id, nearest)
        for rank, job_id in enumerate(job_ids, start=1)
    ]


def test_tiled_neighbour_search_is_exact_with_duplicate_embeddings(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_SIZE", 16)
    points = np.random.default_rng(1).standard_normal((1550, 4)).astype(np.float32)
    points[1000:1501] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings = frame(
        "is_job boolean, id bigint, embedding array<float>",
        *((i < 1500, i, point.tolist()) for i, point in enumerate(points)),
    )
    assert_neighbours_match_brute_force(embeddings, limit=5)


def test_neighbour_search_is_exact_with_learned_embeddings(spark, large_data_dir):
    tables = (
        read_input(spark, large_data_dir, table)
        for table in (JOBS, DESCRIPTIONS, RESUMES)
    )
    assert_neighbours_match_brute_force(semantic.embed(*tables), limit=10)


def test_semantic_matches_favour_role_mentioned_in_resume(spark, data_dir, expected):
    matches = matching.semantic_resume_matches(spark, data_dir).toPandas()
    titles = (
        expected("SELECT id, lower(title) AS text FROM jobs")
        .to_pandas()
        .set_index("id")
        .text
    )
    texts = expected(
        "SELECT resume_id, lower(resume_text) AS text FROM resumes"
    ).to_pandas()
    scientist_resume_ids = texts.resume_id[
        texts.text.str.contains("data scientist", na=False)
    ]
    matched_titles = titles[
        matches.job_id[matches.resume_id.isin(scientist_resume_ids)]
    ]
    assert (
        matched_titles.str.contains("scientist").mean()
        > 3 * titles.str.contains("scientist").mean()
    )


def test_resume_replication_is_bounded_when_pruning_is_ineffective(
    spark, frame, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    points = np.random.default_rng(2).standard_normal((6300, 48)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings = frame(
        "is_job boolean, id bigint, embedding array<float>",
        *((i < 6000, i, point.tolist()) for i, point in enumerate(points)),
    )
    grouped_data_cls = type(embeddings.groupBy())
    row_counts = []
    apply_in_arrow = grouped_data_cls.applyInArrow

    def spy_apply_in_arrow(groups, *args):
        row_counts.append(sum(group["count"] for group in groups.count().collect()))
        return apply_in_arrow(groups, *args)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", spy_apply_in_arrow)
    assert_neighbours_match_brute_force(embeddings, limit=10)
    assert sum(row_counts) <= 6000 + 300 * cores


def test_mapping_cached_vectors_does_not_shuffle_documents(frame, monkeypatch):
    monkeypatch.setattr(vectors, "WORDS_PER_BLOCK", 20)
    texts = frame(
        "id int, text string", *((n, f"term{n % 5} word{n % 7}") for n in range(35))
    )
    term_vectors = vectors.build_term_vectors(texts, ["id"], "text", 1)
    ones = term_vectors.vocabulary.selectExpr("term_id", "array(1D) AS factors")
    with term_vectors.held_in_blocks() as cached:
        ids = cached.map_products(
            ones, 1, lambda block, _: block.documents.select(["id"]), "id int"
        )
        node = ids._jdf.queryExecution().executedPlan().initialPlan()
        while not node.children().isEmpty():
            assert node.nodeName() != "Exchange"
            node = node.children().head()
        assert collect_sorted_rows(ids, "id") == list(range(35))
    assert not cached.held.storageLevel.useDisk
