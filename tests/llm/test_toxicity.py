"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm import deobfuscation, queries
from jobloom.llm.corpus import in_fold
from jobloom.llm.deobfuscation import encode_character_ngrams, deobfuscate_texts
from jobloom.llm.toxicity import (
    fit_toxicity_model,
    extract_hashed_features,
    toxicity_score,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS
from tests.samples import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "5TUP1D!": "stupid!",
    "tr@$h": "trash",
    "l o s e r, the": "loser, the",
    "the m.o.r.o.n": "the moron",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "the stu pid clown": "the stupid clown",
    "stu - pid": "stupid",
    "stuuuuuupid": "stupid",
    "c-l-0-w-n": "clown",
    "p4theeetic": "pathetic",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "in 2024, $15 | the end!!": "in 2024, $15 | the end!!",
    "": "",
}


@pytest.fixture(scope="module")
def documents(spark, large_data_dir):
    return queries.read_table(spark, large_data_dir, "documents")


@pytest.fixture(scope="module")
def model(spark, documents, large_data_dir):
    labels = queries.read_table(spark, large_data_dir, "labels")
    return fit_toxicity_model(documents, labels.where(~in_fold(5, 0)))


def test_restores_obfuscated_text(model):
    restored = deobfuscate_texts(
        pa.array(list(OBFUSCATION_CASES)), model.character_costs
    )
    assert dict(zip(OBFUSCATION_CASES, restored.to_pylist())) == OBFUSCATION_CASES


def test_deobfuscation_rarely_changes_plain_text(model, documents):
    words = " ".join(row.text for row in documents.take(300)).lower().split()
    restored = deobfuscate_texts(pa.array(words), model.character_costs).to_pylist()
    assert np.mean(np.array(words) == restored) > 0.99


def test_deobfuscation_preserves_word_boundaries_in_plain_text(model, documents):
    text = " ".join(row.text for row in documents.take(300))
    (restored,) = deobfuscate_texts(pa.array([text]), model.character_costs).to_pylist()
    assert len(restored.split()) > 0.999 * len(text.split())


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(2)
    costs = model.character_costs
    for _ in range(60):
        text = "".join(rng.choices("st1.0o!", k=7))
        codes, _ = deobfuscation._to_code_points(pa.array([text]))
        positions, outputs, channel_costs = deobfuscation._build_lattice(
            codes, deobfuscation._KINDS[codes]
        )
        min_costs = {}
        for arc_choices in product(
            *(np.flatnonzero(row < 10_000) for row in channel_costs)
        ):
            path, arcs = codes.copy(), (
                np.arange(len(positions)),
                np.array(arc_choices, int),
            )
            path[positions] = outputs[arcs]
            decoded = "".join(chr(code) for code in path if code < 128).strip("\n")
            cost = (
                channel_costs[arcs].sum()
                + costs[encode_character_ngrams(pa.array([decoded]))].sum()
            )
            min_costs[decoded] = min(cost, min_costs.get(decoded, cost))
        assert min_costs[deobfuscate_texts(pa.array([text]), costs)[0].as_py()] == min(
            min_costs.values()
        )


def test_obfuscated_insults_score_like_plain_ones_even_after_long_text(model, corpus):
    texts_df = corpus(
        "Idiot, a moron", "“1d10t”, a m0r0n…", f"{LONG_TEXT} 1d10t, m o r o n", "A"
    )
    scores = collect_sorted_rows(
        texts_df.select("doc_id", toxicity_score(texts_df, model).alias("score"))
    )
    plain_score, obfuscated_score, long_text_score, clean_score = (
        score for _, score in scores
    )
    assert plain_score == obfuscated_score > 0.5 > clean_score and long_text_score > 0.5


def test_extracts_word_prefix_features_from_passage_regardless_of_text_length():
    passage = "moronic moronish"
    separated_text = f"moronic {LONG_TEXT} moronish"
    texts = [
        passage,
        f"{LONG_TEXT} {passage} {LONG_TEXT}",
        separated_text,
        "moronic",
        "moronish",
    ]
    features, offsets = extract_hashed_features(pa.array(texts))
    standalone, embedded, separated, first_word, second_word = map(
        set, np.split(features, offsets[1:-1])
    )
    prefix_features = standalone - first_word - second_word
    assert (
        prefix_features
        and prefix_features <= embedded
        and not prefix_features & separated
    )


def test_classifies_held_out_documents_accurately(spark, large_data_dir):
    labels = queries.read_table(spark, large_data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    flagged_rates = scored_df.toPandas().groupby("toxic").predicted.mean()
    assert flagged_rates[1] >= 0.88 and flagged_rates[0] <= 0.01


def test_scores_all_edge_case_rows(odd_documents, frame):
    labels = frame(
        LABELS_SCHEMA, (5, 1), (5, 0), (4, 0), (1, None), (None, 1), (404, 1)
    )
    score_col = toxicity_score(odd_documents, fit_toxicity_model(odd_documents, labels))
    scores = collect_sorted_rows(odd_documents.withColumn("score", score_col), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


def test_flags_nothing_without_toxic_examples(corpus, frame):
    model = fit_toxicity_model(corpus(), frame(LABELS_SCHEMA))
    texts_df = corpus("1d10t " + "a1" * 5000, None)
    assert texts_df.where(toxicity_score(texts_df, model) < 0.5).count() == 2
    assert corpus().where(toxicity_score(texts_df, model) < 0.5).isEmpty()


def test_scores_text_with_invalid_utf8(spark, model):
    # Deliberately corrupted text.
    texts_df = spark.sql(
        "SELECT 'idiot ' || CAST(X'FFC3' AS STRING) || ' moron' AS text"
    )
    assert texts_df.where(toxicity_score(texts_df, model) > 0.5).count() == 1
