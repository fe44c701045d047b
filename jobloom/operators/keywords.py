"""Single-document keyword extraction based on local term statistics.

Implements YAKE (Campos et al., Information Sciences 509, 2020): a term is relevant when it occurs
early, often, capitalised, in many sentences and in few different contexts. Lower scores are better.

Documents are processed independently. The raw text is shuffled once, by document; every later
aggregation and window reuses that partitioning, so the far larger token rows are never shuffled.
All functions take any table with a unique, non-null id column and a text or HTML column.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    inline_outer,
    lead,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    shiftleft,
    size,
    sort_array,
    split,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from jobloom.functions import text
from jobloom.functions.text import STOP_WORDS
from jobloom.operators.rows import top_per_group
from jobloom.session import shuffle_partitions, estimate_partition_count

SCORE_DECIMALS = 6

# Documents are hashed into buckets (`lane`) and numbered within them. Token rows use this surrogate
# key instead of an id that may be a long path, and so also reach each sort ordered by document.
_DOCUMENT_KEY = ["doc_no", "lane"]
_HASH_BUCKET_BITS = 40
# For keyword lists, one sentinel row per document passes through all steps with a null term and the
# document id in this column. It supplies the list's id and preserves documents without keywords.
_OWNER_COLUMN = "owner"
# Sorting a task's token rows takes over a hundred times the size of its compressed text.
_TEXT_BYTES_PER_TASK = 2 << 20

# Term statistics, computed from arrays of occurrences (`seen`), sentence numbers (`held_by`) and
# `left` and `right` neighbours. Most terms occur only once, so they skip deduplication.
_TERM_STATISTICS_SQL = {
    "tf": "if(term IS NULL, NULL, bigint(size(seen)))",
    "tf_cap": "bigint(size(array_remove(seen.is_capitalised, false)))",
    "tf_acr": "bigint(size(array_remove(seen.is_acronym, false)))",
    "sentence_count": "bigint(size(held_by))",
    "median_sentence": "(held_by[(size(held_by) - 1) DIV 2] + held_by[size(held_by) DIV 2]) / 2",
    **{
        f"{side}_diversity": (
            f"if(size({side}) < 2, size({side}), size(array_distinct({side})) / size({side}))"
        )
        for side in ("left", "right")
    },
}

# Term features, computed from the term statistics and the document's `usual_tf` and `top_tf`.
_TERM_FEATURES_SQL = {
    "casing": "greatest(tf_cap, tf_acr) / (1 + ln(tf))",
    "placement": "ln(ln(3 + median_sentence))",
    "frequency": "tf / usual_tf",
    "relatedness": "1 + (left_diversity + right_diversity) * tf / top_tf",
    "spread": "sentence_count / sentences_in_doc",
}
_TERM_WEIGHT_SQL = "relatedness * placement / (casing + frequency / relatedness + spread / relatedness)"


@dataclass(frozen=True)
class KeywordSettings:
    """Extraction settings: n-gram length range, maximum score, keyword limit and stop words."""

    min_terms: int = 1
    max_terms: int = 3
    threshold: float = 0.6
    limit: int = 20
    stop_words: tuple[str, ...] = STOP_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.min_terms <= self.max_terms or self.limit < 1:
            raise ValueError(
                "keywords need 1 <= min_terms <= max_terms and a positive limit"
            )


def tokenize_sentences(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per sentence with its raw `tokens` and lowercased, non-stop-word `terms`."""
    sentences = posexplode(text.split_sentences(text.clean_html(text_col)))
    words = text.split_words(lower("spaced"))
    return (
        documents.select(id_col, sentences.alias("sentence_no", "sentence"))
        .withColumn("spaced", text.normalize_token_spacing("sentence"))
        .select(
            id_col,
            "sentence_no",
            text.split_words("spaced").alias("tokens"),
            F.filter(words, lambda word: ~text.is_stop_word(word, stop_words)).alias(
                "terms"
            ),
        )
    )


def compute_term_statistics(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute frequency, casing, position and context diversity per document and term."""
    terms = _aggregate_terms(
        _repartition_documents(documents, id_col, text_col), stop_words, "doc"
    )
    return terms.select(col("doc").alias(id_col), "term", *_TERM_STATISTICS_SQL)


def compute_term_weights(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute the five YAKE features and the resulting `weight` per document and term."""
    terms = _with_weights(
        _aggregate_terms(
            _repartition_documents(documents, id_col, text_col), stop_words, "doc"
        )
    )
    return terms.select(col("doc").alias(id_col), "term", *_TERM_FEATURES_SQL, "weight")


def extract_keyword_candidates(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Return one row per document and candidate phrase that scores within the threshold."""
    return _score_candidates(
        _repartition_documents(documents, id_col, text_col), settings, "doc"
    ).select(
        col("doc").alias(id_col),
        "keyword",
        "term_count",
        "occurrences",
        "sentence",
        "score",
    )


def extract_keywords(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    settings: KeywordSettings = KeywordSettings(),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each document's top `keywords` as a ranked array of (keyword, score, sentence).

    Ties are broken by keyword sort order. A document without keywords gets an empty array. If
    `wanted` is given, it is inner-joined with the result on `id_col`; each document it references
    is analysed only once, and unreferenced documents are skipped.
    """
    partitioned = _repartition_documents(documents, id_col, text_col, wanted)
    candidates = _score_candidates(partitioned, settings, _OWNER_COLUMN)
    # The sentinel row has a null score, so it ranks first.
    top_candidates = top_per_group(
        candidates, _DOCUMENT_KEY, ["score", "keyword"], settings.limit + 1, "rank"
    )
    entry = when(col("rank") > 1, struct("rank", "keyword", "score", "sentence"))
    keyword_lists = top_candidates.groupBy(*_DOCUMENT_KEY).agg(
        F.max(_OWNER_COLUMN).alias(id_col),
        sort_array(collect_list(entry)).alias("best"),
    )
    entries = arrays_zip("best.keyword", "best.score", "best.sentence")
    extracted = keyword_lists.select(id_col, entries.alias("keywords"))
    return extracted if wanted is None else wanted.join(extracted, id_col)


def flatten_keywords(extracted: DataFrame, id_col: str) -> DataFrame:
    """Explode to one row per keyword, ranked from 1. A document with none keeps one row of rank 0."""
    entries = extracted.select(
        id_col, posexplode_outer("keywords").alias("index", "entry")
    )
    rank = coalesce(col("index") + 1, lit(0))
    return entries.select(id_col, rank.alias("keyword_rank"), "entry.*")


def _hash_bucket(id_col: str) -> Column:
    return pmod(xxhash64(id_col), lit(1 << _HASH_BUCKET_BITS)).alias("lane")


def _repartition_documents(
    documents: DataFrame, id_col: str, text_col: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Repartition documents by hash bucket, returning `doc`, `html` and the surrogate key.

    `wanted` is joined on the bucket, so the join and the repartition share one shuffle. When both
    use the same partition count, the join runs first and may drop other documents before it.
    """
    df = documents.select(_hash_bucket(id_col), id_col, text_col).toDF(
        "lane", "doc", "html"
    )
    num_partitions = estimate_partition_count(documents, _TEXT_BYTES_PER_TASK)
    buckets = None if wanted is None else wanted.select(_hash_bucket(id_col)).distinct()
    if buckets is None:
        df = df.repartition(num_partitions, "lane")
    elif num_partitions == shuffle_partitions(documents.sparkSession):
        df = df.join(buckets, "lane").repartition(num_partitions, "lane")
    else:
        df = df.repartition(num_partitions, "lane").join(buckets, "lane")
    bucket_row_no = row_number().over(Window.partitionBy("lane").orderBy("doc"))
    return df.withColumn(
        "doc_no", shiftleft("lane", 63 - _HASH_BUCKET_BITS) + bucket_row_no
    )


def _explode_term_occurrences(
    partitioned: DataFrame, stop_words: Collection[str], with_owner: bool
) -> DataFrame:
    """Return one row per non-stop-word token, with its neighbours in the sentence."""
    sentences = expr(
        "array_append(sentences, string(NULL))" if with_owner else "sentences"
    )
    # Use outer generators: for inner ones Spark adds a filter that would repeat the tokenization.
    tokens = (
        partitioned.withColumn(
            "sentences", text.split_sentences(text.clean_html("html"))
        )
        .withColumn("sentences_in_doc", size("sentences"))
        .select("*", posexplode_outer(sentences).alias("sentence_no", "sentence"))
        .withColumn("spaced", text.normalize_token_spacing("sentence"))
        .withColumn("words", split(lower("spaced"), " "))
        .select("*", posexplode_outer(split("spaced", " ")).alias("index", "token"))
    )
    index, token = col("index"), col("token")
    # Compare null-safely, or Spark would infer a not-null filter that splits every sentence twice.
    is_term = text.is_stop_word(col("term"), stop_words).eqNullSafe(False)
    return tokens.select(
        *_DOCUMENT_KEY,
        "doc",
        when(token.isNull(), col("doc")).alias(_OWNER_COLUMN),
        "sentences_in_doc",
        "sentence_no",
        "index",
        get("words", index).alias("term"),
        coalesce(get("words", index - 1), lit("")).alias("left"),
        coalesce(get("words", index + 1), lit("")).alias("right"),
        ((index > 0) & text.is_capitalised(token)).alias("is_capitalised"),
        text.is_acronym(token).alias("is_acronym"),
    ).filter(is_term | (index.isNull() & lit(with_owner)))


def _aggregate_terms(
    partitioned: DataFrame, stop_words: Collection[str], *keep_cols: str
) -> DataFrame:
    """Return one row per document and term, with its statistics and positions (`places`)."""
    occurrence = struct(
        "sentence_no", "index", "left", "right", "is_capitalised", "is_acronym"
    )
    sentence_nos = "seen.sentence_no"
    return (
        _explode_term_occurrences(
            partitioned, stop_words, with_owner=_OWNER_COLUMN in keep_cols
        )
        .groupBy(*_DOCUMENT_KEY, "term", "sentences_in_doc", *keep_cols)
        .agg(collect_list(occurrence).alias("seen"))
        .selectExpr(
            "*",
            f"if(size(seen) < 2, {sentence_nos}, sort_array(array_distinct({sentence_nos}))) AS held_by",
            "array_remove(seen.left, '') AS left",
            "array_remove(seen.right, '') AS right",
            "arrays_zip(seen.sentence_no, seen.index) AS places",
        )
        .withColumns(
            {name: expr(formula) for name, formula in _TERM_STATISTICS_SQL.items()}
        )
    )


def _with_weights(terms: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*_DOCUMENT_KEY)
    baseline_tf = avg("tf").over(doc_window) + stddev_pop("tf").over(doc_window)
    return (
        terms.withColumns(
            {"usual_tf": baseline_tf, "top_tf": F.max("tf").over(doc_window)}
        )
        .withColumns(
            {name: expr(formula) for name, formula in _TERM_FEATURES_SQL.items()}
        )
        .withColumn("weight", expr(_TERM_WEIGHT_SQL))
    )


def _build_phrases(terms: DataFrame, settings: KeywordSettings) -> DataFrame:
    """Restore the weighted terms to text order and build n-grams from adjacent terms."""
    position_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("sentence_no", "index")
    word = struct("sentence_no", "index", "term", "tf", "weight")
    next_words = {
        f"w{n}": lead(word, n).over(position_window)
        for n in range(1, settings.max_terms)
    }
    lengths = range(settings.min_terms, settings.max_terms + 1)
    ngrams_sql = ", ".join(
        _phrase_sql(length, settings.threshold) for length in lengths
    )
    return (
        terms.select("*", inline_outer("places"))
        .withColumns({"w0": word, **next_words})
        .selectExpr("*", f"inline(array({ngrams_sql}))")
        .filter("keyword IS NOT NULL OR term IS NULL")
    )


def _phrase_sql(length: int, threshold: float) -> str:
    """Build the SQL for the n-gram of words w0, w1, ... and its single-occurrence score."""

    def join_fields(field: str, separator: str) -> str:
        return separator.join(f"w{offset}.{field}" for offset in range(length))

    last_word = f"w{length - 1}"
    is_contiguous = f"{last_word}.sentence_no = sentence_no AND {last_word}.index = index + {length - 1}"
    score = f"{join_fields('weight', ' * ')} / (1 + ({join_fields('weight', ' + ')}))"
    # A phrase can't occur more often than its rarest term; this bound prunes half of them early.
    lower_bound = f"{score} / least(tf, {join_fields('tf', ', ')})"
    may_pass = f"{lower_bound} <= double('{threshold + 10.0**-SCORE_DECIMALS}')"
    keyword = f"if({is_contiguous} AND {may_pass}, concat_ws(' ', {join_fields('term', ', ')}), NULL)"
    return (
        f"struct({keyword} AS keyword, {length} AS term_count, {score} AS single_score)"
    )


def _score_candidates(
    partitioned: DataFrame, settings: KeywordSettings, *keep_cols: str
) -> DataFrame:
    """Return scored phrases within the threshold, retaining `keep_cols` ('doc' or the owner column)."""
    terms = _with_weights(
        _aggregate_terms(partitioned, settings.stop_words, *keep_cols)
    )
    score = F.min("single_score") / count("*")
    # Round half up arithmetically; Spark's round would convert every score to a decimal via a string.
    scale = 10.0**SCORE_DECIMALS
    return (
        _build_phrases(terms, settings)
        .groupBy(*_DOCUMENT_KEY, *keep_cols, "keyword")
        .agg(
            F.min("term_count").alias("term_count"),
            count("*").alias("occurrences"),
            F.min("sentence_no").alias("sentence"),
            (floor(score * scale + 0.5) / scale).alias("score"),
        )
        .filter((col("score") <= settings.threshold) | col("keyword").isNull())
    )
