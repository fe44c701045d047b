"""Detect benchmark passages in training text using a positional inverted index.

The index is a table of postings. A phrase query begins with its rarest term: that term's postings,
shifted back by its offset in the phrase, give the candidate start positions, which are then
intersected with the postings of the more frequent terms. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from jobloom.llm.corpus import broadcast_if_small, select_document_texts, text_or_empty
from jobloom.operators.rows import with_columns_no_pushdown, skew_join
from jobloom.sources.scratch import materialize

# Digits, ASCII letters and all non-ASCII characters. Named classes match much faster than ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]++"
WINDOW_WORDS = 10
# End-of-document sentinel. Words are never empty, so it cannot collide with a real term.
END_TERM = ""
# Bucket count of the fixed-size hash filter that restricts postings to documents with candidates.
_FILTER_SLOTS = 1 << 21


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. `lower` is faster, but is equivalent only for pure ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def build_index(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build one posting (`term`, `doc_id`, `position`) per word, plus a final `END_TERM` per document.

    The full index can be stored and reused for any benchmark. An index restricted to the `term`s
    in `vocabulary` gives the same matches for phrases made up of those terms.
    """
    words = select_document_texts(documents).select(
        "doc_id",
        posexplode(array_append(_extract_words(), END_TERM)).alias("position", "word"),
    )
    # Make the column non-nullable, or a join would add a null filter that evaluates each term twice.
    term = coalesce(_normalize_term(col("word")), lit(END_TERM))
    index = words.select(term.alias("term"), "doc_id", "position")
    if vocabulary is None:
        return index
    sentinel = documents.sparkSession.range(0, 1, 1, 1).select(lit(END_TERM))
    return index.join(
        broadcast_if_small(vocabulary.select("term").union(sentinel).distinct()), "term"
    )


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return sliding windows of `width` words as `item_id`, `terms` and `phrase` (the terms' hash).

    A shorter item yields a single window, and an item with null text or no words yields none.
    """
    items = with_columns_no_pushdown(
        benchmark.select("item_id", "text"),
        words=transform(_extract_words(), _normalize_term),
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, width))
    windows = items.filter(size("words") > 0).select(
        "item_id", explode(ngrams).alias("terms")
    )
    return windows.withColumn("phrase", unhex(md5(array_join("terms", " "))))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return `doc_id`, `start` and word `positions` for each match of `phrases` (`phrase`, `terms`).

    With `slop` 0, the terms must be consecutive and in order. Otherwise each term may be up to
    `slop` words from the position implied by the phrase's rarest term, which tolerates inserted or
    swapped words. In that case, one word may match two identical terms of the phrase.
    """
    terms = phrases.dropDuplicates(["phrase"]).select(
        "phrase",
        size("terms").alias("width"),
        posexplode("terms").alias("offset", "term"),
    )
    num_terms = terms.count()

    def get_postings(query_terms: DataFrame) -> DataFrame:
        distinct_terms = broadcast_if_small(
            query_terms.select("term").distinct(), num_terms
        )
        return index.join(distinct_terms, "term", "left_semi")

    frequencies = broadcast_if_small(
        get_postings(terms).groupBy("term").count(), num_terms
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms = terms.join(frequencies, "term", "left").withColumns(
        {
            "rarity": row_number().over(rarity_window),
            "fewest": first("count").over(rarity_window),
        }
    )
    terms = materialize(
        terms.filter("fewest IS NOT NULL").drop("count", "fewest"), "phrase-terms"
    )

    def intersect_postings(
        candidates: DataFrame, next_terms: DataFrame, required_count: Column
    ) -> DataFrame:
        candidates = materialize(candidates, "candidates")
        bucket = pmod(xxhash64("doc_id"), lit(_FILTER_SLOTS))
        candidate_buckets = broadcast(
            candidates.select(bucket.alias("marked")).distinct()
        )
        postings = get_postings(next_terms).join(
            candidate_buckets, bucket == col("marked"), "left_semi"
        )
        next_terms = broadcast_if_small(
            next_terms.select("phrase", "offset", "term"), num_terms
        )
        return _join_term_positions(candidates, next_terms, postings, slop).filter(
            col("found") == required_count
        )

    rarest_terms = broadcast_if_small(terms.filter("rarity = 1"), num_terms)
    matches = index.join(rarest_terms, "term").selectExpr(
        "phrase",
        "width",
        "doc_id",
        "position - offset AS start",
        "array(position) AS positions",
    )
    width = col("width")
    matches = intersect_postings(
        matches, terms.filter("rarity = 2"), least(width - 1, lit(1))
    )
    matches = intersect_postings(
        matches, terms.filter("rarity > 2"), greatest(width - 2, lit(0))
    )
    return matches.select(
        "phrase", "doc_id", "start", sort_array("positions").alias("positions")
    )


def _join_term_positions(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
):
    """Add the matched positions of `terms` to each candidate and count the matched terms in `found`."""
    expected_position = col("start") + col("offset")
    probes = candidates.drop("found").join(terms, "phrase", "left")
    probes = probes.withColumn(
        "position",
        explode_outer(sequence(expected_position - slop, expected_position + slop)),
    )
    postings = postings.withColumn("seen", col("position"))
    probes = probes.join(postings, ["doc_id", "position", "term"], "left")
    matched_offsets = collect_set(when(col("seen").isNotNull(), col("offset")))
    return probes.groupBy("phrase", "width", "doc_id", "start").agg(
        array_union(first("positions"), collect_set("seen")).alias("positions"),
        size(matched_offsets).alias("found"),
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return each document's `n_words`, `n_hit` (words matching benchmark windows) and `item_ids`.

    `benchmark` must have `item_id` and `text`. A document is `contaminated` if any word matches.
    Null text has no words, duplicate items count once, and an item with a null ID counts toward
    `n_hit` but is omitted from `item_ids`. See `corpus` for other edge cases.
    """
    windows = materialize(build_benchmark_windows(benchmark, width), "windows")
    vocabulary = windows.select(explode("terms").alias("term"))
    index = materialize(build_index(documents, vocabulary), "postings")
    matches = materialize(find_phrases(index, windows, slop), "matches")

    end_postings = index.filter(col("term") == END_TERM)
    word_counts = end_postings.selectExpr("doc_id", "bigint(position) AS n_words")
    hit_positions = matches.select("doc_id", explode("positions").alias("position"))
    hit_counts = hit_positions.groupBy("doc_id").agg(
        count_distinct("position").alias("n_hit")
    )
    matched_items = skew_join(
        matches.select("doc_id", "phrase").distinct(),
        windows.select("phrase", "item_id").distinct(),
        "phrase",
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        word_counts.join(hit_counts, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )
