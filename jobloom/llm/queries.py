"""Predefined queries that run the corpus operators on a directory of `<table>.parquet` inputs.

Each query takes `(spark, data_dir)`, processes the full table and returns hashes of large values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from jobloom.llm.corpus import select_document_texts, in_fold, text_or_empty
from jobloom.llm.decontamination import detect_contamination
from jobloom.llm.exact_duplicates import find_exact_duplicates, without_whitespace
from jobloom.llm.language_model import fit_and_score
from jobloom.llm.near_duplicates import find_near_duplicates
from jobloom.llm.packing import pack_documents
from jobloom.llm.quality import QualityModel, fit_quality_model, quality_score
from jobloom.llm.repeats import remove_repeats
from jobloom.llm.sharding import shuffle_into_shards
from jobloom.llm.toxicity import fit_toxicity_model, toxicity_score

NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier with documents labelled good as positives, holding out 1 of 4 folds."""
    return fit_quality_model(
        documents.filter(~_in_quality_holdout()), labels.filter("quality = 1")
    )


def _in_quality_holdout() -> Column:
    return in_fold(4, 2)


def _score_and_classify(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    documents = read_table(spark, data_dir, "documents")
    report = detect_contamination(documents, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical, ignoring whitespace."""
    documents = read_table(spark, data_dir, "documents")
    digest = sha2(without_whitespace(col("text")), 256).alias("text_sha256")
    digests = select_document_texts(documents).select("doc_id", digest)
    return find_exact_duplicates(documents).join(digests, "doc_id")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards with equal row counts."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each piece's position."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without negative labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return _score_and_classify(
        documents, _in_quality_holdout(), quality_score(model), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, training on 4 of 5 folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _score_and_classify(
        documents, held_out, toxicity_score(documents, model), TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6 of 7 folds."""
    _, scores = fit_and_score(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )
    return scores


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus and summarise each document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
