"""Jobs that run the corpus operators over a directory of tables with production settings.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). Every job returns one row per row of the table it processes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from panelcast.llm.decontamination import find_contamination
from panelcast.llm.embedding_dedup import link_near_duplicates
from panelcast.llm.language_model import PitmanYorTrainer
from panelcast.llm.license_rules import RULES
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.line_dedup import remove_repeated_lines
from panelcast.llm.sentence_pieces import SentencePieceTokenizer
from panelcast.llm.simhash import SimHash
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.toxicity import ToxicityModel, ToxicityTrainer, join_labels
from panelcast.sources.storage import read_table

# Documents are hashed into this many folds, one of which is held out of training for evaluation.
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5

# The licence report includes every match of these three literal phrases, even where a longer signature covers it.
BASE_SIGNATURES = (
    "under the <mit> license",
    "<apache> license version 2",
    "cc by <nc>",
)


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold. The split depends only on `doc_id`; null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1).alias("held_out")
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    return ToxicityTrainer().fit(
        join_labels(docs, labels.where(~held_out(TOXICITY_FOLDS)))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    docs = _read_texts(spark, data_dir)
    scored = train_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", held_out(TOXICITY_FOLDS), "score", "predicted")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark 13-gram with at most two word substitutions, and locate the matches.

    Shorter items must match in full, with one substitution allowed for items of at least 7 words.
    """
    flagged = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_sort(array_distinct("overlaps.item_id"))
    return flagged.select(
        "doc_id", "contaminated", item_ids.alias("item_ids"), "overlaps"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws("", normalized_text), 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report which lines each document lost.

    The longer line needs at least 15 characters to allow two edits, or 8 to allow one. Shorter lines match exactly.
    """
    deduped = remove_repeated_lines(_read_texts(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint")
    return deduped.select(
        "doc_id", "n_lines", n_removed.alias("n_removed"), "removed_lines", "text"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return (
        SimHash()
        .components(_read_texts(spark, data_dir))
        .withColumn("fingerprint", fingerprint)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on the training split and a unigram baseline."""
    docs = _read_texts(spark, data_dir)
    model = PitmanYorTrainer().fit(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        lit(model.hierarchy.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine >= 0.95), its component, and whether it is the representative."""
    linked = link_near_duplicates(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids, with `round_trip` indicating whether they decode to the exact input text."""
    return (
        SentencePieceTokenizer.load(model_path)
        .tokenize(_read_texts(spark, data_dir))
        .drop("text")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the count and positions of `BASE_SIGNATURES` matches."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.signature in BASE_SIGNATURES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
