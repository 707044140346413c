"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenise.

Each stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the directory containing
`labels` and `benchmark`. All stages but the last preserve their input columns, regardless of name. Null, empty and
duplicate rows are handled as described in `panelcast.llm`, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    size,
    split,
    when,
)

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.line_dedup import remove_repeated_lines
from panelcast.llm.queries import train_toxicity
from panelcast.llm.sentence_pieces import SentencePieceTokenizer
from panelcast.llm.simhash import SimHash
from panelcast.llm.support.documents import with_row_struct
from panelcast.sources.storage import resolve_output_dir, read_table, overwrite_table

# A document is a near-duplicate if line deduplication removes at least this fraction of its text and this many
# characters (more than a typical footer).
COPIED_SHARE, COPIED_CHARS = 0.8, 300


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop rows scoring 0.7 or higher. Keep all rows if no labels are usable."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.score(with_row_struct(docs)).where(col("predicted") == 0).select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and update `n_chars` for modified texts.

    The longer line needs at least 15 characters for two edits, or 8 for one. Shorter lines must match exactly.
    A document is dropped if all its lines are removed. It is also dropped if its distinct lines lose `COPIED_SHARE`
    of their length and at least `COPIED_CHARS`, since the next stage could no longer detect the remainder as a
    near-duplicate. Documents that had no lines, such as null texts, are kept.
    """
    n_removed = size("removed_lines")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    chars_before, chars_after = (
        length(concat_ws("", array_distinct(split(text, "\n"))))
        for text in ("row.text", "text")
    )
    is_near_duplicate = chars_before - chars_after >= greatest(
        COPIED_SHARE * chars_before, lit(COPIED_CHARS)
    )
    return (
        remove_repeated_lines(with_row_struct(docs))
        .where((n_removed == 0) | ((n_removed < col("n_lines")) & ~is_near_duplicate))
        .select(when(n_removed > 0, row).otherwise(col("row")).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return SimHash(shingle_words=3, max_distance=2).drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 13-word n-gram with a benchmark item, allowing up to two substitutions.

    Shorter items must match in full, with one substitution allowed if they have at least 7 words.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens`, `token_ids` and `round_trip` (whether the ids decode to exactly the original text).

    Existing columns with these names are overwritten.
    """
    return SentencePieceTokenizer.load().tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to `documents` and return the last stage's output.

    Each stage's output is written as Parquet to `<out_dir>/<name>` and read back for the next stage. `out_dir`
    defaults to a new directory on shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
