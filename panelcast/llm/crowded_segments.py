"""Skew handling for the segment join, where templated lines share segments with thousands of others.

Two lines that match on a segment stay within their edit distance bound after that segment is removed from both, and
after a prefix or suffix common to their whole block is stripped. The remainders in an oversized block are therefore
re-segmented and joined again until the blocks are small. No pair within the bound is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    left,
    length,
    lit,
    reverse,
    sequence,
    split,
    substr,
    xxhash64,
    zip_with,
)

from panelcast.cluster import materialize
from panelcast.operators.joins import lookup_join


def enumerate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """List the substrings to probe as `(length_diff, segment, shift)` tuples.

    The candidate match is `length_diff` characters shorter, and `segment` indexes its segments. Some unchanged segment
    `i` has at most `i` edits before it and `max_edits - i` after it, which bounds its shift from either end of the line.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def refine_blocking_keys(
    lines: DataFrame, max_edits: int, max_block_size: int
) -> DataFrame:
    """Split oversized blocks and return `line_id`, `key` and `is_segment`.

    Any two lines within their edit distance bound share a key, with `is_segment` true for at least one of them.
    `lines` has one row of `line_id` and `line` per applicable bound, given in `edits`. A key exceeds `max_block_size`
    rows only when its remainders are too short to split.
    """
    pending = (
        lines.select("line_id", col("line").alias("rest"), "edits")
        .withColumn("shorter_by", explode(sequence(lit(0), "edits")))
        .withColumns(
            {
                "key": xxhash64("edits", _partner_length()),
                "is_segment": col("shorter_by") == 0,
            }
        )
    )
    finalized, is_splittable = [], _partner_length() > col("edits")
    while not finalized or not pending.isEmpty():
        trimmed = materialize(_strip_common_affixes(pending))
        postings = _explode_segments(trimmed.where(is_splittable), max_edits)
        block_sizes = postings.groupBy("key").agg(
            count("*").alias("n"), F.max("is_segment").alias("is_indexed")
        )
        shared_keys = materialize(
            block_sizes.where(col("is_indexed") & (col("n") > 1)).drop("is_indexed")
        )
        matched = materialize(lookup_join(postings, shared_keys, ["key"]))
        finalized += [
            trimmed.where(~is_splittable),
            matched.where(col("n") <= max_block_size),
        ]
        pending = matched.where(col("n") > max_block_size).drop("n")
    return reduce(
        lambda a, b: a.union(b),
        (df.select("line_id", "key", "is_segment") for df in finalized),
    )


def _partner_length() -> Column:
    """Return the length of the indexed remainders for a row's key, which is the minimum length in that block."""
    return length("rest") - col("shorter_by")


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix. A prefix shared by the min and max strings is shared by all."""
    affix_exprs = {"head": col("rest"), "tail": reverse("rest")}
    affix_lengths = df.groupBy("key").agg(
        *(
            _common_prefix_length(F.min(text), F.max(text)).alias(name)
            for name, text in affix_exprs.items()
        )
    )
    prefix_length = least("head", _partner_length())
    remaining_length = length("rest") - least(
        prefix_length + col("tail"), _partner_length()
    )
    joined = lookup_join(df, materialize(affix_lengths), ["key"])
    return joined.withColumn(
        "rest", substr("rest", prefix_length + 1, remaining_length)
    ).drop(*affix_exprs)


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _explode_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per probe substring, hashing the substring into `key` and removing it from `rest`."""
    probes = [
        [edits, *probe]
        for edits in range(1, max_edits + 1)
        for probe in enumerate_probes(edits)
    ]
    row_probes = F.filter(
        lit(probes),
        lambda probe: (probe[0] == col("edits")) & (probe[1] == col("shorter_by")),
    )
    segment = col("case")[2]
    shift = col("case")[3]
    boundaries = (
        floor(_partner_length() * index / (col("edits") + 1)).cast("int")
        for index in (segment, segment + 1)
    )
    start, end = (boundary + shift for boundary in boundaries)
    posting_columns = {
        "key": xxhash64("key", segment, substr("rest", start + 1, end - start)),
        "rest": concat(left("rest", start), substr("rest", end + 1)),
        "is_segment": col("is_segment") & (shift == 0),
    }
    in_bounds = (start >= 0) & (end <= length("rest"))
    return (
        df.withColumn("case", explode(row_probes))
        .where(in_bounds)
        .withColumns(posting_columns)
        .drop("case")
    )
