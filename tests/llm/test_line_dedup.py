"""Test the edit-distance join on lines and its distance kernel against brute-force Levenshtein distance."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from panelcast.llm import line_dedup
from panelcast.llm.edit_distance import MAX_BOUND, bounded_edit_distances
from panelcast.llm.line_dedup import remove_repeated_lines
from panelcast.llm.support.text import to_code_points
from tests.helpers import collect_sorted_tuples


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(rng, line, n_edits):
    """Apply up to `n_edits` random character insertions, deletions or substitutions to a line."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=45), min_size=1, max_size=6),
    st.sampled_from([0, 1, 2, 3, 7, MAX_BOUND]),
)
def test_banded_distances_are_exact_up_to_bound(strings, bound):
    left, right = np.indices((len(strings), len(strings))).reshape(2, -1)
    distances = bounded_edit_distances(*to_code_points(strings), left, right, bound)
    assert distances.tolist() == [
        min(levenshtein(strings[a], strings[b]), bound + 1) for a, b in zip(left, right)
    ]


def test_dissimilar_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    compare_in_tiles = line_dedup.compare_in_tiles
    max_bucket_sizes = []

    def compare_in_tiles_spy(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(line_dedup, "compare_in_tiles", compare_in_tiles_spy)
    text_expr = "concat('Posted in the forum by user ', md5(string(id % 20000)), repeat('!', int(id / 20000))) AS text"
    deduplicated_df = remove_repeated_lines(
        spark.range(20_003).selectExpr("id AS doc_id", text_expr)
    )
    assert (
        collect_sorted_tuples(deduplicated_df.where("text = ''"), "doc_id")
        == [(20_000,), (20_001,), (20_002,)]
        and max(max_bucket_sizes) < 10
    )
