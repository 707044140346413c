"""Test winnowing against a brute-force window scan and check its detection guarantee. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from panelcast.llm.winnowing import Winnowing
from tests.helpers import collect_sorted_tuples

TEXT_STRATEGY = st.text("ab é😀\0", max_size=40)
WINNOWING_STRATEGY = st.builds(
    Winnowing, gram=st.integers(1, 5), window=st.integers(1, 9)
)


def marks(winnowing, *texts):
    fingerprints_per_text = winnowing.marks(pa.array(texts, "string")).to_pylist()
    return [
        [tuple(fingerprint.values()) for fingerprint in fingerprints]
        for fingerprints in fingerprints_per_text
    ]


def compute_reference_fingerprints(winnowing, text):
    ngrams = [
        text[pos : pos + winnowing.gram]
        for pos in range(len(text) - winnowing.gram + 1)
    ]
    hashes = [
        winnowing.gram_hashes(np.array([*map(ord, ngram)], np.uint32)).item()
        for ngram in ngrams
    ]
    windows = [
        range(len(ngrams))[pos : pos + winnowing.window]
        for pos in range(max(len(ngrams) - winnowing.window, 0) + 1)
    ]
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(reversed(window), key=hashes.__getitem__) for window in windows}
        )
    ]


@settings(deadline=None)
@given(WINNOWING_STRATEGY, st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_selects_rightmost_minimum_hash_in_each_window(winnowing, texts):
    for text, fingerprints in zip(texts, marks(winnowing, *texts)):
        if len(text) >= winnowing.gram:
            assert fingerprints == compute_reference_fingerprints(winnowing, text)
        else:
            assert [pos for pos, _ in fingerprints] == [0] * bool(text) and [
                fingerprints
            ] == marks(winnowing, text)


@settings(deadline=None)
@given(
    WINNOWING_STRATEGY,
    st.text("ab é", min_size=13, max_size=13),
    st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY),
)
def test_common_passage_of_guaranteed_length_shares_fingerprint_at_same_offset(
    winnowing, passage, padding
):
    passage = passage[: winnowing.guarantee]
    left_fingerprints, right_fingerprints = marks(
        winnowing, padding[0] + passage + padding[1], padding[2] + passage + padding[3]
    )
    shared = {
        (pos - len(padding[0]), hash_value) for pos, hash_value in left_fingerprints
    }
    shared &= {
        (pos - len(padding[2]), hash_value) for pos, hash_value in right_fingerprints
    }
    assert any(0 <= offset < winnowing.window for offset, _ in shared)
