"""Test the toxicity classifier on synthetic texts that use invented words as placeholder insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from panelcast.llm.toxicity import CharacterNgrams
from tests.helpers import collect_sorted_tuples

INSULTS = ["grobnak", "zilfwit", "müdlump"]
EXAMPLE_SCHEMA = "text string, toxic int"


def test_ngrams_are_character_level_and_do_not_span_texts():
    row_indices, buckets = CharacterNgrams(sizes=(3,)).present(
        pa.array(["Ééa", None, "ééa\néé"])
    )
    assert np.bincount(row_indices).tolist() == [3, 0, 5] and set(
        buckets[row_indices == 0]
    ) < set(buckets[row_indices == 2])
