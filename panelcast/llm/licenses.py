"""Licence detection using prioritised regex rules.

Most texts contain no rule keywords and are skipped after a single vectorised keyword lookup. The rest are matched only
against the rules whose keywords they contain. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.license_rules import RULES, Rule
from panelcast.llm.support.arrays import sorted_distinct
from panelcast.llm.support.documents import expand_struct
from panelcast.llm.support.text import (
    NON_ALPHANUMERIC,
    chunked_udf,
    to_struct_array,
    split_words,
)


class Detection(NamedTuple):
    """A rule match over the word span `[start, end)`. `rule` is the index of the matching rule."""

    start: int
    end: int
    rule: int
    label: str
    priority: float
    suppressed: bool = False


_DETECTIONS_TYPE = pa.list_(
    pa.struct(
        zip(
            Detection._fields,
            (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.bool_()),
        )
    )
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licences in each document and add the `n_words`, `detections`, `licenses` and `score` columns.

    `detections` lists every match. `licenses` holds the sorted, distinct labels of the unsuppressed matches, and
    `score` is their highest priority. Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
    Texts with no matches, including null texts, get empty arrays and a score of 0.
    """
    return_schema = (
        f"n_words long, detections {from_arrow_type(_DETECTIONS_TYPE).simpleString()}"
    )
    scanned_df = expand_struct(
        docs, chunked_udf(_Scanner(rules), return_schema)("text")
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "licenses": array_sort(array_distinct(unsuppressed["label"])),
            "score": coalesce(array_max(unsuppressed["priority"]), lit(0.0)),
        }
    )


def suppress_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Resolve overlaps and return all detections in text order, with the `suppressed` flag set.

    A detection nested in a longer one is suppressed, e.g. "CC BY-NC" within "CC BY-NC-SA". Remaining equal or
    overlapping spans are resolved by highest priority, then longest span, then lowest rule index.
    """
    ordered = sorted(detections, key=lambda d: (d.start, -d.end, -d.priority, d.rule))
    outermost, max_end = [], 0
    for detection in ordered:
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    selected, covered_positions = set(), set()
    for detection in sorted(
        outermost, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        if covered_positions.isdisjoint(
            positions := range(detection.start, detection.end)
        ):
            covered_positions.update(positions)
            selected.add(detection)
    return [
        detection._replace(suppressed=detection not in selected)
        for detection in ordered
    ]


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        # Spaces act as word boundaries. Patterns are compiled lazily, on first use in a task.
        self._patterns = [f" (?:{rule.pattern})(?= )".encode() for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._keywords = pa.array(list(rule_ids_by_keyword), pa.large_binary())
        self._gated = list(rule_ids_by_keyword.values())

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC)
        keyword_ids = pc.index_in(words.values, self._keywords).fill_null(-1).to_numpy()
        hit_positions = np.flatnonzero(keyword_ids >= 0)
        hits = sorted_distinct(
            (np.searchsorted(words.bounds, hit_positions, side="right") - 1) << 32
            | keyword_ids[hit_positions]
        )
        normalized_texts = pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, words.values),
            pa.scalar(" ", pa.large_binary()),
        )
        detections = [[]] * len(texts)
        for row, row_hits in groupby(hits.tolist(), lambda hit: hit >> 32):
            rule_ids = {
                rule_id for hit in row_hits for rule_id in self._gated[hit & 0xFFFFFFFF]
            }
            detections[row] = self._detect(
                b" %b " % normalized_texts[row].as_py(), rule_ids
            )
        return to_struct_array(
            n_words=words.counts, detections=pa.array(detections, _DETECTIONS_TYPE)
        )

    def _detect(self, text: bytes, rule_ids: set[int]) -> list[Detection]:
        matches = [
            (rule_id, match.span())
            for rule_id in rule_ids
            for match in re.finditer(self._patterns[rule_id], text)
        ]
        if not matches:
            return []
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        word_spans = np.searchsorted(
            space_offsets, [span for _, span in matches]
        ).tolist()
        return suppress_overlaps(
            [
                Detection(
                    start,
                    end,
                    rule_id,
                    self._rules[rule_id].label,
                    self._rules[rule_id].priority,
                )
                for (rule_id, _), (start, end) in zip(matches, word_spans)
            ]
        )
