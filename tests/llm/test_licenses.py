"""Test license detection on synthetic notices, and the keyword prefilter against evaluating every rule."""

import re

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.llm.license_rules import RULES
from panelcast.llm.licenses import _Scanner
from tests.helpers import collect_sorted_tuples

BSD_LICENSE_TEXT = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "Licensed under the Apache License, Version 2.0. All rights reserved.": [
        "all-rights-reserved",
        "apache-2",
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the\n"
    "# License, or (at your option) any later version": ["gpl-2-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Photo: CC BY-NC-SA 4.0; text: CC BY-NC 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Atribución-NoComercial": ["cc-by-nc"],
    "© 2031 Exemple. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved"],
    f"{BSD_LICENSE_TEXT} the notice is kept.": ["bsd-2-clause"],
    f"{BSD_LICENSE_TEXT} no name may be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "Sie kam mit dem Zug, a driving license, and a permit license in hand.": [],
    "": [],
    None: [],
}


def test_keyword_prefilter_has_no_false_negatives():
    scanner = _Scanner(RULES)
    patterns = [re.compile(f" (?:{rule.pattern}) ") for rule in RULES]

    @settings(
        max_examples=3,
        deadline=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def assert_rule_detected(rule_index, data):
        text = data.draw(
            st.from_regex(
                RULES[rule_index].pattern.replace("[^ ]+", "x"), fullmatch=True
            )
        )
        detected_rules = {
            detection["rule"]
            for detection in scanner(pa.array([text]))[0]["detections"].as_py()
        }
        assert rule_index in detected_rules and detected_rules == {
            i for i, pattern in enumerate(patterns) if pattern.search(f" {text} ")
        }

    for rule_index in range(len(RULES)):
        assert_rule_detected(rule_index)
