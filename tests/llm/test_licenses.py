"""Test license template matching against regex references, using synthetic notices and holders."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.licenses import Template, built_in_templates, scan_licenses
from hourbook.llm.queries import license_findings
from hourbook.llm.templates import NORMALIZED_BYTE_TABLE, Automaton
from hourbook.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    documents,
    read_test_rows,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

ISC_LICENSE_TEXT = """
// Copyright (c) 2031 Ada Ash and friends
// Permission to use, copy, modify, and/or distribute this software for any purpose with or without
// fee is hereby granted, provided that the above copyright notice and this permission notice appear
// in all copies.
// The software is provided "as is" and Ada Ash disclaims all warranties with regard to this
// software including all implied warranties of merchantability and fitness. In no event shall the
// author be liable for any special, direct, indirect, or consequential damages or any damages
// whatsoever resulting from loss of use, data or profits, whether in an action of contract,
// negligence or other tortious action, arising out of or in connection with the use or performance
// of this software.
"""

# Strategies for templates over one-letter words, each paired with an equivalent regex.
_WORD = st.sampled_from("abc").map(lambda word: (f" {word} ", word))
_VARIABLE = st.tuples(st.integers(0, 1), st.integers(1, 2)).map(
    lambda bounds: (
        f"<<var;min={bounds[0]};max={bounds[1]}>>",
        f".{{{bounds[0]},{bounds[1]}}}",
    )
)


def _join_parts(parts):
    return "".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def _make_optional(parts):
    markup, pattern = _join_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


_PART = st.recursive(
    _WORD | _VARIABLE, lambda part: st.lists(part, max_size=3).map(_make_optional)
)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def detect_license_labels(text: str) -> set[tuple[str, str]]:
    templates = built_in_templates()
    automaton = Automaton([template.markup for template in templates])
    matches = automaton.find(Words(pa.array([text]), NORMALIZED_BYTE_TABLE))
    return {templates[template_index][:2] for _, template_index, _, _ in matches}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(_PART, max_size=4),
    st.lists(st.text("abcx", max_size=10), min_size=1, max_size=3),
)
def test_automaton_matches_equivalent_regex(parts, texts):
    markup, pattern = _join_parts([(" s ", "s"), *parts])
    texts = [f"x{'s' * (index != 1)}{text}" for index, text in enumerate(texts)]
    expected = []
    for index, text in enumerate(texts):
        if ends := [
            end for end in range(2, len(text) + 1) if re.fullmatch(pattern, text[1:end])
        ]:
            expected.append((index, 0, 1, max(ends)))
    words = Words(pa.array(map(" ".join, texts)), NORMALIZED_BYTE_TABLE)
    assert list(Automaton([markup]).find(words)) == expected


def test_only_variable_and_optional_regions_may_differ_from_template():
    assert detect_license_labels(ISC_LICENSE_TEXT) == {("isc", "text")}
    assert detect_license_labels(
        ISC_LICENSE_TEXT.replace("and/or", "and").split("friends")[1]
    ) == {("isc", "text")}
    assert not detect_license_labels(
        ISC_LICENSE_TEXT.replace("with or without", "without")
    )
    assert not detect_license_labels(
        ISC_LICENSE_TEXT.replace("any purpose", "any noncommercial purpose")
    )
    assert not detect_license_labels(
        ISC_LICENSE_TEXT.replace("and Ada Ash disclaims", "and disclaims")
    )
    assert not detect_license_labels(
        ISC_LICENSE_TEXT.replace("Ada Ash disclaims", "someone " * 13 + "disclaims")
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
        (
            "licensed under the GNU General Public License, version 3.",
            {"gpl", "gpl-3.0"},
        ),
        ("# SPDX-License-Identifier: GPL-2.0-only", {"gpl-2.0"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        (
            "under a Creative Commons Attribution 4.0 International License",
            {"cc-by-4.0"},
        ),
        ("Submit licenses here; all rights are reserved.", set()),
    ],
)
def test_detects_license_notices(text, labels):
    assert {label for label, _ in detect_license_labels(text)} == labels


def test_built_in_template_text_matches_itself_and_no_other_full_text_template():
    for template in built_in_templates():
        rendered = re.sub(
            "<<.*?>>", " ", re.sub("<<var.*?>>", " filler ", template.markup)
        )
        matches = detect_license_labels(rendered)
        assert template[:2] in matches
        assert not {match for match in matches if match[1] == "text"} - {template[:2]}


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var>> a",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<var;min=3;max=2>> b",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton([markup])


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in MIT",
        "License",
        generate_text(1, 300_000) + " (mit-LICENSE)",
    ]
    results = by_id(
        scan_licenses(
            add_conflicting_columns(make_documents_df(spark, texts), "matches", "score")
        )
    )
    assert [results[doc_id]["n_words"] for doc_id in sorted(results)] == [
        len(reference_tokenize(t)) for t in texts
    ]
    last_row = results.pop(len(texts) - 1)
    assert last_row["matches"] == [
        {"label": "mit", "kind": "name", "start": 300_000, "end": 300_002}
    ]
    assert last_row["score"] == 2 / 300_002
    assert all((row["matches"], row["score"]) == ([], 0) for row in results.values())


def test_handles_ties_overlaps_duplicate_rows_and_empty_input(spark):
    templates = [Template("z", "name", "a a"), Template("b", "name", "a a a")]
    scanned_df = scan_licenses(
        documents(spark, [(None, "a a a b")] * 2), templates=templates
    )
    matches_df = scanned_df.selectExpr("matches.label", "matches.start", "score")
    assert collect_sorted_tuples(matches_df) == [(["z", "b", "z"], [0, 0, 1], 0.75)] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_findings_reports_all_license_names_and_labels(spark):
    results = by_id(license_findings(spark, data_dir("sf0.01")))
    for row in read_test_rows("documents"):
        words, actual = reference_tokenize(row["text"]), results[row["doc_id"]]
        labels_by_offset = {
            offset: label
            for name, label in LICENSE_NAMES.items()
            for offset, word in enumerate(words)
            if name.startswith(word)
            and words[offset : offset + len(name.split())] == name.split()
        }
        span = min(labels_by_offset, default=None), max(labels_by_offset, default=None)
        labels = ",".join(sorted(set(labels_by_offset.values())))
        assert list(actual.values())[1:6] == [
            len(words),
            len(labels_by_offset),
            *span,
            labels,
        ]
        assert set(labels_by_offset.values()) <= set(actual["labels"].split(","))
        assert (0 < actual["score"] <= 1) == bool(actual["labels"])
    assert any(row["labels"] != row["base_labels"] for row in results.values())
