"""Detect license names, notices and full texts in documents by template matching."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.batches import Columns, with_computed_columns
from hourbook.llm.templates import NORMALIZED_BYTE_TABLE, Automaton
from hourbook.llm.words import Words

_SCAN_RESULT_SCHEMA = (
    "n_words long, score double, "
    "matches array<struct<label: string, kind: string, start: long, end: long>>"
)


class Template(NamedTuple):
    """A labeled pattern written in the markup of `hourbook.llm.templates`.

    The built-in `kind`s are a license's "name", a "notice" that applies it, and its full "text".
    """

    label: str
    kind: str
    markup: str


def built_in_templates() -> list[Template]:
    """Load the bundled templates for common open-source and Creative Commons licenses."""
    toml_text = (
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text("utf-8")
    )
    return [Template(**fields) for fields in tomllib.loads(toml_text)["template"]]


def scan_licenses(
    docs_df: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[Template] | None = None,
) -> DataFrame:
    """Scan each full text and add `n_words`, `matches` and `score` (fraction of words matched).

    Each match has its template's `label` and `kind` and a zero-based word range [`start`, `end`).
    Matches are sorted by start, then by template order, and may overlap.

    Null or empty text yields no words, no matches and a score of 0. Rows are scanned independently,
    so duplicates are preserved and empty input yields empty output. Existing columns with the same
    names as the output columns are replaced.
    """
    templates = built_in_templates() if templates is None else list(templates)
    automaton = Automaton([template.markup for template in templates])
    labels_and_kinds = [(template.label, template.kind) for template in templates]

    def scan_batch(texts: pa.Array) -> Columns:
        words = Words(texts, NORMALIZED_BYTE_TABLE)
        matches = [[] for _ in range(len(texts))]
        is_covered = np.zeros(len(words), bool)
        for row, template_idx, start, end in automaton.find(words):
            matches[row].append((*labels_and_kinds[template_idx], start, end))
            is_covered[words.firsts[row] + start : words.firsts[row] + end] = True
        covered_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_covered), words.firsts)
        )
        return [words.counts, covered_counts / np.maximum(words.counts, 1), matches]

    return with_computed_columns(docs_df, [text], _SCAN_RESULT_SCHEMA, scan_batch)


def get_distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))
