"""Test the edit-distance join and name suggestions against a brute-force comparison."""

from __future__ import annotations

import random
import string
from itertools import product

import pytest

from hourbook.definitions import load_sql_definition
from hourbook.operators.similarity import close_pairs
from hourbook.quality import queries
from hourbook.quality.names import suggest_student_matches
from hourbook.session import overridden
from hourbook.sources.layouts import EXPORT, MASTER
from tests.support import (
    columns,
    data_dir,
    make_df,
    count_shuffled_rows,
    run_sql,
    collect_sorted_tuples,
)


def within(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None or abs(len(left) - len(right)) > max_edits:
        return abs(len(left) - len(right)) <= max_edits
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    suffixes = (
        (left[mismatch_index + a :], right[mismatch_index + b :])
        for a, b in edit_offsets
    )
    return max_edits > 0 and any(within(*pair, max_edits - 1) for pair in suffixes)


def brute_force_fuzzy_match(input_names, known_names):
    return sorted(
        (left, right, next(edits for edits in range(3) if within(left, right, edits)))
        for left, right in product(input_names, known_names)
        if within(left, right, 2)
    )


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("crowd", [5, 1_000])
def test_finds_all_pairs_at_any_signature_refinement_depth(spark, crowd):
    rng = random.Random(0)
    alphabet = "abé👍"
    lengths = [*range(20), 61, 200, 201, 1_000]
    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(8)
    }
    known_names |= {add_typos(rng, name, alphabet) for name in sorted(known_names)}
    # With a small `crowd`, the long common prefix forces at least two signature refinements.
    known_names |= {
        f"student of the spring intake, number {number:03}"
        for number in range(0, 999, 7)
    }
    input_names = {
        add_typos(rng, name, alphabet) for name in sorted(known_names) for _ in range(2)
    }
    pairs_df = close_pairs(
        *(columns(spark, name=sorted(names)) for names in (input_names, known_names)),
        crowd,
    )
    assert collect_sorted_tuples(pairs_df) == brute_force_fuzzy_match(
        input_names, known_names
    )


def test_names_are_shuffled_by_anchor_rather_than_by_signature(spark):
    rng = random.Random(0)
    known_names = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=18)) for _ in range(1_000)}
    )
    input_df = columns(spark, name=[name[1:] for name in known_names])
    known_df = columns(spark, name=known_names)
    matches = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: matches.extend(collect_sorted_tuples(close_pairs(input_df, known_df))),
    )
    assert matches == sorted((name[1:], name, 1) for name in known_names)
    # An input name and a known name have 22 anchors in total, versus 130 signatures.
    assert 22 * len(known_names) <= shuffled_rows < 35 * len(known_names)


@pytest.mark.parametrize("crowd", [5, 1_000])
def test_finds_all_pairs_with_skewed_anchors(spark, as_if_large, crowd):
    rng = random.Random(0)
    alphabet = "abcdé"
    known_names = {
        "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(150)
    }
    known_names |= {"ada " + "".join(rng.choices(alphabet, k=8)) for _ in range(150)}
    input_names = {add_typos(rng, name, alphabet) for name in sorted(known_names)}
    dfs = (columns(spark, name=sorted(names)) for names in (input_names, known_names))
    with overridden(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert collect_sorted_tuples(
            close_pairs(*dfs, crowd)
        ) == brute_force_fuzzy_match(input_names, known_names)


def test_suggestions_handle_null_blank_and_duplicate_rows(spark, any_size):
    export_rows = [
        ("Ada", "Asch"),
        ("Ada", None),
        (None, None),
        (" ", " "),
        ("Bo", "Bich"),
        ("Cy", "Do"),
    ]
    master_rows = [
        ("2", "Ada Ash"),
        ("10", "ada ash "),
        (None, "Bo Birch"),
        ("3", None),
        ("4", " "),
    ]
    export_df = make_df(spark, EXPORT, export_rows * 2)
    master_df = make_df(spark, MASTER, master_rows * 2)
    assert collect_sorted_tuples(suggest_student_matches(export_df, master_df)) == [
        (" ", "", "4", 1, 1),
        ("ada asch", "ada ash", "10", 1, 1),
        ("bo bich", "bo birch", None, 1, 1),
        ("cy do", None, None, None, 0),
    ]


@pytest.mark.parametrize("month", ["typical", "hostile_dir", "empty_dir"])
def test_suggestions_are_the_nearest_master_names(spark, request, month):
    input_dir = (
        data_dir("sf0.001") if month == "typical" else request.getfixturevalue(month)
    )
    ids_by_name = {}
    for student_id, name, *_ in collect_sorted_tuples(
        run_sql(load_sql_definition("master_rows"), input_dir)
    ):
        if name is not None:
            ids_by_name.setdefault(
                name.strip(" ").encode().lower().decode(), []
            ).append(student_id)

    expected = []
    for name, *_ in collect_sorted_tuples(
        run_sql(load_sql_definition("unmatched_students"), input_dir)
    ):
        if name is None:
            continue
        candidates = sorted(
            (edits, candidate)
            for _, candidate, edits in brute_force_fuzzy_match([name], ids_by_name)
        )
        distance, nearest = candidates[0] if candidates else (None, None)
        student_id = min(filter(None, ids_by_name.get(nearest, [])), default=None)
        tie_count = sum(edits == distance for edits, _ in candidates)
        expected.append((name, nearest, student_id, distance, tie_count))
    assert (
        collect_sorted_tuples(queries.suggest_student_matches(spark, input_dir))
        == expected
    )
