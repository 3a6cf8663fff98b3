"""An exact similarity join of names within edit distance 2, using equi-joins on signatures.

A known name is split into six segments. Two edits affect at most two of them, so the rest appears
unchanged in the misspelling, shifted by the change in those segments' lengths. The name with two
segments deleted is a signature, used as a blocking key: only names that share one are compared.

When many known names share a signature, such as a common surname, the block is refined. The same
scheme is applied recursively to the deleted segments, until the block is small or its names differ
in only two characters. There are no false negatives, and strings of any length have a fixed number
of signatures at each level.

Each name has many signatures, so names are shuffled before they are generated. Deleting two
segments leaves at least one third of the name intact: the signature's anchor. Names are exploded
and partitioned by anchor, and each anchor's signatures are generated and joined within that
partition. Names with a hot anchor are shuffled by signature instead, and hot signatures are salted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.edits import (
    MAX_DISTANCE,
    may_be_within_distance,
    filter_by_edit_distance,
)
from hourbook.operators.sizes import (
    repartition_for_expansion,
    core_count,
    materialize_if_large,
    estimate_sort_partitions,
)
from hourbook.operators.skew import find_hot_keys, split_by_hot_keys, salted_join
from hourbook.session import overridden
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import union_by_name

_PARTS = 6
_SAMPLES_PER_HOT_KEY = 20
# Segment ranges. The middle comes last, as only it can shift relative to both ends of a name.
_THIRDS = ((0, 2), (4, 6), (2, 4))
# Without this, Spark reshuffles rows partitioned by anchor to join them on signature and anchor.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _SpanDeletion(NamedTuple):
    """Two segment ranges to delete, each with its length change in the typed name."""

    a_from: int
    a_to: int
    a_growth: int
    b_from: int
    b_to: int
    b_growth: int


class _Anchor(NamedTuple):
    """An intact third, its shift in the typed name, and that name's total length change."""

    third_from: int
    third_to: int
    shift: int
    growth: int


def _generate_deletions() -> Iterator[_SpanDeletion]:
    for first, second in combinations(range(_PARTS), 2):
        end = second + 1
        if second == first + 1:
            # Delete adjacent segments as one span, which also covers two edits in one segment.
            for growth in range(-MAX_DISTANCE, MAX_DISTANCE + 1):
                yield _SpanDeletion(first, end, growth, end, end, 0)
        else:
            for a_growth, b_growth in product((-1, 0, 1), repeat=2):
                yield _SpanDeletion(first, first + 1, a_growth, second, end, b_growth)


_TYPED_NAME_DELETIONS = list(_generate_deletions())
_KNOWN_NAME_DELETIONS = [
    deletion
    for deletion in _TYPED_NAME_DELETIONS
    if deletion.a_growth == deletion.b_growth == 0
]


def close_pairs(
    typed: DataFrame, known: DataFrame, max_block_size: int = 1_000
) -> DataFrame:
    """Return all `typed` and `known` name pairs within edit distance 2, with their `distance`.

    Both inputs have one column of distinct, non-null names. Signatures shared by more than about
    `max_block_size` known names are refined, which affects performance but never the result.
    Refinement adds 120 signatures per typed name, so it only pays off for much larger blocks.
    """
    typed, known = _init_name_remainders(typed), _init_name_remainders(known)
    candidates = []
    while True:
        hot_signatures = materialize(
            _find_hot_signatures(known, max_block_size), "crowded-signatures"
        )
        if hot_signatures.isEmpty():
            candidates.append(_find_candidate_pairs(typed, known))
            break
        candidates.append(_find_candidate_pairs(typed, known, hot_signatures))
        typed, known = _build_all_signatures(
            typed, _TYPED_NAME_DELETIONS
        ), _build_all_signatures(known, _KNOWN_NAME_DELETIONS)
        typed, known = (
            materialize(
                names.join(hot_signatures, "signature", "left_semi").distinct(),
                "crowded-names",
            )
            for names in (typed, known)
        )
        if typed.isEmpty():
            break

    pairs = (
        union_by_name(candidates)
        .filter(may_be_within_distance("typed", "known"))
        .distinct()
    )
    with overridden(pairs.sparkSession, _COPARTITIONED_JOIN_CONF):
        return materialize(
            filter_by_edit_distance(pairs, "typed", "known"), "close-pairs"
        )


def _init_name_remainders(names: DataFrame) -> DataFrame:
    """Initialize `signature` and `rest`; a null `rest` means the name, so it is shuffled once."""
    names = materialize_if_large(names.toDF("name"), "names")
    return names.selectExpr("name", "0L AS signature", "string(NULL) AS rest")


def _group_cuts_by_anchor(
    deletions: Sequence[_SpanDeletion],
) -> dict[_Anchor, list[_SpanDeletion]]:
    deletions_by_anchor = defaultdict(list)
    for deletion in deletions:
        deleted_segments = {
            *range(deletion.a_from, deletion.a_to),
            *range(deletion.b_from, deletion.b_to),
        }
        start, stop = next(
            third for third in _THIRDS if deleted_segments.isdisjoint(range(*third))
        )
        shift = deletion.a_growth * (deletion.a_from < start) + deletion.b_growth * (
            deletion.b_from < start
        )
        deletions_by_anchor[
            _Anchor(start, stop, shift, deletion.a_growth + deletion.b_growth)
        ].append(deletion)
    return deletions_by_anchor


def _explode_anchors(names: DataFrame, deletions: Sequence[_SpanDeletion]) -> DataFrame:
    """Return a row per name and `anchor` (hash of the intact third), with its `cut_group` index."""
    anchors_sql = ", ".join(
        str((index, *anchor))
        for index, anchor in enumerate(_group_cuts_by_anchor(deletions))
    )
    third_sql = "substr(text, third_start + shift + 1, third_end - third_start)"
    return (
        names.selectExpr("*", "coalesce(rest, name) AS text")
        .selectExpr("*", "length(text) AS own_length")
        .selectExpr(
            "*",
            f"inline(array({anchors_sql})) AS (cut_group, {', '.join(_Anchor._fields)})",
        )
        .selectExpr("*", "own_length - growth AS known_length")
        .filter("known_length >= 0")
        .selectExpr(
            "*",
            f"int(known_length * third_from DIV {_PARTS}) AS third_start",
            f"int(known_length * third_to DIV {_PARTS}) AS third_end",
        )
        .selectExpr(
            *names.columns,
            "cut_group",
            f"hash(signature, known_length, third_from, {third_sql}) AS anchor",
        )
    )


def _repartition_and_explode_anchors(
    names: DataFrame, deletions: Sequence[_SpanDeletion]
) -> DataFrame:
    return _explode_anchors(
        repartition_for_expansion(names, len(deletions), F.xxhash64("name")), deletions
    )


def _build_all_signatures(
    names: DataFrame, deletions: Sequence[_SpanDeletion]
) -> DataFrame:
    return _extend_signatures(
        _repartition_and_explode_anchors(names, deletions), deletions
    ).drop("anchor")


def _extend_signatures(
    anchored: DataFrame, deletions: Sequence[_SpanDeletion]
) -> DataFrame:
    """For each deletion, hash what remains into `signature` and set `rest` to the deleted text."""
    groups = (
        ", ".join(str(tuple(deletion)) for deletion in group)
        for group in _group_cuts_by_anchor(deletions).values()
    )
    deletions_sql = ", ".join(f"array({group})" for group in groups)
    prefix = "left(rest, a_start)"
    suffix = "substr(rest, b_end + 1)"
    middle = "substr(rest, a_end + 1, b_start - a_end)"
    span_a = "substr(rest, a_start + 1, a_end - a_start)"
    span_b = "substr(rest, b_start + 1, b_end - b_start)"
    return (
        anchored.withColumn("rest", F.coalesce("rest", "name"))
        .selectExpr("*", "length(rest) AS own_length")
        .selectExpr(
            "*",
            f"inline(array({deletions_sql})[cut_group]) AS ({', '.join(_SpanDeletion._fields)})",
        )
        .selectExpr("*", "own_length - a_growth - b_growth AS known_length")
        .selectExpr(
            "*",
            f"int(known_length * a_from DIV {_PARTS}) AS a_start",
            f"int(known_length * a_to DIV {_PARTS}) + a_growth AS a_end",
            f"int(known_length * b_from DIV {_PARTS}) + a_growth AS b_start",
            f"int(known_length * b_to DIV {_PARTS}) + a_growth + b_growth AS b_end",
        )
        .filter("known_length >= 0 AND a_end >= a_start AND b_end >= b_start")
        .selectExpr(
            "name",
            "anchor",
            f"xxhash64(signature, known_length, {prefix}, {middle}, {suffix}) AS signature",
            f"{span_a} || {span_b} AS rest",
        )
    )


def _find_hot_signatures(known: DataFrame, max_block_size: int) -> DataFrame:
    """Sample for next-level signatures that exceed `max_block_size` and can still be refined."""
    sample_fraction = min(_SAMPLES_PER_HOT_KEY / max_block_size, 1.0)
    signatures = _build_all_signatures(
        known.sample(sample_fraction, seed=0), _KNOWN_NAME_DELETIONS
    )
    block_sizes = (
        signatures.filter(F.length("rest") > MAX_DISTANCE)
        .groupBy("signature")
        .agg(F.count_distinct("name").alias("names"))
    )
    return block_sizes.filter(
        block_sizes["names"] > max_block_size * sample_fraction
    ).select("signature")


def _find_candidate_pairs(
    typed: DataFrame, known: DataFrame, hot_signatures: DataFrame | None = None
) -> DataFrame:
    """Return `typed` and `known` name pairs that share a signature not in `hot_signatures`."""
    sides = (typed, _TYPED_NAME_DELETIONS), (known, _KNOWN_NAME_DELETIONS)
    num_partitions = max(
        sum(
            estimate_sort_partitions(names, len(deletions))
            for names, deletions in sides
        ),
        core_count(typed),
    )
    hot_anchors = find_hot_keys(
        union_by_name(_explode_anchors(*side) for side in sides),
        ["anchor"],
        num_partitions,
    )
    hot_typed, typed = split_by_hot_keys(
        _repartition_and_explode_anchors(typed, _TYPED_NAME_DELETIONS),
        hot_anchors,
        ["anchor"],
    )
    hot_known, known = split_by_hot_keys(
        _repartition_and_explode_anchors(known, _KNOWN_NAME_DELETIONS),
        hot_anchors,
        ["anchor"],
    )

    def build_typed_signatures(anchored: DataFrame) -> DataFrame:
        return _extend_signatures(anchored, _TYPED_NAME_DELETIONS).selectExpr(
            "signature", "anchor", "name AS typed"
        )

    def build_known_signatures(anchored: DataFrame) -> DataFrame:
        signatures = _extend_signatures(anchored, _KNOWN_NAME_DELETIONS).selectExpr(
            "signature", "anchor", "name AS known"
        )
        if hot_signatures is not None:
            signatures = signatures.join(hot_signatures, "signature", "left_anti")
        # Prevent a broadcast join: Spark's size estimates ignore the rows that `inline` adds.
        return signatures.hint("merge")

    typed = typed.repartition(num_partitions, "anchor")
    known = known.repartition(num_partitions, "anchor")
    copartitioned_pairs = build_typed_signatures(typed).join(
        build_known_signatures(known), ["signature", "anchor"]
    )
    hot_typed = build_typed_signatures(hot_typed).drop("anchor")
    hot_known = build_known_signatures(hot_known).drop("anchor")
    salted_pairs = salted_join(hot_typed, hot_known, ["signature"])
    return union_by_name(
        pairs.select("typed", "known") for pairs in (copartitioned_pairs, salted_pairs)
    )
