"""Tests for sketch estimates and stratified sampling against exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from hourbook.definitions import load_sql_definition
from hourbook.quality.lines import sample_for_review
from hourbook.reports import queries
from hourbook.session import overridden
from hourbook.sources.folder import DataFolder
from tests.support import LARGE_DATA_CONF, data_dir, run_sql, collect_sorted_tuples


@pytest.fixture(params=["typical", "hostile_dir", "empty_dir"])
def folder(request):
    dataset = request.param
    return (
        data_dir("sf0.01") if dataset == "typical" else request.getfixturevalue(dataset)
    )


def test_approx_student_counts_are_within_tolerance_at_every_grain(spark, folder):
    estimated = collect_sorted_tuples(queries.approx_students_served(spark, folder))
    exact = collect_sorted_tuples(
        run_sql(load_sql_definition("students_served"), folder)
    )
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate == pytest.approx(exact_count, rel=0.03, abs=2)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    positive_duration_df = DataFolder(spark, folder).sheet.filter(
        "duration_minutes > 0"
    )
    minutes_by_manager = {}
    for manager, minutes in collect_sorted_tuples(
        positive_duration_df.select("regional_manager", "duration_minutes")
    ):
        minutes_by_manager.setdefault(manager, []).append(minutes)
    result = collect_sorted_tuples(queries.approx_duration_percentiles(spark, folder))
    assert [row[:2] for row in result] == [
        (name, len(values)) for name, values in minutes_by_manager.items()
    ]
    for manager, line_count, *estimates in result:
        minutes = minutes_by_manager[manager]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = minutes.index(estimate)
            assert lower_rank <= (quantile + 0.005) * line_count + 1
            assert (
                lower_rank + minutes.count(estimate)
                >= (quantile - 0.005) * line_count - 1
            )


def test_sample_selects_five_percent_of_lines_per_logger(spark, folder):
    lines_df = DataFolder(spark, folder).sheet
    logger_by_line_id = dict(
        collect_sorted_tuples(lines_df.select("line_id", "logged_by"))
    )
    group_sizes = Counter(logger_by_line_id.values())
    sample = collect_sorted_tuples(sample_for_review(lines_df))
    sample_sizes = Counter(logger for _, logger, _, _ in sample)
    assert sample_sizes == {
        logger: math.ceil(size / 20) for logger, size in group_sizes.items()
    }
    assert len({line_id for line_id, *_ in sample}) == len(sample)
    for line_id, logger, group_size, weight in sample:
        assert (logger, group_size) == (logger_by_line_id[line_id], group_sizes[logger])
        assert weight == group_sizes[logger] / sample_sizes[logger]


def test_sample_is_deterministic_per_seed_and_unbiased(spark):
    lines_df = DataFolder(spark, data_dir("sf0.01")).sheet
    sample = collect_sorted_tuples(sample_for_review(lines_df))
    with overridden(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_tuples(sample_for_review(lines_df.repartition(5))) == sample
        )
    assert collect_sorted_tuples(sample_for_review(lines_df, seed=1)) != sample

    line_ids = collect_sorted_tuples(lines_df.select("line_id"))
    [median_id] = line_ids[len(line_ids) // 2]
    weight_below_median = sum(
        weight for line_id, _, _, weight in sample if line_id < median_id
    )
    assert weight_below_median / len(line_ids) == pytest.approx(0.5, abs=0.07)
