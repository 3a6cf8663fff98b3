"""Tests for physical plan properties that matter at scale but go unnoticed on small data."""

from __future__ import annotations

import re

import pytest

from hourbook.models import categories, durations
from hourbook.models.features import is_held_out
from hourbook.models.store import ModelStore
from hourbook.operators.sizes import repartition_for_cores
from hourbook.quality import lines, side_effects
from hourbook.reports import managers, pay, workload
from hourbook.session import overridden
from hourbook.sheets import audit, flags, payroll, preparation, students
from hourbook.sources.folder import DataFolder
from tests.support import data_dir

JOBS = {
    "prepare": lambda data: preparation.prepare(data.export, data.master, data.mentors),
    "audit": lambda data: audit.audit(data.sheet, data.policy),
    "findings": lambda data: audit.findings(data.sheet, data.policy),
    "day flags": lambda data: flags.mentor_day_flags(
        data.sheet, data.mentors, data.policy
    ),
    "no-shows": lambda data: flags.no_show_counts(data.sheet, data.policy),
    "payroll": lambda data: payroll.mentor_payroll(
        data.sheet, data.master, data.mentors, data.extra_hours, data.policy
    ),
    "students": lambda data: students.student_summary(
        data.sheet, data.master, data.meetings
    ),
    "net pay": lambda data: pay.net_of_disapproved(
        JOBS["audit"](data), data.master, data.policy
    ),
    "rollup": lambda data: managers.hours_rollup(data.sheet),
    "mismatches": lambda data: lines.duration_mismatches(data.sheet),
    "agreement": lambda data: side_effects.category_agreement(data.sheet, data.policy),
}


@pytest.fixture
def data(spark, hostile_dir):
    return DataFolder(spark, hostile_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_udf_window_or_cartesian_product(
    data, plan_of, job, any_size
):
    forbidden_operators = r"Python|Pandas|Window|Cartesian|NestedLoop"
    assert re.findall(forbidden_operators, plan_of(JOBS[job](data))) == []


@pytest.mark.parametrize("job", JOBS)
def test_codegen_methods_stay_under_jit_size_limit(data, plan_of, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(JOBS[job](data), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8_000


def test_scans_prune_unused_columns(data, plan_of):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS["no-shows"](data)))
    assert schemas == ["struct<ps_number:string,entry_label:string>"]
    assert "entry_label" not in plan_of(JOBS["payroll"](data))


def test_timestamp_and_numeric_filters_are_pushed_down(data, plan_of):
    holdout_df = data.sheet.where(is_held_out(data.policy.last_full_week))
    assert "GreaterThanOrEqual(received_at," in plan_of(holdout_df)
    assert "GreaterThan(duration_minutes,0)" in plan_of(
        managers.duration_percentiles(data.sheet)
    )


def test_lines_are_aggregated_before_mentor_join(data, plan_of):
    rolling_df = workload.rolling_weekly_workload(data.sheet, data.mentors, data.policy)
    for df in (rolling_df, JOBS["day flags"](data)):
        plan = plan_of(df, "simple")
        assert plan.rindex("Join") < plan.index("partial_sum(duration_minutes")


def test_audit_does_not_shuffle_lines_when_few_students_exceed_limit(data, plan_of):
    assert (
        plan_of(JOBS["audit"](data), "simple").count("Exchange hashpartitioning") == 1
    )


def test_top_overruns_applies_group_limit_before_shuffle(data, plan_of):
    overruns_df = pay.top_overruns(data.sheet, data.master, data.mentors, data.policy)
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan_of(overruns_df, "simple"))


def test_scoring_does_not_shuffle_by_label(spark, data, plan_of, tmp_path, as_if_large):
    for model in (categories, durations):
        store = ModelStore(spark, tmp_path / model.__name__)
        model.train(data.sheet, store)
        plan = plan_of(model.predict(data.sheet, store), "simple")
        assert set(re.findall(r"hashpartitioning\((\w+)", plan)) <= {"logged_by"}


def test_repartitions_only_when_input_has_too_few_partitions(
    spark, tmp_path, as_if_large
):
    single_file_df = DataFolder(spark, data_dir("sf0.1")).export
    assert repartition_for_cores(single_file_df).rdd.getNumPartitions() > 2
    single_file_df.repartition(8).write.parquet(str(tmp_path / "parts"))
    multi_file_df = spark.read.parquet(str(tmp_path / "parts"))
    assert repartition_for_cores(multi_file_df) is multi_file_df
