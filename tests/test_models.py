"""Tests for the models: holdout accuracy, data leakage, and edge-case or missing input."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hourbook import Policy
from hourbook.definitions import load_sql_definition
from hourbook.models import (
    absences,
    categories,
    durations,
    forecast,
    patterns,
    queries,
    themes,
)
from hourbook.models.store import ModelStore
from hourbook.sources.folder import DataFolder
from hourbook.sources.layouts import EXPORT
from hourbook.sources.tables import Table
from tests.support import at, data_dir, make_df, run_sql, sheet, collect_sorted_tuples

TEST_WEEK = date(2025, 6, 23)
SHEET_LINES_SQL = f"({load_sql_definition('sheet_lines')})"
SHARE_COLUMNS = ["session_share", "chat_share", "report_share"]


@pytest.fixture
def typical(spark):
    return DataFolder(spark, data_dir("sf0.01"))


@pytest.fixture
def hostile(spark, hostile_dir):
    return DataFolder(spark, hostile_dir)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path / "model")


def to_pandas(df):
    return df.toArrow().to_pandas()


def replace_holdout_values(df, column, value):
    """Set ``column`` to ``value`` for every row in the holdout period."""
    is_holdout = df["received_at"] >= at(23, 0)
    return df.withColumn(column, F.when(is_holdout, value).otherwise(df[column]))


def test_category_model_beats_majority_class_baseline(typical, store):
    predictions = to_pandas(
        categories.train_category_model(typical.sheet, TEST_WEEK, store)
    )
    holdout = predictions[predictions.held_out & predictions.given_category.notna()]
    [majority_class] = predictions[~predictions.held_out].given_category.mode()
    error_rate = (holdout.predicted_category != holdout.given_category).mean()
    assert error_rate < (holdout.given_category != majority_class).mean() / 8
    assert collect_sorted_tuples(store.accuracy.read()) == [
        (len(holdout), pytest.approx(error_rate))
    ]


def test_category_model_ignores_holdout_targets_and_case(hostile, store):
    def fit_predict(df):
        result_df = categories.train_category_model(df, TEST_WEEK, store)
        return collect_sorted_tuples(result_df.select("line_id", "predicted_category"))

    predictions = fit_predict(hostile.sheet)
    assert len(predictions) == hostile.sheet.count()
    assert {name for _, name in predictions} <= {
        name for name, _ in collect_sorted_tuples(store.table.read())
    }
    mixed_case_label = F.translate("entry_label", "aeinst", "AEINST")
    mixed_case_df = hostile.sheet.withColumn("entry_label", mixed_case_label)
    assert (
        fit_predict(
            replace_holdout_values(mixed_case_df, "category", "Whatsapp Communication")
        )
        == predictions
    )


def test_duration_model_beats_median_baseline(typical, store):
    predictions = to_pandas(durations.expected_minutes(typical.sheet, TEST_WEEK, store))
    holdout = predictions[predictions.held_out & predictions.plausible]
    train_median = predictions[
        ~predictions.held_out & predictions.plausible
    ].duration_minutes.median()
    mae = (holdout.expected_minutes - holdout.duration_minutes).abs().mean()
    assert mae < 0.65 * (train_median - holdout.duration_minutes).abs().mean()
    assert collect_sorted_tuples(store.accuracy.read()) == [
        (len(holdout), pytest.approx(mae))
    ]


def test_duration_model_ignores_holdout_minutes_and_hours_column(
    hostile, store, as_if_large
):
    def fit_predict(df):
        result_df = durations.expected_minutes(df, TEST_WEEK, store)
        return dict(
            collect_sorted_tuples(result_df.select("line_id", "expected_minutes"))
        )

    predictions = fit_predict(hostile.sheet)
    assert len(predictions) == hostile.sheet.count()
    assert all(1 <= minutes <= 720 for minutes in predictions.values())
    modified_df = replace_holdout_values(hostile.sheet, "duration_minutes", 700)
    assert fit_predict(
        modified_df.withColumn("duration_hours", F.lit(9.0))
    ) == pytest.approx(predictions)


def test_models_handle_zero_or_one_training_row(spark, store):
    holdout_row = {
        "received_at": at(25),
        "entry_label": None,
        "ps_number": None,
        "logged_by": None,
    }
    for train_rows, category, minutes in (
        ([], None, None),
        ([{"category": "No Show"}], "No Show", 6),
    ):
        lines_df = sheet(spark, holdout_row, *train_rows)
        assert (
            collect_sorted_tuples(
                categories.train_category_model(lines_df, TEST_WEEK, store)
            )[0][-1]
            == category
        )
        predicted_minutes = collect_sorted_tuples(
            durations.expected_minutes(lines_df, TEST_WEEK, store)
        )[0][-1]
        assert predicted_minutes == pytest.approx(minutes)


def test_risk_model_is_calibrated_and_meets_auc_threshold(typical, store):
    risks_df = absences.predict_no_show_risk(typical.sheet, Policy(), store)
    counts_sql = f"""
        SELECT
            ps_number,
            count(*) FILTER (day(work_day) <= 15) AS early_lines,
            count(*) FILTER (day(work_day) <= 15 AND is_absence),
            count(*) FILTER (day(work_day) > 15 AND is_absence) > 0
        FROM {SHEET_LINES_SQL}
        WHERE is_student AND strftime(work_day, '%Y-%m') = '2025-06'
        GROUP BY ps_number
        HAVING early_lines > 0"""
    assert collect_sorted_tuples(risks_df.drop("risk")) == collect_sorted_tuples(
        run_sql(counts_sql, typical.folder)
    )

    students = to_pandas(risks_df)
    positives = students.missed_later.sum()
    negatives = (~students.missed_later).sum()
    rank_sum = students.risk.rank()[students.missed_later].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert roc_auc > 0.62
    assert students.risk.mean() == pytest.approx(students.missed_later.mean(), abs=0.01)
    assert store.accuracy.read().first().roc_area == pytest.approx(roc_auc)


def test_risk_model_stays_calibrated_for_many_students(spark, store):
    lines_df = sheet(
        spark, {}, {"entry_date": "2025-06-20", "entry_label": "NS1"}
    ).selectExpr("*", "explode(sequence(1, 100000)) AS number")
    lines_df = lines_df.withColumn("ps_number", F.expr("string(number)"))
    lines_df = lines_df.where("line_id = 1 OR number % 10 = 0")
    risks = to_pandas(absences.predict_no_show_risk(lines_df, Policy(), store))
    assert risks.risk.between(0.09, 0.11).all()


def test_student_outcome_does_not_leak_into_own_risk(hostile, store):
    def predict_first_student(df):
        return (
            absences.predict_no_show_risk(df, Policy(), store)
            .where("ps_number = 'PS1'")
            .first()
        )

    original = predict_first_student(hostile.sheet)
    outcome_filter = "ps_number = 'PS1' AND entry_date >= '2025-06-16'"
    modified = predict_first_student(
        hostile.sheet.where(f"({outcome_filter}) IS NOT TRUE")
    )
    assert (original.missed_later, modified.missed_later) == (True, False)
    assert modified.risk == pytest.approx(original.risk)


def test_work_pattern_clusters_are_compact_and_match_summary(spark, typical, tmp_path):
    summary_table = Table(spark, tmp_path)
    result_df = patterns.work_patterns(typical.sheet, summary_table)
    shares_sql = f"""
        SELECT
            logged_by,
            count(*) AS lines,
            count(*) FILTER (regexp_matches(label, '1:1|1 to 1|1-1|1 on 1|session')) / lines,
            count(*) FILTER (contains(label, 'whatsapp')) / lines,
            count(*) FILTER (regexp_matches(label, 'report|mpr')) / lines
        FROM {SHEET_LINES_SQL}
        WHERE logged_by IS NOT NULL
        GROUP BY logged_by
        HAVING lines >= 20"""
    assert collect_sorted_tuples(result_df.drop("pattern")) == collect_sorted_tuples(
        run_sql(shares_sql, typical.folder)
    )

    mentors = to_pandas(result_df)
    points = mentors[SHARE_COLUMNS].to_numpy()
    centroids = mentors.groupby("pattern")[SHARE_COLUMNS].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == mentors.pattern).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    summary = to_pandas(summary_table.read()).set_index("pattern").sort_index()
    assert summary[SHARE_COLUMNS].to_numpy() == pytest.approx(centroids.to_numpy())
    assert summary.mentor_count.sum() == len(mentors)


def test_mentors_with_identical_features_share_a_cluster(spark, tmp_path):
    lines_df = sheet(
        spark, *({"logged_by": name, "entry_label": None} for name in "AB" * 20)
    )
    assert collect_sorted_tuples(
        patterns.work_patterns(lines_df, Table(spark, tmp_path))
    ) == [(name, 20, 0, 0, 0, 0) for name in "AB"]


def test_forecast_beats_mean_baseline_without_leakage(typical):
    daily_sql = f"""
        SELECT regional_manager, work_day, sum(duration_minutes)::BIGINT
        FROM {SHEET_LINES_SQL}
        WHERE regional_manager IS NOT NULL AND duration_minutes BETWEEN 1 AND 720
            AND work_day BETWEEN '2025-06-02' AND '2025-06-29'
        GROUP BY ALL"""
    daily_totals = collect_sorted_tuples(run_sql(daily_sql, typical.folder))
    actual_minutes = {(manager, day): total for manager, day, total in daily_totals}
    baseline = {}
    for (manager, day), total in actual_minutes.items():
        if day < TEST_WEEK:
            baseline[manager] = baseline.get(manager, 0) + total / 21

    forecast_rows = collect_sorted_tuples(
        forecast.daily_minutes(typical.sheet, TEST_WEEK)
    )
    expected_keys = [
        (manager, date(2025, 6, day)) for manager in baseline for day in range(23, 30)
    ]
    assert [row[:3] for row in forecast_rows] == [
        (*key, actual_minutes.get(key, 0)) for key in expected_keys
    ]
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast_rows)
    assert error < 0.5 * sum(
        abs(actual - baseline[manager]) for manager, _, actual, _ in forecast_rows
    )

    history_df = typical.sheet.where(
        "left(entry_date, 10) BETWEEN '2025-06-02' AND '2025-06-22'"
    )
    assert [
        row[3]
        for row in collect_sorted_tuples(forecast.daily_minutes(history_df, TEST_WEEK))
    ] == [row[3] for row in forecast_rows]


def test_themes_group_variants_and_typos_by_common_phrase(spark):
    label_counts = {
        "Essay feedback": 9,
        "essay feedback - visa papers": 4,
        "Essay fedback - visa papers": 1,
        "x " * 5_000 + "and then essay feedback": 1,
        "Team huddle": 5,
        "team huddle PS20001": 1,
        "WhatsApp chat": 6,
        "Whatsap chat": 1,
        "zzz": 1,
        "12:30": 3,
        " ": 1,
        None: 1,
    }
    rows = [
        {"entry_label": label}
        for label, count in label_counts.items()
        for _ in range(count)
    ]
    themes_df = themes.label_themes(make_df(spark, EXPORT, rows))
    assert collect_sorted_tuples(
        themes_df.select("theme", "has_near_rule", "entry_count", "wording_count")
    ) == [
        (None, False, 1, 1),
        ("essay feedback", False, 15, 4),
        ("team huddle", False, 6, 2),
        ("whatsapp chat", True, 1, 1),
    ]
    huddle_row = themes_df.where("theme = 'team huddle'").first()
    assert huddle_row.typical_wording == "team huddle | team huddle ps0"


def test_labels_without_words_are_counted_but_excluded_from_examples(spark):
    rows = [{"entry_label": label} for label in ("???", "!", "zzz")]
    themes_df = themes.label_themes(make_df(spark, EXPORT, rows))
    assert collect_sorted_tuples(
        themes_df.select("theme", "entry_count", "typical_wording")
    ) == [(None, 3, "zzz")]


@pytest.mark.parametrize(
    "query",
    [
        queries.learn_entry_category,
        queries.expected_entry_minutes,
        queries.no_show_risk,
        queries.mentor_work_patterns,
        queries.forecast_daily_minutes,
        queries.discover_label_themes,
    ],
)
def test_empty_month_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
