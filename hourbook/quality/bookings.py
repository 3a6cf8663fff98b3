"""Resolve the intended student for lines with an ambiguous name or the wrong profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.hours import ticks_to_hours, ticks, total_ticks
from hourbook.functions.text import ascii_lower, match_key
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join, skew_join
from hourbook.policy import Policy
from hourbook.sheets import audit
from hourbook.sheets.preparation import clean_export, is_office_work
from hourbook.sources.scratch import materialize

_STUDENT_ID_PATTERN = f"(?i)(?:{'|'.join(wording.STUDENT_ID_WORDS)})[0-9]*"


def resolve_namesakes(
    export: DataFrame, master: DataFrame, prior_master: DataFrame
) -> DataFrame:
    """Resolve names shared by several students to one student id per logger, where possible.

    Candidates are filtered to the logger's caseload, then to students who also had the name last
    month. A filter that would leave no candidates is skipped; `basis` names the one that leaves
    exactly one. Filters are aggregated per name or per mentor to avoid joining each logger to
    every candidate.
    """
    rosters = (
        _roster_for_month(master, "now")
        .union(_roster_for_month(prior_master, "before"))
        .dropna()
    )
    students = rosters.groupBy("name_key", "student_id").agg(
        F.expr("any(month = 'now') AS is_listed"),
        F.expr("any(month = 'before') AS was_listed"),
    )
    students = materialize_if_large(students.filter("is_listed"), "listed-students")
    shared_names = (
        students.groupBy("name_key")
        .agg(_candidate_summary().alias("everyone"))
        .filter("everyone.size > 1")
    )
    shared_names = materialize_if_large(shared_names, "shared-names")

    candidates = lookup_join(students, shared_names, ["name_key"], "left_semi")
    mentors = master.select(
        "student_id", match_key("mentor").alias("logger_key")
    ).dropna()
    assigned = skew_join(candidates, mentors.distinct(), ["student_id"], "inner")
    caseloads = assigned.groupBy("name_key", "logger_key").agg(
        _candidate_summary().alias("own")
    )

    entries = clean_export(export).filter(~is_office_work("student_full_name"))
    counts = entries.groupBy(
        ascii_lower("student_full_name"), ascii_lower("logged_by")
    ).count()
    counts = materialize_if_large(
        counts.toDF("name_key", "logger_key", "entry_count"), "logged-names"
    )
    ambiguous = lookup_join(counts, shared_names, ["name_key"], "inner")

    summary = F.coalesce("own", "everyone")
    by_caseload = F.col("own.size") == 1
    by_prior_list = summary["earlier_size"] == 1
    basis = F.when(by_caseload, "caseload").when(by_prior_list, "prior_list")
    resolved_id = F.when(by_caseload, summary["one"]).when(
        by_prior_list, summary["earlier_one"]
    )
    return ambiguous.join(caseloads, ["name_key", "logger_key"], "left").select(
        *counts.columns,
        F.col("everyone.size").alias("candidate_count"),
        resolved_id.alias("student_id"),
        basis.otherwise("unresolved").alias("basis"),
    )


def rebook_admin_lines(
    sheet: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Resolve the student for each administrative-profile line that references a student id.

    A line is "rebooked" if it references exactly one student on the roster, whose total is reported
    before and after adding all their rebooked lines. Otherwise it is "ambiguous" or "unknown".
    """
    label_ids = F.array_distinct(
        F.regexp_extract_all("entry_label", F.lit(_STUDENT_ID_PATTERN), 0)
    )
    misbooked = audit.get_lines_with_finding(sheet, "student_id_in_admin", policy)
    lines = misbooked.select(
        "line_id", "logged_by", ticks().alias("time"), label_ids.alias("cited")
    )
    lines = materialize(lines, "misbooked-lines")

    references = lines.select("line_id", F.explode("cited").alias("student_id"))
    references = references.withColumn("student_id", F.upper("student_id"))
    matched = lookup_join(
        references, master.select("student_id").distinct(), ["student_id"], "left_semi"
    )
    unique_id = F.when(F.min("student_id") == F.max("student_id"), F.min("student_id"))
    outcome = F.when(unique_id.isNull(), "ambiguous").otherwise("rebooked")
    outcomes = matched.groupBy("line_id").agg(
        outcome.alias("outcome"), unique_id.alias("student_id")
    )
    resolved = materialize_if_large(
        lines.drop("cited").join(outcomes, "line_id", "left"), "traced-lines"
    )

    totals = audit.student_totals(audit.filter_counted_lines(sheet, policy)).toDF(
        "student_id", "before"
    )
    updated_totals = (
        resolved.groupBy("student_id")
        .agg(total_ticks("time").alias("added"))
        .join(totals, "student_id", "left")
        .fillna(0, "before")
        .withColumn("after", F.expr("before + added"))
    )
    newly_over = audit.is_over_limit("after", policy) & ~audit.is_over_limit(
        "before", policy
    )
    student_impact = updated_totals.select(
        "student_id",
        ticks_to_hours("before").alias("hours_before"),
        ticks_to_hours("after").alias("hours_after"),
        newly_over.alias("newly_over"),
    )
    result = lookup_join(
        resolved.fillna("unknown", "outcome"), student_impact, ["student_id"]
    )
    return result.select("line_id", "logged_by", "outcome", *student_impact.columns)


def _roster_for_month(master: DataFrame, month: str) -> DataFrame:
    name_key = match_key("student_name").alias("name_key")
    return master.select(name_key, "student_id", F.lit(month).alias("month"))


def _candidate_summary() -> Column:
    """Aggregate the candidate count and minimum id, overall and for last month's roster."""
    prior_id = F.when(F.col("was_listed"), F.col("student_id"))
    return F.struct(
        F.count("*").alias("size"),
        F.min("student_id").alias("one"),
        F.count(prior_id).alias("earlier_size"),
        F.min(prior_id).alias("earlier_one"),
    )
