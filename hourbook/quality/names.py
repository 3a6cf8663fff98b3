"""Detect name-matching failures: unmatched, misspelt and non-unique names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.text import ascii_lower, match_key
from hourbook.operators.components import component_roots
from hourbook.operators.similarity import close_pairs
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sheets.preparation import (
    clean_export,
    is_office_work,
    mentor_roster,
    student_roster,
)
from hourbook.sources.scratch import materialize


def unmatched_students(export: DataFrame, master: DataFrame) -> DataFrame:
    """Return unmatched student names with entry and logger counts and first/last received times."""
    return (
        _unmatched_entries(export, master)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("logged_by").alias("logger_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def suggest_student_matches(export: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest each unmatched name's nearest roster name within two edits, with a count of ties."""
    roster = student_roster(master).filter("name_key IS NOT NULL")
    ids = materialize_if_large(
        roster.groupBy("name_key").agg(F.min("ps_number")), "listed-names"
    )
    entry_names = _student_entries(export).select("name_key").dropna().distinct()
    # Avoid an anti join: Spark would push it below the aggregate and shuffle every entry.
    joined = entry_names.join(
        ids.selectExpr("name_key", "true AS is_listed"), "name_key", "left"
    )
    unmatched = materialize(
        joined.filter("is_listed IS NULL").select("name_key"), "unmatched-names"
    )
    by_distance = (
        close_pairs(unmatched, ids.select("name_key"))
        .groupBy("typed", "distance")
        .agg(F.min("known").alias("suggested_name"), F.count("*").alias("tied_names"))
    )
    nearest = by_distance.groupBy(by_distance["typed"].alias("name_key")).agg(
        F.min(F.struct("distance", "suggested_name", "tied_names")).alias("nearest")
    )
    ids = ids.toDF("suggested_name", "student_id")
    suggestions = materialize_if_large(
        nearest.select("name_key", "nearest.*"), "suggested-names"
    )
    return unmatched.join(
        lookup_join(suggestions, ids, ["suggested_name"]), "name_key", "left"
    ).select(
        "name_key",
        "suggested_name",
        "student_id",
        "distance",
        F.zeroifnull("tied_names").alias("tied_names"),
    )


def logger_match_report(export: DataFrame, mentors: DataFrame) -> DataFrame:
    """Classify how each logger's name matches the staff roster.

    Payroll and the day flags need an `exact` match, preparation also accepts `case_only`, and a
    `padded` staff row does not match in any job until it is trimmed.
    """
    loggers = (
        clean_export(export)
        .filter("logged_by IS NOT NULL")
        .groupBy("logged_by")
        .count()
    )
    logger_lower = ascii_lower("logged_by")
    join_keys = {
        "exact": (F.col("logged_by"), F.col("mentor")),
        "case_only": (logger_lower, ascii_lower("mentor")),
        "padded": (logger_lower, match_key("mentor")),
    }
    for kind, (logger_key, staff_key) in join_keys.items():
        key_counts = mentors.groupBy(staff_key).count().toDF("staff_key", kind)
        loggers = loggers.withColumn("staff_key", logger_key).join(
            key_counts, "staff_key", "left"
        )
    kind = F.coalesce(
        *(F.when(F.isnotnull(kind), kind) for kind in join_keys), F.lit("unknown")
    )
    return loggers.select(
        "logged_by",
        kind.alias("match_kind"),
        F.coalesce(*join_keys, F.lit(0)).alias("mentor_rows"),
        loggers["count"].alias("entry_count"),
    )


def roster_fanout(
    export: DataFrame, master: DataFrame, mentors: DataFrame
) -> DataFrame:
    """Return duplicate student and staff roster names with their join fan-out in preparation."""
    entries = clean_export(export)
    student_fanout = _measure_fanout(
        entries, "student_full_name", student_roster(master), "ps_number"
    )
    mentor_fanout = _measure_fanout(
        entries, "logged_by", mentor_roster(mentors), "regional_manager"
    )
    return student_fanout.selectExpr("'student' AS roster", "*").union(
        mentor_fanout.selectExpr("'mentor' AS roster", "*")
    )


def student_identity_clusters(master: DataFrame, prior_master: DataFrame) -> DataFrame:
    """Cluster ids linked transitively by shared names, as name matching conflates their hours."""
    roster = student_roster(master.unionByName(prior_master)).toDF(
        "name_key", "student_id"
    )
    roster = roster.filter("student_id IS NOT NULL")
    # Link each id to its name's minimum id, connecting the ids without generating all pairs.
    shared_names = (
        roster.filter("name_key != ''")
        .groupBy("name_key")
        .agg(
            F.min("student_id").alias("first_id"), F.max("student_id").alias("last_id")
        )
        .filter("first_id != last_id")
    )
    edges = lookup_join(
        roster,
        materialize_if_large(shared_names, "shared-names"),
        ["name_key"],
        "inner",
    )
    roots = component_roots(edges.select("student_id", "first_id"))
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = lookup_join(roots, sizes, ["root"]).unionByName(
        sizes.selectExpr("*", "root AS node")
    )
    ids = roster.selectExpr("student_id AS node").distinct()
    return ids.join(members, "node", "left").selectExpr(
        "node AS student_id",
        "coalesce(root, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _student_entries(export: DataFrame) -> DataFrame:
    entries = clean_export(export).filter(
        ~is_office_work("student_full_name").eqNullSafe(True)
    )
    return entries.select(_name_key("student_full_name"), "logged_by", "received_at")


def _unmatched_entries(export: DataFrame, master: DataFrame) -> DataFrame:
    roster_names = student_roster(master).select("name_key").distinct()
    return lookup_join(
        _student_entries(export), roster_names, ["name_key"], "left_anti"
    )


def _measure_fanout(
    entries: DataFrame, name_col: str, roster: DataFrame, value_col: str
) -> DataFrame:
    roster_counts = roster.groupBy("name_key").agg(
        F.count("*").alias("roster_rows"),
        F.count_distinct(value_col).alias("distinct_values"),
    )
    entry_counts = entries.groupBy(_name_key(name_col)).agg(
        F.count("*").alias("entry_count")
    )
    duplicates = roster_counts.filter("roster_rows > 1").join(entry_counts, "name_key")
    return duplicates.selectExpr("*", "entry_count * (roster_rows - 1) AS extra_rows")


def _name_key(name_col: str) -> Column:
    return ascii_lower(name_col).alias("name_key")
