"""Build the stored tables from a data folder in a new shared scratch folder and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.records import revisions
from hourbook.records.corrections import CorrectedSheet
from hourbook.records.deliveries import ExportStore
from hourbook.records.months import MonthlyHours
from hourbook.records.register import StudentRegister
from hourbook.sources.folder import DataFolder
from hourbook.sources.scratch import new_scratch_folder, scratch_scope
from hourbook.sources.tables import Table


def incremental_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export as weekly deliveries and summarize the stored entries per work day."""
    store = ExportStore(spark, new_scratch_folder(spark, "entries"))
    store.load_by_week(DataFolder(spark, data_dir).export)
    return store.summary()


def monthly_hours_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months and return mentors' hours by work month."""
    hours = MonthlyHours(spark, new_scratch_folder(spark, "monthly-hours"))
    hours.rebuild(DataFolder(spark, data_dir).sheet)
    return hours.read()


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the working sheet, merge the corrections into it and return the result."""
    data = DataFolder(spark, data_dir)
    sheet = CorrectedSheet(spark, new_scratch_folder(spark, "corrected-sheet"))
    sheet.store(data.sheet.drop("received_at"))
    sheet.merge(data.corrections)
    return sheet.read()


def entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history of every corrected line."""
    data = DataFolder(spark, data_dir)
    history = Table(spark, new_scratch_folder(spark, "entry-history"))
    with scratch_scope(spark):
        history.write(revisions.entry_history(data.sheet, data.corrections))
    return history.read()


def reaudit_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose audit result changes after corrections."""
    data = DataFolder(spark, data_dir)
    return revisions.reaudit(data.sheet, data.corrections, data.policy)


def payroll_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each mentor's payable hours caused by corrections."""
    data = DataFolder(spark, data_dir)
    return revisions.payroll_adjustments(
        data.sheet, data.corrections, data.master, data.limits
    )


def merge_student_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge last month's student list, then this month's, and return the register."""
    data = DataFolder(spark, data_dir)
    register = StudentRegister(spark, new_scratch_folder(spark, "register"))
    register.merge(data.prior_master)
    register.merge(data.master)
    return register.students.read()
