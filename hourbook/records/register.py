"""The student register: one row per student ever listed, updated from each month's list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.sources.files import join_path
from hourbook.sources.tables import Table, write_concurrently

_DETAILS = ("student_name", "country", "mentor")


def deduplicate_students(master: DataFrame) -> DataFrame:
    """Return one row per non-null `student_id`, with each attribute's minimum trimmed value."""
    details = (F.min(F.trim(name)).alias(name) for name in _DETAILS)
    return master.filter("student_id IS NOT NULL").groupBy("student_id").agg(*details)


def merge_register(register: DataFrame, students: DataFrame) -> DataFrame:
    """Upsert deduplicated students into the register, recording the change type as `outcome`.

    Nulls never overwrite existing values. Students missing from the list are kept as `retired`.
    """
    details = F.struct(*_DETAILS)
    joined = register.select("student_id", details.alias("old")).join(
        students.select("student_id", details.alias("new")), "student_id", "full"
    )
    merged = joined.withColumns(
        {name: F.coalesce(f"new.{name}", f"old.{name}") for name in _DETAILS}
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "retired")
        .when(details == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    return merged.select("student_id", *_DETAILS, outcome.alias("outcome"))


class StudentRegister:
    """The stored student register.

    Attributes:
        students: One row per `student_id`, with the `outcome` of the last merge.
        unidentified: Rows from the latest list with a null `student_id`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.students = Table(spark, join_path(folder, "students"))
        self.unidentified = Table(spark, join_path(folder, "unidentified"))

    def merge(self, master: DataFrame) -> None:
        """Merge a month's student list into the register, creating it on the first run."""
        incoming = deduplicate_students(master)
        existing = self.students.read() if self.students.latest() else incoming.limit(0)
        write_concurrently(
            {
                self.students: merge_register(existing, incoming),
                self.unidentified: master.filter("student_id IS NULL"),
            }
        )
