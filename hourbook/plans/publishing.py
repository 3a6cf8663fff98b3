"""Publish sheets under stable names for downstream consumers.

Each version is a separate plain Parquet or CSV folder, and becomes current only once fully written.
Consumers need only the output folder and the sheet name to look up the current path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.policy import Policy
from hourbook.records.corrections import apply_sheet_corrections
from hourbook.sheets.audit import audit
from hourbook.sources.files import join_path
from hourbook.sources.layouts import SHEET
from hourbook.sources.scratch import scratch_scope, materialize
from hourbook.sources.sheets import Sheet
from hourbook.sources.tables import Table

FINAL_SHEET = "Final Output"


def publish_audit(
    sheet: DataFrame,
    policy: Policy,
    output: str,
    corrections: DataFrame | None = None,
    file_format: str = "parquet",
) -> Sheet:
    """Audit a working sheet and publish the result as the current version of the final sheet.

    To republish, pass the same unaudited sheet with all corrections to date. The audit is rerun
    from scratch, so corrected lines do not keep stale remarks.
    """
    final_sheet = Sheet(sheet.sparkSession, join_path(output, FINAL_SHEET), SHEET)
    with scratch_scope(sheet.sparkSession):
        lines = sheet.drop("received_at")
        if corrections is not None:
            # The audit reads its input twice, so materialize it to avoid recomputing the join.
            lines = materialize(
                apply_sheet_corrections(lines, corrections), "corrected-lines"
            )
        final_sheet.write(audit(lines, policy), file_format=file_format)
    return final_sheet


def get_current_path(spark: SparkSession, output: str, name: str = FINAL_SHEET) -> str:
    """Return the current version's folder for any sheet under `output`, such as "payroll/Summary".

    Raises `FileNotFoundError` if the sheet does not exist or its latest version is partial.
    """
    latest = Table(spark, join_path(output, name)).latest()
    if latest is None or latest.is_partial:
        raise FileNotFoundError(f"no whole edition of {name} in {output}")
    return latest.path
