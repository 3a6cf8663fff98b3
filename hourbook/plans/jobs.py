"""The four monthly jobs, each reading uploads and writing sheets to an output folder.

An input may be a CSV or Parquet file, a folder of them, or an earlier job's sheet, so staff can
edit a sheet between two jobs. All inputs are validated before anything is written. A new sheet
replaces the previous version only once it is complete. With `resume`, a sheet is skipped if it was
already built from the same files under the same policy.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourbook.concurrency import run_concurrently
from hourbook.policy import Policy
from hourbook.sheets.audit import audit
from hourbook.sheets.flags import mentor_day_flags, no_show_counts
from hourbook.sheets.payroll import mentor_payroll
from hourbook.sheets.preparation import prepare
from hourbook.sheets.students import student_summary
from hourbook.sources import layouts
from hourbook.sources.files import join_path
from hourbook.sources.layouts import Layout
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.sheets import Sheet
from hourbook.sources.uploads import Upload

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetSpec:
    """Specification for building one output sheet.

    Attributes:
        title: Output folder name, which may contain format placeholders for policy limits.
        layout: Output columns and headers.
        inputs: Required columns of each upload, keyed by its argument name in `build`.
        build: Computes the output DataFrame from those uploads and a `policy`.
        order: Columns to sort the written sheet by.
    """

    title: str
    layout: Layout
    inputs: Mapping[str, Layout]
    build: Callable[..., DataFrame]
    order: tuple[str, ...] = ()


PREPARED = SheetSpec(
    "Data",
    layouts.SHEET,
    {
        "export": layouts.EXPORT.without("received_at"),
        "master": layouts.MASTER.only("student_id", "student_name"),
        "mentors": layouts.MENTORS.only("mentor", "regional_manager"),
    },
    lambda policy, **uploads: prepare(**uploads),
)
AUDITED = SheetSpec(
    "Data", layouts.SHEET, {"sheet": layouts.SHEET.without("received_at")}, audit
)
MENTOR_DAYS = SheetSpec(
    "PT Mentors time > {daily_hours_limit:g} hours",
    layouts.MENTOR_DAYS,
    {
        "sheet": layouts.SHEET.only(
            "logged_by", "entry_date", "duration_minutes", "duration_hours"
        ),
        "mentors": layouts.MENTORS,
    },
    mentor_day_flags,
    order=("logged_by", "entry_date"),
)
NO_SHOWS = SheetSpec(
    "No Show Entries > {no_show_count_limit}",
    layouts.NO_SHOWS,
    {"sheet": layouts.SHEET.only("ps_number", "entry_label")},
    no_show_counts,
)
PAYROLL = SheetSpec(
    "Summary",
    layouts.PAYROLL,
    {
        "sheet": layouts.SHEET.only(
            "logged_by", "regional_manager", "billable", "duration_hours"
        ),
        "master": layouts.MASTER.only("student_id", "mentor"),
        "mentors": layouts.MENTORS.only("mentor", "mentor_status"),
        "extra_hours": layouts.EXTRA_HOURS,
    },
    mentor_payroll,
)
STUDENT_SUMMARY = SheetSpec(
    "Student Summary",
    layouts.STUDENT_SUMMARY,
    {
        "sheet": layouts.SHEET.only("ps_number", "duration_hours"),
        "master": layouts.MASTER.without("mentor"),
        "meetings": layouts.MEETINGS.without("received_at"),
    },
    lambda policy, **uploads: student_summary(**uploads),
)


@dataclass(frozen=True)
class Jobs:
    """Runs the monthly jobs with a given session, policy and output format (`parquet` or `csv`)."""

    spark: SparkSession
    policy: Policy = Policy()
    file_format: str = "parquet"
    resume: bool = False

    def prepare(self, export: str, master: str, mentors: str, output: str) -> Sheet:
        """Transform the raw export into the working sheet used as audit input."""
        return self.make(
            [PREPARED], output, export=export, master=master, mentors=mentors
        )[0]

    def audit(self, sheet: str, output: str) -> Sheet:
        """Audit a working sheet, preserving any existing line ids."""
        return self.make([AUDITED], output, sheet=sheet)[0]

    def flags(self, sheet: str, mentors: str, output: str) -> list[Sheet]:
        """Write the part-time mentors' daily hours and the no-show counts into one folder."""
        return self.make([MENTOR_DAYS, NO_SHOWS], output, sheet=sheet, mentors=mentors)

    def payroll(
        self,
        sheet: str,
        master: str,
        mentors: str,
        meetings: str,
        extra_hours: str,
        output: str,
    ) -> list[Sheet]:
        """Write the payroll and the student summary into one folder."""
        return self.make(
            [PAYROLL, STUDENT_SUMMARY],
            output,
            sheet=sheet,
            master=master,
            mentors=mentors,
            meetings=meetings,
            extra_hours=extra_hours,
        )

    def make(
        self, specs: Sequence[SheetSpec], output: str, **paths: str
    ) -> list[Sheet]:
        """Validate the inputs of all specs, then write their sheets concurrently under `output`."""
        sheets, write_tasks = [], []
        with scratch_scope(self.spark):
            for spec in specs:
                uploads = self._uploads(spec, paths)
                folder = join_path(output, spec.title.format(**vars(self.policy)))
                sheet = Sheet(self.spark, folder, spec.layout, self.policy)
                sheets.append(sheet)
                fingerprint = self._fingerprint(uploads)
                if self.resume and sheet.noted("made_from") == fingerprint:
                    log.info("%s is up to date", sheet.path)
                    continue
                input_dfs = {name: upload.read() for name, upload in uploads.items()}
                write_tasks.append(
                    partial(self._write, spec, input_dfs, sheet, fingerprint)
                )
            run_concurrently(self.spark, lambda task: task(), write_tasks)
        return sheets

    def check(self, specs: Sequence[SheetSpec], **paths: str) -> None:
        """Validate the given uploads against all specs, raising `UploadError` on failure."""
        for name, path in paths.items():
            required = [spec.inputs[name] for spec in specs if name in spec.inputs]
            fields = dict.fromkeys(
                field for layout in required for field in layout.fields
            )
            with scratch_scope(self.spark):
                Upload(self.spark, path, Layout(required[0].name, tuple(fields))).read()

    def _uploads(self, spec: SheetSpec, paths: Mapping[str, str]) -> dict[str, Upload]:
        return {
            name: Upload(self.spark, paths[name], layout)
            for name, layout in spec.inputs.items()
        }

    def _write(
        self,
        spec: SheetSpec,
        input_dfs: Mapping[str, DataFrame],
        sheet: Sheet,
        fingerprint: str,
    ) -> None:
        with scratch_scope(self.spark):
            df = spec.build(policy=self.policy, **input_dfs)
            if spec.order:
                df = df.orderBy(*spec.order)
            version = sheet.write(
                df, file_format=self.file_format, made_from=fingerprint
            )
        log.info("wrote %s", version.path)

    def _fingerprint(self, uploads: Mapping[str, Upload]) -> str:
        sources = {name: upload.fingerprint for name, upload in uploads.items()}
        return hashlib.sha256(
            repr((sources, self.policy, self.file_format)).encode()
        ).hexdigest()
