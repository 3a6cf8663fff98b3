"""Schema definitions for every upload and sheet: column names, file headers and data types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from hourbook.policy import Policy


@dataclass(frozen=True)
class Field:
    """A column definition. An optional column is read only if every file in the upload has it."""

    name: str
    header: str
    type: str = "string"
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """The ordered column definitions for a table type."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, *names: str) -> Layout:
        """Return a layout with only the given columns."""
        return Layout(
            self.name, tuple(field for field in self.fields if field.name in names)
        )

    def without(self, *names: str) -> Layout:
        """Return a layout without the given columns."""
        return Layout(
            self.name, tuple(field for field in self.fields if field.name not in names)
        )

    def stamped(self) -> Layout:
        """Return a layout with all optional columns marked as required."""
        return Layout(
            self.name, tuple(replace(field, optional=False) for field in self.fields)
        )

    def under(self, policy: Policy) -> Layout:
        """Return a layout with header placeholders filled in from the policy's limits."""
        fields = (
            replace(field, header=field.header.format(**vars(policy)))
            for field in self.fields
        )
        return Layout(self.name, tuple(fields))

    def places_in(self, header: Sequence[str]) -> dict[str, int]:
        """Map each column to its index in a file, matching by header first, then by column name."""
        return {
            field.name: header.index(
                field.header if field.header in header else field.name
            )
            for field in self.fields
            if field.header in header or field.name in header
        }

    def lacking_in(self, header: Sequence[str]) -> str:
        """Format a file's missing required columns for an error message; empty if there are none."""
        missing = self.without(*self.places_in(header)).fields
        return ", ".join(
            f'"{field.header}" ({field.name})'
            for field in missing
            if not field.optional
        )


# Assigned to each row at ingestion; absent from files exported directly from a spreadsheet.
_LINE_ID = Field("line_id", "Line ID", "bigint", optional=True)
_RECEIVED_AT = Field("received_at", "Received at", "timestamp", optional=True)

EXPORT = Layout(
    "timesheet_export",
    (
        Field("student_first", "Student first"),
        Field("student_last", "Student last"),
        Field("entry_label", "Entry label"),
        Field("entry_date", "Date"),
        Field("duration_minutes", "Duration in minutes"),
        Field("duration_hours", "Duration in hours"),
        Field("billable", "Billable"),
        Field("logged_by", "Logged by"),
        _RECEIVED_AT,
    ),
)

SHEET = Layout(
    "entry_sheet",
    (
        _LINE_ID,
        Field("ps_number", "PS Number"),
        Field("student_full_name", "Student Full Name"),
        Field("entry_label", "Entry Label"),
        Field("entry_date", "Date"),
        Field("duration_minutes", "Duration in minutes", "bigint"),
        Field("duration_hours", "Duration in hours", "double"),
        Field("billable", "Billable / Non Billable"),
        Field("category", "Category"),
        Field("logged_by", "Logged by"),
        Field("regional_manager", "Regional Manager"),
        Field("audit_remark", "Audit Remark"),
        _RECEIVED_AT,
    ),
)

MASTER = Layout(
    "student_master",
    (
        Field("student_id", "ADEK Applicant ID"),
        Field("student_name", "Student Name"),
        Field("country", "Country"),
        Field("mentor", "Mentor"),
    ),
)

PRIOR_MASTER = Layout("student_master_prior", MASTER.fields)

MENTORS = Layout(
    "mentors",
    (
        Field("mentor", "Mentor"),
        Field("regional_manager", "Regional Manager"),
        Field("mentor_status", "Mentor Status"),
    ),
)

MEETINGS = Layout(
    "meeting_reports",
    (
        Field("student_id", "Student ADEK Applicant ID"),
        Field("mentor_name", "Mentor Name"),
        Field("team_leader", "Team Leader Name"),
        Field("meeting_date", "Date of meeting with student"),
        _RECEIVED_AT,
    ),
)

EXTRA_HOURS = Layout(
    "extra_hours",
    (
        Field("mentor", "Mentor"),
        Field("requested_hours", "Requested Extraordinary Hours", "double"),
    ),
)

CORRECTIONS = Layout(
    "entry_corrections",
    (
        Field("correction_id", "Correction ID", "bigint"),
        Field("line_id", "Line ID", "bigint"),
        Field("is_deleted", "Withdrawn", "boolean"),
        Field("entry_label", "Entry Label"),
        Field("duration_minutes", "Duration in minutes", "bigint"),
        Field("duration_hours", "Duration in hours", "double"),
        Field("corrected_at", "Corrected at", "timestamp"),
    ),
)

EXEMPT_LOGGERS = Layout("exempt_loggers", (Field("logger", "Logged by"),))

MENTOR_DAYS = Layout(
    "mentor_day_flags",
    (
        Field("logged_by", "Logged by"),
        Field("entry_date", "Date"),
        Field("total_minutes", "Total minutes", "bigint"),
        Field("total_hours", "Total hours", "double"),
        Field("regional_manager", "Regional Manager"),
        Field("hq_remark", "HQ Remark"),
    ),
)

NO_SHOWS = Layout(
    "no_show_counts",
    (
        Field("ps_number", "PS Number"),
        Field("no_show_count", "No Show Count", "bigint"),
    ),
)

PAYROLL = Layout(
    "mentor_payroll",
    (
        Field("mentor", "Mentor"),
        Field("employment_type", "Employment Type"),
        Field("regional_manager", "Regional Manager"),
        Field("student_count", "No. of Students", "bigint"),
        Field(
            "allowed_hours",
            "Standard Hour / Student ({hours_per_student:g} hours)",
            "double",
        ),
        Field("total_time", "Total Time"),
        Field("billable_hours", "Billable", "double"),
        Field("non_billable_hours", "Non Billable", "double"),
        Field("total_hours", "Total", "double"),
        Field("payable_hours", "Lesser of Allocated Hours & Billed Hours", "double"),
        Field("requested_hours", "Requested Extraordinary Hours", "double"),
        Field("total_payment", "Total Payment"),
        Field("hq_remark", "HQ Remark"),
    ),
)

STUDENT_SUMMARY = Layout(
    "student_summary",
    (
        Field("student_id", "ADEK Applicant ID"),
        Field("student_name", "Student Name"),
        Field("mentor_name", "Mentor Name"),
        Field("team_leader", "Team Leader Name"),
        Field("country", "Country"),
        Field("meeting_date", "Date of meeting with student"),
        Field("advising_hours", "Advising Hours", "double"),
    ),
)

EXPORT_COLUMNS = EXPORT.without("received_at").names
SHEET_COLUMNS = SHEET.without("line_id", "received_at").names
