"""Classify timesheet entries by their standard columns. Predicates return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.dates import leading_day
from hourbook.functions.text import mentions, equals_ignore_case
from hourbook.policy import Policy


def is_student_line() -> Column:
    """Check whether the entry is booked to a student rather than an administrative profile."""
    return ~mentions("ps_number", wording.ADMIN_PROFILE_WORDS)


def is_absence() -> Column:
    """The label reports a no-show or a missed meeting."""
    is_missed_meeting = equals_ignore_case("entry_label", wording.MISSED_MEETING_LABEL)
    return mentions("entry_label", wording.NO_SHOW_WORDS) | is_missed_meeting


def is_held_session() -> Column:
    """Check whether the label indicates a one-to-one session that took place."""
    is_no_show = mentions("entry_label", wording.NO_SHOW_WORDS)
    return mentions("entry_label", wording.SESSION_WORDS) & ~is_no_show


def is_billable() -> Column:
    """Check whether the entry is billed to the client."""
    return F.col("billable") == wording.BILLABLE


def is_non_billable() -> Column:
    """Check whether the entry is paid to the mentor but not billed."""
    return F.col("billable") == wording.NON_BILLABLE


def counts_for_pay() -> Column:
    """Check whether the entry has one of the two billing statuses included in payroll."""
    return F.col("billable").isin(wording.BILLABLE, wording.NON_BILLABLE)


def is_exempt(policy: Policy) -> Column:
    """Check whether head-office staff logged the entry. A null `logged_by` gives false, not null."""
    return F.coalesce(F.col("logged_by").isin(*policy.exempt_loggers), F.lit(False))


def given_category() -> Column:
    """Return the entry's category if it exactly matches a known category, otherwise null."""
    return F.when(F.col("category").isin(*wording.CATEGORIES), F.col("category"))


def work_day() -> Column:
    """Return the date the work was done, or null if `entry_date` cannot be parsed."""
    return leading_day("entry_date")
