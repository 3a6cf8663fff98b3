"""The limits, exemptions and pay month used to audit timesheets."""

from __future__ import annotations

import calendar
import tomllib
from dataclasses import dataclass, replace
from datetime import date, timedelta

_MONTH_NAMES = "january february march april may june july august september october november december".split()


@dataclass(frozen=True)
class Policy:
    """Business rules for one pay month. Limits are inclusive: only higher values violate them.

    Attributes:
        exempt_loggers: Head-office staff, spelt as in `logged_by`. They book to their own
            profile and are exempt from the student and daily limits.
        month_start: First day of the pay month.
        other_month_words: Label keywords that mark an entry as work from another month.
        entry_hours_limit: Maximum hours per entry. Longer entries are treated as AM/PM errors.
        no_show_minutes_limit: Maximum paid waiting time for an absent student.
        no_show_label_limit: Maximum label length, in characters, of a no-show entry.
        no_show_count_limit: Maximum no-shows a student may have without being flagged.
        student_hours_limit: Maximum hours that may be booked to one student.
        daily_hours_limit: Maximum hours that a part-time mentor may book per day.
        hours_per_student: Hours that a mentor is allowed for each assigned student.
    """

    exempt_loggers: tuple[str, ...] = ()
    month_start: date = date(2025, 6, 1)
    other_month_words: tuple[str, ...] = ("april", "may", "july")
    entry_hours_limit: float = 12
    no_show_minutes_limit: int = 20
    no_show_label_limit: int = 15
    no_show_count_limit: int = 2
    student_hours_limit: float = 3.5
    daily_hours_limit: float = 8
    hours_per_student: float = 2.5

    def __post_init__(self) -> None:
        if self.month_start.day != 1:
            raise ValueError(f"a pay month cannot start on {self.month_start}")
        if not all(word and word == word.lower() for word in self.other_month_words):
            raise ValueError(
                f"month words must be in lower case: {self.other_month_words}"
            )

    @classmethod
    def from_toml(cls, text: str) -> Policy:
        """Parse a policy from TOML, which may set any attribute and the pay month as `month`."""
        settings = tomllib.loads(text)
        policy = cls()
        if "month" in settings:
            first_day = date.fromisoformat(f"{settings.pop('month')}-01")
            policy = policy.for_month(first_day.year, first_day.month)
        tuples = {
            name: tuple(value)
            for name, value in settings.items()
            if isinstance(value, list)
        }
        return replace(policy, **(settings | tuples))

    @property
    def month_end(self) -> date:
        """Last day of the pay month."""
        _, days_in_month = calendar.monthrange(
            self.month_start.year, self.month_start.month
        )
        return self.month_start.replace(day=days_in_month)

    @property
    def last_full_week(self) -> date:
        """Monday of the last full week in the pay month."""
        latest_start = self.month_end - timedelta(days=6)
        return latest_start - timedelta(days=latest_start.weekday())

    def for_month(self, year: int, month: int) -> Policy:
        """Return a copy for another pay month, flagging the two months before and the one after."""
        month_words = tuple(
            _MONTH_NAMES[(month - 1 + offset) % 12] for offset in (-2, -1, 1)
        )
        return replace(
            self, month_start=date(year, month, 1), other_month_words=month_words
        )
