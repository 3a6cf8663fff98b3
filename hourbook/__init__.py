"""Timesheet preparation, audit and payroll for a student mentoring service, on Spark."""

from hourbook.policy import Policy

__all__ = ["Policy"]
