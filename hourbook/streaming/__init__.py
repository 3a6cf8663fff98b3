"""Structured Streaming jobs that update results incrementally as the month's entries arrive.

Mentors log entries weeks late and every entry must be paid, so no job uses a watermark. Late data
is never dropped, and results are independent of arrival order, batch boundaries and restarts.
State is bounded by the pay month, so use a separate output directory for each month.
"""
