"""Runnable jobs that take upload paths, validate the uploads, and write the monthly sheets."""
