"""Data quality checks for upload issues that would cause silent errors in the monthly jobs."""
