"""Reports for head office, managers and team leaders, computed from the month's tables."""
