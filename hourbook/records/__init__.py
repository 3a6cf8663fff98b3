"""Tables persisted across runs: loads, backfills, corrections and the student register."""
