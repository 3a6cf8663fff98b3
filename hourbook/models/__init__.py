"""Models trained on the month's lines. Predictions are advisory; no sheet depends on them."""
