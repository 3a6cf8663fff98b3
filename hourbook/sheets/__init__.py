"""DataFrame transformations that build the six monthly sheets.

Inputs follow the schemas in `hourbook.sources.layouts`, with missing-value markers set to null.
"""
