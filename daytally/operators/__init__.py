"""Reconciliation operators over DataFrames: totals, pairing, anti-joins, the
line-item diff, nesting, profiles, sketches and graph grouping."""
