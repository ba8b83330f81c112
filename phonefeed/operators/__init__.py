"""Lazy DataFrame operators: cleaning, profiles, enrichment, reports, rankings, history,
delivery checks, sketches, models and product clusters. None of them reads or writes
storage; each takes DataFrames and returns a DataFrame."""
