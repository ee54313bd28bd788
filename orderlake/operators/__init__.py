"""Table operators: cleaning and enrichment, monthly summaries, profiling,
order versions and serving queries."""
