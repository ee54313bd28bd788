"""orderlake: a Spark-native batch ELT engine for retail order data.

Landing CSV files are ingested into a date-partitioned raw zone with provenance
columns, gated by declarative data-quality rules, cleaned and enriched into
validated orders with monthly customer and category summaries, and published
as catalog tables for SQL serving.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions, so Catalyst plans it and the work
scales with the cluster.
"""

__version__ = "0.1.0"
