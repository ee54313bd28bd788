"""Sources and sinks: landing CSV, Parquet zones, in-memory rows and the
session catalog."""
