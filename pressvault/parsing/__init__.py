"""Per-value parsing helpers for formats that Spark SQL cannot read. They run on the executors."""
