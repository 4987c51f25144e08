"""Each step of the daily job as a standalone query over a data directory, for tracing how report values are derived."""
