"""Data quality checks, profiling, post-load suites, a quality gate and reconciliation."""
