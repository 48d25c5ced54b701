"""Batch jobs that write to the warehouse: layer loads, full refresh, merges and maintenance."""
