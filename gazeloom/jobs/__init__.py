"""Batch jobs that write their results as versioned tables in an output directory."""
