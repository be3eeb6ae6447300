"""Batch jobs that load, maintain and query a warehouse. Each is safe to rerun if interrupted."""
