"""Structured Streaming ingestion jobs and the monitors that run alongside them."""
