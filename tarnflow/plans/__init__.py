"""Batch jobs that compose the operators into a query plan and write the result."""
