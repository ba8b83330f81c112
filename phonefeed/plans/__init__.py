"""Batch jobs that compose the operators and store every layer in a table store."""
