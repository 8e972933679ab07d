"""Batch jobs that move trips from files and the log through bronze and silver to gold."""
