"""Batch jobs that chain operators, write to the given output paths and log their results."""
