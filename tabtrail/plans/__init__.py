"""Batch jobs that transform export files into the validated fact table."""
