"""Test data and brute-force reference implementations of the jobs."""
