"""Individual steps of the daily jobs, exposed as standalone queries.

Each runs the jobs' code on full input tables, to trace where a value came from or to profile a single step.
"""
