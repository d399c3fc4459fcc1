"""Structured Streaming versions of the jobs.

Each function starts a query and returns it. Checkpoints are kept in the store alongside their
tables, so restarting a job on the same store resumes where it stopped. `every` is the trigger
interval, such as "5 minutes"; without it, a query processes all available data and stops.
"""
