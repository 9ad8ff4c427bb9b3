"""Multi-step jobs that build, validate, export and serve the marts.

A job tags every table it writes with a `run_id` and skips tables that already have that ID.
Long-running jobs assign the ID themselves, so they resume when restarted after an interruption.
"""
