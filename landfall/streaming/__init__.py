"""Structured Streaming jobs.

Every `start_*` function takes a stream and a `Store`, and returns the running query. The store
holds the job's checkpoint and result tables, so restarting with the same store resumes processing
with exactly-once semantics. A job triggers a micro-batch at an interval of `every` seconds until it
is stopped. With `every=None`, it processes all available data and then terminates.
"""
