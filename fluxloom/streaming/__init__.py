"""Streaming jobs that incrementally update an output table as new input files arrive.

A job is called like a batch job: it processes the available input and returns its table. Called again with the
same `output`, it resumes with the files added since. Readings that arrive days late must still be included, so these
jobs keep their state in partitioned tables instead of a state store, which would have to retain every key forever.
The exceptions quarantine late readings so that their results are final: `stream_closed_minutes` uses a per-sensor
watermark, and the jobs in `windows` use Spark's built-in watermark and state store.
"""
