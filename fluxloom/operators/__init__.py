"""Lazy DataFrame-to-DataFrame transformations. All I/O is handled by the jobs in `plans`."""
