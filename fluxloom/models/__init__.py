"""Fitted models as fixed-size arrays, with the numpy arithmetic that a task applies to a batch of windows."""
