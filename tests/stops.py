"""Fault injection helpers that simulate a cluster failure partway through a job."""

from itertools import count
from unittest.mock import patch

from pyspark.sql.streaming import DataStreamWriter


class InjectedFailure(Exception):
    """Raised by a test to abort a job at a chosen step."""


def fail_at_call(target, name: str, call_number: int = 1):
    """Return a patch that makes the given call to `target.name` raise `InjectedFailure`. Other calls run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    return patch.object(target, name, call_or_fail)


def fail_after_batch(failing_batch_id: int):
    """Return a patch that raises `InjectedFailure` after the given micro-batch is processed but before it commits."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InjectedFailure

        return original_foreach_batch(writer, process_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)
