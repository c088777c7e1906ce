"""Tests that per-sensor fitting holds a bounded number of segment summaries in memory, regardless of partition size."""

import numpy as np

from fluxloom.models.shapes import SampleShape
from fluxloom.operators import sensor_models
from fluxloom.plans.inputs import read_samples
from fluxloom.session import checkpoint

SHAPE = SampleShape("small", window=4, target_rows=range(1), rows_after=0)


def test_large_batch_is_summarised_in_chunks_without_changing_models(
    spark, odd_tables, monkeypatch
):
    segments_df = checkpoint(read_samples(spark, odd_tables, SHAPE, 50)).coalesce(1)
    original_unpack = sensor_models.unpack_segments

    def fit_models():
        return (
            sensor_models.fit_sensor_models(segments_df, SHAPE)
            .toArrow()
            .sort_by("sensor_id")
            .to_pylist()
        )

    def unpack_with_size_limit(batches):
        if max(map(len, batches)) > 32:
            raise MemoryError("too many segments at once")
        return original_unpack(batches)

    with monkeypatch.context() as patched:
        patched.setattr(sensor_models, "unpack_segments", unpack_with_size_limit)
        chunked_models = fit_models()
    monkeypatch.setattr(sensor_models, "_SEGMENTS_AT_ONCE", 10**6)
    assert segments_df.count() > 32
    for actual, expected in zip(chunked_models, fit_models(), strict=True):
        assert all(
            np.array_equal(actual[column], expected[column]) for column in expected
        )
