"""Tests for training jobs: compare exact solutions with NumPy on the full sample matrix and check tree accuracy."""

import json
from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from fluxloom.models.shapes import ONE_STEP
from fluxloom.operators.segments import explode_anchors, hold_out_latest
from fluxloom.plans.inputs import read_samples
from tests import brute_force
from tests.brute_force import held_out_mask, to_log_flux
from tests.compare import assert_same_rows
from tests.made_up import at, write_tables


def columns(df, *names):
    table = df.toArrow().sort_by([("sensor_id", "ascending"), ("ts", "ascending")])
    return [np.array(table[name].to_pylist()) for name in names]


def one_step_samples(tables, target_offset=1):
    keys, inputs, targets = brute_force.build_samples(
        tables, 720, range(target_offset, target_offset + 1), 1
    )
    return keys, inputs, targets[:, 0]


def test_holdout_split_can_be_reapplied_to_training_set(spark, odd_tables):
    keys = np.array(one_step_samples(odd_tables)[0])
    train_keys = keys[~held_out_mask(keys)]
    _, val_df = hold_out_latest(
        hold_out_latest(read_samples(spark, odd_tables, ONE_STEP, 120))[0]
    )
    assert_same_rows(
        explode_anchors(val_df).select("sensor_id", "ts"),
        list(train_keys[held_out_mask(train_keys)]),
    )


def sensor_model(row):
    def predict(window):
        minutes = np.reshape(window, (-1, 2))
        features = np.ravel(
            [minutes[start:end].mean(axis=0) for start, end in pairwise(row["edges"])]
        )
        features = (
            features.clip(row["lowest"][:-1], row["highest"][:-1]) - row["means"][:-1]
        ) / row["scales"][:-1]
        prediction = features @ row["weights"] * row["scales"][-1] + row["means"][-1]
        return [min(max(prediction, row["lowest"][-1]), row["highest"][-1])]

    return predict
