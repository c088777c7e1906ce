"""Tests for feed payloads, archive directories and model storage. Malformed bodies and corrupt files are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluxloom.models.forecaster import BLOCK_FEEDBACK, FLOOR_SHORT, Forecaster, Scaler
from fluxloom.models.regressors import LinearRegressor, RecurrentNetwork, TreeEnsemble
from fluxloom.models.shapes import BLOCK, ONE_STEP
from fluxloom.plans import feed, series
from fluxloom.plans.inputs import read_minutes
from fluxloom.session import MAX_MODEL_BYTES_KEY, broadcast_model
from fluxloom.sources import folders
from fluxloom.sources.model_store import (
    ModelError,
    load_model,
    save_model,
    save_scalers,
)
from fluxloom.sources.tables import read_table
from tests.made_up import LONG, NAN, at, write_tables
from tests.outputs import read_json_lines
from tests.stops import InjectedFailure, fail_at_call

MALFORMED_BODIES = [
    "null",
    "{}",
    "[[]]",
    '[""]',
    "[{}],",
    "[{},]",
    "[{}]]",
    "[{}]]}",
    '[{}], [{"flux": 1}]',
    "[{'flux': 1}]",
    "[{flux: 1}]",
    '[{"flux": NaN}]',
    '[{"flux": 01}]',
    '[{"flux": 1,}]',
    '[{"energy": "a\tb"}]',
    '[{"energy": "\\x"}]',
    '[{"note": [1, }]',
    '[{"note": "\\x"}]',
    "[{}] // done",
]


def test_malformed_json_payload_is_quarantined_in_full(spark, tmp_path, output):
    tables = write_tables(
        tmp_path,
        feed_payloads=[
            (i, 1, at(0), 200, body) for i, body in enumerate(MALFORMED_BODIES)
        ],
    )
    records_df = feed.read_feed_payloads(spark, tables, output)
    assert records_df.count() == 0 and "record_no" in records_df.columns
    quarantined = pq.read_table(f"{output}/payloads/table=quarantine").sort_by(
        "payload_id"
    )
    assert quarantined["body"].to_pylist() == MALFORMED_BODIES
    assert set(quarantined["reason"].to_pylist()) == {"malformed"}


def test_fuzzed_payload_status_matches_strict_json_parser(spark, tmp_path):
    def get_expected_status(body):
        try:
            records = json.loads(body, parse_constant=int)
        except ValueError:
            return "malformed", 0
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            return "malformed", 0
        return "ok" if records else "empty", len(records)

    def mutate_body(body):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'[]{}",:\\ \n\t0.-+eux/'])
                + body[pos + rng.choice([0, 1, 9]) :]
            )
        return body

    rng = Random(3)
    valid_body = '[{"flux": -1.5e-6, "energy": "a\\u0062\\n", "x": [1, {"y": "z\\t"}]}, {"time_tag": {"a": ["b"]}, "k": "v"}]'
    bodies = [mutate_body(valid_body) for _ in range(4000)]
    tables = write_tables(
        tmp_path,
        feed_payloads=[(i, 1, at(0), 200, body) for i, body in enumerate(bodies)],
    )
    actual = {
        row.payload_id: (row.status, row.n_records)
        for row in feed.feed_download_status(spark, tables).collect()
    }
    assert [
        body for i, body in enumerate(bodies) if actual[i] != get_expected_status(body)
    ] == []


def test_csv_round_trip_preserves_arbitrary_labels(spark, tmp_path):
    rng = Random(5)
    labels = [
        "".join(rng.choices("a ,\"'\\\r\n\t#\0\ufeffé", k=rng.randint(1, 5)))
        for _ in range(4000)
    ]
    labels.append("x" * 2**21)
    tables = write_tables(
        tmp_path,
        minute_rows=[(i, label, label, None, label) for i, label in enumerate(labels)],
    )
    rows = series.read_minute_csv(spark, tables).orderBy("sensor_id").collect()
    assert [
        (row.goes_class, label)
        for row, label in zip(rows, labels, strict=True)
        if row.goes_class != label
    ] == []


def test_invalid_field_does_not_affect_other_fields(spark, tmp_path):
    fluxes = {"0.0000021": 2.1e-6, "3": 3.0, "1" + "0" * 40: 1e40}
    fluxes |= dict.fromkeys(["1e999", '"1e-6"', "true", "{}"])
    body = ",".join(
        f'{{"flux": 7, "flux": {text}, "energy": "{LONG}", "time_tag": 17}}'
        for text in fluxes
    )
    tables = write_tables(tmp_path, feed_payloads=[(1, 1, at(0), 200, f"[{body}]")])
    records = feed.read_feed_payloads(spark, tables).orderBy("record_no").collect()
    assert [(row.flux, row.energy, row.time_tag) for row in records] == [
        (flux, LONG, None) for flux in fluxes.values()
    ]


def write_archive_file(path, n_rows):
    samples = {
        "sensor_id": [1] * n_rows,
        "sample_time": [None, *(at(0, second) for second in range(1, n_rows))],
        "xrsa": [NAN] * n_rows,
        "xrsb": np.linspace(0, 1e-6, n_rows),
    }
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(samples), path, row_group_size=5000)


def test_series_import_maps_columns_by_header_and_overwrites_only_imported_series(
    spark, tmp_path, output
):
    def import_files(folder, files):
        for name, content in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_bytes(content.encode())
        return Counter(
            map(
                tuple,
                series.import_series_files(
                    spark, str(tmp_path / folder), output
                ).collect(),
            )
        )

    header = "timestamp,long_flux,short_flux,goes_class\n"
    noon = "2024-03-07 12:00:00"
    initial_files = {
        "minutes/1.csv": f'{header}{noon},1e-6, 2e-7,C\n{noon},1e-6, 2e-7,C\nnoon,inf,,"a,""b""\nc"\n',
        "minutes/2.csv": f'\ufeffgoes_class,"a, note",short_flux,"long_flux",timestamp\r\n m,x,1,2,{noon}\r\n',
        "minutes/3.csv": "long_flux,goes_class\n1e-6,C\n",
        "minutes/4.csv": f"{header}{noon},4,4,X\n",
        "forecast/1.csv": f"timestamp,long_flux_pred,goes_class_pred\n{noon},3.3e-5,\n",
        "unnamed.csv": header,
        "forecast/5.csv": "",
        "forecast/6.csv": "\n\n",
    }
    assert import_files("first", initial_files) == {
        ("minutes", 1, at(720), 1e-6, 2e-7, "C"): 2,
        ("minutes", 1, None, None, None, 'a,"b"\nc'): 1,
        ("minutes", 2, at(720), 2.0, 1.0, " m"): 1,
        ("minutes", 4, at(720), 4.0, 4.0, "X"): 1,
        ("forecast", 1, at(720), 3.3e-5, None, None): 1,
    }
    rejected = {
        row["series_id"]: row["lacks"]
        for row in read_json_lines(f"{output}/reports/rejected_files")
    }
    forecast_columns = ["timestamp", "long_flux_pred", "goes_class_pred"]
    assert rejected == {
        3: ["timestamp", "short_flux"],
        None: [],
        5: forecast_columns,
        6: forecast_columns,
    }

    import_files(
        "second", {"minutes/1.csv": f"{header}{noon},5,6,X\n", "minutes/4.csv": header}
    )
    assert sorted(read_minutes(spark, output).collect()) == [
        (1, at(720), 5, 6, "X"),
        (2, at(720), 2, 1, " m"),
    ]
    assert read_table(spark, output, "forecast_rows").collect() == [
        (1, at(720), 3.3e-5, None)
    ]


def test_load_model_rejects_missing_or_wrong_size_scalers(spark, odd_tables, output):
    model = load_model(spark, odd_tables, BLOCK)
    save_scalers(spark, output, {"block_y": model.targets})
    with pytest.raises(ModelError, match="block_x is absent"):
        load_model(spark, output, BLOCK)
    save_model(
        spark, output, BLOCK, replace(model, targets=Scaler(np.zeros(59), np.ones(59)))
    )
    with pytest.raises(ModelError, match="block_y must have 60"):
        load_model(spark, output, BLOCK)


def test_save_model_atomically_overwrites_only_target_model(spark, odd_tables, output):
    def load_regressor_types():
        return [
            type(load_model(spark, output, shape).regressor)
            for shape in (ONE_STEP, BLOCK)
        ]

    tree_model = load_model(spark, odd_tables, ONE_STEP)
    linear_model = replace(
        tree_model, regressor=LinearRegressor(np.ones((1, 1440)), np.zeros(1))
    )
    save_model(spark, output, ONE_STEP, tree_model)
    save_model(spark, output, BLOCK, load_model(spark, odd_tables, BLOCK))
    with fail_at_call(folders, "write_json"), pytest.raises(InjectedFailure):
        save_model(spark, output, ONE_STEP, linear_model)
    assert load_regressor_types() == [TreeEnsemble, RecurrentNetwork]
    save_model(spark, output, ONE_STEP, linear_model)
    assert load_regressor_types() == [LinearRegressor, RecurrentNetwork]


def test_load_and_broadcast_reject_model_over_session_size_limit(spark, odd_tables):
    spark.conf.set(MAX_MODEL_BYTES_KEY, 100)
    try:
        with pytest.raises(ModelError, match="larger than"):
            load_model(spark, odd_tables, ONE_STEP)
        with pytest.raises(ValueError, match="larger than"):
            broadcast_model(np.zeros(100))
    finally:
        spark.conf.unset(MAX_MODEL_BYTES_KEY)


def test_tree_branches_left_at_threshold_and_right_on_missing_feature():
    split = {"feature": 1, "threshold": 0.5, "left_node": 2, "right_node": 1}
    trees = TreeEnsemble.from_nodes(
        [[{"leaf_value": 10.0}], [split, {"leaf_value": 2.0}, {"leaf_value": 1.0}]]
    )
    assert trees.predict(np.array([[9, 0.5], [0, 0.6], [0, NAN]])).tolist() == [
        [11],
        [12],
        [12],
    ]


@pytest.mark.parametrize(
    ("feedback", "expected"),
    [(FLOOR_SHORT, [-17, -24, -24]), (BLOCK_FEEDBACK, [-17, -26, -35])],
)
def test_feedback_floors_or_forward_fills_values_appended_to_buffer(feedback, expected):
    identity_scaler = Scaler(np.zeros(1), np.ones(1))
    channel_sum_model = Forecaster(
        LinearRegressor(np.ones((1, 2)), np.zeros(1)),
        1,
        identity_scaler,
        identity_scaler,
    )
    assert channel_sum_model.roll(np.array([[-8.0, -9.0]]), 3, feedback)[
        0
    ].tolist() == [expected]
