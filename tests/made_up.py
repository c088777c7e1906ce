"""Small test tables covering edge cases. All data, including the malformed strings, is synthetic."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
LONG, SHORT = "0.1-0.8nm", "0.05-0.4nm"

# A Thursday. Series starting here span a Friday and the 2024-03-10 DST transition, when some time zones skip an hour.
START = datetime(2024, 3, 7)

_ID = pa.int64()
_INT = pa.int32()
_FLUX = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NODE = pa.struct(
    {
        "feature": _INT,
        "threshold": _FLUX,
        "left_node": _INT,
        "right_node": _INT,
        "leaf_value": _FLUX,
    }
)
_COLUMNS = {
    "archive_samples": dict(
        file_id=_ID, sensor_id=_ID, sample_time=_TIME, xrsa=_FLUX, xrsb=_FLUX
    ),
    "archive_files": dict(
        file_id=_ID,
        sensor_id=_ID,
        file_day=pa.date32(),
        readable=pa.bool_(),
        published_at=_TIME,
    ),
    "feed_records": dict(
        download_id=_ID,
        sensor_id=_ID,
        fetched_at=_TIME,
        time_tag=_TEXT,
        energy=_TEXT,
        flux=_FLUX,
    ),
    "feed_payloads": dict(
        payload_id=_ID, sensor_id=_ID, fetched_at=_TIME, http_status=_INT, body=_TEXT
    ),
    "minute_rows": dict(
        sensor_id=_ID, ts=_TEXT, long_flux=_TEXT, short_flux=_TEXT, goes_class=_TEXT
    ),
    "forecast_runs": dict(run_id=_ID, sensor_id=_ID, model_name=_TEXT, issued_at=_TIME),
    "forecast_rows": dict(
        run_id=_ID, ts=_TIME, long_flux_pred=_FLUX, goes_class_pred=_TEXT
    ),
    "collect_requests": dict(
        request_id=_ID,
        dataset=_TEXT,
        sensor_id=_ID,
        start_time=_TIME,
        end_time=_TIME,
        run_at=_TIME,
    ),
    "report_requests": dict(request_id=_ID, sensor_id=_ID, date_iso=_TEXT),
    "model_scalers": dict(scaler=_TEXT, means=pa.list_(_FLUX), scales=pa.list_(_FLUX)),
    "model_trees": dict(tree_id=_ID, nodes=pa.list_(_NODE)),
    "model_weights": dict(
        layer=_TEXT, row_no=_INT, bias=_FLUX, weights=pa.list_(_FLUX)
    ),
}

EDGE_CASE_FLUXES = (None, NAN, INF, -INF, 0.0, -2e-9)
EDGE_CASE_FLUX_TEXTS = (
    None,
    "",
    "nan",
    "inf",
    "1,3e-06",
    "2e-",
    "1d",
    "0x1p-20",
    "1e999",
    'see "log",\nline 2',
)
EDGE_CASE_LABELS = (None, "", "c", "C ", " M", "?", "\\", '"', "A\r\nB")


def at(minutes: float, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def format_time_tag(ts: datetime) -> str:
    return f"{ts.isoformat()}Z"


def add_file(base_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a table, with a later modification time than its existing files."""
    table_dir = Path(base_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    schema = pa.schema(_COLUMNS[table_name])
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    path = table_dir / f".part-{part_index:03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + part_index))
    path.rename(table_dir / path.name.lstrip("."))


def write_tables(base_dir: Path | str, **tables: list[tuple]) -> str:
    for table_name, rows in tables.items():
        add_file(base_dir, table_name, rows)
    return str(base_dir)


def make_flux_curve(rng: Random, length: int) -> list[float]:
    """Generate per-minute flux with a slowly drifting baseline and a flare every six hours, including at midnight."""
    curve, drift, flare = [], 0.0, 0.0
    for minute in range(length):
        drift = 0.995 * drift + rng.gauss(0, 0.02)
        flare = flare + 0.45 if minute % 360 >= 355 else 0.97 * flare
        curve.append(10 ** (-6.2 + drift + flare))
    return curve


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 5% of the rows, add 150 copies of a single row, and shuffle the result."""
    rows = [*rows, *rng.sample(rows, len(rows) // 20), *[rows[len(rows) // 3]] * 150]
    rng.shuffle(rows)
    return rows


def _maybe_inject_edge_case(rng: Random, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.03 else value


def minute_rows(rng: Random) -> list[tuple]:
    def make_series(
        sensor_id,
        start_minute,
        length,
        second=0,
        missing_minutes=(),
        null_short_minutes=(),
    ):
        for minute, flux in enumerate(make_flux_curve(rng, length)):
            if minute not in missing_minutes:
                flux_texts = [
                    _maybe_inject_edge_case(rng, f"{value:.5e}", EDGE_CASE_FLUX_TEXTS)
                    for value in (flux, flux / 25)
                ]
                short_flux = None if minute in null_short_minutes else flux_texts[1]
                yield sensor_id, str(at(start_minute + minute, second)), flux_texts[
                    0
                ], short_flux, _maybe_inject_edge_case(rng, "C", EDGE_CASE_LABELS)

    rows = [
        *make_series(
            1, 0, 4600, missing_minutes=range(1380, 1500), null_short_minutes=range(40)
        ),
        *make_series(2, 600, 3720, second=30, missing_minutes=range(300, 3100)),
        *make_series(3, 719, 722),
        *make_series(4, 720, 720),
        *make_series(5, 0, 719),
        *make_series(6, 0, 800, null_short_minutes=range(800)),
        *make_series(-7, 5, 1),
        (1, str(at(1400)), " 0 ", "-2e-9", "A"),
        (1, str(at(1410, 17)), "1e-3", "1e-3", "X"),
        (1, str(at(4604, 59)), "1e-3", "1e-3", "X"),
        (6, str(at(10, 1)), "1e-6", "1e-7", "C"),
        (9, str(at(1438, 40)), "1e-6", "1e-7", "C"),
        (9, str(at(1442, 10)), "1e-6", "1e-7", "C"),
        *(
            (8, text, "1e-6", "1e-7", "C")
            for text in (None, "", "2024-02-30 00:00:00", "2024-03-07 24:00:00")
        ),
        *(
            (1, text, "1e-6", "1e-7", "C")
            for text in ("2024-3-7 00:00:00", f"{START}\n", f" {START}", f"{START}.5")
        ),
    ]
    return _add_duplicates(rng, rows)


def feed_records(rng: Random) -> list[tuple]:
    rows = []
    for sensor_id, start_minute, length in (
        (1, 2000, 2500),
        (2, 720, 720),
        (3, 721, 740),
        (4, 0, 30),
    ):
        for minute, flux in enumerate(make_flux_curve(rng, length), start_minute):
            ts = at(minute, 0.5 if minute % 97 == 0 else 0)
            tag_variants = [
                format_time_tag(ts),
                f"{(ts - timedelta(hours=5.5)).isoformat()}-05:30",
            ]
            for energy, value in ((LONG, flux), (SHORT, flux / 25)):
                if sensor_id == 1 and (rng.random() < 0.02 or 3000 < minute < 3130):
                    continue
                delays = rng.choices([[0], [0, 1], [0, 0], [30]], [80, 14, 3, 3])[0]
                for download_hour in (minute // 60 + 1 + delay for delay in delays):
                    revised_flux = _maybe_inject_edge_case(
                        rng,
                        value * rng.choice([1, 1, 1.5]),
                        (*EDGE_CASE_FLUXES, 1e-5, 1e-4),
                    )
                    time_tag = _maybe_inject_edge_case(
                        rng, tag_variants[0], tag_variants[1:]
                    )
                    rows.append(
                        (
                            1000 * sensor_id + download_hour,
                            sensor_id,
                            at(60 * download_hour),
                            time_tag,
                            energy,
                            revised_flux,
                        )
                    )
    rows += [
        (1, 1, at(2900), format_time_tag(at(2879, 59.5)), energy, 2e-6)
        for energy in (LONG, SHORT)
    ]
    rows += [
        (1, 1, at(2900), format_time_tag(at(2879, 59)), energy, 3e-6)
        for energy in (LONG, SHORT)
    ]
    invalid_tags = (
        None,
        "",
        "2024-02-30T00:00:00Z",
        "2024-03-07T00:00:00",
        "2024-03-07 00:00:00Z",
        f"{format_time_tag(START)}\n",
    )
    rows += [(2, 1, at(5), text, LONG, 1e-6) for text in invalid_tags]
    rows += [
        (2, 5, at(5), format_time_tag(START), text, 1e-6)
        for text in (None, f" {LONG}", LONG.upper(), "0.05–0.4nm")
    ]
    return _add_duplicates(rng, rows)


def feed_payloads(rng: Random) -> list[tuple]:
    def make_body(start_minute: int, **json_options) -> str:
        records = [
            {
                "flux": _maybe_inject_edge_case(
                    rng, flux, (None, "1e-6", 0, True, [1])
                ),
                "time_tag": format_time_tag(at(minute)),
                "energy": energy,
            }
            for minute, flux in enumerate(make_flux_curve(rng, 40), start_minute)
            for energy in (LONG, SHORT)
        ]
        return json.dumps(
            [*records, {}, {"time_tag": 5, "energy": {"band": LONG}, "Flux": 1.0}],
            **json_options,
        )

    malformed_bodies = (
        None,
        "",
        "<html></html>",
        make_body(0)[:-40],
        f"{make_body(0)} x",
        "[] []",
        '{"flux": 1}',
        "[1]",
        "[{}, null]",
    )
    responses = [
        *((200, make_body(start_minute)) for start_minute in (1400, 1420, 1420, 4430)),
        (304, make_body(1410, indent=2).replace("nm", "n\\u006d")),
        (200, " [ ]\n"),
        (400, make_body(0)),
        (None, make_body(0)),
        *((200, body) for body in malformed_bodies),
    ]
    return [
        (payload_id, 1 + payload_id % 2, at(4500 + payload_id % 3), *response)
        for payload_id, response in enumerate(responses)
    ]


def make_archive(rng: Random) -> tuple[list[tuple], list[tuple]]:
    file_specs = [
        (1, 1380, 20),
        (1, 1400, 60),
        (1, 2000, 30),
        (1, 4400, 45),
        (2, 700, 7),
        (2, 700, 60),
        (3, -9000, 60),
    ]
    files, samples = [], []
    for file_id, (sensor_id, start_minute, cadence) in enumerate(file_specs):
        files.append(
            (
                file_id,
                sensor_id,
                at(start_minute).date(),
                file_id != 5,
                datetime(2024, 3, 2 + file_id % 2),
            )
        )
        for i, flux in enumerate(make_flux_curve(rng, 400)):
            flux *= 40 if file_id < 2 else 1
            sample_time = _maybe_inject_edge_case(
                rng, at(start_minute, i * cadence + 0.25), [None]
            )
            samples.append(
                (
                    file_id,
                    sensor_id,
                    sample_time,
                    _maybe_inject_edge_case(rng, flux / 25, EDGE_CASE_FLUXES),
                    _maybe_inject_edge_case(rng, flux, EDGE_CASE_FLUXES),
                )
            )
    files.append((50, 1, date(2024, 3, 7), False, START))
    samples += [(99, 1, START, 1e-7, 1e-6), (0, 4, at(3), NAN, None)]
    return files, _add_duplicates(rng, samples)


def collect_requests() -> list[tuple]:
    week = 7 * 1440
    request_specs = [
        (1, at(0), at(5000), at(2050 + week, 30)),
        (1, at(0), at(5000), at(2050 + week, 30)),
        (1, at(1390, 30), at(1450), at(3 * week)),
        (1, at(2100), at(9000), at(4450)),
        (1, at(2049, 59.5), at(2060), at(2050 + week)),
        (2, at(0), at(1440), at(730 + week)),
        (3, at(-week), at(0), at(3 * week)),
        (1, at(9000), at(9100), at(100)),
        (1, at(10), at(9), at(100)),
        (1, None, at(9), at(100)),
        (1, at(9), None, at(100)),
        (77, at(0), at(100), at(200)),
    ]
    datasets = (
        "training",
        "training",
        "training",
        "prediction",
        "Actual",
        "actual",
        None,
    )
    return [
        (request_id, datasets[request_id % len(datasets)], *spec)
        for request_id, spec in enumerate(request_specs)
    ]


def report_requests() -> list[tuple]:
    days = (
        "2024-03-07",
        "2024-03-08",
        "2024-03-09",
        "2024-03-09",
        "2024-03-10",
        "2024-03-11",
    )
    invalid_dates = (
        None,
        "",
        "2023-02-29",
        "2024-3-9",
        " 2024-03-09",
        "2024-03-09\n",
        "２０２４-03-09",
    )
    request_specs = [
        *((sensor_id, day) for sensor_id in (1, 2, 3) for day in days),
        *((1, text) for text in invalid_dates),
    ]
    return [(request_id, *spec) for request_id, spec in enumerate(request_specs)]


def make_forecasts(rng: Random) -> tuple[list[tuple], list[tuple]]:
    runs = [
        (1, 1, "one_step", at(0)),
        (2, 1, "one_step", at(0)),
        (3, 1, "block", at(-5)),
        (4, 1, "block", at(9)),
        (5, 2, "block", at(0)),
        (6, 77, "one_step", at(0)),
        (7, 1, "one_step", at(0)),
        (8, 1, "block", at(0)),
        (10, 5, "one_step", at(0)),
    ]
    spans = {
        1: (2880, 1440),
        2: (2880, 1440),
        3: (2900, 1700),
        4: (1440, 200),
        5: (700.5, 90),
        6: (0, 70),
        9: (0, 5),
    }
    rows = [
        (
            run_id,
            at(start_minute + minute),
            _maybe_inject_edge_case(rng, flux, EDGE_CASE_FLUXES),
            _maybe_inject_edge_case(rng, "C", EDGE_CASE_LABELS),
        )
        for run_id, (start_minute, length) in spans.items()
        for minute, flux in enumerate(make_flux_curve(rng, length))
        if not (run_id == 2 and 100 < minute < 260)
    ]
    rows += [(7, None, 1e-6, "C"), (1, None, 1e-6, "C"), (4, at(1450, 0.5), 2e-6, "C")]
    return runs, [
        *_add_duplicates(rng, rows),
        *((10, at(minute), 2e-6, "C") for minute in range(1440)),
    ]


def make_model_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_normal(count: int, mean: float, stddev: float) -> list[float]:
        return [rng.gauss(mean, stddev) for _ in range(count)]

    def make_tree(depth: int) -> list[dict]:
        n_splits = 2**depth - 1
        features = [
            rng.choice([1438, 1438, 1439, 0, rng.randrange(1440)])
            for _ in range(n_splits)
        ]
        splits = [
            {
                "feature": feature,
                "threshold": rng.gauss(0, 1),
                "left_node": 2 * node + 1,
                "right_node": 2 * node + 2,
            }
            for node, feature in enumerate(features)
        ]
        return [
            *splits,
            *({"leaf_value": value} for value in sample_normal(n_splits + 1, 0, 0.4)),
        ]

    scaler_sizes = {"one_step_x": 1440, "one_step_y": 1, "block_x": 2, "block_y": 60}
    layers = {"lstm1": (16, 6, 0.4), "lstm2": (16, 8, 0.4), "head": (60, 5760, 0.05)}
    return {
        "model_scalers": [
            (name, sample_normal(n, -6, 0.1), sample_normal(n, 0.7, 0.02))
            for name, n in scaler_sizes.items()
        ],
        "model_trees": [(tree_id, make_tree(tree_id % 5)) for tree_id in range(12)],
        "model_weights": [
            (layer, row_no, rng.gauss(0, 0.3), sample_normal(n_inputs, 0, stddev))
            for layer, (n_rows, n_inputs, stddev) in layers.items()
            for row_no in reversed(range(n_rows))
        ],
    }


def odd_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    (files, samples), (runs, forecast_rows) = make_archive(rng), make_forecasts(rng)
    return {
        "archive_files": files,
        "archive_samples": samples,
        "feed_records": feed_records(rng),
        "feed_payloads": feed_payloads(rng),
        "minute_rows": minute_rows(rng),
        "forecast_runs": runs,
        "forecast_rows": forecast_rows,
        "collect_requests": collect_requests(),
        "report_requests": report_requests(),
        **make_model_tables(rng),
    }


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write `files`, a mapping of relative path to content, under `base_dir`."""
    base_dir.mkdir(exist_ok=True)
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)
