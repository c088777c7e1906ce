"""Helpers for reading job output without Spark."""

from __future__ import annotations

import csv
import json
from pathlib import Path


def read_csv_rows(directory: str) -> list[dict]:
    """Read all CSV files in a directory, returning rows in filename order, then line order."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def read_json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(Path(directory).glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def read_metrics(output_dir: str, report_name: str) -> dict:
    return json.loads(Path(output_dir, "reports", f"{report_name}.json").read_text())


def list_data_files(directory: str) -> set[str]:
    """List Parquet files recursively. Each write uses new filenames, so an unchanged set means nothing was written."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }
