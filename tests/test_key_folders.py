"""Tests that a new partitioned CSV table is written directly by tasks and matches Spark's writer byte for byte."""

from pathlib import Path
from fluxloom.sources import sinks
from tests.made_up import at
from tests.outputs import read_csv_rows

SCHEMA = "id bigint, part int, label string, ts timestamp_ntz, flux double"
# Synthetic values that a CSV writer must quote, escape or leave unchanged.
LABELS = [
    None,
    "",
    " C ",
    "a,b",
    'say "X"',
    "two\nlines",
    "cr\r",
    "#1",
    "back\\slash",
    "é☀",
]


def make_sample_df(spark):
    keys = [(1, 1), (1, 2), (-7, 2), (None, 2), (2**62, None)]
    rows = [
        (*key, label, at(-i), i / 3e7) for key in keys for i, label in enumerate(LABELS)
    ]
    return spark.createDataFrame(
        [*rows, (1, 1, None, None, None), (5, 5, "X", at(0), float("nan"))], SCHEMA
    )


def read_csv_contents(directory):
    return {
        path.parent.relative_to(directory): path.read_bytes()
        for path in Path(directory).rglob("*.csv")
    }


def test_direct_write_matches_spark_csv_writer(spark, tmp_path, monkeypatch):
    df = make_sample_df(spark)
    direct_dir = tmp_path / "a b%20"
    spark_dir = tmp_path / "c"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        sinks.write_csv_per_key(df, str(direct_dir), ["id", "part"], "ts")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert not list(direct_dir.rglob(".*")) and list(tmp_path.iterdir()) == [direct_dir]
    monkeypatch.setattr(sinks, "is_mounted", lambda *_: False)
    sinks.write_csv_per_key(df, str(spark_dir), ["id", "part"], "ts")
    assert len(read_csv_contents(spark_dir)) == 6 and read_csv_contents(
        direct_dir
    ) == read_csv_contents(spark_dir)


def test_second_write_overwrites_only_matching_partitions(spark, output):
    df = make_sample_df(spark)
    sinks.write_csv_per_key(df, output, ["id"], "ts")
    sinks.write_csv_per_key(df.filter("id = 1 AND label = '#1'"), output, ["id"], "ts")
    assert [len(read_csv_rows(f"{output}/id={key}")) for key in (1, -7, 5)] == [
        2,
        len(LABELS),
        1,
    ]
