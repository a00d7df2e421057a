"""Parquet dates in the legacy hybrid calendar."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cadastro.sources.legacy_dates import WRITE_SETTINGS, read_parquet_legacy_dates, write_parquet_legacy_dates

MARKER = b"org.apache.spark.legacyDateTime"


def test_unmarked_early_dates_read_in_julian_calendar(spark, scratch):
    path = os.path.join(scratch, "plain.parquet")
    dates = [dt.date(1000, 1, 1), dt.date(1, 1, 1), dt.date(1582, 10, 15), dt.date(1990, 1, 1), None]
    pq.write_table(pa.table({"d": pa.array(dates, pa.date32())}), path)
    got = [r["d"] for r in read_parquet_legacy_dates(spark, path).collect()]
    assert got == [dt.date(999, 12, 27), dt.date(1, 1, 3), dt.date(1582, 10, 15), dt.date(1990, 1, 1), None]
    assert [r["d"] for r in spark.read.parquet(path).collect()] == dates


def test_legacy_write_marks_every_file_and_round_trips(spark, scratch):
    before = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    df = spark.createDataFrame([(dt.date(1, 1, 1),), (dt.date(1000, 1, 1),), (dt.date(2000, 2, 29),)], "d date")
    target = os.path.join(scratch, "legacy")
    write_parquet_legacy_dates(df.repartition(3), target)
    files = glob.glob(os.path.join(target, "*.parquet"))
    assert files
    for name in files:
        assert MARKER in (pq.read_metadata(name).metadata or {})
    assert sorted(r["d"] for r in spark.read.parquet(target).collect()) == sorted(r["d"] for r in df.collect())
    assert {key: spark.conf.get(key, None) for key in WRITE_SETTINGS} == before
    # Without the marker a reader sees the hybrid day numbers: 1000-01-01 is shifted.
    raw = pq.read_table(target).column("d").cast(pa.int32()).to_pylist()
    assert (dt.date(1000, 1, 6) - dt.date(1970, 1, 1)).days in raw


def test_legacy_write_overwrites(spark, scratch):
    target = os.path.join(scratch, "legacy")
    write_parquet_legacy_dates(spark.createDataFrame([(dt.date(2000, 1, 1),)] * 3, "d date"), target)
    write_parquet_legacy_dates(spark.createDataFrame([(dt.date(2001, 1, 1),)], "d date"), target)
    assert [r["d"] for r in spark.read.parquet(target).collect()] == [dt.date(2001, 1, 1)]
