"""Parquet I/O in the legacy hybrid Julian/Gregorian calendar.

Older writers stored dates in the hybrid calendar (Julian before
1582-10-15). Reading such files without rebasing shifts early dates by a few
days; writing for such readers needs the hybrid encoding plus the footer
marker that calendar-aware readers honour.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LEGACY = "LEGACY"
WRITE_SETTINGS = (
    "spark.sql.parquet.datetimeRebaseModeInWrite",
    "spark.sql.parquet.int96RebaseModeInWrite",
)


def read_parquet_legacy_dates(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet whose dates carry no calendar marker as hybrid-calendar
    dates. A date from 1582-10-15 on is unchanged; an earlier one becomes the
    date the Julian calendar gives to the same day count."""
    return (
        spark.read.option("datetimeRebaseMode", LEGACY)
        .option("int96RebaseMode", LEGACY)
        .parquet(path)
    )


@contextmanager
def legacy_write_calendar(spark: SparkSession):
    """Temporarily make Parquet writes use the hybrid calendar.

    The reader option has no writer counterpart, so the session setting is
    switched and restored afterwards. Concurrent writes in the same session
    during the switch would also be affected.
    """
    saved = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    try:
        for key in WRITE_SETTINGS:
            spark.conf.set(key, LEGACY)
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_parquet_legacy_dates(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with unpartitioned Parquet in the hybrid calendar;
    every file records the legacy-calendar marker in its footer."""
    with legacy_write_calendar(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
