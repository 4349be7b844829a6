"""Column helpers: number rendering and UTC time arithmetic."""

import datetime

from pyspark.sql import functions as F

from tessera.functions.numbers import shortest_decimal
from tessera.functions.timeutil import floor_millis, floor_ts, utc_date


def test_shortest_decimal(spark):
    values = [500.0, 527.28, -13.2, 0.1, 1e7, 12345678.5, 0.0005, -0.0, 3e20]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("v"))).collect()]
    assert got[:6] == ["500", "527.28", "-13.2", "0.1", "10000000", "12345678.5"]
    assert float(got[6]) == 0.0005 and float(got[8]) == 3e20 and got[7] in ("0", "-0")


def test_utc_floors_ignore_session_zone(spark):
    ts = datetime.datetime(2026, 11, 2, 23, 59, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts, int(ts.timestamp() * 1000))], "ts timestamp, ms bigint")
    row = df.select(
        F.unix_micros(floor_ts(F.col("ts"), 3600)).alias("hour"),
        F.unix_micros(floor_millis(F.col("ms"), 60)).alias("minute"),
        utc_date(F.col("ts")).alias("day"),
    ).collect()[0]
    assert row.hour == int(datetime.datetime(2026, 11, 2, 23, tzinfo=datetime.timezone.utc).timestamp() * 1e6)
    assert row.minute == int(datetime.datetime(2026, 11, 2, 23, 59, tzinfo=datetime.timezone.utc).timestamp() * 1e6)
    assert row.day == datetime.date(2026, 11, 2)
