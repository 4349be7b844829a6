"""Builders of small metric and rules logs for the tests."""

import datetime
import json

T0 = datetime.datetime(2026, 11, 2, 0, 0, 0, tzinfo=datetime.timezone.utc)
LOG_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
SERIES = [510, 520, 530, 500, 540, 400, 560, 490]


def at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


def body(obj) -> bytearray | None:
    if obj is None:
        return None
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return bytearray(text.encode("utf-8"))


def metric_log(spark, points):
    """points: (name, body, partition, offset, seconds)."""
    rows = [(bytearray(n.encode()), body(b), p, o, at(s)) for n, b, p, o, s in points]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def series_points(name="temp", values=SERIES, step=10, partition=0, tags=None):
    out = []
    for i, v in enumerate(values):
        b = {"value": v}
        if tags:
            b["tags"] = tags
        out.append((name, b, partition, i, i * step))
    return out


def rule(rule_id, metric="temp", threshold=500, **options):
    return {"id": rule_id, "metric_name": metric, "threshold": threshold,
            "discord_webhook_url": f"https://example.invalid/{rule_id}", **options}


def rule_log(spark, records):
    """records: (rule_id, body or None, offset, seconds)."""
    rows = [(bytearray(r.encode()), body(b), 0, o, at(s)) for r, b, o, s in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)
