"""Followed and retagged logs, unusual points, influence and repaired blocks."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import blocks, health
from tessera.plans import monitoring_jobs
from tessera.sources.metric_log import retag_records
from tessera.sources.tables import read_table


def records(spark, rows):
    return spark.createDataFrame([(key.encode(), body and body.encode(), part, offset) for
                                  key, body, part, offset in rows],
                                 "key binary, value binary, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds("offset"))


def test_machines_move_from_names_to_tags(spark):
    # Made up for the test: bodies in unusual forms.
    cases = [("speed-12", '{"value": 5.50, "unit": {"tags": {}}}', "speed", "12"), ("a-b-007", "{}", "a-b", "007"),
             ("speed-12", '{"tags": {}, "value": 1}', "speed", "12"), ("speed-12", '{"value":1,"tags":null} ', "speed", "12"),
             ("speed-12", '{"value":1,"tags":{"site":"x"}}', None, None), ("-12", '{"value":1}', None, None),
             ("speed-1x", '{"value":1}', None, None), ("speed-12", '{"value":', None, None), ("speed-12", None, None, None),
             ("speed-12", '{"value":1} x', None, None), ("speed", '{"value":1}', None, None)]
    log = records(spark, [(key, body, 0, i) for i, (key, body, _, _) in enumerate(cases)])
    for row, (key, body, name, machine) in zip(retag_records(log).orderBy("offset").collect(), cases):
        assert row.retagged == (name is not None)
        assert row.key.decode() == (name or key)
        if name is None:
            assert row.value == (body and body.encode())
        else:
            assert json.loads(row.value) == {**json.loads(body), "tags": {"machine_id": machine}}


def test_unusual_points(spark, sf001):
    points = monitoring_jobs._points(spark, sf001)
    report = health.detection_report(points).first()
    assert report.planted > 20
    assert report.planted_found >= 0.9 * report.planted
    assert report.others_flagged <= 0.01 * report.others
    assert health.anomalies(points).count() <= 0.01 * points.count()
    assert health.anomalies(points.withColumn("value", F.lit(4.0))).count() == 0


def test_a_repaired_store_needs_no_repair(spark, sf001):
    catalog, stored = (read_table(spark, sf001, name) for name in ("file_catalog", "stored_blocks"))
    repaired = blocks.repaired_store(catalog, stored).cache()
    assert repaired.where("copied").count() > 0
    assert blocks.repaired_store(catalog, repaired).where("copied").count() == 0
    lost = blocks.lost_blocks(catalog, repaired)
    states = blocks.replica_states(catalog, repaired)
    assert states.where("status not in ('ok', 'missing')").count() == 0
    assert states.where("status = 'missing'").join(lost, ["file_name", "number"], "left_anti").count() == 0
