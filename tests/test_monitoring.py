"""Rules, metric decoding and alarms on small hand-made logs."""

import json
import random

import pytest

from tessera.operators import alarms as al
from tessera.operators import rules as rl
from tessera.sources.metric_log import decode_metric_log, metric_points
from tests.monitoring_data import T0, metric_log, rule, rule_log, series_points


def alarm_seconds(df):
    return sorted(int((r.ts - T0.replace(tzinfo=None)).total_seconds()) for r in df.collect())


def rules_of(spark, *bodies):
    return rl.rules_current(rule_log(spark, [(b["id"], b, i, -100) for i, b in enumerate(bodies)]))


@pytest.fixture
def points(spark):
    return metric_points(metric_log(spark, series_points()))


def test_threshold_and_operator(spark, points):
    assert alarm_seconds(al.alarms_threshold(points, rules_of(spark, rule("gt")))) == [0, 10, 20, 40, 60]
    assert alarm_seconds(al.alarms_operator(points, rules_of(spark, rule("lt", operator="<")))) == [50, 70]


def test_crossing(spark, points):
    rules = rules_of(spark, rule("x", crossing=True), rule("plain"))
    assert alarm_seconds(al.alarms_crossing(points, rules)) == [0, 60]
    lt = rules_of(spark, rule("y", operator="<", crossing=True))
    assert alarm_seconds(al.alarms_crossing(points, lt)) == [50, 70]


def test_window_average(spark, points):
    rules = rules_of(spark, rule("w", type="window_average", window_duration_seconds=20),
                     rule("no_duration", type="window_average"))
    got = al.alarms_window_average(points, rules).collect()
    assert sorted(int((r.ts - T0.replace(tzinfo=None)).total_seconds()) for r in got) == [0, 10, 20, 30, 40, 70]
    assert {r.rule_id for r in got} == {"w"}
    means = {int((r.ts - T0.replace(tzinfo=None)).total_seconds()): r.metric_value for r in got}
    assert means[10] == 515 and means[70] == 525


def test_window_average_across_bucket_boundary(spark):
    # Points one second apart straddling an hour boundary; a 30-second window.
    pts = [("m", {"value": float(i % 7)}, 0, i, 3600 - 40 + i) for i in range(80)]
    points = metric_points(metric_log(spark, pts))
    rules = rules_of(spark, rule("w", metric="m", threshold=2.9, type="window_average", window_duration_seconds=30))
    got = {r.offset: r.metric_value for r in al.alarms_window_average(points, rules).collect()}
    values = [float(i % 7) for i in range(80)]
    expected = {}
    for i in range(80):
        window = [values[j] for j in range(80) if i - 30 < j <= i]
        mean = sum(window) / len(window)
        if mean > 2.9:
            expected[i] = mean
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_cooldown(spark, points):
    rules = rules_of(spark, rule("c", cooldown_seconds=20), rule("none"))
    assert alarm_seconds(al.alarms_cooldown(points, rules)) == [0, 20, 40, 60]


def test_all_modes_combines_options(spark, points):
    rules = rules_of(
        spark,
        rule("gt"),
        rule("x", crossing=True),
        rule("w", type="window_average", window_duration_seconds=20),
        rule("c", cooldown_seconds=20),
        rule("xc", crossing=True, cooldown_seconds=100),
        rule("bad", type="window_average"),
    )
    got = {}
    for r in al.alarms_all_modes(points, rules).collect():
        got.setdefault(r.rule_id, []).append(int((r.ts - T0.replace(tzinfo=None)).total_seconds()))
    assert {k: sorted(v) for k, v in got.items()} == {
        "gt": [0, 10, 20, 40, 60], "x": [0, 60], "w": [0, 10, 20, 30, 40, 70], "c": [0, 20, 40, 60], "xc": [0],
    }


def test_asof_replays_rule_history(spark, points):
    log = rule_log(spark, [("r", rule("r"), 0, 10), ("r", rule("r", threshold=535), 1, 20), ("r", None, 2, 60)])
    versions = rl.rule_versions_timeline(log)
    assert alarm_seconds(al.alarms_asof(points, versions)) == [10, 40]


def test_values_as_strings_nan_and_missing(spark):
    # Made-up bodies for the test, including a truncated one.
    pts = [("temp", {"value": "501"}, 0, 0, 0), ("temp", {"value": "NaN"}, 0, 1, 1), ("temp", {}, 0, 2, 2),
           ("temp", None, 0, 3, 3), ("temp", '{"value": 9', 0, 4, 4), ("temp", {"value": "n/a"}, 0, 5, 5),
           ("temp", {"value": 1e400}, 0, 6, 6)]
    decoded = {r.offset: (r.value, r.valid) for r in decode_metric_log(metric_log(spark, pts)).collect()}
    assert decoded[0] == (501.0, True)
    assert all(not decoded[i][1] for i in range(1, 7))
    got = al.alarms_threshold(metric_points(metric_log(spark, pts)), rules_of(spark, rule("r")))
    assert [r.offset for r in got.collect()] == [0]


def test_tags_must_be_contained(spark):
    pts = [("temp", {"value": 600, "tags": {"machine_id": "1", "site": "a"}}, 0, 0, 0),
           ("temp", {"value": 600, "tags": {"machine_id": "2"}}, 0, 1, 1),
           ("temp", {"value": 600}, 0, 2, 2)]
    points = metric_points(metric_log(spark, pts))
    rules = rules_of(spark, rule("m1", tags={"machine_id": "1"}), rule("all"), rule("two", tags={"machine_id": "1", "site": "b"}))
    got = sorted((r.rule_id, r.offset) for r in al.alarms_tagged(points, rules).collect())
    assert got == [("all", 0), ("all", 1), ("all", 2), ("m1", 0)]


def test_changelog_view(spark):
    # Made-up log records for the test, including a truncated body.
    recs = [("a", rule("a", threshold=1), 0, 0), ("b", rule("b", threshold=2), 1, 1), ("a", rule("a", threshold=3), 2, 2),
            ("b", None, 3, 3), ("z", None, 4, 4), ("c", rule("c", threshold=4), 5, 5), ("c", None, 6, 6),
            ("c", rule("c", threshold=5), 7, 7), ("a", '{"metric_name": ', 8, 8), ("a", {"metric_name": ""}, 9, 9)]
    view = {r.rule_id: r.threshold for r in rl.rules_current(rule_log(spark, recs)).collect()}
    assert view == {"a": 3.0, "c": 5.0}
    compact = {r.key.decode(): r.offset for r in rl.rule_log_compact(rule_log(spark, recs)).collect()}
    assert compact == {"a": 9, "b": 3, "z": 4, "c": 7}
    timeline = sorted((r.rule_id, r.offset, r.valid_to is None) for r in rl.rule_versions_timeline(rule_log(spark, recs)).collect())
    assert timeline == [("a", 0, False), ("a", 2, True), ("b", 1, False), ("c", 5, False), ("c", 7, True)]


def test_rule_defaults_and_types(spark):
    recs = [("r1", {"metric_name": "m", "threshold": "42.5", "discord_webhook_url": "u"}, 0, 0),
            ("r2", {"metric_name": 5, "threshold": 1}, 1, 1),
            ("r3", {"metric_name": "m", "threshold": "high"}, 2, 2),
            ("r4", {"metric_name": "m", "threshold": 7, "operator": "<", "tags": {"k": "v"}, "cooldown_seconds": 30,
                    "type": "window_average", "window_duration_seconds": 60, "crossing": True}, 3, 3)]
    view = {r.rule_id: r for r in rl.rules_current(rule_log(spark, recs)).collect()}
    assert set(view) == {"r1", "r4"}
    r1 = view["r1"]
    assert (r1.threshold, r1.operator, r1.tags, r1.cooldown_seconds, r1.type, r1.window_duration_seconds, r1.crossing) == (
        42.5, ">", {}, 0, "instantaneous", None, False)
    r4 = view["r4"]
    assert (r4.operator, r4.tags, r4.cooldown_seconds, r4.type, r4.window_duration_seconds, r4.crossing) == (
        "<", {"k": "v"}, 30, "window_average", 60, True)


REQUEST_SCHEMA = "request_id string, received_at timestamp, method string, rule_id string, body string"


def requests(spark, rows):
    return spark.createDataFrame([(i, T0, m, r, b if b is None or isinstance(b, str) else json.dumps(b))
                                  for i, m, r, b in rows], REQUEST_SCHEMA)


def test_validate_requests(spark):
    # Made-up requests for the test, one per kind of error.
    live = rules_of(spark, rule("live"))
    good = {"metric_name": "m", "threshold": 5, "discord_webhook_url": "u"}
    rows = [
        ("ok", "POST", None, good),
        ("json", "POST", None, '{"metric_name": "m"'),
        ("name", "POST", None, {**good, "metric_name": ""}),
        ("thr", "POST", None, {**good, "threshold": 500.5}),
        ("thr2", "PUT", "live", {**good, "threshold": "high"}),
        ("thr_ok", "PUT", "live", {**good, "threshold": "+12"}),
        ("url", "POST", None, {**good, "discord_webhook_url": ""}),
        ("op", "POST", None, {**good, "operator": ">="}),
        ("unknown", "PUT", "gone", good),
        ("del_ok", "DELETE", "live", None),
        ("del_bad", "DELETE", "gone", None),
    ]
    got = {r.request_id: (r.ok, r.error, r.rule_id) for r in rl.validate_requests(requests(spark, rows), live).collect()}
    assert got == {
        "ok": (True, None, "ok"), "json": (False, "bad_json", "json"), "name": (False, "missing_metric_name", "name"),
        "thr": (False, "bad_threshold", "thr"), "thr2": (False, "bad_threshold", "live"),
        "thr_ok": (True, None, "live"), "url": (False, "missing_webhook_url", "url"),
        "op": (False, "bad_operator", "op"), "unknown": (False, "unknown_rule", "gone"),
        "del_ok": (True, None, "live"), "del_bad": (False, "unknown_rule", "gone"),
    }


def test_apply_rule_changes_is_idempotent(spark):
    import tempfile

    from tessera.plans.monitoring_jobs import apply_rule_changes

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = rule_log(spark, [("live", rule("live"), 0, 0)])
    good = {"metric_name": "m", "threshold": 5, "discord_webhook_url": "u", "id": "ignored"}
    reqs = requests(spark, [("p1", "POST", None, good), ("d1", "DELETE", "live", None), ("bad", "POST", None, {})])
    first = apply_rule_changes(spark, reqs, log, f"{run}/log", f"{run}/rejected").collect()
    assert sorted((r.request_id, r.deleted) for r in first) == [("d1", True), ("p1", False)]
    again = apply_rule_changes(spark, reqs, log, f"{run}/log", f"{run}/rejected").collect()
    assert again == []
    assert spark.read.parquet(f"{run}/rejected").count() == 1
    appended = spark.read.parquet(f"{run}/log").collect()
    assert len(appended) == 2
    created = [json.loads(r.value) for r in appended if r.value is not None][0]
    assert created["id"] == "p1" and created["metric_name"] == "m"
    view = {r.rule_id for r in rl.rules_current(
        log.unionByName(spark.read.parquet(f"{run}/log").select(*log.columns))).collect()}
    assert view == {"p1"}


def test_a_stopped_run_applies_no_request_twice(spark):
    import tempfile

    from tessera.plans.monitoring_jobs import apply_rule_changes

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = rule_log(spark, [("live", rule("live"), 0, 0)])
    body = {"metric_name": "m", "threshold": 5, "discord_webhook_url": "u"}
    reqs = [(f"p{i}", "POST", None, body) for i in range(5)]
    # A run that was stopped after some of its records were appended.
    apply_rule_changes(spark, requests(spark, reqs[:2]), log, f"{run}/log", f"{run}/rejected").collect()
    rest = apply_rule_changes(spark, requests(spark, reqs), log, f"{run}/log", f"{run}/rejected").collect()
    assert sorted(r.request_id for r in rest) == ["p2", "p3", "p4"]
    stored = spark.read.parquet(f"{run}/log").collect()
    assert sorted(r.request_id for r in stored) == [f"p{i}" for i in range(5)]
    assert len({(r.partition, r.offset) for r in stored}) == 5


def test_payload_rendering(spark):
    pts = [("temp", {"value": 527.28}, 0, 0, 0), ("temp", {"value": 600}, 0, 1, 1)]
    points = metric_points(metric_log(spark, pts))
    alarms = al.alarms_threshold(points, rules_of(spark, rule("r")), extra=["webhook_url"])
    rows = {r.offset: r for r in al.alarm_payloads(alarms).collect()}
    p = json.loads(rows[0].payload)
    assert p["content"] == "**Alarm triggered for rule r!**"
    embed = p["embeds"][0]
    assert (embed["title"], embed["color"]) == ("Alarm Triggered", 16711680)
    assert embed["description"] == "The metric **temp** exceeded the threshold!"
    assert [(f["name"], f["value"], f["inline"]) for f in embed["fields"]] == [
        ("Rule ID", "r", True), ("Metric Name", "temp", True), ("Metric Value", "527.28", True), ("Threshold", "500", True)]
    assert json.loads(rows[1].payload)["embeds"][0]["fields"][2]["value"] == "600"
    assert rows[0].url == "https://example.invalid/r"


def test_latest_values_and_retries(spark):
    from tessera.operators import metrics as mt

    pts = [("m", {"value": 1, "tags": {"machine_id": "a"}}, 0, 0, 10), ("m", {"value": 2, "tags": {"machine_id": "a"}}, 0, 1, 5),
           ("m", {"value": 3}, 0, 2, 1), ("m", {"value": 1, "tags": {"machine_id": "a"}}, 0, 3, 10)]
    log = metric_log(spark, pts)
    latest = {r.machine_id: (r.value, r.ts) for r in mt.latest_values(metric_points(log)).collect()}
    assert latest["a"][0] == 1 and latest[None][0] == 3
    dedup = sorted(r.offset for r in mt.retries_dedup(log).collect())
    assert dedup == [0, 1, 2]
    stats = {r.window_start: (r.points, r.min_value, r.max_value) for r in mt.window_stats(metric_points(log)).collect()}
    assert list(stats.values()) == [(4, 1.0, 3.0)]
    q = mt.hourly_quantiles(metric_points(log)).collect()[0]
    assert q.points == 4 and q.p50 in (1.0, 2.0)


def test_quantiles_rank_error(spark):
    import math
    import random

    from tessera.operators import metrics as mt

    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(3, 1), 2) for _ in range(5000)] + [50.0] * 300
    pts = [("m", {"value": v}, 0, i, 1) for i, v in enumerate(values)]
    row = mt.hourly_quantiles(metric_points(metric_log(spark, pts))).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == est]
        target = math.ceil(q * n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_cooldown_runs_against_brute_force(spark):
    import datetime
    import random

    rnd = random.Random(3)
    rows, expected = [], []
    for rule_id, cd, n in (("dense", 600, 400), ("sparse", 90, 120), ("zero", 0, 50)):
        times = sorted(rnd.sample(range(0, 6 * 3600), n))
        last = None
        for i, t in enumerate(times):
            rows.append((rule_id, 0, i, "m", 1.0, 0.0, T0 + datetime.timedelta(seconds=t), cd))
            if last is None or t - last >= cd:
                expected.append((rule_id, i))
                last = t
    schema = ("rule_id string, partition int, offset bigint, metric_name string, metric_value double, "
              "threshold double, ts timestamp, cooldown_seconds bigint")
    candidates = spark.createDataFrame(rows, schema).repartition(5)
    got = sorted((r.rule_id, r.offset) for r in al.apply_cooldown(candidates).collect())
    assert got == sorted(expected)


def test_lateness_report_across_buckets(spark):
    from tessera.operators import metrics as mt

    seconds = [0, 10, 5, 20, 30, 12, 40, 41, 39, 50, 49, 60]
    pts = [("m" if i % 2 else "n", {"value": 1}, 0, i, s) for i, s in enumerate(seconds)]
    got = {r.metric_name: (r.records, r.late_records, r.max_lateness_seconds)
           for r in mt.lateness_report(metric_log(spark, pts), offsets_per_bucket=3).collect()}
    expected = {}
    clock = None
    for i, s in enumerate(seconds):
        name = "m" if i % 2 else "n"
        rec, late, worst = expected.get(name, (0, 0, 0.0))
        lag = clock - s if clock is not None and clock > s else None
        expected[name] = (rec + 1, late + (lag is not None), max(worst, lag or 0.0))
        clock = s if clock is None else max(clock, s)
    assert got == {k: (a, b, float(c)) for k, (a, b, c) in expected.items()}


@pytest.mark.parametrize("long_run", [1, 5])
def test_long_runs_by_pointer_doubling_equal_sequential(spark, long_run):
    import datetime
    import random
    import tempfile

    rnd = random.Random(11)
    rows = []
    for rule_id, cd, n, span in (("dense", 50, 300, 3 * 3600), ("tied", 7, 60, 200), ("gappy", 120, 80, 6 * 3600)):
        times = sorted(rnd.choice(range(span)) for _ in range(n))
        for i, t in enumerate(times):
            rows.append((rule_id, i % 3, i, "m", 1.0, 0.0, T0 + datetime.timedelta(seconds=t), cd))
    schema = ("rule_id string, partition int, offset bigint, metric_name string, metric_value double, "
              "threshold double, ts timestamp, cooldown_seconds bigint")
    candidates = spark.createDataFrame(rows, schema).repartition(4)
    sequential = sorted(tuple(r) for r in al.apply_cooldown(candidates).collect())
    doubled = al.apply_cooldown(candidates, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/chains", long_run=long_run)
    assert sorted(tuple(r) for r in doubled.collect()) == sequential
    expected = []
    for rule_id in ("dense", "tied", "gappy"):
        mine = sorted((r for r in rows if r[0] == rule_id), key=lambda r: (r[6], r[1], r[2]))
        last = None
        for r in mine:
            us = r[6].timestamp()
            if last is None or us - last >= r[7]:
                expected.append((r[0], r[1], r[2]))
                last = us
    assert sorted((r[0], r[1], r[2]) for r in sequential) == sorted(expected)


def crowd(spark, **options):
    """Points of five hours with ties and gaps, and forty rules on the same metric."""
    rng = random.Random(5)
    seconds = sorted(rng.sample(range(5 * 3600), 300))
    values = [rng.choice([498, 499, 500, 500, 501, 502]) for _ in seconds]
    points = metric_points(metric_log(spark, [
        ("temp", {"value": v}, 0, i, s) for i, (s, v) in enumerate(zip(seconds, values))]))
    rules = rules_of(spark, *[rule(f"r{i}", threshold=498 + i % 5, operator="<>"[i % 2], **options) for i in range(40)])
    return seconds, values, points, rules


def test_crossing_sorts_points_once_for_all_rules(spark):
    seconds, values, points, rules = crowd(spark, crossing=True)
    want = []
    for i in range(40):
        before = False
        for offset, v in enumerate(values):
            if v != 498 + i % 5:
                breach = v > 498 + i % 5 if i % 2 else v < 498 + i % 5
                want += [(f"r{i}", offset)] * (breach and not before)
                before = breach
    assert sorted((r.rule_id, r.offset) for r in al.alarms_crossing(points, rules).collect()) == sorted(want)
    assert al.series_points(points, al.with_series(rules, window=False)).count() == len(values)


def test_window_averages_are_worked_out_once_for_all_rules(spark):
    seconds, values, points, rules = crowd(spark, type="window_average", window_duration_seconds=600)
    want = []
    for offset, now in enumerate(seconds):
        window = [v for s, v in zip(seconds, values) if now - 600 < s <= now]
        mean = sum(window) / len(window)
        want += [(f"r{i}", offset, mean) for i in range(40)
                 if (mean > 498 + i % 5 if i % 2 else mean < 498 + i % 5)]
    got = al.alarms_window_average(points, rules).collect()
    assert sorted((r.rule_id, r.offset, r.metric_value) for r in got) == sorted(want)
    assert al.series_points(points, al.with_series(rules)).count() == len(values)


def test_points_move_once_for_all_window_lengths(spark):
    seconds, values, points, _ = crowd(spark)
    rules = rules_of(spark, *[rule(f"w{d}", threshold=0, type="window_average", window_duration_seconds=d)
                              for d in (60, 600, 7200)])
    want = []
    for d in (60, 600, 7200):
        for offset, now in enumerate(seconds):
            window = [v for s, v in zip(seconds, values) if now - d < s <= now]
            want.append((f"w{d}", offset, pytest.approx(sum(window) / len(window))))
    got = sorted((r.rule_id, r.offset, r.metric_value) for r in al.alarms_window_average(points, rules).collect())
    assert got == sorted(want, key=lambda row: row[:2])
    assert al.series_points(points, al.with_series(rules)).count() == len(values)


def test_breaches_under_a_cooldown_are_not_stored(spark, monkeypatch):
    seconds, values, points, _ = crowd(spark)
    waits = {f"r{i}": (498 + i % 5, "<>"[i % 2], i % 3 == 0, 40 * (i % 4)) for i in range(24)}
    rules = rules_of(spark, *[rule(name, threshold=t, operator=o, crossing=x, cooldown_seconds=c)
                              for name, (t, o, x, c) in waits.items()])
    want = []
    for name, (threshold, operator, crossing, wait) in waits.items():
        before, last = False, None
        for _, offset in sorted(zip(seconds, range(len(values)))):
            v = values[offset]
            if v == threshold:
                continue
            breach = v < threshold if operator == "<" else v > threshold
            if breach and not (crossing and before) and (last is None or seconds[offset] - last >= wait):
                want.append((name, offset))
                last = seconds[offset]
            before = breach
    stored, write = [], al.materialize
    monkeypatch.setattr(al, "materialize", lambda df, path: stored.append(df.count()) or write(df, path))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, 7)  # the rules' state is carried from batch to batch
    try:
        got = sorted((r.rule_id, r.offset) for r in al.alarms_all_modes(points, rules).collect())
    finally:
        spark.conf.set(size, usual)
    assert got == sorted(want)
    assert sum(stored) == len(values)


def test_window_average_across_the_buckets_of_means(spark):
    start = al.MEANS_SECONDS - 40
    points = metric_points(metric_log(spark, [("m", {"value": i % 7}, 0, i, start + i) for i in range(80)]))
    rules = rules_of(spark, rule("w", metric="m", threshold=-1, type="window_average", window_duration_seconds=30))
    want = {i: pytest.approx(sum(j % 7 for j in range(max(0, i - 29), i + 1)) / min(30, i + 1)) for i in range(80)}
    assert {r.offset: r.metric_value for r in al.alarms_window_average(points, rules).collect()} == want


def test_points_meet_only_rules_near_their_value(spark):
    """The rows matched with single rules follow the alarms, not points times rules."""
    rules = rules_of(spark, *(rule(f"r{i}", threshold=i, operator="<" if i % 2 else ">") for i in range(1000)))
    values = [-5, 3, 500.5, 1200]
    points = metric_points(metric_log(spark, series_points(values=values)))
    expected = sorted((f"r{i}", v) for i in range(1000) for v in values if (v < i if i % 2 else v > i))
    found = al.alarms_operator(points, rules)
    assert sorted((r.rule_id, r.metric_value) for r in found.collect()) == expected
    assert sorted((r.rule_id, r.metric_value) for r in al.alarms_tagged(points, rules).collect()) == expected
    compared = al.breached_rules(points, rules, use_tags=False)
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    # Single rules come out of their bands only after the band's loosest threshold is passed.
    assert plan.index("Generate inline") < plan.index("_loosest")


def test_messages_written_once_per_rule_equal_those_of_alarms(spark):
    metric = 'a "name":"Metric Value","value":"b'
    rules = rules_of(spark, rule('r"1', metric=metric, threshold=0.5))
    points = metric_points(metric_log(spark, series_points(metric, values=[7, 1e-7, 0.75])))
    alarms = al.alarms_threshold(points, rules.withColumn("message", al.rule_message()), extra=["webhook_url", "message"])
    once = al.alarm_payloads(alarms).collect()
    assert sorted(once) == sorted(al.alarm_payloads(alarms.drop("message")).collect())
    fields = [json.loads(r.payload)["embeds"][0]["fields"] for r in sorted(once, key=lambda r: r.offset)]
    assert [[f["value"] for f in row] for row in fields] == [
        ['r"1', metric, value, "0.5"] for value in ("7", "0.75")]
