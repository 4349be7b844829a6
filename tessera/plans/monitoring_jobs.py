"""Monitoring jobs over the ``metric_log``, ``rule_log`` and ``rule_requests``
tables: the rules view and history, metric summaries and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import alarms as al
from tessera.operators import health
from tessera.operators import metrics as mt
from tessera.operators import rules as rl
from tessera.operators.common import broadcast_if_small, materialize
from tessera.operators.delivery import deliver_once, delivery_summary, dry_run_sender
from tessera.session import new_run_dir
from tessera.sinks.files import path_exists, write_table
from tessera.sources.metric_log import POINT_COLUMNS, decode_metric_log, metric_points
from tessera.sources.tables import read_table


def _metric_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_log")


def _rule_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rule_log")


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_points(_metric_log(spark, base_dir))


def _watched_points(spark: SparkSession, base_dir: str, rules: DataFrame) -> DataFrame:
    """Points of the metrics some rule watches. Records of other metrics are
    dropped by a broadcast semi-join on the raw key, before their JSON bodies
    are parsed."""
    names = rules.select(F.col("metric_name").alias("_name")).distinct()
    log = _metric_log(spark, base_dir)
    watched = log.join(broadcast_if_small(names), F.col("key").cast("string") == F.col("_name"), "left_semi")
    return metric_points(watched)


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.rules_current(_rule_log(spark, base_dir))


def _stored_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live rules, written once for jobs that look at them several times."""
    return materialize(_rules(spark, base_dir), new_run_dir(spark, "live_rules"))


def rules_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rules(spark, base_dir)


def rules_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.rules_by_metric(_rules(spark, base_dir))


def rule_versions_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.rule_versions_timeline(_rule_log(spark, base_dir))


def rule_log_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the last record of every key as a table and returns it."""
    out = new_run_dir(spark, "rule_log_compact")
    write_table(rl.rule_log_compact(_rule_log(spark, base_dir)), out)
    return spark.read.parquet(out)


def rule_requests_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "rule_requests")
    outcomes = rl.validate_requests(requests, _rules(spark, base_dir))
    return outcomes.select("request_id", "method", "rule_id", "ok", "error")


def apply_rule_changes(spark: SparkSession, requests: DataFrame, log: DataFrame,
                       log_root: str, rejected_root: str) -> DataFrame:
    """Validates ``requests`` against the rules live in ``log`` plus the
    records already appended under ``log_root``, appends one keyed record per
    accepted request to ``log_root`` and rejected requests to ``rejected_root``.

    A record carries the id of its request, so both are written at once: however
    a run was stopped, the next one sees which requests have their record and
    applies none twice. Returns the records this run appended."""
    full_log, done, told = log.select(*rl.LOG_COLUMNS), None, None
    if path_exists(spark, log_root):
        appended = spark.read.parquet(log_root)
        full_log, done = full_log.unionByName(appended.select(*rl.LOG_COLUMNS)), appended.select("request_id")
    if path_exists(spark, rejected_root):
        told = spark.read.parquet(rejected_root).select("request_id")
    outcomes = rl.validate_requests(requests, rl.rules_current(full_log))
    for known in (done, told):
        if known is not None:
            outcomes = outcomes.join(known, "request_id", "left_anti")
    rejected = outcomes.where(~F.col("ok")).select(
        "request_id", "method", "rule_id", "received_at", "body", "error")
    run = new_run_dir(spark, "rule_changes")
    written = materialize(rl.change_records(outcomes.where("ok"), full_log), f"{run}/records")
    rejected = materialize(rejected, f"{run}/rejected")
    rejected.write.mode("append").parquet(rejected_root)
    written.select(*rl.LOG_COLUMNS, "request_id").write.mode("append").parquet(log_root)
    return written.select(
        "request_id", "rule_id", "received_at", (F.col("method") == "DELETE").alias("deleted"),
        "metric_name", "threshold",
    )


def rule_changes_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rule_changes_apply")
    return apply_rule_changes(
        spark, read_table(spark, base_dir, "rule_requests"), _rule_log(spark, base_dir),
        f"{run}/rule_log_appended", f"{run}/rejected_requests",
    )


def metric_log_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodes every record in one pass into ``<run>/decoded/valid=true``
    (typed points) and ``<run>/decoded/valid=false`` (the quarantine, which
    also keeps the raw key and body bytes), and returns all decoded rows."""
    out = new_run_dir(spark, "metric_log_decode")
    decoded = decode_metric_log(_metric_log(spark, base_dir))
    raw_only_if_bad = decoded.select(
        *[c for c in decoded.columns if c not in ("raw_key", "raw_value")],
        F.when(~F.col("valid"), F.col("raw_key")).alias("raw_key"),
        F.when(~F.col("valid"), F.col("raw_value")).alias("raw_value"),
    )
    write_table(raw_only_if_bad, f"{out}/decoded", ["valid"])
    return spark.read.schema(raw_only_if_bad.schema).parquet(f"{out}/decoded").select(*POINT_COLUMNS)


def metric_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.latest_values(_points(spark, base_dir))


def metric_retries_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.retries_dedup(_metric_log(spark, base_dir))


def metric_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.window_stats(_points(spark, base_dir), 60)


def metric_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric and log partition: records, late records and the largest
    lateness, to size the allowed lateness of the streaming jobs."""
    return mt.lateness_report(_metric_log(spark, base_dir))


def metric_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.hourly_quantiles(_points(spark, base_dir))


def metric_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that are unusual for their metric. A report of how many planted
    errors the same ranges find is written next to them."""
    out = new_run_dir(spark, "metric_anomalies")
    points = materialize(_points(spark, base_dir).select(
        "partition", "offset", "metric_name", "value", "ts"), f"{out}/points")
    health.detection_report(points).write.json(f"{out}/report")
    return health.anomalies(points).select(
        "partition", "offset", "metric_name", F.col("value").alias("metric_value"), "ts")


def machine_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of more than an hour in which a machine sent nothing."""
    return health.machine_silences(_metric_log(spark, base_dir))


def alarms_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    return al.alarms_threshold(_watched_points(spark, base_dir, rules), rules)


def alarms_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = rl.rule_versions_timeline(_rule_log(spark, base_dir))
    return al.alarms_asof(_watched_points(spark, base_dir, versions), versions)


def alarms_operator(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    return al.alarms_operator(_watched_points(spark, base_dir, rules), rules)


def alarms_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    return al.alarms_tagged(_watched_points(spark, base_dir, rules), rules)


def alarms_crossing(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _stored_rules(spark, base_dir)
    return al.alarms_crossing(_watched_points(spark, base_dir, rules), rules)


def alarms_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _stored_rules(spark, base_dir)
    return al.alarms_window_average(_watched_points(spark, base_dir, rules), rules)


def alarms_cooldown(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    return al.alarms_cooldown(_watched_points(spark, base_dir, rules), rules)


def alarms_all_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _stored_rules(spark, base_dir)
    return al.alarms_all_modes(_watched_points(spark, base_dir, rules), rules)


def alarms_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-window averages per window-average rule over the whole metric
    history: the batch form of the fixed-window alarm stream."""
    rules = _rules(spark, base_dir)
    return al.alarms_fixed_windows(_watched_points(spark, base_dir, rules), rules)


def _alarms_to_send(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold alarms with the url and message of their rules."""
    rules = materialize(_rules(spark, base_dir).withColumn("message", al.rule_message()),
                        new_run_dir(spark, "rule_messages"))
    return al.alarms_threshold(_watched_points(spark, base_dir, rules), rules, extra=["webhook_url", "message"])


def alarm_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.alarm_payloads(_alarms_to_send(spark, base_dir))


def alarm_counts_by_rule_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.alarm_counts_by_day(alarms_all_modes(spark, base_dir))


def alarm_delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery outcomes of the threshold alarms per rule and UTC day, from
    a delivery run with the recording sender (see :func:`alarm_delivery`)."""
    payloads = al.alarm_payloads(_alarms_to_send(spark, base_dir), extra=["ts"])
    return delivery_summary(deliver_once(payloads, dry_run_sender, new_run_dir(spark, "alarm_delivery_summary")))


def alarm_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renders the threshold alarms' payloads and runs them through the
    delivery step with the recording sender, which posts nothing; a
    deployment passes :func:`tessera.operators.delivery.http_post_sender`."""
    return deliver_once(alarm_payloads(spark, base_dir), dry_run_sender,
                        new_run_dir(spark, "alarm_delivery"))


# DuckDB statements computing the same results from the tables, used by the
# tests as an independent statement of each job.
_RULE_RECORDS = """
recs AS (
  SELECT decode(key) AS rule_id, "partition", "offset", "timestamp", value IS NULL AS tomb,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS body
  FROM rule_log
), objs AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM recs
), typed AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(obj, '$.threshold') AS DOUBLE)
         WHEN json_type(obj, '$.threshold') = 'VARCHAR'
           AND isfinite(TRY_CAST(json_extract_string(obj, '$.threshold') AS DOUBLE))
           THEN TRY_CAST(json_extract_string(obj, '$.threshold') AS DOUBLE) END AS threshold
  FROM objs
), classified AS (
  SELECT rule_id, "partition", "offset", "timestamp",
    CASE WHEN tomb THEN 'delete'
         WHEN json_type(obj, '$.metric_name') = 'VARCHAR' AND json_extract_string(obj, '$.metric_name') <> ''
              AND threshold IS NOT NULL THEN 'version'
         ELSE 'ignored' END AS kind,
    json_extract_string(obj, '$.metric_name') AS metric_name, threshold,
    json_extract_string(obj, '$.discord_webhook_url') AS webhook_url,
    CASE WHEN json_extract_string(obj, '$.operator') = '<' THEN '<' ELSE '>' END AS operator,
    CASE WHEN json_type(obj, '$.tags') = 'OBJECT' THEN CAST(json_extract(obj, '$.tags') AS MAP(VARCHAR, VARCHAR))
         ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END AS tags,
    COALESCE(TRY_CAST(json_extract(obj, '$.cooldown_seconds') AS BIGINT), 0) AS cooldown_seconds,
    COALESCE(json_extract_string(obj, '$.type'), 'instantaneous') AS type,
    TRY_CAST(json_extract(obj, '$.window_duration_seconds') AS BIGINT) AS window_duration_seconds,
    COALESCE(TRY_CAST(json_extract(obj, '$.crossing') AS BOOLEAN), false) AS crossing
  FROM typed
), counting AS (SELECT * FROM classified WHERE kind <> 'ignored'),
rules AS (
  SELECT rule_id, metric_name, threshold, webhook_url, operator, tags, cooldown_seconds, type,
         window_duration_seconds, crossing, "timestamp" AS updated_at
  FROM counting QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY "offset" DESC) = 1 AND kind = 'version'
)"""

_POINTS = """
decoded AS (
  SELECT "partition", "offset", decode(key) AS metric_name, "timestamp" AS ts,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS body
  FROM metric_log
), bodies AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM decoded
), valued AS (
  SELECT "partition", "offset", metric_name, ts,
    CASE WHEN json_type(obj, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(obj, '$.value') AS DOUBLE)
         WHEN json_type(obj, '$.value') = 'VARCHAR'
           THEN TRY_CAST(json_extract_string(obj, '$.value') AS DOUBLE) END AS raw_value,
    CASE WHEN json_type(obj, '$.tags') = 'OBJECT' THEN CAST(json_extract(obj, '$.tags') AS MAP(VARCHAR, VARCHAR))
         ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END AS tags
  FROM bodies
), all_points AS (
  SELECT "partition", "offset", metric_name, CASE WHEN isfinite(raw_value) THEN raw_value END AS value,
         ts, tags FROM valued
), points AS (SELECT * FROM all_points WHERE value IS NOT NULL)"""

_MATCHED = """
matched AS (
  SELECT r.rule_id, p."partition", p."offset", p.metric_name, p.value, p.ts, p.tags,
         r.threshold, r.operator, r.crossing, r.cooldown_seconds, r.type, r.window_duration_seconds,
         epoch_us(p.ts) AS us
  FROM points p JOIN rules r USING (metric_name)
  WHERE len(list_filter(map_entries(r.tags), lambda e: p.tags[e.key] IS NOT DISTINCT FROM e.value
                                                      AND p.tags[e.key] IS NOT NULL)) = cardinality(r.tags)
)"""


def _passes(v: str) -> str:
    return f"(CASE WHEN operator = '<' THEN {v} < threshold ELSE {v} > threshold END)"


_ALARM_SELECT = "rule_id, \"partition\", \"offset\", metric_name, value AS metric_value, threshold, ts"

RULES_CURRENT_SQL = f"WITH {_RULE_RECORDS} SELECT * FROM rules"

RULES_VIEW_STREAM_SQL = f"""
WITH {_RULE_RECORDS}
SELECT rule_id, metric_name, threshold, webhook_url, operator, updated_at FROM rules
"""

RULES_BY_METRIC_SQL = f"""
WITH {_RULE_RECORDS}
SELECT metric_name, list_sort(list(rule_id)) AS rule_ids, COUNT(*) AS rules FROM rules GROUP BY 1
"""

RULE_VERSIONS_TIMELINE_SQL = f"""
WITH {_RULE_RECORDS}, timeline AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY rule_id ORDER BY "offset") AS valid_to FROM counting
)
SELECT rule_id, "offset", metric_name, threshold, operator, "timestamp" AS valid_from, valid_to
FROM timeline WHERE kind = 'version'
"""

RULE_LOG_COMPACT_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM rule_log
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1
"""

_VALIDATED = f"""
{_RULE_RECORDS}, first AS (
  SELECT * FROM rule_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), req AS (
  SELECT request_id, method, received_at, CASE WHEN method = 'POST' THEN request_id ELSE rule_id END AS rule_id,
         CASE WHEN method IN ('POST', 'PUT') AND body IS NOT NULL AND json_valid(body)
                   AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM first
), outcome AS (
  SELECT request_id, method, received_at, rule_id, obj,
    CASE WHEN method IN ('POST', 'PUT') AND obj IS NULL THEN 'bad_json'
         WHEN method IN ('POST', 'PUT') AND NOT (COALESCE(json_type(obj, '$.metric_name'), '') = 'VARCHAR'
              AND json_extract_string(obj, '$.metric_name') <> '') THEN 'missing_metric_name'
         WHEN method IN ('POST', 'PUT') AND NOT COALESCE(
              json_type(obj, '$.threshold') IN ('BIGINT', 'UBIGINT')
              OR (json_type(obj, '$.threshold') = 'DOUBLE'
                  AND CAST(json_extract(obj, '$.threshold') AS DOUBLE) = floor(CAST(json_extract(obj, '$.threshold') AS DOUBLE)))
              OR (json_type(obj, '$.threshold') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(obj, '$.threshold'), '[+-]?[0-9]+')), false)
              THEN 'bad_threshold'
         WHEN method IN ('POST', 'PUT') AND COALESCE(json_extract_string(obj, '$.discord_webhook_url'), '') = ''
              THEN 'missing_webhook_url'
         WHEN method IN ('POST', 'PUT') AND COALESCE(json_type(obj, '$.operator'), 'NULL') <> 'NULL'
              AND NOT (json_type(obj, '$.operator') = 'VARCHAR' AND json_extract_string(obj, '$.operator') IN ('>', '<'))
              THEN 'bad_operator'
         WHEN method IN ('PUT', 'DELETE') AND (rule_id IS NULL OR rule_id NOT IN (SELECT rule_id FROM rules))
              THEN 'unknown_rule'
    END AS error
  FROM req
)"""

RULE_REQUESTS_VALIDATE_SQL = f"""
WITH {_VALIDATED}
SELECT request_id, method, rule_id, error IS NULL AS ok, error FROM outcome
"""

RULE_CHANGES_APPLY_SQL = f"""
WITH {_VALIDATED}
SELECT request_id, rule_id, received_at, method = 'DELETE' AS deleted,
       json_extract_string(obj, '$.metric_name') AS metric_name,
       CASE WHEN json_type(obj, '$.threshold') = 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.threshold') AS DOUBLE)
            ELSE CAST(json_extract(obj, '$.threshold') AS DOUBLE) END AS threshold
FROM outcome WHERE error IS NULL
"""

METRIC_LOG_DECODE_SQL = f"""
WITH {_POINTS}
SELECT "partition", "offset", metric_name, value, ts, tags, value IS NOT NULL AS valid FROM all_points
"""

METRIC_LATEST_VALUES_SQL = f"""
WITH {_POINTS}
SELECT metric_name, tags['machine_id'] AS machine_id,
       arg_max(value, row(ts, "partition", "offset")) AS value, max(ts) AS ts
FROM points GROUP BY 1, 2
"""

METRIC_RETRIES_DEDUP_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM metric_log
QUALIFY row_number() OVER (PARTITION BY key, value, "timestamp" ORDER BY "partition", "offset") = 1
"""

METRIC_LATENESS_REPORT_SQL = """
WITH clocked AS (
  SELECT decode(key) AS metric_name, "partition", epoch_us("timestamp") AS us,
         max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM metric_log
)
SELECT metric_name, "partition", COUNT(*) AS records, COUNT(*) FILTER (WHERE clock > us) AS late_records,
       COALESCE(max(CASE WHEN clock > us THEN clock - us END), 0) / 1000000.0 AS max_lateness_seconds
FROM clocked GROUP BY 1, 2
"""

METRIC_WINDOW_STATS_SQL = f"""
WITH {_POINTS}
SELECT metric_name, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, COUNT(*) AS points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM points GROUP BY 1, 2
"""

ALARMS_THRESHOLD_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}
SELECT r.rule_id, p."partition", p."offset", p.metric_name, p.value AS metric_value, r.threshold, p.ts
FROM points p JOIN rules r USING (metric_name) WHERE r.operator = '>' AND p.value > r.threshold
"""

def _number_text(v: str) -> str:
    return f"(CASE WHEN {v} = floor({v}) THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) ELSE CAST({v} AS VARCHAR) END)"


ALARM_PAYLOADS_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}
SELECT r.rule_id, p."partition", p."offset", r.webhook_url AS url,
       CAST(json_object(
         'content', '**Alarm triggered for rule ' || r.rule_id || '!**',
         'embeds', json_array(json_object(
           'title', 'Alarm Triggered',
           'description', 'The metric **' || p.metric_name || '** exceeded the threshold!',
           'color', 16711680,
           'fields', json_array(
             json_object('name', 'Rule ID', 'value', r.rule_id, 'inline', true),
             json_object('name', 'Metric Name', 'value', p.metric_name, 'inline', true),
             json_object('name', 'Metric Value', 'value', {_number_text("p.value")}, 'inline', true),
             json_object('name', 'Threshold', 'value', {_number_text("r.threshold")}, 'inline', true)))))
       AS VARCHAR) AS payload
FROM points p JOIN rules r USING (metric_name) WHERE r.operator = '>' AND p.value > r.threshold
"""

ALARM_DELIVERY_SUMMARY_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}
SELECT r.rule_id, CAST(p.ts AS DATE) AS day, COUNT(*) AS attempted, CAST(0 AS BIGINT) AS delivered,
       COUNT(*) AS failed
FROM points p JOIN rules r USING (metric_name) WHERE r.operator = '>' AND p.value > r.threshold
GROUP BY 1, 2
"""

ALARMS_ASOF_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, versions AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY rule_id ORDER BY "offset") AS valid_to FROM counting
)
SELECT v.rule_id, p."partition", p."offset", p.metric_name, p.value AS metric_value, v.threshold, p.ts
FROM points p JOIN versions v USING (metric_name)
WHERE v.kind = 'version' AND v.operator = '>' AND v."timestamp" <= p.ts
  AND (v.valid_to IS NULL OR p.ts < v.valid_to) AND p.value > v.threshold
"""

ALARMS_OPERATOR_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}
SELECT r.rule_id, p."partition", p."offset", p.metric_name, p.value AS metric_value, r.threshold, p.ts
FROM points p JOIN rules r USING (metric_name)
WHERE CASE WHEN r.operator = '<' THEN p.value < r.threshold ELSE p.value > r.threshold END
"""

ALARMS_TAGGED_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, {_MATCHED}
SELECT {_ALARM_SELECT}, tags FROM matched WHERE {_passes("value")}
"""

ALARMS_CROSSING_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, {_MATCHED}, kept AS (
  SELECT *, {_passes("value")} AS breach FROM matched WHERE crossing AND value <> threshold
), flagged AS (
  SELECT *, lag(breach) OVER (PARTITION BY rule_id ORDER BY ts, "partition", "offset") AS prev FROM kept
)
SELECT {_ALARM_SELECT} FROM flagged WHERE breach AND NOT COALESCE(prev, false)
"""

_MEANS = """
means AS (
  SELECT m.rule_id, m."partition", m."offset", m.metric_name, m.ts, m.threshold, m.operator, m.crossing,
         m.cooldown_seconds, m.us, avg(q.value) AS tested
  FROM matched m JOIN matched q
    ON q.rule_id = m.rule_id AND q.us > m.us - m.window_duration_seconds * 1000000 AND q.us <= m.us
  WHERE m.type = 'window_average' AND m.window_duration_seconds IS NOT NULL
  GROUP BY ALL
)"""

ALARMS_WINDOW_TUMBLING_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, {_MATCHED}, fixed AS (
  SELECT rule_id, threshold, operator, window_duration_seconds * 1000000 AS width,
         us - us % (window_duration_seconds * 1000000) AS start_us, value
  FROM matched WHERE type = 'window_average' AND window_duration_seconds IS NOT NULL
)
SELECT rule_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + width) AS window_end,
       COUNT(*) AS points, avg(value) AS mean, threshold
FROM fixed GROUP BY rule_id, threshold, operator, start_us, width
HAVING CASE WHEN operator = '<' THEN avg(value) < threshold ELSE avg(value) > threshold END
"""

ALARM_SERVICE_STREAM_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, {_MATCHED}
SELECT {_ALARM_SELECT} FROM matched WHERE {_passes("value")}
"""

ALARMS_WINDOW_AVERAGE_SQL = f"""
WITH {_RULE_RECORDS}, {_POINTS}, {_MATCHED}, {_MEANS}
SELECT rule_id, "partition", "offset", metric_name, tested AS metric_value, threshold, ts
FROM means WHERE {_passes("tested")}
"""

# Cooldown as a walk along "next breach at least c seconds later" pointers.
_COOLDOWN_WALK = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY us, "partition", "offset") AS rn FROM candidates
), nexts AS (
  SELECT a.rule_id, a.rn, min(b.rn) AS next_rn
  FROM numbered a LEFT JOIN numbered b
    ON b.rule_id = a.rule_id AND b.us >= a.us + a.cooldown_seconds * 1000000 AND b.rn > a.rn
  GROUP BY a.rule_id, a.rn
), walk AS (
  SELECT rule_id, CAST(1 AS BIGINT) AS rn FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.rule_id, n.next_rn FROM walk w JOIN nexts n ON n.rule_id = w.rule_id AND n.rn = w.rn
  WHERE n.next_rn IS NOT NULL
), cooled AS (SELECT numbered.* FROM numbered JOIN walk USING (rule_id, rn))"""

ALARMS_COOLDOWN_SQL = f"""
WITH RECURSIVE {_RULE_RECORDS}, {_POINTS}, {_MATCHED}, candidates AS (
  SELECT *, value AS tested FROM matched WHERE cooldown_seconds > 0 AND {_passes("value")}
), {_COOLDOWN_WALK}
SELECT rule_id, "partition", "offset", metric_name, tested AS metric_value, threshold, ts FROM cooled
"""

_ALL_MODES = f"""
{_RULE_RECORDS}, {_POINTS}, {_MATCHED}, {_MEANS}, tested AS (
  SELECT rule_id, "partition", "offset", metric_name, ts, threshold, operator, crossing, cooldown_seconds, us,
         value AS tested
  FROM matched WHERE type <> 'window_average'
  UNION ALL
  SELECT rule_id, "partition", "offset", metric_name, ts, threshold, operator, crossing, cooldown_seconds, us,
         tested
  FROM means
), crossing_kept AS (
  SELECT *, {_passes("tested")} AS breach FROM tested WHERE crossing AND tested <> threshold
), crossing_entries AS (
  SELECT * EXCLUDE (breach, prev) FROM (
    SELECT *, lag(breach) OVER (PARTITION BY rule_id ORDER BY ts, "partition", "offset") AS prev FROM crossing_kept
  ) WHERE breach AND NOT COALESCE(prev, false)
), counted AS (
  SELECT * FROM tested WHERE NOT crossing AND {_passes("tested")}
  UNION ALL
  SELECT * FROM crossing_entries
), candidates AS (SELECT * FROM counted WHERE cooldown_seconds > 0), {_COOLDOWN_WALK},
all_alarms AS (
  SELECT rule_id, "partition", "offset", metric_name, tested AS metric_value, threshold, ts
  FROM counted WHERE cooldown_seconds <= 0
  UNION ALL
  SELECT rule_id, "partition", "offset", metric_name, tested AS metric_value, threshold, ts FROM cooled
)"""

ALARMS_ALL_MODES_SQL = f"WITH RECURSIVE {_ALL_MODES} SELECT * FROM all_alarms"

ALARM_COUNTS_BY_RULE_DAY_SQL = f"""
WITH RECURSIVE {_ALL_MODES}
SELECT rule_id, CAST(ts AS DATE) AS day, COUNT(*) AS alarms, min(ts) AS first_ts, max(ts) AS last_ts,
       max(metric_value) AS max_value
FROM all_alarms GROUP BY 1, 2
"""

MACHINE_SILENCES_SQL = f"""
WITH {_POINTS}, signs AS (
  SELECT ts, CASE WHEN cardinality(p.tags) = 0 AND obj IS NOT NULL
                   AND regexp_full_match(p.metric_name, '(?s).+-[0-9]+')
                  THEN regexp_extract(p.metric_name, '[0-9]+$') ELSE p.tags['machine_id'] END AS machine_id
  FROM all_points p JOIN (SELECT "partition", "offset", obj FROM bodies) USING ("partition", "offset")
), steps AS (
  SELECT machine_id, ts AS silent_from, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS silent_to
  FROM signs WHERE machine_id IS NOT NULL
)
SELECT * FROM steps
WHERE COALESCE(silent_to, (SELECT max("timestamp") FROM metric_log)) - silent_from > INTERVAL 1 HOUR
"""
