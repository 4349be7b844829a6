"""The rules log as a changelog: the live view, version history, compaction,
and validation and application of rule-service requests.

Records of one key are ordered by offset (a key stays in one log partition).
A null body deletes the key; a body counts only when it is a JSON object with a
non-empty string ``metric_name`` and a numeric ``threshold``; anything else is
ignored. Latest-per-key is a ``max_by`` aggregate, which combines map-side, so
a key with a long history never gathers its records in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import broadcast_if_small
from tessera.sources.rule_log import (
    RULE_COLUMNS,
    rule_log_records,
    threshold_value,
    metric_name_ok,
    whole_threshold_ok,
    with_variant_body,
    json_type_at,
    json_value_at,
)

LOG_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]
RULE_FIELD_NAMES = RULE_COLUMNS[1:]


def changelog_latest(log: DataFrame, key: str, seq: str, deleted: str) -> DataFrame:
    """Live rows of a changelog: the last record (greatest ``seq``) of every
    ``key``, dropped when that record is a delete (``deleted`` true). The
    latest record is chosen before deletes are dropped, so a delete hides
    every earlier version, and a delete of an unknown key does nothing."""
    cols = [c for c in log.columns if c != key]
    last = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_r"))
    return last.where(~F.col(f"_r.{deleted}")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def counting_records(log: DataFrame) -> DataFrame:
    """Deletes and valid versions, with their typed fields."""
    return rule_log_records(log).where(F.col("kind") != "ignored")


def rules_current(log: DataFrame) -> DataFrame:
    """One row per live rule: the rule columns plus ``updated_at``."""
    recs = counting_records(log)
    last = recs.groupBy("rule_id").agg(
        F.max_by(F.struct("kind", "timestamp", *RULE_FIELD_NAMES), F.col("offset")).alias("r")
    )
    return last.where(F.col("r.kind") == "version").select(
        "rule_id", *[F.col(f"r.{c}").alias(c) for c in RULE_FIELD_NAMES],
        F.col("r.timestamp").alias("updated_at"),
    )


def rules_by_metric(rules: DataFrame) -> DataFrame:
    """``metric_name, rule_ids`` (ascending), ``rules`` for every metric with a
    live rule."""
    return rules.groupBy("metric_name").agg(
        F.array_sort(F.collect_list("rule_id")).alias("rule_ids"),
        F.count(F.lit(1)).alias("rules"),
    )


def rule_versions_timeline(log: DataFrame) -> DataFrame:
    """Validity interval of every rule version: ``rule_id, offset,
    metric_name, threshold, operator, valid_from, valid_to`` (null when still
    live). The history of one rule is short, so the window per rule is cheap."""
    recs = counting_records(log)
    w = Window.partitionBy("rule_id").orderBy("offset")
    return (
        recs.withColumn("valid_to", F.lead("timestamp").over(w))
        .where(F.col("kind") == "version")
        .select("rule_id", "offset", "metric_name", "threshold", "operator",
                F.col("timestamp").alias("valid_from"), "valid_to")
    )


def rule_log_compact(log: DataFrame) -> DataFrame:
    """The last record of every key, all five columns unchanged."""
    last = log.groupBy("key").agg(F.max_by(F.struct(*LOG_COLUMNS), F.col("offset")).alias("r"))
    return last.select(*[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS])


BODY_METHODS = ("POST", "PUT")
ID_METHODS = ("PUT", "DELETE")


def validate_requests(requests: DataFrame, live_rules: DataFrame) -> DataFrame:
    """Outcome of each distinct request: ``request_id, method, rule_id,
    received_at, body, ok, error``.

    Retries (later copies of a request id) are ignored. ``error`` is the
    first failing check: bad_json, missing_metric_name, bad_threshold,
    missing_webhook_url, bad_operator, unknown_rule (PUT or DELETE of an id
    that is not live).
    """
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "method", "rule_id", "body"), F.col("received_at")).alias("r")
    ).select("request_id", "r.*")
    first = first.withColumn(
        "rule_id", F.when(F.col("method") == "POST", F.col("request_id")).otherwise(F.col("rule_id"))
    )
    live = broadcast_if_small(live_rules.select("rule_id", F.lit(True).alias("_live")))
    parsed = with_variant_body(first, F.col("body")).join(live, "rule_id", "left")
    has_body = F.col("method").isin(*BODY_METHODS)
    webhook = json_value_at("$.discord_webhook_url", "string")
    op_type = json_type_at("$.operator")
    op_present = op_type.isNotNull() & (op_type != "VOID")
    op_ok = (op_type == "STRING") & json_value_at("$.operator", "string").isin(">", "<")
    error = (
        F.when(has_body & ~F.col("_is_object"), F.lit("bad_json"))
        .when(has_body & ~metric_name_ok(), F.lit("missing_metric_name"))
        .when(has_body & ~whole_threshold_ok(), F.lit("bad_threshold"))
        .when(has_body & (webhook.isNull() | (webhook == "")), F.lit("missing_webhook_url"))
        .when(has_body & op_present & ~F.coalesce(op_ok, F.lit(False)), F.lit("bad_operator"))
        .when(F.col("method").isin(*ID_METHODS) & F.col("_live").isNull(), F.lit("unknown_rule"))
    )
    return parsed.select(
        "request_id", "method", "rule_id", "received_at", "body",
        error.isNull().alias("ok"), error.alias("error"),
        F.when(has_body & error.isNull(), threshold_value()).alias("threshold"),
        F.when(has_body & error.isNull(), json_value_at("$.metric_name", "string")).alias("metric_name"),
    )


def _body_with_id(body: str, rule_id: str) -> F.Column:
    """The JSON object text in column ``body`` with ``"id"`` set to column
    ``rule_id``, replacing any ``id`` the body carried. Values keep their JSON
    types."""
    members = F.from_json(F.col(body), "map<string,variant>")
    id_value = F.expr(f"variant_get(parse_json(to_json(array({rule_id}))), '$[0]', 'variant')")
    return F.to_json(F.map_concat(
        F.map_filter(members, lambda k, v: k != "id"), F.create_map(F.lit("id"), id_value)
    ))


def change_records(accepted: DataFrame, log: DataFrame, partitions: int = 3) -> DataFrame:
    """Keyed log records for accepted requests, in ``received_at`` order.

    A key keeps the partition it already has in ``log``; a new key goes to the
    partition its hash selects. Offsets continue each partition's sequence.
    """
    known = log.groupBy(F.col("key").cast("string").alias("rule_id")).agg(F.min("partition").alias("_p"))
    heads = log.groupBy("partition").agg(F.max("offset").alias("_head"))
    recs = accepted.join(broadcast_if_small(known), "rule_id", "left").withColumn(
        "partition",
        F.coalesce(F.col("_p"), F.pmod(F.xxhash64("rule_id"), F.lit(partitions)).cast("int")),
    )
    w = Window.partitionBy("partition").orderBy("received_at", "request_id")
    value = F.when(F.col("method") == "DELETE", F.lit(None).cast("string")).otherwise(
        _body_with_id("body", "rule_id")
    )
    return (
        recs.join(F.broadcast(heads), "partition", "left")
        .withColumn("offset", F.coalesce("_head", F.lit(-1).cast("long")) + F.row_number().over(w))
        .select(
            "request_id", "rule_id", "received_at", "method", "metric_name", "threshold",
            F.col("rule_id").cast("binary").alias("key"),
            value.cast("binary").alias("value"),
            "partition", "offset", F.col("received_at").alias("timestamp"),
        )
    )
