"""Rule bodies from the rules log and from rule-service requests.

Bodies are parsed as Variant so that JSON types can be checked (a metric name
must be a JSON string, a threshold a number or a numeric string), which a typed
``from_json`` cannot tell apart once it has coerced a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import finite_decimal

RULE_COLUMNS = [
    "rule_id", "metric_name", "threshold", "webhook_url", "operator", "tags",
    "cooldown_seconds", "type", "window_duration_seconds", "crossing",
]

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_type_at(path: str, v: str = "_v") -> Column:
    """JSON type name of the value at ``path`` inside Variant column ``v``."""
    return F.expr(f"schema_of_variant(try_variant_get({v}, '{path}', 'variant'))")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def json_value_at(path: str, type_name: str, v: str = "_v") -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{type_name}')")


def with_variant_body(df: DataFrame, body: Column) -> DataFrame:
    """Adds ``_v`` (the parsed body, null when not valid JSON) and
    ``_is_object``. Of a repeated key the last value counts, for which the
    session's Variant parser is told to accept such bodies."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("_v", F.try_parse_json(body)).withColumn(
        "_is_object", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    )


def metric_name_ok() -> Column:
    t = json_type_at("$.metric_name")
    name = json_value_at("$.metric_name", "string")
    return F.coalesce((t == "STRING") & (name != ""), F.lit(False))


def threshold_value() -> Column:
    """The threshold as a double when it is a JSON number or a string holding a
    finite number; null otherwise."""
    t = json_type_at("$.threshold")
    as_number = json_value_at("$.threshold", "double")
    finite_text = finite_decimal(json_value_at("$.threshold", "string"))
    return F.when(_is_number_type(t), as_number).when(t == "STRING", finite_text)


def whole_threshold_ok() -> Column:
    """True for a whole JSON number or a string of an optional sign and digits."""
    t = json_type_at("$.threshold")
    num = json_value_at("$.threshold", "double")
    text = json_value_at("$.threshold", "string")
    return F.coalesce(
        F.when(_is_number_type(t), num == F.floor(num))
        .when(t == "STRING", text.rlike(r"^[+-]?[0-9]+$"))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def rule_fields() -> dict[str, Column]:
    """Typed rule columns, with defaults, from ``_v``, by output name."""
    tags_all_strings = F.forall(
        F.map_values(json_value_at("$.tags", "map<string,variant>")),
        lambda tag: F.schema_of_variant(tag) == "STRING",
    )
    tags = F.when(
        F.coalesce(tags_all_strings, F.lit(False)), json_value_at("$.tags", "map<string,string>")
    )
    return {
        "metric_name": json_value_at("$.metric_name", "string"),
        "threshold": threshold_value(),
        "webhook_url": json_value_at("$.discord_webhook_url", "string"),
        "operator": F.when(json_value_at("$.operator", "string") == "<", F.lit("<")).otherwise(F.lit(">")),
        "tags": F.coalesce(tags, F.create_map().cast("map<string,string>")),
        "cooldown_seconds": F.coalesce(json_value_at("$.cooldown_seconds", "bigint"), F.lit(0).cast("bigint")),
        "type": F.coalesce(json_value_at("$.type", "string"), F.lit("instantaneous")),
        "window_duration_seconds": json_value_at("$.window_duration_seconds", "bigint"),
        "crossing": F.coalesce(json_value_at("$.crossing", "boolean"), F.lit(False)),
    }


def rule_log_records(log: DataFrame) -> DataFrame:
    """Every rules-log record classified.

    ``kind`` is ``'delete'`` for a null body, ``'version'`` for a body that is
    a JSON object with a non-empty string metric name and a numeric threshold,
    and ``'ignored'`` for anything else. Versions carry the typed rule fields.
    """
    base = log.select(
        F.col("key").cast("string").alias("rule_id"),
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias("_tombstone"),
        F.col("value").cast("string").alias("_body"),
    )
    parsed = with_variant_body(base, F.col("_body"))
    valid = F.col("_is_object") & metric_name_ok() & threshold_value().isNotNull()
    kind = (
        F.when(F.col("_tombstone"), F.lit("delete"))
        .when(valid, F.lit("version"))
        .otherwise(F.lit("ignored"))
    )
    typed = parsed.withColumn("_kind", kind)
    versions_only = [
        F.when(F.col("_kind") == "version", c).alias(name) for name, c in rule_fields().items()
    ]
    return typed.select(
        "rule_id", "partition", "offset", "timestamp", F.col("_kind").alias("kind"),
        *versions_only,
    )
