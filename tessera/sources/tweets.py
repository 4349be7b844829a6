"""Tweet dump lines to flat tweet rows.

A dump holds one JSON object per line. Parsing reads each line against a fixed
nested schema, so fields that are absent, null or of the wrong type become null
without failing the job, and 64-bit ids are read as longs (never through a
double). ``timestamp_ms`` is read as text so that both ``123`` and ``"123"`` are
accepted, then cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_blank, with_json_object

# Texts are read as Variant, which keeps a value's JSON type: a number or object
# where a text belongs is null, not its digits or source.
USER = "struct<id:bigint,name:variant>"
RAW_TWEET_SCHEMA = (
    "id bigint, text variant, lang variant, timestamp_ms string, "
    f"user {USER}, retweeted_status struct<id:bigint,text:variant,user:{USER}>"
)

# Flat field -> expression over the parsed struct ``t``.
_FLAT_FIELDS: dict[str, str] = {
    "tweet_id": "t.id",
    "text": "t.text",
    "user_id": "t.user.id",
    "user_name": "t.user.name",
    "language": "t.lang",
    "timestamp_ms": "t.timestamp_ms",
    "retweeted_id": "t.retweeted_status.id",
    "retweeted_user_id": "t.retweeted_status.user.id",
    "retweeted_user_name": "t.retweeted_status.user.name",
    "retweeted_text": "t.retweeted_status.text",
}

FLAT_COLUMNS = [
    "tweet_id", "text", "user_id", "user_name", "language",
    "timestamp_ms", "retweeted_id", "retweeted_user_id",
]
ENRICHED_COLUMNS = FLAT_COLUMNS + ["retweeted_user_name", "retweeted_text"]


def _schema_for(fields: list[str]) -> str:
    """The narrowest raw schema that yields ``fields``; fewer fields parse faster."""
    top = set()
    for f in fields:
        path = _FLAT_FIELDS[f].split(".")[1:]
        top.add(path[0])
    parts = []
    for piece in RAW_TWEET_SCHEMA.split(", "):
        if piece.split(" ", 1)[0] in top:
            parts.append(piece)
    return ", ".join(parts)


def _string(raw: Column) -> Column:
    return F.when(F.schema_of_variant(raw) == "STRING", F.variant_get(raw, "$", "string"))


def _flat(field: str) -> Column:
    """A flat field from the parsed struct ``t``."""
    raw = F.expr(_FLAT_FIELDS[field])
    if field == "timestamp_ms":
        return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))
    return raw if field.endswith("_id") else _string(raw)


def parse_tweets(lines: DataFrame, fields: list[str] | None = None, value: str = "value") -> DataFrame:
    """Flat tweets from dump lines, one row per line that is a JSON object.

    Blank lines and lines that are not one whole JSON object give no row; use
    :func:`classify_tweet_lines` where such lines must be set aside. ``fields``
    narrows the parse to the flat columns a job needs.
    """
    fields = fields or FLAT_COLUMNS
    parsed = with_json_object(lines.select(value), F.col(value), _schema_for(fields), "t")
    return parsed.where("t is not null").select(*[_flat(f).alias(f) for f in fields])


def classify_tweet_lines(lines: DataFrame, fields: list[str] | None = None, value: str = "value") -> DataFrame:
    """Every non-blank line once, parsed: the flat ``fields``, ``line`` (the
    text of a line that is not a JSON object, else null) and ``status``
    (``'ok'`` or ``'quarantined'``). One parse serves both outputs, which can
    then be written as folders of one table partitioned by ``status``."""
    fields = fields or ENRICHED_COLUMNS
    parsed = with_json_object(lines.where(~is_blank(value)).select(value), F.col(value),
                              _schema_for(fields), "t")
    good = F.col("t").isNotNull()
    return parsed.select(
        *[_flat(f).alias(f) for f in fields],
        F.when(~good, F.col(value)).alias("line"),
        F.when(good, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
    )


def split_tweet_lines(lines: DataFrame, fields: list[str] | None = None,
                      value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(flat tweets, quarantined lines) from :func:`classify_tweet_lines`."""
    fields = fields or ENRICHED_COLUMNS
    lines = classify_tweet_lines(lines, fields, value)
    return lines.where("status = 'ok'").select(*fields), lines.where("status != 'ok'").select("line")


def language_of_line(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per JSON-object line: ``language`` = its top-level ``lang``, or
    ``'unknown'`` when the key is absent. Blank, invalid and non-object lines
    give no row. Null or empty languages are kept for the caller to judge."""
    parsed = with_json_object(lines.select(value), F.col(value), "lang variant", "t")
    has_key = F.col("t.lang").isNotNull()  # a null in the line is a Variant null
    return parsed.where("t is not null").select(
        F.when(has_key, _string(F.col("t.lang"))).otherwise(F.lit("unknown")).alias("language"),
        has_key.alias("has_key"),
    )
