"""Threshold alarms: metric points matched against rules.

Rules are a small dimension (one row per live rule), so matching is a
broadcast hash join on the metric name, and one tag where a rule has tags,
followed by the rule's predicates. Where each breach is an alarm, rules lie in bands
of neighbouring thresholds, so a point is compared with few rules that it does not breach.

Rule modes that depend on order (crossing) or on neighbours (window average)
need sorted points. Many rules look at the same points with other thresholds,
so points are shuffled once per source (metric and tags), never
once per rule: what a threshold needs to know of earlier points is worked out
without it, and rules are joined last. Series are cut into time buckets, so a busy
metric does not land in a single task. Cooldown is a greedy
chain. Where all options are combined, sorted points stream past all rules of
their series, which keep their own state. For cooldown alone, breaches are cut
into independent runs at every gap of at least the cooldown,
short runs stream through one sorted pass, and long runs are evaluated by
pointer doubling (:mod:`tessera.operators.cooldown`).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import shortest_decimal
from tessera.functions.timeutil import utc_date
from tessera.operators.common import broadcast_if_small, is_small, materialize
from tessera.operators.cooldown import chain_alarms
from tessera.session import new_run_dir

# Functions of this module run in Python workers; shipping them by value means
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALARM_COLUMNS = ["rule_id", "partition", "offset", "metric_name", "metric_value", "threshold", "ts"]
MICROS = 1_000_000
NEVER = -(1 << 62)  # microseconds before any point
# Width of the time buckets that split one rule's history across tasks.
BUCKET_SECONDS = 3600
# The same for trailing means, where each bucket is one call of a Python function.
MEANS_SECONDS = 6 * 3600
# Rules of one metric and tag with neighbouring thresholds that points meet together.
BAND_RULES = 64


def tags_contained(rule_tags: Column, point_tags: Column) -> Column:
    """True when every tag of the rule is in the point's tags with an equal
    value; a rule without tags matches every point."""
    return F.forall(
        F.map_entries(rule_tags),
        lambda e: F.coalesce(F.try_element_at(point_tags, e["key"]) == e["value"], F.lit(False)),
    )


def passes(value: Column, threshold: Column, operator: Column) -> Column:
    """Strict comparison by the rule's operator ('<' or '>')."""
    return F.when(operator == "<", value < threshold).otherwise(value > threshold)


def _tag_text(tag: Column) -> Column:
    return F.concat_ws("=", tag["key"], tag["value"])


def _looked_up_by(rule_tags: Column) -> Column:
    """The tag by which a rule is looked up; empty for a rule without tags."""
    return F.coalesce(F.get(F.transform(F.map_entries(rule_tags), _tag_text), F.lit(0)), F.lit(""))


def _with_each_tag(points: DataFrame) -> DataFrame:
    """``points`` once for each ``_tag`` by which their rules may be looked up."""
    own = F.array_distinct(F.concat(F.array(F.lit("")), F.transform(F.map_entries("tags"), _tag_text)))
    return points.withColumn("_tag", F.explode(own))


def match_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (point, rule) pair with equal metric name and the rule's tags
    contained in the point's.

    A rule with tags is looked up by one of them, so a point meets only the
    rules that share a tag with it, not all rules of its metric."""
    r = rules.withColumnRenamed("tags", "rule_tags").withColumn("_tag", _looked_up_by(F.col("rule_tags")))
    joined = _with_each_tag(points).join(broadcast_if_small(r), ["metric_name", "_tag"])
    return joined.where(tags_contained(F.col("rule_tags"), F.col("tags"))).drop("_tag")


def breached_rules(points: DataFrame, rules: DataFrame, use_tags: bool = True) -> DataFrame:
    """The pairs of :func:`match_rules` (with ``use_tags`` off: all of equal metric
    name) in which the point passes the rule's comparison.

    Rules that are looked up alike lie in bands of neighbouring thresholds. A point
    is compared with the loosest threshold of each band, and with single rules only
    in the bands that it breaches, so the work follows the breaches, not the product
    of points and rules."""
    r = rules.withColumnRenamed("tags", "rule_tags").withColumn(
        "_tag", _looked_up_by(F.col("rule_tags")) if use_tags else F.lit(""))
    keys = ["metric_name", "_tag", "operator"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("threshold"))
    own = [c for c in r.columns if c not in (*keys, "_tag")]
    bands = r.withColumn("_band", F.floor(place / F.lit(BAND_RULES))).groupBy(*keys, "_band").agg(
        F.when(F.col("operator") == "<", F.max("threshold")).otherwise(F.min("threshold")).alias("_loosest"),
        F.collect_list(F.struct(*own)).alias("_rules")).drop("_band")
    looking = _with_each_tag(points) if use_tags else points.withColumn("_tag", F.lit(""))
    met = looking.join(F.broadcast(bands) if is_small(rules) else bands, ["metric_name", "_tag"]).where(
        passes(F.col("value"), F.col("_loosest"), F.col("operator"))).drop("_tag", "_loosest")
    pairs = met.select(*[c for c in met.columns if c != "_rules"], F.inline("_rules")).where(
        passes(F.col("value"), F.col("threshold"), F.col("operator")))
    return pairs.where(tags_contained(F.col("rule_tags"), F.col("tags"))) if use_tags else pairs


def _alarm_rows(df: DataFrame, value_col: str = "value", extra: list[str] | None = None) -> DataFrame:
    return df.select(
        "rule_id", "partition", "offset", "metric_name",
        F.col(value_col).alias("metric_value"), "threshold", "ts", *(extra or []),
    )


def alarms_threshold(points: DataFrame, rules: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Points above the threshold of a live '>' rule on the same metric; tags
    and other options ignored."""
    return _alarm_rows(breached_rules(points, rules.where(F.col("operator") == ">"), use_tags=False), extra=extra)


def alarms_asof(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Points matched against the '>' rule versions valid at their time
    (``valid_from <= ts < valid_to``)."""
    v = versions.where(F.col("operator") == ">").select(
        "rule_id", "metric_name", "operator", "threshold", "valid_from", "valid_to"
    )
    return _alarm_rows(breached_rules(points, v, use_tags=False).where(
        (F.col("valid_from") <= F.col("ts"))
        & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    ))


def alarms_operator(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Points passing their rule's strict '<' or '>' comparison; tags ignored."""
    return _alarm_rows(breached_rules(points, rules, use_tags=False))


def alarms_tagged(points: DataFrame, rules: DataFrame) -> DataFrame:
    """:func:`alarms_operator` where the rule's tags must be among the point's
    tags; rows carry the point's ``tags``."""
    return _alarm_rows(breached_rules(points, rules), extra=["tags"])


def window_durations(rules: DataFrame) -> list[int]:
    """Distinct window lengths of window-average rules (one per distinct rule
    setting, so a handful)."""
    rows = (
        rules.where((F.col("type") == "window_average") & F.col("window_duration_seconds").isNotNull())
        .select("window_duration_seconds").distinct().collect()
    )
    return sorted(int(r[0]) for r in rows)


def with_series(rules: DataFrame, window: bool = True) -> DataFrame:
    """``rules`` with the values that each one tests: ``_source``, shared by rules
    with equal metric and tags, which look at the same points; ``_d``, the length
    in microseconds of the rule's trailing window (0: it tests the points
    themselves); and ``_series``, shared by rules with equal ``_source`` and ``_d``."""
    is_window = F.lit(window) & (F.col("type") == "window_average") & F.col("window_duration_seconds").isNotNull()
    d = F.when(is_window, F.col("window_duration_seconds") * F.lit(MICROS)).otherwise(F.lit(0).cast("long"))
    return rules.withColumn("_d", d).withColumn(
        "_source", F.xxhash64("metric_name", F.array_sort(F.map_entries("tags")))).withColumn(
        "_series", F.xxhash64("_source", "_d"))


def match_sources(points: DataFrame, rules: DataFrame) -> DataFrame:
    """``points`` with every source of ``rules`` (see :func:`with_series`) that they
    belong to, once however many rules and window lengths look at it; ``_lengths``
    lists these lengths."""
    return match_rules(points, rules.groupBy("_source").agg(
        F.first("metric_name").alias("metric_name"), F.first("tags").alias("tags"),
        F.array_sort(F.collect_set("_d")).alias("_lengths")))


def series_points(points: DataFrame, rules: DataFrame) -> DataFrame:
    """The points of every source of ``rules``, with their time in microseconds."""
    return match_sources(points, rules).select(
        "_source", "_lengths", F.unix_micros("ts").alias("_us"), "partition", "offset", "value")


def series_values(points: DataFrame, rules: DataFrame) -> DataFrame:
    """The tested values of the series whose rules test the points themselves."""
    return series_points(points, rules).select(
        F.xxhash64("_source", F.lit(0).cast("long")).alias("_series"),
        "_us", "partition", "offset", F.col("value").alias("tested"))


def _range_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sums of ``values[first:last]``, put together from blocks of 1, 2, 4,
    ... values: nothing is subtracted, so no digits are lost."""
    block = values.astype(np.longdouble)
    total, at, size, step = np.zeros(len(first), np.longdouble), first.copy(), last - first, 1
    while step <= size.max(initial=0):
        taken = (size & step) > 0
        total[taken] += block[at[taken]]
        at[taken] += step
        block = block[:-step] + block[step:]
        step *= 2
    return total.astype(np.float64)


def means_of_lengths(us: np.ndarray, values: np.ndarray, lengths, own: np.ndarray) -> dict[str, np.ndarray]:
    """``_d, _at, tested``: for each window length, the trailing mean at each
    position of ``own``. ``us`` must be in ascending order."""
    last, means = np.searchsorted(us, us[own], side="right"), []
    for d in lengths:
        first = np.searchsorted(us, us[own] - d, side="right")
        means.append(_range_sums(values, first, last) / (last - first))
    return {"_d": np.repeat(np.asarray(lengths, np.int64), len(own)), "_at": np.tile(own, len(lengths)),
            "tested": np.concatenate(means)}


def _means(pdf: pd.DataFrame) -> pd.DataFrame:
    """Trailing means of one source in one time bucket; rows that are not the
    bucket's own only fill the windows."""
    order = np.argsort(pdf["_us"].to_numpy(), kind="stable")
    means = means_of_lengths(pdf["_us"].to_numpy()[order], pdf["value"].to_numpy()[order], pdf["_lengths"].iat[0],
                             np.flatnonzero(pdf["_own"].to_numpy()[order]))
    at = order[means["_at"]]
    return pd.DataFrame({"_source": pdf["_source"].to_numpy()[at], "_d": means["_d"],
                         **{c: pdf[c].to_numpy()[at] for c in ("_us", "partition", "offset")},
                         "tested": means["tested"]})


def trailing_means(rows: DataFrame) -> DataFrame:
    """``tested``: at each point of a source, the mean over ``(ts - d, ts]`` for
    each of its window lengths ``d``, as one series per length.

    A source is cut into time buckets of at least four windows and six hours;
    points that the next bucket's windows still cover are copied into it. All
    lengths are worked out from the same rows, so points move once for them."""
    longest = F.array_max("_lengths")
    width = F.greatest(longest * 4, F.lit(MEANS_SECONDS * MICROS))
    home = F.floor(F.col("_us") / width)
    needs_copy = F.col("_us") > (home + 1) * width - longest
    spread = rows.withColumn("_home", home).withColumn(
        "_b", F.explode(F.when(needs_copy, F.array(home, home + 1)).otherwise(F.array(home))))
    means = spread.select("_source", "_b", "_lengths", "_us", "partition", "offset", "value",
                          (F.col("_b") == F.col("_home")).alias("_own")).groupBy("_source", "_b").applyInPandas(
        _means, "_source long, _d long, _us long, partition int, offset long, tested double")
    return means.select(F.xxhash64("_source", "_d").alias("_series"), "_us", "partition", "offset", "tested")


def with_previous(rows: DataFrame) -> DataFrame:
    """Adds what any threshold needs to tell an entry into breach: ``_before``,
    the series' previous tested value, and ``_earlier``, the last one before it
    that differs from it. Where the previous value equals a threshold and is
    skipped, so are its equals, and ``_earlier`` is the one that counts.

    Both are found inside (series, time bucket); a bucket's first rows take
    them from a table with one row per bucket."""
    order = ["_us", "partition", "offset"]
    inside = Window.partitionBy("_series", "_b").orderBy(*order)
    rows = rows.withColumn("_b", F.floor(F.col("_us") / F.lit(BUCKET_SECONDS * MICROS)))
    rows = rows.withColumn("_lag", F.lag("tested").over(inside)).withColumn(
        "_left", F.when(F.col("_lag") != F.col("tested"), F.col("_lag")))
    at = F.struct(*order)
    buckets = rows.groupBy("_series", "_b").agg(
        F.min_by("tested", at).alias("_first"), F.max_by("tested", at).alias("_last"),
        F.max_by("_left", F.when(F.col("_left").isNotNull(), at)).alias("_last_left"))
    earlier = Window.partitionBy("_series").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_in", F.last("_last").over(earlier)).withColumn(
        "_in_left", F.when(F.col("_in") != F.col("_first"), F.col("_in")))
    buckets = buckets.withColumn("_carried", F.last(
        F.coalesce("_last_left", "_in_left"), ignorenulls=True).over(earlier))
    rows = rows.withColumn("_left", F.last("_left", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.join(buckets.select("_series", "_b", "_in", "_in_left", "_carried"), ["_series", "_b"]).select(
        "_series", *order, "tested", F.coalesce("_lag", "_in").alias("_before"),
        F.when(F.col("_lag").isNull(), F.col("_carried")).otherwise(
            F.coalesce("_left", "_in_left", "_carried")).alias("_earlier"))


def series_alarms(rows: DataFrame, rules: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Alarms of ``rules`` on the tested values of their series. Rules are
    joined last, so only alarms, not all points of every rule, are kept."""
    chosen = rules.select("_series", "rule_id", "metric_name", "threshold", "operator", "crossing", *(extra or []))
    joined = rows.join(broadcast_if_small(chosen), "_series")
    threshold, operator = F.col("threshold"), F.col("operator")
    counted = passes(F.col("tested"), threshold, operator)
    if "_before" in rows.columns:
        kept = F.when(F.col("_before") != threshold, F.col("_before")).otherwise(F.col("_earlier"))
        counted &= ~F.col("crossing") | ~F.coalesce(passes(kept, threshold, operator), F.lit(False))
    return _alarm_rows(joined.where(counted).withColumn("ts", F.timestamp_micros("_us")), "tested", extra)


def alarms_crossing(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Alarms of crossing rules: only entries into breach."""
    chosen = with_series(rules.where(F.col("crossing")), window=False)
    return series_alarms(with_previous(series_values(points, chosen)), chosen)


def alarms_window_average(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Alarms of window-average rules: the trailing mean over the rule's
    window passes the threshold; ``metric_value`` is the mean."""
    chosen = with_series(rules).where(F.col("_d") > 0)
    return series_alarms(trailing_means(series_points(points, chosen)), chosen)


def _cooldown_pass(batches):
    """Greedy cooldown over rows sorted by (rule, run, time): a row alarms when
    it starts a run or comes at least the cooldown after the rule's last
    alarm. State carries across the batches of one partition."""
    current, last = None, None
    for pdf in batches:
        keep = np.zeros(len(pdf), dtype=bool)
        rules = pdf["rule_id"].to_numpy()
        runs = pdf["_run"].to_numpy()
        times = pdf["_us"].to_numpy()
        waits = pdf["_cd_us"].to_numpy()
        for i in range(len(pdf)):
            if (rules[i], runs[i]) != current:
                current, last = (rules[i], runs[i]), None
            if last is None or times[i] - last >= waits[i]:
                keep[i] = True
                last = times[i]
        yield pdf[keep]


def cooldown_runs(candidates: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``_run``: the time of the first candidate of the rule's current
    run. A candidate at least the cooldown after the rule's previous candidate
    always alarms (the last alarm is no later than that previous candidate),
    so it starts a run whose alarms do not depend on anything before it.

    Rows are windowed per (rule, time bucket). Starts after a bucket's first
    row are decided inside the bucket; the first row and the run carried in
    from earlier buckets come from one small table with a row per bucket.
    """
    order = ["_us", "partition", "offset"]
    rows = candidates.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * MICROS)))
    inside = Window.partitionBy("rule_id", "_b").orderBy(*order)
    rows = rows.withColumn("_prev_in", F.lag("_us").over(inside))
    rows = rows.withColumn(
        "_inner", F.when(F.col("_us") - F.col("_prev_in") >= F.col("_cd_us"), F.col("_us"))
    )
    buckets = rows.groupBy("rule_id", "_b").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"),
        F.max("_inner").alias("_last_inner"), F.max("_cd_us").alias("_cd"),
    )
    earlier = Window.partitionBy("rule_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_last", F.max("_last_us").over(earlier))
    first_starts = F.col("_prev_last").isNull() | (F.col("_first_us") - F.col("_prev_last") >= F.col("_cd"))
    buckets = buckets.withColumn("_first_starts", first_starts).withColumn(
        "_bucket_run", F.coalesce(F.col("_last_inner"), F.when(first_starts, F.col("_first_us")))
    )
    buckets = buckets.withColumn("_prev_run", F.last("_bucket_run", ignorenulls=True).over(earlier))
    rows = rows.join(buckets.select("rule_id", "_b", "_first_starts", "_prev_run"), ["rule_id", "_b"])
    start = F.when(F.col("_prev_in").isNull(), F.when(F.col("_first_starts"), F.col("_us"))).otherwise(F.col("_inner"))
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run", F.coalesce(F.last(start, ignorenulls=True).over(upto), F.col("_prev_run")))
    return rows.drop("_b", "_prev_in", "_inner", "_first_starts", "_prev_run")


# Runs longer than this are evaluated by pointer doubling instead of one
# sequential pass in one task.
LONG_RUN = 1_000_000


def apply_cooldown(candidates: DataFrame, work_dir: str | None = None, long_run: int = LONG_RUN) -> DataFrame:
    """Keeps the candidate alarms a rule sends under its cooldown.

    ``candidates`` has alarm columns plus ``cooldown_seconds``. Candidates
    are split into independent runs (:func:`cooldown_runs`). Runs up to
    ``long_run`` candidates are hash-partitioned by (rule, run), sorted by
    time and scanned once with constant state; memory stays at one Arrow
    batch and a busy rule spreads over as many tasks as it has runs. Longer
    runs (a rule in breach without a gap) are evaluated in parallel by
    :func:`tessera.operators.cooldown.chain_alarms`, which writes its levels
    under ``work_dir`` (a new folder under the session's shared folder when
    not given).
    """
    narrow = candidates.select(
        *ALARM_COLUMNS,
        F.unix_micros("ts").alias("_us"),
        (F.greatest(F.col("cooldown_seconds"), F.lit(0)) * F.lit(MICROS)).alias("_cd_us"),
    )
    work = work_dir or new_run_dir(candidates.sparkSession, "cooldown")
    # Written once: both the run-length check and the evaluation read it.
    runs = materialize(cooldown_runs(narrow), f"{work}/runs")
    long_runs = runs.groupBy("rule_id", "_run").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > long_run)
    if long_runs.limit(1).count() == 0:
        short, long = runs, None
    else:
        # At most (candidates / long_run) rows, so the table is safe to broadcast.
        marked = runs.join(F.broadcast(long_runs.select("rule_id", "_run", F.lit(True).alias("_long"))),
                           ["rule_id", "_run"], "left")
        short = marked.where(F.col("_long").isNull()).drop("_long")
        long = marked.where(F.col("_long")).drop("_long")
    ordered = short.repartition("rule_id", "_run").sortWithinPartitions("rule_id", "_run", "_us", "partition", "offset")
    kept = ordered.mapInPandas(_cooldown_pass, ordered.schema).select(*ALARM_COLUMNS)
    if long is None:
        return kept
    chained = chain_alarms(long.select("rule_id", "_run", "_us", "partition", "offset", "_cd_us"), f"{work}/chains")
    picked = long.join(chained, ["rule_id", "_run", "_us", "partition", "offset"], "left_semi")
    return kept.unionByName(picked.select(*ALARM_COLUMNS))


def alarms_cooldown(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Alarms of rules with a cooldown: breaches alarm only when the cooldown
    has passed since the rule's last alarm."""
    breaches = breached_rules(points, rules.where(F.col("cooldown_seconds") > 0))
    return apply_cooldown(_alarm_rows(breaches, extra=["cooldown_seconds"]))


def _sent(us: np.ndarray, tested: np.ndarray, rule: dict) -> np.ndarray:
    """Positions at which ``rule`` alarms among the next values of its series.
    ``rule`` keeps what later values need: whether the last one that counts was in
    breach, and the time from which the rule may alarm again."""
    if not rule["crossing"] and us[-1] < rule["free_us"]:
        return np.empty(0, np.int64)
    breach = tested < rule["threshold"] if rule["operator"] == "<" else tested > rule["threshold"]
    if rule["crossing"]:
        counts = np.flatnonzero(tested != rule["threshold"])
        if not len(counts):
            return counts
        inside = breach[counts]
        before = np.concatenate(([rule["inside"]], inside[:-1]))
        rule["inside"] = bool(inside[-1])
        found = counts[inside & ~before]
    else:
        found = np.flatnonzero(breach)
    if rule["wait_us"] <= 0:
        return found
    times, kept = us[found], []
    at = int(np.searchsorted(times, rule["free_us"]))
    while at < len(times):
        kept.append(at)
        rule["free_us"] = int(times[at]) + rule["wait_us"]
        at = at + 1 if at + 1 < len(times) and times[at + 1] >= rule["free_us"] else int(
            np.searchsorted(times, rule["free_us"]))
    return found[kept]


def _alarm_pass(batches):
    """Alarms of all rules of each series, from rows sorted by (series, time) in
    which a series' rules come before its values. Only the rules of the current
    series are kept across batches."""
    current, rules = None, []
    for batch in batches:
        series = batch.column("_series").to_numpy()
        us = batch.column("_us").fill_null(NEVER).to_numpy()
        tested = batch.column("tested").to_numpy(zero_copy_only=False)
        told = batch.column("rule")
        cuts = [0, *(np.flatnonzero(np.diff(series)) + 1).tolist(), len(series)]
        ids, places = [], []
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if series[start] != current:
                current, rules = series[start], []
            new = (end - start) - told.slice(start, end - start).null_count
            rules += [{**r, "inside": False, "free_us": NEVER} for r in told.slice(start, new).to_pylist()]
            start += new
            if start == end:
                continue
            times, values = us[start:end], tested[start:end]
            for rule in rules:
                found = _sent(times, values, rule)
                if len(found):
                    ids += [rule["rule_id"]] * len(found)
                    places.append(found + start)
        at = np.concatenate(places) if places else np.empty(0, np.int64)
        rows = batch.select(["partition", "offset", "tested", "_us"]).take(pa.array(at))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), *rows.columns],
                                         ["rule_id", "partition", "offset", "tested", "_us"])


def ordered_alarms(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Alarms of rules whose alarms depend on earlier values: entries into breach
    where they ask for ``crossing``, then their cooldown where they have one.

    Each series is sorted once and read once for all of its rules, so breaches that
    a cooldown suppresses are never stored or moved; memory stays at one batch and
    the rules of one series."""
    rule = F.struct("rule_id", "threshold", "operator", "crossing",
                    (F.greatest(F.col("cooldown_seconds"), F.lit(0)) * F.lit(MICROS)).alias("wait_us"))
    told = rules.select("_series", rule.alias("rule"))
    ordered = told.unionByName(rows, allowMissingColumns=True).repartition("_series").sortWithinPartitions(
        "_series", "_us", "partition", "offset")
    kept = ordered.mapInArrow(_alarm_pass, "rule_id string, partition int, offset long, tested double, _us long")
    named = kept.join(broadcast_if_small(rules.select("rule_id", "metric_name", "threshold")), "rule_id")
    return _alarm_rows(named.withColumn("ts", F.timestamp_micros("_us")), "tested")


def alarms_all_modes(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every live rule with all its options: point value or trailing mean,
    strict comparison by operator, crossing entries only when asked, then
    cooldown when set. ``metric_value`` is the tested value."""
    is_window = F.col("type") == "window_average"
    usable = with_series(rules.where(~(is_window & F.col("window_duration_seconds").isNull())))
    stored = materialize(points, new_run_dir(points.sparkSession, "alarm_points"))
    ordered = F.col("crossing") | (F.col("cooldown_seconds") > 0)
    means = trailing_means(series_points(stored, usable.where(F.col("_d") > 0)))
    values = series_values(stored, usable.where(ordered & (F.col("_d") == 0)))
    plain = breached_rules(stored, usable.where(~ordered & (F.col("_d") == 0)))
    return _alarm_rows(plain).unionByName(
        series_alarms(means, usable.where(~ordered & (F.col("_d") > 0)))).unionByName(
        ordered_alarms(values.unionByName(means), usable.where(ordered)))


def alarms_fixed_windows(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Fixed windows ``[k*d, (k+1)*d)`` (seconds since the epoch, UTC) of each
    window-average rule whose mean passes the rule's comparison:
    ``rule_id, window_start, window_end, points, mean, threshold``. The window
    of a point is arithmetic on its time, so any number of window lengths is
    one grouped aggregate, shared by the rules that test the same series."""
    chosen = with_series(rules).where(F.col("_d") > 0)
    start = F.col("_us") - F.pmod("_us", "_d")
    grouped = series_points(points, chosen).withColumn("_d", F.explode("_lengths")).groupBy(
        F.xxhash64("_source", "_d").alias("_series"), start.alias("_start")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean"))
    joined = grouped.join(broadcast_if_small(
        chosen.select("_series", "_d", "rule_id", "threshold", "operator")), "_series")
    return joined.where(passes(F.col("mean"), F.col("threshold"), F.col("operator"))).select(
        "rule_id", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.col("_d")).alias("window_end"), "points", "mean", "threshold")


def rule_message() -> Column:
    """The chat webhook message of a rule's alarms (JSON text), cut where the
    metric's value goes: ``start, end``. It needs a rule's or an alarm's ``rule_id,
    metric_name, threshold``."""
    def field(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), value.alias("value"), F.lit(True).alias("inline"))

    embed = F.struct(
        F.lit("Alarm Triggered").alias("title"),
        F.concat(F.lit("The metric **"), F.col("metric_name"), F.lit("** exceeded the threshold!")).alias("description"),
        F.lit(16711680).alias("color"),
        F.array(
            field("Rule ID", F.col("rule_id")),
            field("Metric Name", F.col("metric_name")),
            field("Metric Value", F.lit("")),
            field("Threshold", shortest_decimal(F.col("threshold"))),
        ).alias("fields"),
    )
    message = F.struct(
        F.concat(F.lit("**Alarm triggered for rule "), F.col("rule_id"), F.lit("!**")).alias("content"),
        F.array(embed).alias("embeds"),
    )
    text = F.to_json(message, {"ignoreNullFields": "false"})
    # Quotes inside names are escaped in JSON, so this stands only before the value.
    before = '"name":"Metric Value","value":"'
    return F.struct(F.concat(F.substring_index(text, before, 1), F.lit(before)).alias("start"),
                    F.substring_index(text, before, -1).alias("end"))


def alarm_payloads(alarms: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The chat webhook message of each alarm: ``rule_id, partition, offset,
    url, payload`` (JSON text). ``alarms`` needs ``webhook_url``; where it has the
    ``message`` of its rule (:func:`rule_message`), written once per rule, only the
    value is filled in."""
    message = F.col("message") if "message" in alarms.columns else rule_message()
    return alarms.select("*", message.alias("_text")).select(
        "rule_id", "partition", "offset", F.col("webhook_url").alias("url"),
        F.concat("_text.start", shortest_decimal(F.col("metric_value")), "_text.end").alias("payload"),
        *(extra or []))


def alarm_counts_by_day(alarms: DataFrame) -> DataFrame:
    """``rule_id, day, alarms, first_ts, last_ts, max_value`` per UTC day."""
    return alarms.groupBy("rule_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("metric_value").alias("max_value"),
    )
