"""Models trained on the attempt log: retry success prediction, traffic forecasting and error template mining.

Each model is fitted with a fixed number of aggregations, so it needs no iteration and is deterministic across
clusters. `attempts` has the columns of the `call_attempts` table and may contain duplicate rows.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    md5,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from restframe.functions import json_values as J
from restframe.functions import replies, text, times
from restframe.functions.arrays import let, with_pushdown_barrier
from restframe.operators.traffic import HOUR_S, deduplicate_attempts, service
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize

PLACEHOLDER = "<*>"

# Message tokens that are always treated as variables: quoted text, paths and addresses, and words with a digit.
_VARIABLE_PATTERNS = (
    r"""(?<!\w)(?:'[^']*'|"[^"]*")(?!\w)""",
    r"(?<!\S)(?=\S*[/@]\w)\S+",
    r"(?<![\w-])(?=[\w-]*[0-9])[\w-]+",
)

# Retry features, added from most to least predictive. Each level refines the previous one.
_FEATURE_LEVELS = (["symptom"], ["symptom", "health"], ["symptom", "health", "stage"])


def predict_retry_success(
    attempts: DataFrame, cutoff: datetime, prior_weight: float = 20.0
) -> DataFrame:
    """Estimate retry success rates from failures before `cutoff`, and score the remaining failures.

    The features are the failure's status or fault, the service's health in the previous ten-minute window,
    and the number of prior retries. Each group's success rate is smoothed towards its parent group's rate,
    with `prior_weight` as the pseudo-count, to keep estimates stable for sparse groups.
    """
    unique_attempts = materialize(
        deduplicate_attempts(attempts, service(), "sent_at", "status", "fault")
    )
    window_s = 600
    window_start = times.floor_to_period("sent_at", window_s)
    is_service_failure = expr("status IS NULL OR status >= 500")
    # Health is a window's failure rate, smoothed for low attempt counts and binned into three buckets. It is
    # only known once the window closes, so it is used as a feature for the next window.
    health = unique_attempts.groupBy(
        "service", (window_start + times.interval_seconds(window_s)).alias("slot")
    ).agg(floor(3 * count_if(is_service_failure) / (count("*") + 4)).alias("health"))
    label = replies.is_success().alias("label")
    outcomes = unique_attempts.where("attempt > 0").select(
        "call_id", (col("attempt") - 1).alias("attempt"), label
    )
    failures = unique_attempts.where(
        replies.is_transient() | (col("status") == 403)
    ).withColumn("slot", window_start)
    examples = materialize(
        lookup_join(
            failures.join(outcomes, ["call_id", "attempt"]), health, ["service", "slot"]
        ).select(
            "call_id",
            "attempt",
            "label",
            (col("sent_at") < times.timestamp_literal(cutoff)).alias("is_training"),
            coalesce(col("status").cast("string"), "fault", lit("")).alias("symptom"),
            zeroifnull("health").alias("health"),
            least("attempt", lit(2)).alias("stage"),
        )
    )

    training = examples.where("is_training")
    global_rate = training.agg((count_if("label") + 1) / (count("*") + 2))
    scored = examples.where("NOT is_training").withColumn(
        "p_success", global_rate.scalar()
    )
    for features in _FEATURE_LEVELS:
        group_counts = training.groupBy(*features).agg(
            count_if("label").alias("hits"), count("*").alias("n")
        )
        smoothed_rate = (zeroifnull("hits") + prior_weight * col("p_success")) / (
            zeroifnull("n") + prior_weight
        )
        scored = (
            lookup_join(scored, group_counts, features)
            .withColumn("p_success", smoothed_rate)
            .drop("hits", "n")
        )
    p_success = least(greatest("p_success", lit(1e-6)), lit(1 - 1e-6))
    return scored.select("call_id", "attempt", "label", p_success.alias("p_success"))


def traffic_forecast(
    attempts: DataFrame, cutoff: datetime, training_days: int = 11, horizon_h: int = 72
) -> DataFrame:
    """Forecast hourly attempts per service starting at `cutoff`, and include the `actual` counts.

    Each forecast is the median of the same and adjacent hours on training days of the same type (weekday or
    weekend). The median keeps bursts and retry storms from distorting the daily seasonality.
    """
    training_h = training_days * 24
    hour_offset = times.floor_div(
        times.epoch_micros("sent_at")
        - times.epoch_micros(times.timestamp_literal(cutoff)),
        HOUR_S * 1_000_000,
    )
    start, end = (
        times.timestamp_literal(cutoff) + times.interval_seconds(hours * HOUR_S)
        for hours in (-training_h, horizon_h)
    )
    attempts_in_range = attempts.where(
        (col("sent_at") >= start) & (col("sent_at") < end)
    )
    hourly_counts = (
        deduplicate_attempts(
            attempts_in_range, service(), hour_offset.cast("int").alias("hour")
        )
        .groupBy("service", "hour")
        .count()
    )
    # Each service's time series is bounded to at most one entry per hour in the range.
    series = hourly_counts.groupBy("service").agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
        F.min("hour").alias("first_hour"),
    )

    def get_hourly_count(offset: Column) -> Column:
        return zeroifnull(try_element_at("counts", offset))

    def get_hour_start(offset: Column) -> Column:
        return times.timestamp_literal(cutoff) + times.interval_seconds(HOUR_S) * offset

    def is_weekend(offset: Column) -> Column:
        return weekday(get_hour_start(offset).cast("date")) >= 5

    def median(sorted_values: Column) -> Column:
        size = array_size(sorted_values)
        return (
            get(sorted_values, ((size - 1) / 2).cast("int"))
            + get(sorted_values, (size / 2).cast("int"))
        ) / 2

    target_hour = col("hour")
    training_hours = sequence(lit(-training_h), lit(-1))
    nearby_hours = F.filter(
        training_hours, lambda hour: pmod(hour - target_hour + 1, lit(24)) <= 2
    )
    same_day_type_hours = F.filter(
        nearby_hours, lambda hour: is_weekend(hour) == is_weekend(target_hour)
    )
    reference_hours = when(
        array_size(same_day_type_hours) > 0, same_day_type_hours
    ).otherwise(nearby_hours)
    forecast_grid = series.where("first_hour < 0").withColumn(
        "hour", explode(sequence(lit(0), lit(horizon_h - 1)))
    )
    return forecast_grid.select(
        "service",
        get_hour_start(target_hour).alias("hour_start"),
        get_hourly_count(target_hour).alias("actual"),
        let(sort_array(transform(reference_hours, get_hourly_count)), median).alias(
            "forecast"
        ),
    )


def extract_error_templates(
    attempts: DataFrame, min_variants: int = 3, passes: int = 2
) -> DataFrame:
    """Extract templates from error messages, with occurrence counts and first and last seen timestamps.

    Numbers, ids, paths and quoted text are masked first. A word is then treated as a variable if at least
    `min_variants` templates differ only in that word. Merging templates can expose more variables, which
    are detected in subsequent `passes`.
    """
    message = let(
        replies.error_object(J.parse("body")),
        lambda error: text.strip(J.string(error, "message")),
    )
    errors = (
        attempts.where("status >= 300")
        .withColumn("message", with_pushdown_barrier(message))
        .where("message != ''")
    )
    masked = regexp_replace(
        "message", "(?U)" + "|".join(_VARIABLE_PATTERNS), PLACEHOLDER
    )
    templates = deduplicate_attempts(errors, "status", "sent_at", "message").select(
        regexp_replace(masked, r"\s+", " ").alias("template"),
        "status",
        lit(1).alias("n_errors"),
        col("sent_at").alias("first_seen"),
        col("sent_at").alias("last_seen"),
        col("message").alias("example"),
    )
    for _ in range(passes):
        templates = _generalize_templates(
            materialize(_merge_templates(templates)), min_variants
        )
    return _merge_templates(templates)


def _merge_templates(templates: DataFrame) -> DataFrame:
    placeholder = re.escape(PLACEHOLDER)
    collapsed_template = regexp_replace(
        "template", f"{placeholder}(?: {placeholder})++", PLACEHOLDER
    )
    return templates.groupBy(collapsed_template.alias("template"), "status").agg(
        F.sum("n_errors").alias("n_errors"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Mask words that vary between otherwise identical templates of at least three words.

    XOR-ing a word's hash out of the combined hash of all words gives a fingerprint of its context. This keeps
    the cost linear in the text length and avoids pairwise message comparisons.
    """
    words = split("template", " ")
    templates_with_ids = templates.withColumn("template_id", md5("template"))
    hashes = transform(words, lambda word, position: xxhash64(word, position))
    contexts = (
        templates_with_ids.select(
            "template_id", with_pushdown_barrier(hashes).alias("hashes")
        )
        .where(array_size("hashes") > 2)
        .withColumn(
            "whole",
            with_pushdown_barrier(
                expr("aggregate(hashes, 0L, (so_far, each) -> so_far ^ each)")
            ),
        )
        .select("template_id", "whole", posexplode("hashes").alias("position", "own"))
        .selectExpr("template_id", "position", "whole ^ own AS context")
        .distinct()
    )
    frequent_contexts = (
        contexts.groupBy("context", "position")
        .count()
        .where(col("count") >= min_variants)
    )
    matched_contexts = lookup_join(
        contexts, frequent_contexts, ["context", "position"], "left_semi"
    )
    variable_positions = matched_contexts.groupBy("template_id").agg(
        collect_list("position").alias("variable")
    )
    masked_words = transform(
        words,
        lambda word, position: when(
            array_contains("variable", position), PLACEHOLDER
        ).otherwise(word),
    )
    return templates_with_ids.join(
        variable_positions, "template_id", "left"
    ).withColumn("template", array_join(masked_words, " "))
