"""Reports on the attempt log, for tuning quotas, retry limits, timeouts and cache sizes.

`attempts` has the schema of the `call_attempts` table and may contain exact duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring_index,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from restframe.functions import replies, text, times
from restframe.functions.arrays import ColumnOrName
from restframe.operators.responses import attempt_bitmask, filter_within_retry_limit
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import highest, total, with_preceding_aggregates
from restframe.plans.reduce import MergeSpec

HOUR_S = 3600

WINDOW_TOTALS_MERGE = MergeSpec(
    ["service", "window_start"],
    totals={
        "attempts": "sum(attempts)",
        "throttled": "sum(throttled)",
        "server_errors": "sum(server_errors)",
        "no_reply": "sum(no_reply)",
        "error_rate": "sum(throttled + server_errors + no_reply) / sum(attempts)",
    },
)


def service() -> Column:
    return substring_index("method_id", ".", 1).alias("service")


def body_bytes() -> Column:
    return zeroifnull(octet_length("body")).cast("bigint").alias("body_bytes")


def deduplicate_attempts(attempts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the attempt key and `columns`, then deduplicate. Projecting first keeps bodies out of the shuffle."""
    return attempts.select("call_id", "attempt", *columns).distinct()


def _count_daily_calls(attempts: DataFrame) -> DataFrame:
    """Count distinct calls per method, day and `from_level`, the coarsest rollup level at which a row counts.

    A call's first method and day counts from level 0, another service from 1, another method of the same service
    from 2, and another day of the same method only at 3.
    """
    # Deduplicate before repartitioning, so each call shuffles one row per method and day regardless of attempt count.
    # The service column is derived afterwards to keep it out of the shuffle.
    call_days = (
        attempts.where("call_id IS NOT NULL")
        .distinct()
        .repartition("call_id")
        .select("*", service())
    )
    call_window = Window.partitionBy("call_id").orderBy(
        "service", "method_id", "sent_date"
    )
    from_level = (
        when(row_number().over(call_window) == 1, 0)
        .when(~col("service").eqNullSafe(lag("service").over(call_window)), 1)
        .when(~col("method_id").eqNullSafe(lag("method_id").over(call_window)), 2)
        .otherwise(3)
    )
    return (
        call_days.withColumn("from_level", from_level)
        .groupBy("method_id", "sent_date", "from_level")
        .agg(count("*").alias("calls"))
    )


def traffic_rollup(attempts: DataFrame) -> DataFrame:
    """Aggregate volume, errors, bytes and latency by service, method and day (level 3), with subtotals to level 0.

    The rollup runs on daily pre-aggregates. A distinct count inside it would shuffle every call once per level.
    """
    dimensions = ["service", "method_id", "sent_date"]
    sent_date = col("sent_at").cast("date").alias("sent_date")
    facts = deduplicate_attempts(
        attempts, "method_id", sent_date, "status", "elapsed_ms", body_bytes()
    )
    totals = facts.groupBy("method_id", "sent_date").agg(
        count("*").alias("attempts"),
        count_if(col("attempt") > 0).alias("retries"),
        count_if(~replies.is_success()).alias("errors"),
        F.sum("body_bytes").alias("body_bytes"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        count("elapsed_ms").alias("timed"),
    )
    call_counts = _count_daily_calls(attempts.select("call_id", "method_id", sent_date))
    daily_metrics = totals.unionByName(call_counts, allowMissingColumns=True).select(
        "*", service()
    )
    level = len(dimensions) - bit_count(grouping_id())
    rolled_up = daily_metrics.rollup(*dimensions).agg(
        level.alias("level"),
        F.sum("attempts").alias("attempts"),
        F.sum(when(col("from_level") <= level, col("calls")).otherwise(0)).alias(
            "calls"
        ),
        F.sum("retries").alias("retries"),
        F.sum("errors").alias("errors"),
        F.sum("body_bytes").alias("body_bytes"),
        try_divide(F.sum("elapsed_ms"), F.sum("timed")).alias("mean_ms"),
    )
    return rolled_up.selectExpr("level", "* EXCEPT (level)")


def compute_quota_peaks(attempts: DataFrame, window_s: int = 100) -> DataFrame:
    """Compute the peak load over any `window_s` seconds and the throttled attempt count, per account and service.

    Each attempt emits a +1 event when sent and a -1 event `window_s` later. The load is the running
    sum of these events, so the cost does not depend on how many attempts share a window.
    """
    keys = ["account_id", "service"]
    deduped = deduplicate_attempts(
        attempts,
        "account_id",
        service(),
        "sent_at",
        replies.is_throttled().alias("throttled"),
    )
    is_start = col("change") == 1
    event_time = when(is_start, col("sent_at")).otherwise(
        col("sent_at") + times.interval_seconds(window_s)
    )
    deltas = (
        deduped.withColumn("change", explode(lit([1, -1])))
        .groupBy(*keys, event_time.alias("at"))
        .agg(
            F.sum("change").alias("change"),
            count_if(is_start).alias("attempts"),
            count_if(is_start & col("throttled")).alias("throttled"),
        )
    )
    negated_load = -(col("load_before") + col("change"))
    peaks = (
        with_preceding_aggregates(deltas, keys, ["at"], load_before=total("change"))
        .groupBy(*keys)
        .agg(
            F.min(struct(negated_load.alias("relief"), "at")).alias("peak"),
            F.sum("attempts").alias("attempts"),
            F.sum("throttled").alias("throttled"),
        )
    )
    return peaks.selectExpr(
        *keys,
        "-peak.relief AS peak_load",
        "peak.at AS peak_at",
        "attempts",
        "throttled",
    )


def find_backoff_violations(attempts: DataFrame, retries: int = 5) -> DataFrame:
    """Find retries sent after a non-retryable result, beyond the retry limit, too early or too late."""
    retry_attempts = deduplicate_attempts(
        attempts.where("attempt >= 1"), "account_id", "sent_at"
    )
    previous_attempts = attempts.select(
        "call_id",
        try_add("attempt", lit(1)).alias("attempt"),
        col("sent_at").alias("earlier_at"),
        "elapsed_ms",
        replies.is_retryable().alias("retryable"),
    ).distinct()
    wait_ms = times.millis_between("earlier_at", "sent_at") - zeroifnull("elapsed_ms")
    finding = (
        when(~col("retryable"), "after_final")
        .when(col("attempt") > retries, "over_limit")
        .when(wait_ms < 0, "overlap")
        .when(wait_ms > F.pow(lit(2), "attempt") * 1000, "waited_too_long")
    )
    checked_retries = retry_attempts.join(
        previous_attempts, ["call_id", "attempt"]
    ).select(
        "call_id",
        "attempt",
        "account_id",
        wait_ms.alias("wait_ms"),
        finding.alias("finding"),
    )
    return checked_retries.where("finding IS NOT NULL")


def compute_retry_budget_curve(attempts: DataFrame, max_retries: int = 5) -> DataFrame:
    """Simulate attempt counts and call outcomes for each method and retry limit.

    Each call is encoded as three bitmasks over its attempt numbers. Calls with identical bitmasks are
    aggregated before the retry limits are applied.
    """
    calls = (
        filter_within_retry_limit(attempts, max_retries)
        .groupBy("call_id")
        .agg(
            F.max(when(col("attempt") == 0, col("method_id"))).alias("method_id"),
            attempt_bitmask(lit(True)).alias("recorded"),
            attempt_bitmask(col("retryable")).alias("retryable"),
            attempt_bitmask(replies.is_success()).alias("successful"),
        )
    )
    histories = (
        calls.where("method_id IS NOT NULL")
        .groupBy("method_id", "recorded", "retryable", "successful")
        .count()
    )
    # An attempt counts as retried if it is retryable and the next is recorded. Count the mask's trailing one bits.
    retried_mask = "retryable & shiftright(recorded, 1)"
    scenarios = histories.withColumn(
        "max_retries", explode(sequence(lit(0), lit(max_retries)))
    ).withColumn(
        "last",
        expr(
            f"least(bit_count(({retried_mask}) & ~(({retried_mask}) + 1)), max_retries)"
        ),
    )
    return (
        scenarios.groupBy("method_id", "max_retries")
        .agg(
            F.sum("count").alias("calls"),
            expr("sum(count * (last + 1))").alias("attempts"),
            expr("sum(count * bit_get(successful, last))").alias("succeeded"),
            expr("sum(count * bit_get(retryable, last))").alias("unsettled"),
        )
        .withColumn("failed", expr("calls - succeeded - unsettled"))
    )


def detect_outages(
    attempts: DataFrame, min_attempts: int = 5, min_failure_rate: float = 0.5
) -> DataFrame:
    """Find consecutive clock hours with a high failure rate per service, and count the affected and lost calls."""
    hour = times.floor_to_period("sent_at", HOUR_S).alias("hour")
    is_failure = expr("status IS NULL OR status >= 500")
    hourly = (
        deduplicate_attempts(attempts, service(), hour, is_failure.alias("failed"))
        .groupBy("service", "hour")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
    )
    # Each window partition has one row per hour, regardless of the service's traffic volume.
    hour_rank = row_number().over(Window.partitionBy("service").orderBy("hour"))
    outage_hours = materialize(
        hourly.where(
            (col("attempts") >= min_attempts)
            & (col("failures") >= col("attempts") * min_failure_rate)
        ).withColumn(
            "episode", col("hour") - times.interval_seconds(HOUR_S) * hour_rank
        )
    )
    outages = outage_hours.groupBy("service", "episode").agg(
        F.min("hour").alias("started_at"),
        (F.max("hour") + times.interval_seconds(HOUR_S)).alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    )
    failures = attempts.where(is_failure).select("call_id", service(), hour)
    affected_calls = (
        lookup_join(failures, outage_hours, ["service", "hour"], "inner")
        .select("service", "episode", "call_id")
        .distinct()
    )
    successful_calls = (
        attempts.where("status < 300")
        .select("call_id", lit(True).alias("saved"))
        .distinct()
    )
    impact = (
        affected_calls.join(successful_calls, "call_id", "left")
        .groupBy("service", "episode")
        .agg(
            count("*").alias("calls_hit"),
            count_if(col("saved").isNull()).alias("calls_lost"),
        )
    )
    return outages.join(impact, ["service", "episode"]).drop("episode")


def compute_etag_savings(attempts: DataFrame) -> DataFrame:
    """Count the reads and bytes per account whose ETag was unchanged since the previous read."""
    is_read = expr(
        "status = 200 AND resource_id IS NOT NULL AND endswith(method_id, '.get')"
    )
    keys = ["account_id", "method_id", "resource_id"]
    order_by = ["sent_at", "call_id", "attempt"]
    reads = deduplicate_attempts(
        attempts.where(is_read), *keys, "sent_at", "etag", body_bytes()
    )
    is_unchanged = col("etag") == col("previous.etag")
    return (
        with_preceding_aggregates(
            reads, keys, order_by, previous=highest(struct(*order_by, "etag"))
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("n_reads"),
            count_if(is_unchanged).alias("n_unchanged"),
            F.sum("body_bytes").alias("read_bytes"),
            F.sum(when(is_unchanged, col("body_bytes")).otherwise(0)).alias(
                "saved_bytes"
            ),
        )
    )


def latency_percentiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail latency per method with a mergeable sketch. Rank error is at most 1/`accuracy`."""
    latencies = deduplicate_attempts(
        attempts.where("elapsed_ms IS NOT NULL"), "method_id", "elapsed_ms"
    )
    stats = latencies.groupBy("method_id").agg(
        count("*").alias("n"),
        percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("at"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    return stats.selectExpr(
        "method_id",
        "n",
        "at[0] AS p50_ms",
        "at[1] AS p95_ms",
        "at[2] AS p99_ms",
        "max_ms",
    )


def estimate_distinct_resources(attempts: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the number of distinct resources requested from each service per day and per trailing week.

    A single scan builds daily HyperLogLog sketches, and each week is the union of seven of them.
    The default precision has a standard error of 0.6%.
    """
    # Prefix every ID, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(text.join("/", col("resource_id")), precision)
    day = col("sent_at").cast("date").alias("day")
    daily_sketches = (
        attempts.where("resource_id IS NOT NULL")
        .groupBy(service(), day)
        .agg(sketch.alias("sketch"))
    )
    exploded = daily_sketches.withColumn(
        "sent_date", explode(sequence("day", date_add("day", 6)))
    )
    estimates = exploded.groupBy("service", "sent_date").agg(
        F.max(
            when(col("day") == col("sent_date"), hll_sketch_estimate("sketch"))
        ).alias("day_resources"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_resources"),
    )
    return estimates.where("day_resources IS NOT NULL")


def hot_resources(attempts: DataFrame, top: int = 20) -> DataFrame:
    """Rank the `top` resources by attempt count, and include the total across all resources.

    Deduplication already shuffles the log, so exact counts cost little more than a sketch.
    The grand total is computed as a rollup row that sorts first.
    """
    resource_attempts = deduplicate_attempts(
        attempts.where("resource_id IS NOT NULL"), "resource_id"
    )
    counts = resource_attempts.rollup("resource_id").agg((-count("*")).alias("negated"))
    top_counts = counts.orderBy("negated", "resource_id").limit(top + 1)
    collected = top_counts.agg(
        sort_array(collect_list(struct("negated", "resource_id"))).alias("rows")
    )
    ranked = collected.select(
        col("rows")[0].alias("all"), posexplode("rows").alias("place", "row")
    )
    return ranked.where("place > 0").selectExpr(
        "place",
        "row.resource_id",
        "-row.negated AS estimated_attempts",
        "-all.negated AS total_attempts",
    )


def compute_error_rates(
    distinct_attempts: DataFrame, window_s: int = HOUR_S, slide_s: int = 900
) -> DataFrame:
    """Count attempts and failures by type per service in sliding windows. `window_s` must be a multiple of `slide_s`.

    Rows are pre-aggregated per slide interval, and only those counts are exploded into the overlapping windows.
    """
    slide_counts = distinct_attempts.groupBy(
        service(), times.floor_to_period("sent_at", slide_s).alias("slide")
    ).agg(
        count("*").alias("attempts"),
        count_if(col("status") == 429).alias("throttled"),
        count_if(col("status") >= 500).alias("server_errors"),
        count_if(col("status").isNull()).alias("no_reply"),
    )
    exploded = slide_counts.withColumn(
        "age", explode(lit(list(range(window_s // slide_s))))
    )
    window_start = col("slide") - times.interval_seconds(slide_s) * col("age")
    windows = exploded.withColumns(
        {"window_start": window_start, "error_rate": lit(None)}
    )
    return WINDOW_TOTALS_MERGE(
        windows.select(*WINDOW_TOTALS_MERGE.keys, *WINDOW_TOTALS_MERGE.totals)
    )
