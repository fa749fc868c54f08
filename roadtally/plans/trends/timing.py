"""Temporal accident analyses: weekly profiles, time between accidents and daily spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.values import epoch_minute
from roadtally.operators.reshape import (
    summarize,
    sum_aggregates,
    union_all,
    with_global_aggregates,
)
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import materialize

HOURS_PER_WEEK = 7 * 24

# Each commune's accidents are sorted within time blocks of this many minutes (about 45 days).
BLOCK_MINUTES = 2**16

# A spike must reach this accident count and exceed the trailing mean by this many standard deviations.
SPIKE_MIN_ACCIDENTS = 3
SPIKE_STDDEV_THRESHOLD = 3
BASELINE_DAYS = 28


def build_weekly_profile(accidents: DataFrame) -> DataFrame:
    """Count accidents per department for every hour of the week, and compare each share with the national one."""
    slot = F.expr(
        "int(weekday(acc_date) * 24 + unix_seconds(occurred_at) div 3600 % 24) AS slot"
    )
    counts = summarize(
        accidents, ["departement", slot], n="count(*)", n_serious="count_if(serious)"
    )
    profiles = summarize(
        counts,
        ["departement"],
        total="sum(n)",
        week="map_from_entries(collect_list(struct(slot, struct(n, n_serious))))",
    )
    slots = profiles.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "departement",
        "int(slot div 24 + 1) AS weekday",
        "slot % 24 AS hour",
        "coalesce(week[slot].n, 0) AS n_accidents",
        "coalesce(week[slot].n_serious, 0) AS n_serious",
        "total",
    )
    slot_window = Window.partitionBy("weekday", "hour")
    share = F.expr("n_accidents / total")
    country_share = F.sum("n_accidents").over(slot_window) / F.sum("total").over(
        slot_window
    )
    return slots.withColumns(
        {"share": share, "vs_country": F.try_divide(share, country_share)}
    ).drop("total")


def count_gaps(accidents: DataFrame) -> DataFrame:
    """Return the frequency and earliest start minute for each commune and ``gap`` length in minutes.

    Accidents are aggregated by minute and sorted within time blocks. Only the first and last minute of each
    block are shuffled to a single task, which avoids a skewed sort for high-volume communes.
    """
    minute_counts = summarize(
        accidents,
        ["com_insee", epoch_minute("occurred_at").alias("start")],
        n="count(*)",
    )
    minute_counts = materialize(
        minute_counts.selectExpr("*", f"start div {BLOCK_MINUTES} AS block")
    )
    same_minute = minute_counts.filter("n > 1").selectExpr(
        "com_insee", "start", "n - 1 AS n", "0L AS gap"
    )
    within_block = minute_counts.selectExpr(
        "com_insee",
        "start",
        "1L AS n",
        "lead(start) OVER (PARTITION BY com_insee, block ORDER BY start) - start gap",
    )
    across_blocks = summarize(
        minute_counts, ["com_insee", "block"], opening="min(start)", start="max(start)"
    ).selectExpr(
        "com_insee",
        "start",
        "1L AS n",
        "lead(opening) OVER (PARTITION BY com_insee ORDER BY block) - start gap",
    )
    gaps = union_all([same_minute, within_block, across_blocks]).filter(
        "gap IS NOT NULL"
    )
    return summarize(
        gaps, ["com_insee", "gap"], **sum_aggregates("n"), start="min(start)"
    )


def summarize_gaps(accidents: DataFrame) -> DataFrame:
    """Compute the exact median gap and the longest gap per commune.

    Distinct gap lengths sum to at most a century, which bounds each commune's window to about ten thousand rows.
    """
    commune_window = Window.partitionBy("com_insee")
    cumulative_counts = count_gaps(accidents).withColumns(
        {
            "reached": F.sum("n").over(commune_window.orderBy("gap")),
            "total": F.sum("n").over(commune_window),
        }
    )
    lower_median, upper_median = (
        f"min(gap) FILTER (WHERE 2 * reached {op} total)" for op in (">=", ">")
    )
    return summarize(
        cumulative_counts,
        ["com_insee"],
        n_gaps="sum(n)",
        median_minutes=f"({lower_median} + {upper_median}) / 2",
        longest_minutes="max(gap)",
        longest_from="timestamp_seconds(max_by(start, gap) * 60)",
    )


def detect_spikes(accidents: DataFrame) -> DataFrame:
    """Return days when a department's count far exceeds its trailing baseline, with the most frequent weather."""
    daily_keys = ["departement", "acc_date"]
    daily = summarize(
        summarize(accidents, [*daily_keys, "atm"], n="count(*)"),
        daily_keys,
        n_accidents="sum(n)",
        top_atm="(min(struct(-n, atm)) FILTER (WHERE atm IS NOT NULL)).atm",
    )
    baseline_window = (
        Window.partitionBy("departement")
        .orderBy(F.unix_date("acc_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    count = F.expr("CAST(n_accidents AS decimal(14, 0))")
    # Scale both sides by the number of days and square them so the threshold check uses exact integer arithmetic.
    total = F.zeroifnull(F.sum(count).over(baseline_window))
    scaled_stats = {
        "total": total,
        "excess": count * BASELINE_DAYS - total,
        "variance": F.zeroifnull(F.sum(count * count).over(baseline_window))
        * BASELINE_DAYS
        - total * total,
    }
    return (
        with_global_aggregates(materialize(daily), first_day="min(acc_date)")
        .withColumns(scaled_stats)
        .filter(
            f"datediff(acc_date, first_day) >= {BASELINE_DAYS} AND n_accidents >= {SPIKE_MIN_ACCIDENTS}"
        )
        .filter(
            f"excess > 0 AND excess * excess > {SPIKE_STDDEV_THRESHOLD**2} * variance"
        )
        .selectExpr(
            *daily_keys,
            "n_accidents",
            f"double(total) / {BASELINE_DAYS} AS baseline_mean",
            f"sqrt(variance) / {BASELINE_DAYS} AS baseline_sd",
            "top_atm",
        )
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each department's accidents by weekday and recorded hour, compared with the national profile."""
    tables = TableFolder(spark, data_dir)
    return build_weekly_profile(
        accidents_with(
            tables, ["acc_date", "serious"], required=["departement", "occurred_at"]
        )
    )


def time_between_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and longest time between consecutive accidents in each commune."""
    return summarize_gaps(
        accidents_with(
            TableFolder(spark, data_dir), required=["com_insee", "occurred_at"]
        )
    )


def daily_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a department's accident count far exceeds its trailing four-week baseline."""
    return detect_spikes(
        accidents_with(
            TableFolder(spark, data_dir), ["atm"], required=["departement", "acc_date"]
        )
    )
