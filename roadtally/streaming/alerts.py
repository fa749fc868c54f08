"""Streaming jobs that emit notices and alerts from accident and person records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.codes import commune_code
from roadtally.operators.reshape import summarize, sum_aggregates, union_all
from roadtally.operators.skew import salted_join
from roadtally.plans.facts.accidents import select_typed_columns
from roadtally.plans.facts.children import HOSPITALISED, KILLED
from roadtally.sources.stored import BatchTable
from roadtally.sources.tables import stage_table
from roadtally.streaming.keyed import KeyedTable
from roadtally.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

NOTICE_SCHEMA = "num_acc string, id_usager string, com_insee string, outcome string"

BURST_GAP_SECONDS = 3600
BURST_MIN_EVENTS = 3

# A chain is a gap-based session: a burst with no minimum size. It is stored with weight 1 for every week in which
# an event could extend it, and retracted with weight -1 once a larger chain supersedes it.
CHAIN_COLUMNS = ["com_insee", "first_at", "last_at", "n_events"]
CHAIN_SCHEMA = "com_insee string, first_at timestamp, last_at timestamp, n_events bigint, week bigint, weight bigint"
WEEK_SECONDS = 7 * 24 * 3600

THRESHOLDS = (2, 10, 100, 1000, 10000)


def filter_serious_casualties(usagers: DataFrame) -> DataFrame:
    """Return killed or hospitalised persons with their ``outcome``, dropping rows with null ids."""
    outcome = f"CASE trim(grav) WHEN '{KILLED}' THEN 'killed' WHEN '{HOSPITALISED}' THEN 'hospitalised' END"
    return usagers.selectExpr("num_acc", "id_usager", f"{outcome} AS outcome").dropna()


def deduplicate_casualties_and_accidents(
    usagers: DataFrame, caract: DataFrame
) -> DataFrame:
    """Union and deduplicate serious casualties and accidents with a commune. Only accidents have a ``com_insee``."""
    accidents = caract.select(
        "num_acc", commune_code("com").alias("com_insee")
    ).dropna()
    return union_all([filter_serious_casualties(usagers), accidents]).dropDuplicates()


def build_casualty_notices(persons: DataFrame, accidents: DataFrame) -> DataFrame:
    """Join casualties to their accident's communes. Both inputs come from ``deduplicate_casualties_and_accidents``."""
    casualties = persons.filter("com_insee IS NULL").select(
        "num_acc", "id_usager", "outcome"
    )
    locations = accidents.filter("com_insee IS NOT NULL").select("num_acc", "com_insee")
    joined = salted_join(casualties, locations, ["num_acc"], has_copies=False)
    return joined.select("num_acc", "id_usager", "com_insee", "outcome")


def _aggregate_time_slots(events: DataFrame) -> DataFrame:
    """Aggregate events by commune and time slot. Slots are as long as the burst gap, so each forms a single chain."""
    slot = F.expr(f"floor(unix_seconds(occurred_at) / {BURST_GAP_SECONDS}) AS slot")
    time_bounds = {"first_at": "min(occurred_at)", "last_at": "max(occurred_at)"}
    return summarize(
        events, ["com_insee", slot], **time_bounds, n_events="count(*)"
    ).select(CHAIN_COLUMNS)


def _merge_chains(chains: DataFrame) -> DataFrame:
    """Merge chains in the same commune that overlap or are at most ``BURST_GAP_SECONDS`` apart."""
    commune_window = Window.partitionBy("com_insee").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        commune_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = chains.withColumn(
        "after_gap",
        F.unix_seconds("first_at") - F.unix_seconds(previous_end) > BURST_GAP_SECONDS,
    )
    with_chain_ids = flagged.withColumn(
        "chain", F.count_if("after_gap").over(commune_window)
    )
    time_bounds = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
    return summarize(
        with_chain_ids,
        ["com_insee", "chain"],
        **time_bounds,
        **sum_aggregates("n_events"),
    ).select(CHAIN_COLUMNS)


def _explode_weeks(margin_seconds: int) -> Column:
    start = F.unix_seconds("first_at") - margin_seconds
    end = F.unix_seconds("last_at") + margin_seconds
    return F.explode(
        F.sequence(F.floor(start / WEEK_SECONDS), F.floor(end / WEEK_SECONDS))
    )


def _compute_net_weights(filed: DataFrame) -> DataFrame:
    return summarize(
        filed, [*CHAIN_COLUMNS, "week"], **sum_aggregates("weight")
    ).filter("weight != 0")


def _get_current_chains(filed: DataFrame) -> DataFrame:
    return _compute_net_weights(filed).select(CHAIN_COLUMNS).distinct()


def find_reached_thresholds(
    caract: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return every threshold reached by the distinct accident count of each commune and calendar month."""
    accidents = select_typed_columns(caract, ["com_insee", "acc_date"]).dropna()
    deduplicated = accidents.selectExpr(
        "num_acc", "com_insee", "trunc(acc_date, 'month') AS month_start"
    ).dropDuplicates()
    counts = summarize(deduplicated, ["com_insee", "month_start"], n="count(*)")
    return (
        counts.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .filter("n >= threshold")
        .drop("n")
    )


def stream_join_casualties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a notice with the commune for each serious casualty once both the person and the accident have arrived.

    The state store is used only for deduplication, so it is partitioned by the full row. Each micro-batch joins its
    new rows to the stored rows of the same accidents, salting any accident numbers that are skewed at that point.
    """
    run = StreamRun(spark, data_dir, output_dir, trigger)
    records = deduplicate_casualties_and_accidents(
        run.read("usagers"), run.read("caract")
    )
    join_state = KeyedTable(spark, run.path("sightings"), records.schema, ["num_acc"])
    notices = BatchTable(spark, run.path("notices"), NOTICE_SCHEMA)

    def write_notices(batch_df: DataFrame, batch_id: int) -> None:
        new_records = join_state.write(batch_df, batch_id)
        stored_accidents = join_state.look_up(
            new_records.filter("com_insee IS NULL"), before=batch_id
        )
        stored_persons = join_state.look_up(
            new_records.filter("com_insee IS NOT NULL"), before=batch_id
        )
        notice_dfs = [
            build_casualty_notices(
                new_records, new_records.unionByName(stored_accidents)
            ),
            build_casualty_notices(stored_persons, new_records),
        ]
        notices.write(union_all(notice_dfs), batch_id)

    run.for_each_batch(records, write_notices)
    return notices.read()


def stream_accident_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts of three or more accidents in one commune, each within an hour of the previous one.

    Each micro-batch recomputes only the weeks and communes of its new events. A late event can merge two bursts.
    """
    run = StreamRun(spark, data_dir, output_dir, trigger)
    chains = KeyedTable(
        spark,
        run.path("chains"),
        CHAIN_SCHEMA,
        ["com_insee", "week"],
        _compute_net_weights,
    )

    def update_chains(events: DataFrame, batch_id: int) -> None:
        slots = stage_table(_aggregate_time_slots(events))
        old_chains = _get_current_chains(
            chains.look_up(slots.withColumn("week", _explode_weeks(0)), before=batch_id)
        )
        new_chains = _merge_chains(old_chains.unionByName(slots))
        deltas = union_all(
            [
                new_chains.selectExpr("*", "1L AS weight"),
                old_chains.selectExpr("*", "-1L AS weight"),
            ]
        )
        chains.write(
            _compute_net_weights(
                deltas.withColumn("week", _explode_weeks(BURST_GAP_SECONDS))
            ),
            batch_id,
        )

    run.for_each_batch(
        select_typed_columns(run.read("caract"), ["com_insee", "occurred_at"])
        .dropna()
        .dropDuplicates(),
        update_chains,
    )
    return _get_current_chains(chains.read().filter(f"n_events >= {BURST_MIN_EVENTS}"))


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Append one alert in the micro-batch where a commune's monthly accident count first reaches a threshold."""
    run = StreamRun(spark, data_dir, output_dir, trigger)
    reached_thresholds = find_reached_thresholds(run.read("caract"), thresholds)
    alerts = KeyedTable(
        spark,
        run.path("alerts"),
        reached_thresholds.schema,
        ["com_insee", "month_start"],
    )

    def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage_table(batch_df)
        alerts.write(
            batch_df.join(
                alerts.look_up(batch_df, before=batch_id), batch_df.columns, "left_anti"
            ),
            batch_id,
        )

    run.for_each_batch(reached_thresholds, write_new_alerts, mode="update")
    return alerts.read()
