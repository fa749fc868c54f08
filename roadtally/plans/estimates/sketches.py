"""Estimate distinct counts, quantiles and frequent items without shuffling the raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize, sum_aggregates, union_all
from roadtally.operators.skew import salted_join
from roadtally.plans.facts.accidents import accidents_with, select_typed_columns
from roadtally.sources.tables import TableFolder, Tables, write_table
from roadtally.sources.workspace import resolve_output_path

# HyperLogLog sketches with 2**14 registers take 16 KB at most and have a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Minimum support: a frequent road appears in at least 1 / FREQUENT_ONE_IN of the location records.
FREQUENT_ONE_IN = 500


def involved_sketches(tables: Tables) -> DataFrame:
    """Compute the accident count and mergeable HLL sketches of persons and vehicles per department and year."""
    accidents = accidents_with(tables, required=["departement", "acc_date"])
    accidents = accidents.selectExpr("num_acc", "departement", "year(acc_date) AS year")
    hashed_ids = union_all(
        tables[table_name]
        .filter(f"{id_column} IS NOT NULL")
        .selectExpr("num_acc", f"xxhash64({id_column}) AS {entity}")
        for table_name, id_column, entity in [
            ("usagers", "id_usager", "person"),
            ("vehicules", "id_vehicule", "vehicle"),
        ]
    )
    return summarize(
        union_all([salted_join(hashed_ids, accidents, ["num_acc"]), accidents]),
        ["departement", "year"],
        n_accidents="count_if(person IS NULL AND vehicle IS NULL)",
        persons=f"hll_sketch_agg(person, {SKETCH_BITS})",
        vehicles=f"hll_sketch_agg(vehicle, {SKETCH_BITS})",
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates per department and year, with ``all`` rollups for both dimensions."""
    exploded = sketches.selectExpr(
        "*", "explode(array(departement, 'all')) AS area"
    ).selectExpr("*", "explode(array(string(year), 'all')) AS period")
    estimates = {
        entity: f"hll_sketch_estimate(hll_union_agg({entity}))"
        for entity in ("persons", "vehicles")
    }
    return summarize(
        exploded, ["area", "period"], **sum_aggregates("n_accidents"), **estimates
    )


def estimate_delay_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from an accident to its late report or amendment, per department and overall."""
    typed_changes = select_typed_columns(
        changes.filter("op IN ('I', 'U')"),
        ["departement", "occurred_at"],
        keep=["change_id", "op", "received_at"],
    )
    delays = (
        typed_changes.withColumn(
            "delay", F.unix_seconds("received_at") - F.unix_seconds("occurred_at")
        )
        .select("change_id", "op", "departement", "delay")
        .dropna()
        .distinct()
        .selectExpr("op", "delay", "explode(array(departement, 'all')) AS area")
    )
    quantiles_expr = F.percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return summarize(
        delays, ["op", "area"], n_changes="count(*)", quantiles=quantiles_expr
    ).selectExpr(
        "op",
        "area",
        "n_changes",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def find_frequent_roads(
    lieux: DataFrame, inverse_support: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return the roads that appear in at least ``1 / inverse_support`` of the location records that name a road.

    The first pass (Misra-Gries) keeps ``2 * inverse_support`` counters per task and has no false negatives. The
    second pass computes exact counts for those candidates only.
    """
    named_roads = lieux.selectExpr("trim(catr) AS catr", "trim(voie) AS voie").filter(
        "catr NOT IN ('', '-1', 'N/A') AND voie NOT IN ('', '-1', 'N/A')"
    )
    frequent_items = named_roads.selectExpr("xxhash64(catr, voie) AS road").freqItems(
        ["road"], support=1 / (2 * inverse_support)
    )
    candidates = F.broadcast(
        frequent_items.select(F.explode("road_freqItems").alias("candidate"))
    )
    counts = summarize(
        named_roads.join(
            candidates, F.expr("xxhash64(catr, voie) = candidate"), "left"
        ),
        [
            F.expr(f"if(candidate IS NULL, NULL, {name}) AS {name}")
            for name in ("catr", "voie")
        ],
        n_estimate="count(*)",
    )
    # Non-candidate roads share a null key, so the collected list has just one entry more than the candidates.
    summary = summarize(
        counts,
        [],
        roads="collect_list(struct(catr, voie, n_estimate))",
        n_total="sum(n_estimate)",
    )
    return summary.selectExpr("inline(roads)", "n_total").filter(
        f"catr IS NOT NULL AND n_estimate * {inverse_support} >= n_total"
    )


def approx_distinct_involved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches per department and year, and estimate distinct persons and vehicles from them."""
    sketches = involved_sketches(TableFolder(spark, data_dir))
    return combine_sketches(
        write_table(
            sketches, resolve_output_path(spark, "involved_sketches", output_dir)
        )
    )


def approx_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report and amendment delays, to help determine when a month's statistics are stable."""
    return estimate_delay_quantiles(TableFolder(spark, data_dir)["rectifications"])


def approx_frequent_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent roads in the location records using bounded memory."""
    return find_frequent_roads(TableFolder(spark, data_dir)["lieux"])
