"""Associations between serious accidents and lighting, weather, road and vehicle attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.values import number
from roadtally.operators.itemsets import find_frequent_itemsets
from roadtally.operators.reshape import summarize, sum_aggregates
from roadtally.operators.skew import hint_sort_merge
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.facts.children import (
    HOSPITALISED,
    KILLED,
    OCCUPANTS,
    VEHICLE_KEY,
    deduplicate_vehicles,
)
from roadtally.sources.tables import TableFolder, Tables
from roadtally.sources.workspace import materialize_with_metric

CONDITIONS = ("lum", "atm", "surf", "catr")
CIRCUMSTANCES = ("lum", "agg", "inter", "atm", "col", "catr", "vma", "surf")
MIN_SUPPORT_PERCENT = 2
MAX_ITEMS = 4
UNKNOWN_CATEGORY = -1


def build_conditions_cube(accidents: DataFrame) -> DataFrame:
    """Compute totals for every subset of the condition columns.

    Rows are pre-aggregated so that only distinct combinations are expanded into the cube's 16 grouping sets.
    """
    combinations = summarize(
        accidents,
        CONDITIONS,
        n_accidents="count(*)",
        n_serious="count_if(serious)",
        **sum_aggregates("n_killed"),
    ).withColumns(
        {name: F.expr(f"coalesce(string({name}), 'unknown')") for name in CONDITIONS}
    )
    return (
        combinations.cube(*CONDITIONS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_accidents", "n_serious", "n_killed")
            )
        )
        .fillna("all")
        .selectExpr("*", "n_serious / n_accidents AS serious_share")
    )


def build_circumstance_baskets(tables: Tables) -> DataFrame:
    """Build distinct baskets of ``name=number`` items with their total and serious accident counts."""
    categories = summarize(
        tables["vehicules"],
        ["num_acc"],
        catv=F.sort_array(F.collect_set(number("catv"))),
    )
    accidents = accidents_with(tables, [*CIRCUMSTANCES, "serious"]).join(
        hint_sort_merge(categories), "num_acc", "left"
    )
    combinations = summarize(
        accidents,
        [*CIRCUMSTANCES, "catv"],
        n_accidents="count(*)",
        n_serious="count_if(serious)",
    )
    circumstance_items = ", ".join(f"'{name}=' || {name}" for name in CIRCUMSTANCES)
    vehicle_items = (
        "transform(coalesce(catv, array()), category -> 'catv=' || category)"
    )
    basket_expr = f"sort_array(array_compact(array({circumstance_items})) || {vehicle_items}) AS basket"
    return combinations.selectExpr(basket_expr, "n_accidents", "n_serious")


def mine_circumstance_rules(
    baskets: DataFrame,
    min_support_percent: int = MIN_SUPPORT_PERCENT,
    max_items: int = MAX_ITEMS,
) -> DataFrame:
    """Find itemsets that meet ``min_support_percent``, with their confidence and lift for serious accidents."""
    totals_expr = F.expr(
        "array(coalesce(sum(n_accidents), 0), coalesce(sum(n_serious), 0))"
    )
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    baskets, (total_accidents, total_serious) = materialize_with_metric(
        baskets.repartition(num_partitions, "basket"), totals_expr
    )
    min_support_count = -(-total_accidents * min_support_percent // 100)
    return (
        find_frequent_itemsets(
            baskets, ["n_accidents", "n_serious"], min_support_count, max_items
        )
        .selectExpr("*", "n_serious / n_accidents AS confidence")
        .selectExpr(
            "*", f"try_divide(confidence * {total_accidents}, {total_serious}) AS lift"
        )
    )


def count_vehicle_mixes(tables: Tables) -> DataFrame:
    """Count multi-vehicle accidents per distinct ``mix``.

    A mix holds the number of vehicles and of killed or hospitalised occupants for each vehicle category.
    """
    serious_casualties = tables["usagers"].filter(
        number("grav").isin(KILLED, HOSPITALISED) & number("catu").isin(*OCCUPANTS)
    )
    casualty_counts = summarize(
        serious_casualties, VEHICLE_KEY, hurt="count(DISTINCT id_usager)"
    )
    category_counts = summarize(
        deduplicate_vehicles(tables["vehicules"]).join(
            hint_sort_merge(casualty_counts), VEHICLE_KEY, "left"
        ),
        ["num_acc", F.expr(f"coalesce(catv, {UNKNOWN_CATEGORY}) AS catv")],
        vehicles="count(*)",
        hurt="coalesce(sum(hurt), 0)",
    )
    mixes = summarize(
        category_counts,
        ["num_acc"],
        n="sum(vehicles)",
        mix="sort_array(collect_list(struct(catv, vehicles, hurt)))",
    )
    matched_mixes = mixes.filter("n > 1").join(
        hint_sort_merge(accidents_with(tables)), "num_acc", "left_semi"
    )
    return summarize(matched_mixes, ["mix"], accidents="count(*)")


def build_collision_matrix(mixes: DataFrame) -> DataFrame:
    """Count ordered vehicle pairs by category, multiplying counts to avoid enumerating every pair in a pile-up."""
    pairs = (
        mixes.selectExpr("*", "explode(mix) AS own")
        .selectExpr("accidents", "own", "explode(mix) AS other")
        .selectExpr("*", "other.vehicles - int(own.catv = other.catv) AS partners")
    )
    return summarize(
        pairs.filter("partners > 0"),
        [F.expr("own.catv AS own_catv"), F.expr("other.catv AS other_catv")],
        n_pairs="sum(accidents * own.vehicles * partners)",
        n_accidents="sum(accidents)",
        n_serious="sum(accidents * own.hurt * partners)",
    )


def conditions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and serious accidents by lighting, weather, surface and road class, with subtotals."""
    return build_conditions_cube(
        accidents_with(
            TableFolder(spark, data_dir), [*CONDITIONS, "serious", "n_killed"]
        )
    )


def serious_circumstance_rules(
    spark: SparkSession,
    data_dir: str,
    percent: int = MIN_SUPPORT_PERCENT,
    max_items: int = MAX_ITEMS,
) -> DataFrame:
    """Mine association rules linking frequent combinations of circumstances to serious accidents."""
    return mine_circumstance_rules(
        build_circumstance_baskets(TableFolder(spark, data_dir)), percent, max_items
    )


def vehicle_collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and serious occupant casualties for each ordered pair of vehicle categories."""
    return build_collision_matrix(count_vehicle_mixes(TableFolder(spark, data_dir)))
