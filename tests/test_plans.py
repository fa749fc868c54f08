"""Test physical plan properties that results on small tables cannot reveal."""

import re

import pytest

from roadtally.jobs import all_jobs
from roadtally.plans.corrections.feed import get_latest_changes, apply_changes
from roadtally.plans.facts.accidents import accidents_with
from roadtally.plans.facts.stored import store_facts
from roadtally.plans.monthly.stats import (
    count_children_for_months,
    compute_monthly_stats,
)
from roadtally.plans.quality.profile import value_counts
from roadtally.sources.tables import FACTS_SETTING, TableFolder
from tests.compare import assert_same_rows
from tests.made_up import write_tables
from tests.sessions import session_with


@pytest.fixture
def session(spark):
    return session_with(spark, {"spark.sql.maxMetadataStringLength": "999"})


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> list[str]:
    return sorted(
        schema.replace(":string", "")
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_monthly_stats_scan_each_table_once_with_column_pruning(
    session, sample_dir, plan_of
):
    plan = plan_of(compute_monthly_stats(TableFolder(session, sample_dir)))
    assert columns_read(plan) == ["num_acc", "num_acc,grav,sexe", "num_acc,mois,com"]
    assert plan.count("Exchange") == 4
    assert "IsNotNull(com)" in plan
    assert "Python" not in plan
    assert "Broadcast" not in plan


def test_accidents_read_only_required_tables_and_columns(session, sample_dir, plan_of):
    tables = TableFolder(session, sample_dir)
    assert columns_read(plan_of(accidents_with(tables, ["acc_date"]))) == [
        "num_acc,jour,mois,an"
    ]
    assert plan_of(accidents_with(tables, ["acc_date", "vma"])).count("Exchange") == 2


def test_small_change_feed_is_broadcast_without_shuffling_accidents(
    session, sample_dir, plan_of
):
    tables = TableFolder(session, sample_dir)
    plan = plan_of(
        apply_changes(tables["caract"], get_latest_changes(tables["rectifications"]))
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_child_counts_are_limited_to_requested_month(session, sample_dir):
    tables = TableFolder(session, sample_dir)
    vehicle_counts_df, _ = count_children_for_months(tables, tables["caract"], ["03"])
    assert 0 < vehicle_counts_df.count() < tables["caract"].count() / 8


def test_jobs_on_materialized_facts_skip_joins_and_return_same_rows(
    spark, awkward_dir, tmp_path, plan_of
):
    store_facts(TableFolder(spark, awkward_dir), tmp_path)
    session = session_with(spark, {FACTS_SETTING: str(tmp_path)})
    for job in (all_jobs()["conditions_cube"], all_jobs()["casualties_by_age_sex"]):
        assert "Join" not in plan_of(job(session, awkward_dir))
        assert_same_rows(job(session, awkward_dir), job(spark, awkward_dir))


def test_persons_are_filtered_before_salted_joins(large, awkward_dir, plan_of):
    plan = plan_of(all_jobs()["pedestrian_risk_by_speed"](large, awkward_dir))
    salting_lines = [line for line in plan.splitlines() if "pmod(xxhash64" in line]
    assert len(salting_lines) == 2
    assert re.search(r"Filter .*catu.* = 3", plan[plan.index(salting_lines[-1]) :])


def test_reused_geometry_is_parsed_once(session, sample_dir, plan_of):
    assert (
        plan_of(all_jobs()["commune_neighbours"](session, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_delivery_parsing_pushes_down_filter_and_avoids_shuffle(
    session, sample_dir, plan_of
):
    plan = plan_of(all_jobs()["parse_delivered_accidents"](session, sample_dir))
    assert "EqualTo(table_name,caract)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", ["top_communes", "street_ranking", "map_point_sample"])
def test_top_n_jobs_apply_partial_window_group_limit_before_shuffle(
    session, sample_dir, plan_of, job
):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(all_jobs()[job](session, sample_dir))
    )


def test_value_counts_are_exact_with_bounded_partition_size(spark, tmp_path):
    settings = {
        "spark.roadtally.rowsPerTask": "100",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    locations = [
        {"num_acc": str(n), "voie": [None, "", "é", "É"][n % 4]} for n in range(2000)
    ]
    counts_df = value_counts(
        TableFolder(
            session_with(spark, settings), write_tables(tmp_path, lieux=locations)
        )
    )
    counts_pdf = (
        counts_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
        .query("n > 0")
    )
    assert counts_pdf.task.value_counts().max() <= 200
    assert counts_pdf.query("column_name == 'num_acc'").n.tolist() == [1] * 2000
    assert counts_pdf.query("column_name == 'voie'").n.tolist() == [500] * 4
