"""Tests that compare sketch and sample estimates with exact results."""

import math

import pytest

from roadtally.plans.estimates.sampling import (
    map_point_sample,
    sample_stratified_points,
)
from roadtally.plans.estimates.sketches import (
    QUANTILES,
    approx_distinct_involved,
    approx_frequent_roads,
    approx_reporting_delays,
    combine_sketches,
    find_frequent_roads,
)
from roadtally.statements import build_statement
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_and_sketches_are_mergeable(
    spark, folder, tmp_path
):
    exact_sql = f"""
        SELECT coalesce(departement, 'all') AS area, coalesce(year, 'all') AS period,
               count(DISTINCT num_acc) AS n_accidents,
               count(DISTINCT id_usager) AS persons, count(DISTINCT id_vehicule) AS vehicles
        FROM (SELECT num_acc, departement, year(acc_date)::VARCHAR AS year FROM ({build_statement("clean_accidents")}))
        LEFT JOIN (SELECT num_acc, id_usager FROM usagers UNION ALL BY NAME SELECT num_acc, id_vehicule FROM vehicules)
            USING (num_acc)
        WHERE departement IS NOT NULL AND year IS NOT NULL
        GROUP BY CUBE (departement, year)
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, folder).to_pylist()
    )
    actual = collect_sorted_tuples(approx_distinct_involved(spark, folder, tmp_path))
    sketches_df = spark.read.parquet(f"{tmp_path}/involved_sketches")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimates in (
        actual,
        collect_sorted_tuples(combine_sketches(sketches_df.union(sketches_df))),
    ):
        assert [row[3:] for row in estimates] == [
            pytest.approx(row[3:], rel=0.03, abs=1) for row in expected
        ]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT op, coalesce(departement, 'all') AS area, list(floor(epoch(received_at) - epoch(occurred_at))) AS delays
        FROM ({build_statement("typed_versions")})
        WHERE op IN ('I', 'U') AND departement IS NOT NULL AND occurred_at IS NOT NULL
        GROUP BY op, ROLLUP (departement)
    """
    expected = {
        (row["op"], row["area"]): sorted(row["delays"])
        for row in run_sql(exact_sql, folder).to_pylist()
    }
    actual = approx_reporting_delays(spark, folder).collect()
    assert {(row.op, row.area): row.n_changes for row in actual} == {
        key: len(expected[key]) for key in expected
    }
    for row in actual:
        delays = expected[row.op, row.area]
        for name, quantile in QUANTILES.items():
            assert delays.index(row[name]) <= (quantile + 0.005) * len(delays)
            assert sum(delay <= row[name] for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_approx_frequent_roads_match_exact_counts(spark, folder):
    exact_sql = """
        SELECT catr, voie, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
        FROM (SELECT trim(catr, ' ') AS catr, trim(voie, ' ') AS voie FROM lieux)
        WHERE catr NOT IN ('', '-1', 'N/A') AND voie NOT IN ('', '-1', 'N/A')
        GROUP BY catr, voie
        QUALIFY n_estimate * 500 >= n_total
    """
    assert_same_rows(approx_frequent_roads(spark, folder), run_sql(exact_sql, folder))


def test_finds_road_at_frequency_threshold_in_high_cardinality_data(spark):
    road_expr = "CASE WHEN id % 500 = 0 THEN 'thin' WHEN id % 3 = 0 THEN 'heavy' ELSE string(id) END AS voie"
    result_df = find_frequent_roads(
        spark.range(0, 150_000, numPartitions=40).selectExpr("'1' AS catr", road_expr)
    )
    assert collect_sorted_tuples(result_df) == [
        ("1", "heavy", 49_900, 150_000),
        ("1", "thin", 300, 150_000),
    ]


def test_sample_covers_every_stratum_and_weights_sum_to_population(spark, folder):
    accidents = run_sql(build_statement("clean_accidents"), folder).to_pandas(
        date_as_object=False
    )
    accidents = accidents.dropna(subset=["com_insee", "acc_date", "lat"])
    accidents = accidents.assign(
        mois=accidents.acc_date.dt.strftime("%m"), year=accidents.acc_date.dt.year
    )
    sample = map_point_sample(spark, folder).toArrow().to_pandas()
    matched = sample.merge(
        accidents, on=["mois", "com_insee", "num_acc", "lat", "lon"], validate="1:1"
    )
    stratum_sizes = accidents.groupby(["mois", "com_insee"]).size()
    strata = matched.groupby(["mois", "com_insee"])
    assert len(matched) == len(sample)
    assert strata.weight.sum().to_dict() == pytest.approx(stratum_sizes.to_dict())
    assert strata.slot.agg(sorted).tolist() == [
        list(range(1, min(size, 5) + 1)) for size in stratum_sizes
    ]
    error = matched.groupby("year").weight.sum() - accidents.groupby("year").size()
    assert error.abs().max() <= 5 * math.sqrt((matched.weight**2).sum())


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    accidents_df = spark.range(20_000).selectExpr(
        "string(id) AS num_acc",
        "string(id div 20) AS com_insee",
        "date'2023-01-01' acc_date",
        "id % 20 lat",
        "0 lon",
    )
    baseline = collect_sorted_tuples(sample_stratified_points(accidents_df, seed=1))
    assert (
        collect_sorted_tuples(
            sample_stratified_points(accidents_df.repartition(7), seed=1)
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(sample_stratified_points(accidents_df, seed=2))
        != baseline
    )
    assert all(
        195 < sum(row[4] == position for row in baseline) < 305
        for position in range(20)
    )
