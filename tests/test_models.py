"""Test models against holdout years, optimality conditions and injected synthetic cases."""

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from roadtally.plans.models.anomalies import (
    ACCIDENT_WEIGHT,
    CODE_COLUMNS,
    compute_code_counts,
    build_coded_records,
    score_accidents,
    unusual_accident_scores,
)
from roadtally.plans.models.communes import (
    PROFILE_FEATURES,
    cluster_profiles,
    commune_count_forecast,
    commune_profile_clusters,
)
from roadtally.plans.models.factor_odds import fit_ridge_logistic, severity_factor_odds
from roadtally.plans.models.serious_injury import serious_injury_model
from roadtally.plans.models.speed_limits import impute_speed_limits
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources.tables import TableFolder
from roadtally.statements import build_statement
from tests.compare import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    collect_sorted_tuples,
)
from tests.made_up import make_edge_case_tables, rows, write_tables


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    return run_sql(build_statement(name), folder).to_pandas(date_as_object=False)


@pytest.fixture(scope="module")
def other_future_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case tables with altered injury outcomes and extra accidents and speed limits in 2023."""
    accidents = run_reference_sql("clean_accidents", awkward_dir)
    tables = make_edge_case_tables()
    holdout_ids = set(accidents[accidents.acc_date >= "2023"].num_acc)
    tables["usagers"] = [
        row | {"grav": "2"} if row["num_acc"] in holdout_ids else row
        for row in tables["usagers"]
    ]
    tables["caract"] += rows(
        "num_acc jour mois an com",
        *((f"new{n}", "1", "5", "2023", "01100") for n in range(99)),
    )
    tables["lieux"] += rows(
        "num_acc catr vma", *((f"new{n}", "1", "20") for n in range(99))
    )
    return write_tables(tmp_path_factory.mktemp("future"), **tables)


def test_injury_model_meets_holdout_auc_threshold_and_reports_metrics(
    spark, sample_dir, tmp_path
):
    scores = serious_injury_model(spark, sample_dir, tmp_path).toArrow().to_pandas()
    assert (
        len(scores)
        == (run_reference_sql("person_facts", sample_dir).acc_date >= "2023").sum()
    )
    labelled = scores.dropna().astype({"serious": bool})
    n_pos = labelled.serious.sum()
    n_neg = (~labelled.serious).sum()
    auc = (
        labelled.probability.rank()[labelled.serious].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.74
    assert labelled.probability.mean() == pytest.approx(
        labelled.serious.mean(), abs=0.03
    )
    (quality,) = spark.read.parquet(f"{tmp_path}/quality").collect()
    assert (quality.year, quality.n_persons, quality.auc) == (
        2023,
        len(labelled),
        pytest.approx(auc, abs=1e-9),
    )


def test_holdout_labels_do_not_leak_into_injury_model(
    spark, awkward_dir, other_future_dir, tmp_path
):
    coefficients = []
    for folder in (awkward_dir, other_future_dir):
        scores = serious_injury_model(spark, folder, tmp_path)
        assert scores.toArrow().to_pandas().probability.between(0, 1).all()
        coefficients.append(
            PipelineModel.load(f"{tmp_path}/model").stages[-1].coefficients.toArray()
        )
    assert coefficients[0] == pytest.approx(coefficients[1], abs=1e-6)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_odds_ratio_fit_has_zero_gradient_over_all_persons(request, spark, tables):
    folder = request.getfixturevalue(tables)
    persons = run_reference_sql("person_facts", folder).dropna(subset=["serious"])
    is_occupant = persons.catu.isin([1, 2])
    design_matrix = pd.DataFrame(
        {
            "intercept": True,
            "pedestrian": persons.catu == 3,
            "two_wheeler": is_occupant & persons.catv.isin([1, 2, 30, 31, 33, 50]),
            "unprotected": is_occupant & (persons.secu1 == 0),
            "senior": persons.age >= 65,
            "male": persons.sexe == 1,
            "open_country": persons["agg"] == 1,
            "unlit": persons.lum.isin([3, 4]),
            "head_on": persons.col == 1,
            "fast_road": persons.vma >= 80,
        }
    ).astype(float)
    result = (
        severity_factor_odds(spark, folder).toArrow().to_pandas().set_index("factor")
    )
    weights = np.log(result.odds_ratio)
    residuals = 1 / (1 + np.exp(-(design_matrix @ weights))) - persons.serious.astype(
        float
    )
    assert result.n_persons.to_dict() == design_matrix.sum().to_dict()
    assert (
        design_matrix.T @ residuals + weights * (weights.index != "intercept")
    ).abs().max() < 1e-6


def test_ridge_logistic_stays_finite_under_perfect_separation_with_large_counts():
    intercept, effect = fit_ridge_logistic(
        np.array([[1, 0], [1, 1]]), np.array([1e9, 1e9]), np.array([0, 1e9])
    )
    assert effect == pytest.approx(-2 * intercept)
    assert effect == pytest.approx(1e9 / (1 + np.exp(-intercept)))


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    result = (
        commune_count_forecast(spark, sample_dir)
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    series = (
        run_reference_sql("commune_month_trend", sample_dir)
        .set_index(["com_insee", "month_start"])
        .n_accidents.unstack()
    )
    series_with_history = series[series.loc[:, :"2022-12"].sum(axis=1) > 0]
    wide = result.pivot(index="com_insee", columns="month_start")
    assert np.array_equal(wide.actual, series_with_history.loc[:, "2023-01":"2023-12"])
    assert np.array_equal(
        wide.last_year, series_with_history.loc[:, "2022-01":"2022-12"]
    )
    assert ((result.forecast - result.actual) ** 2).sum() < 0.7 * (
        (result.last_year - result.actual) ** 2
    ).sum()
    assert result.forecast.sum() == pytest.approx(result.last_year.sum())
    assert result.forecast.min() >= 0


def test_holdout_accidents_do_not_leak_into_forecast_or_speed_model(
    spark, awkward_dir, other_future_dir
):
    folders = (awkward_dir, other_future_dir)
    assert_same_rows(
        *(commune_count_forecast(spark, folder).drop("actual") for folder in folders)
    )
    assert_same_rows(
        *(
            impute_speed_limits(spark, folder).where("num_acc NOT LIKE 'new%'")
            for folder in folders
        )
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_communes_are_assigned_to_nearest_cluster_centroid(request, spark, tables):
    result = (
        commune_profile_clusters(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    profiles = result[list(PROFILE_FEATURES)].to_numpy()
    centroids = result.groupby("cluster")[list(PROFILE_FEATURES)].mean()
    distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_few_distinct_profiles_produce_no_empty_clusters(spark, distinct):
    shares = [0.0] * 500 + [n / 10 for n in range(distinct)]
    result = collect_sorted_tuples(
        cluster_profiles(
            make_dataframe(spark, **dict.fromkeys(PROFILE_FEATURES, shares))
        ).distinct()
    )
    assert len(result) == distinct
    assert {row[-1] for row in result} == set(range(min(distinct, 5)))


def test_imputed_speed_limits_beat_mode_baseline_on_holdout_year(spark, sample_dir):
    result = impute_speed_limits(spark, sample_dir).toArrow().to_pandas()
    facts = run_reference_sql("accident_facts", sample_dir)
    result = result.merge(facts, on=["num_acc", "vma"], validate="1:1")
    train_limits = result[result.acc_date < "2023"].vma.dropna()
    holdout = result[result.acc_date >= "2023"]
    assert len(result) == len(facts)
    assert result.predicted_vma.isin(train_limits).all()
    assert (result.filled_vma == result.vma.fillna(result.predicted_vma)).all()
    assert (holdout.vma - holdout.predicted_vma).abs().mean() <= 0.5 * (
        holdout.vma - train_limits.mode()[0]
    ).abs().mean()


@pytest.mark.parametrize(("year", "predicted"), [("2022", 70), ("2023", None)])
def test_imputes_limit_for_unseen_categories_unless_training_set_is_empty(
    spark, tmp_path, year, predicted
):
    folder = write_tables(
        tmp_path,
        caract=rows(
            "num_acc jour mois an agg",
            ("a", "1", "1", year, "1"),
            ("b", None, None, None, "9"),
        ),
        lieux=rows("num_acc catr vma", ("a", "3", "70")),
    )
    assert collect_sorted_tuples(impute_speed_limits(spark, folder)) == [
        ("a", 70, predicted, 70),
        ("b", None, predicted, predicted),
    ]


def test_rare_combination_of_common_codes_ranks_among_top_anomalies(
    spark, sample_dir, tmp_path
):
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in RAW_COLUMNS
    }
    # Inject an anomaly: a pedestrian wearing a seat belt in a single-bicycle head-on collision on a 130 km/h urban street.
    tables["caract"] += rows(
        "num_acc lum agg int atm col", ("planted", "3", "2", "1", "2", "1")
    )
    tables["lieux"] += rows("num_acc catr vma surf", ("planted", "4", "130", "1"))
    tables["vehicules"] += rows("num_acc id_vehicule catv", ("planted", "v", "1"))
    tables["usagers"] += rows(
        "num_acc id_usager id_vehicule catu secu1 grav",
        ("planted", "p", "v", "3", "1", "1"),
    )
    tables["caract"] += rows("num_acc", ("blank",))
    result = (
        unusual_accident_scores(spark, write_tables(tmp_path, **tables))
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    by_accident_id = result.set_index("num_acc")
    assert result["rank"].tolist() == list(
        range(1, len({row["num_acc"] for row in tables["caract"]} - {None}) + 1)
    )
    assert result.score.is_monotonic_decreasing
    assert by_accident_id.loc["planted", "rank"] <= 3
    assert " with " in by_accident_id.loc["planted", "reason"]
    assert by_accident_id.loc["blank", "reason"] == "n_vehicles=0"


def make_accident_variants(**variants: dict) -> dict[str, list[dict]]:
    """Build synthetic accidents with a car and its driver, optionally overriding lighting or the other vehicles."""
    tables = {table: [] for table in RAW_COLUMNS}
    for name, overrides in variants.items():
        other_vehicles = [
            (name, str(index), catv)
            for index, catv in enumerate(overrides.get("others", ["7"]))
        ]
        tables["caract"] += rows(
            "num_acc lum agg int atm col",
            (name, overrides.get("lum", "1"), "2", "1", "1", "3"),
        )
        tables["vehicules"] += rows(
            "num_acc id_vehicule catv", (name, "v", "7"), *other_vehicles
        )
        tables["usagers"] += rows(
            "num_acc id_usager id_vehicule catu sexe secu1 grav",
            (name, "p", "v", *"1114"),
        )
    return tables


def test_outlier_codes_rank_above_baseline_and_appear_verbatim_in_reason(
    spark, sample_dir, tmp_path
):
    injected = make_accident_variants(
        ordinary={},
        light={"lum": "9999"},
        crowd={"others": ["7"] * 59},
        empty={"others": ["888"]},
    )
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        + injected[table]
        for table in injected
    }
    result = unusual_accident_scores(
        spark, write_tables(tmp_path / "tables", **tables), tmp_path
    )
    by_accident_id = result.toArrow().to_pandas().set_index("num_acc")
    for name, code in {
        "light": "lum=9999",
        "crowd": "n_vehicles=60",
        "empty": "catv=888",
    }.items():
        assert (
            by_accident_id.loc[name, "rank"]
            < by_accident_id.loc["ordinary", "rank"] / 4
        )
        assert by_accident_id.loc[name, "reason"].split()[0] == code

    unseen_dir = write_tables(
        tmp_path / "unseen",
        **make_accident_variants(
            ordinary={}, light={"lum": "4242"}, empty={"others": ["4242"]}
        ),
    )
    scored_df = score_accidents(
        spark.read.parquet(f"{tmp_path}/code_model"),
        build_coded_records(TableFolder(spark, unseen_dir)),
    )
    scores = {row.num_acc: row.score for row in scored_df.collect()}
    assert min(scores["light"], scores["empty"]) > scores["ordinary"] + 10


def test_all_edge_case_accidents_get_finite_scores_independent_of_partitioning(
    spark, large, awkward_dir
):
    result = unusual_accident_scores(spark, awkward_dir).toArrow()
    assert sorted(result["num_acc"].to_pylist()) == sorted(
        run_reference_sql("clean_accidents", awkward_dir).num_acc
    )
    assert np.isfinite(result["score"]).all()
    assert_same_rows(unusual_accident_scores(large, awkward_dir), result)


def test_code_pairs_are_counted_once_and_scoring_does_not_explode_rows(
    spark, awkward_dir, capsys
):
    sampled_codes = (
        np.random.default_rng(0)
        .choice([None, 0, 1, 999_999_999], (40, len(CODE_COLUMNS)))
        .tolist()
    )
    expected = Counter()
    for codes in sampled_codes:
        non_null_codes = [
            (name, code) for name, code in zip(CODE_COLUMNS, codes) if code is not None
        ]
        for given, cell in [
            *permutations(non_null_codes, 2),
            *(((None, None), cell) for cell in non_null_codes),
        ]:
            expected[*given, *cell] += ACCIDENT_WEIGHT // 2
    records = make_dataframe(
        spark,
        num_acc=[n // 2 for n in range(40)],
        id_usager=range(40),
        **dict(zip(CODE_COLUMNS, zip(*sampled_codes))),
    )
    counts = compute_code_counts(records)
    assert Counter(collect_sorted_tuples(counts)) == Counter(
        (*cell, n) for cell, n in expected.items()
    )

    score_accidents(
        counts.where("given IS NULL"),
        build_coded_records(TableFolder(spark, awkward_dir)),
    ).explain()
    assert "Generate" not in capsys.readouterr().out
