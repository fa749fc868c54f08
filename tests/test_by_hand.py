"""Edge-case tests for the audit, trend and risk jobs, using small synthetic inputs and hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from roadtally.jobs import all_jobs
from tests.compare import collect_sorted_tuples
from tests.made_up import geometry, rows, make_square_ring, write_tables

EARLY = datetime(2023, 1, 1, tzinfo=UTC)
LATE = datetime(2023, 6, 1, tzinfo=UTC)
DATED_ACCIDENT_COLUMNS = "num_acc jour mois an com"
PERSON_COLUMNS = "num_acc id_usager id_vehicule catu grav"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def accidents(*groups: tuple[int, str, str]) -> list[dict]:
    """Build accident rows with unique IDs from ``(count, "day/month/year", commune)`` tuples."""
    records = [
        (*day.split("/"), com) for count, day, com in groups for _ in range(count)
    ]
    return rows(
        DATED_ACCIDENT_COLUMNS,
        *((str(accident_id), *record) for accident_id, record in enumerate(records)),
    )


def test_column_profile_counts_duplicates_and_breaks_ties_by_smallest_value(run):
    values = ["50", "50", " -1", " -1", "N/A ", "", None, "😀" * 5]
    profile_df = run("column_profile", lieux=rows("vma", *zip(values)))
    assert profile_df.count() == 60
    assert collect_sorted_tuples(
        profile_df.filter("column_name IN ('vma', 'voie')")
    ) == [
        ("lieux", "vma", 8, 1, 4, 5, 5, " -1", 2),
        ("lieux", "voie", 8, 8, 0, 0, None, None, 0),
    ]


def test_key_audit_never_matches_null_keys_and_reports_multiple_issues_per_accident(
    run,
):
    result_df = run(
        "key_integrity_audit",
        caract=rows("num_acc", ("a",), ("a",), (None,)),
        vehicules=rows("num_acc id_vehicule", ("a", None), (None, "v")),
        usagers=rows("num_acc id_vehicule", ("a", None), ("A", "v")),
    )
    assert collect_sorted_tuples(result_df) == [
        ("no_key", None, 1),
        ("no_place", "a", 2),
        ("orphan_person", "A", 1),
        ("orphan_vehicle", None, 1),
        ("unknown_vehicle", "a", 1),
    ]


def test_repeated_key_audit_distinguishes_null_from_empty_string(run):
    versions = [
        ("a", None, "1"),
        ("a", "", "1 "),
        ("a", "", "1 "),
        ("b", None, "1"),
        ("b", None, "1"),
        ("c", "x", "1"),
    ]
    result_df = run(
        "repeated_key_audit",
        caract=rows("num_acc adr mois", *versions, *[(None, "x", "1")] * 2),
    )
    assert collect_sorted_tuples(result_df) == [
        ("caract", "a", 3, 2, "mois,adr"),
        ("caract", "b", 2, 1, ""),
    ]


def test_codes_are_compared_as_trimmed_strings(run):
    result_df = run(
        "unknown_code_audit",
        nomenclature=rows(
            "table_name column_name code",
            ("caract", "lum", "7"),
            ("caract", "ATM", "1"),
        ),
        caract=rows(
            "num_acc lum",
            ("a", " 7"),
            ("c", "07"),
            ("b", "07 "),
            (None, ""),
            ("d", None),
        ),
    )
    assert collect_sorted_tuples(result_df) == [
        ("caract", "lum", "", 1, None),
        ("caract", "lum", "07", 2, "b"),
    ]


def test_code_shares_use_all_rows_as_denominator_and_lag_exactly_one_year(run):
    lighting_by_year = [("2020", "1"), ("2020", None), ("2021", "9"), ("2023", " 1")]
    result_df = run(
        "yearly_code_shares",
        nomenclature=rows(
            "table_name column_name code libelle", ("caract", "lum", "1", "day")
        ),
        caract=rows(
            "num_acc jour mois an lum",
            *((str(n), "1", "1", *record) for n, record in enumerate(lighting_by_year)),
        ),
    )
    shares = collect_sorted_tuples(
        result_df.select("year", "n_rows", "share", "previous_share")
    )
    assert shares == [(2020, 1, 0.5, None), (2021, 0, 0, 0.5), (2023, 1, 1, None)]


def test_reconciliation_assigns_first_matching_status_to_each_row(run):
    records = [
        (None, "13", None),
        (None, "1", None),
        (None, "1", "9"),
        ("a", "1", "9"),
        ("b", " 1", "1014"),
    ]
    result_df = run(
        "monthly_reconciliation",
        caract=rows("num_acc mois com", *records, ("c", "01", "75101")),
        communes=rows("fid code", (0, "1014"), (1, "01014"), (2, "75056")),
    )
    assert collect_sorted_tuples(result_df) == [
        (None, "bad_month", 1, 0),
        ("01", "multiplied", 1, 2),
        ("01", "no_boundary", 1, 0),
        ("01", "no_commune", 1, 0),
        ("01", "no_key", 1, 0),
        ("01", "reported", 1, 1),
    ]


def test_missing_boundary_reports_first_matching_cause_without_join_fanout(run):
    result_df = run(
        "communes_without_boundary",
        caract=accidents(
            *((2, "1/1/2023", com) for com in ("2a004", "2b001", "9", "2A004")),
            (1, "1/2/2023", "9"),
        ),
        communes=rows("fid code", (0, "2A004"), (1, "2A004"), (2, "2B001")),
        fusions=rows("ancien_code", ("2b001",), ("2b001",)),
    )
    assert collect_sorted_tuples(result_df) == [
        ("00009", 2, 3, "unknown"),
        ("2a004", 1, 2, "letter_case"),
        ("2b001", 1, 2, "retired"),
    ]


def test_boundary_audit_reports_exactly_one_issue_per_invalid_geometry(run):
    geometry_by_issue = {
        "no_geometry": geometry("Polygon", None),
        "other_type": geometry("polygon", "["),
        "bad_coordinates": geometry("MultiPolygon", [make_square_ring(0, 0, 1)]),
        "bad_ring": geometry("Polygon", [make_square_ring(0, 0, 1)[:-1]]),
        "no_area": geometry("Polygon", [make_square_ring(0, 0, 0)]),
    }
    bad_geometry_rows = [
        (fid, f"0200{fid}", "Ville", geom)
        for fid, geom in enumerate(geometry_by_issue.values())
    ]
    valid_geom = geometry("Polygon", [make_square_ring(0, 0, 1)])
    bad_attribute_rows = [
        (5, "1014", " ", valid_geom),
        (6, "01014", "Ville", valid_geom),
        (7, None, "Ville", valid_geom),
    ]
    assert collect_sorted_tuples(
        run(
            "boundary_audit",
            communes=rows(
                "fid code nom geometry", *bad_geometry_rows, *bad_attribute_rows
            ),
        )
    ) == [
        *enumerate(geometry_by_issue),
        *[
            (5, "no_name"),
            (5, "repeated_code"),
            (5, "short_code"),
            (6, "repeated_code"),
            (7, "no_code"),
        ],
    ]


def test_slight_injury_masks_fatality_in_published_severity_code(run):
    persons = rows("num_acc grav", ("0", "2"), ("0", "4"))
    result_df = run(
        "severity_code_audit",
        caract=accidents((2, "1/1/2023", "01014")),
        usagers=persons,
    )
    assert collect_sorted_tuples(result_df) == [
        ("01", None, "unknown", 1),
        ("01", "4", "killed", 1),
    ]


def test_absorbed_commune_audit_includes_only_communes_with_own_boundary(run):
    result_df = run(
        "absorbed_commune_audit",
        caract=accidents(
            *((2, "1/1/2023", com) for com in ("13001", "13055", "13201"))
        ),
        communes=rows("fid code nom", (0, "13001", "Aix"), (1, "13055", "Ville")),
    )
    assert collect_sorted_tuples(result_df) == [("13001", "Aix", "13055", 2)]


def test_revisions_keep_duplicates_and_require_commune_like_published_counts(run):
    changes = [
        (1, EARLY, "U", "twice", "3", "01014"),
        (2, LATE, "U", "twice", "3", None),
        (3, LATE, "U", "same", "03", "75056"),
        (4, LATE, "I", "undated", "2", "01014"),
    ]
    result_df = run(
        "monthly_revisions",
        caract=rows(
            "num_acc mois com",
            *[("twice", "2", "01014")] * 2,
            ("same", "3", "01014"),
            (None, "3", "01014"),
        ),
        rectifications=rows("change_id received_at op num_acc mois com", *changes),
    )
    assert collect_sorted_tuples(result_df) == [
        ("02", None, 2, 0, 2, 2),
        ("02", date(2023, 1, 1), 0, 2, 0, 0),
        ("02", date(2023, 6, 1), 1, 0, 1, 1),
        ("03", None, 1, 0, 1, 1),
        ("03", date(2023, 1, 1), 1, 0, 2, 2),
        ("03", date(2023, 6, 1), 0, 1, 1, 1),
    ]


def test_latest_monthly_revision_matches_corrected_published_total(spark, sample_dir):
    latest_df = (
        all_jobs()["monthly_revisions"](spark, sample_dir)
        .filter("share_of_latest = 1")
        .select("mois", "n_known")
    )
    published_df = all_jobs()["replace_one_month"](
        spark, sample_dir, months=range(1, 13)
    )
    assert collect_sorted_tuples(latest_df.distinct()) == collect_sorted_tuples(
        published_df.groupBy("mois").sum("nbr_accidents")
    )


def test_rollup_separates_years_and_counts_distinct_communes(run):
    groups = (
        (2, "1/1/2022", "97401"),
        (1, "1/1/2023", "97401"),
        (1, "1/1/2023", "01014"),
        (1, "31/2/2023", "01014"),
    )
    rollup_df = run("territory_rollup", caract=accidents(*groups) * 2)
    result_df = rollup_df.filter("area = 'all' OR area = '974' AND period = 'all'")
    assert collect_sorted_tuples(
        result_df.select("area", "period", "n_accidents", "n_communes")
    ) == [
        ("974", "all", 3, 1),
        *[
            ("all", "2022", 2, 1),
            ("all", "2022-01", 2, 1),
            ("all", "2023", 2, 2),
            ("all", "2023-01", 2, 2),
        ],
        ("all", "all", 4, 2),
    ]


def test_monthly_trend_fills_gaps_and_has_null_deltas_without_history(run):
    groups = (
        (2, "5/12/2021", "01014"),
        (1, "5/12/2022", "01014"),
        (1, "1/1/2023", "02001"),
    )
    result_df = run("commune_month_trend", caract=accidents(*groups))
    series = collect_sorted_tuples(
        result_df.filter("com_insee = '01014'").drop("com_insee")
    )
    assert [series[month] for month in (0, 1, 11, 12, 13)] == [
        (date(2021, 12, 1), 2, None, None, None, 2),
        (date(2022, 1, 1), 0, -2, None, None, 0),
        (date(2022, 11, 1), 0, 0, None, 2, 0),
        (date(2022, 12, 1), 1, 1, -1, 1, 1),
        (date(2023, 1, 1), 0, -1, 0, 1, 0),
    ]


def test_department_leaders_include_ties_and_previous_ranks_outside_top_n(run):
    counts = {"2022": [2, 2, 2, 1, 0], "2023": [2, 1, 1, 4, 2]}
    groups = [
        (count, f"1/1/{year}", f"0100{n}")
        for year in counts
        for n, count in enumerate(counts[year])
    ]
    result_df = run("department_leaders", caract=accidents(*groups)).filter(
        "year = 2023"
    )
    assert collect_sorted_tuples(
        result_df.select("com_insee", "rank", "share", "previous_rank")
    ) == [("01000", 2, 0.2, 1), ("01003", 1, 0.4, 4), ("01004", 2, 0.2, None)]


def test_weekday_profile_starts_on_monday_and_uses_recorded_local_time(run):
    records = ("a", "1", "1", "2023", "01014", "23:59"), (
        "b",
        "2",
        "1",
        "2023",
        "02001",
        "00:00",
    )
    result_df = run(
        "hour_weekday_profile", caract=rows(f"{DATED_ACCIDENT_COLUMNS} hrmn", *records)
    )
    assert result_df.count() == 2 * 168
    assert collect_sorted_tuples(
        result_df.filter("departement = '01' AND vs_country IS NOT NULL")
    ) == [("01", 1, 0, 0, 0, 0, 0), ("01", 7, 23, 1, 0, 1, 2)]


def test_median_gap_is_exact_and_longest_gap_ties_resolve_to_earliest(run):
    records = [("01014", time) for time in ("1:00", "1:00", "1:30", "1:35", "2:05")] + [
        ("02001", "1:00")
    ]
    caract = rows(
        f"{DATED_ACCIDENT_COLUMNS} hrmn",
        *((str(n), "1", "1", "2023", *record) for n, record in enumerate(records)),
    )
    result_df = run("time_between_accidents", caract=caract)
    assert collect_sorted_tuples(
        result_df.selectExpr(
            *result_df.columns[:-1], "unix_seconds(longest_from) % 86400"
        )
    ) == [("01014", 4, 17.5, 30, 3600)]


def test_spike_requires_four_weeks_of_history_and_strictly_exceeds_baseline(run):
    constant_groups = [(3, f"{day}/1/2023", "02001") for day in range(1, 30)]
    groups = (
        (3, "29/1/2023", "01014"),
        (9, "28/1/2023", "03001"),
        (2, "29/1/2023", "04001"),
    )
    assert collect_sorted_tuples(
        run("daily_spike_alerts", caract=accidents(*groups, *constant_groups))
    ) == [("01", date(2023, 1, 29), 3, 0, 0, None)]


def test_street_normalization_strips_one_house_number_and_preserves_accents(run):
    addresses = [
        "12, RUE ÉTÉ",
        " rue\xa0 été",
        "rue ete",
        "12 14 rue ete",
        "7 N/A",
        " ",
    ]
    result_df = run(
        "street_ranking",
        caract=rows(
            "num_acc com adr",
            *((str(n), "01014", address) for n, address in enumerate(addresses)),
        ),
        usagers=rows(PERSON_COLUMNS, ("2", "p", "v", "1", "2")),
    )
    assert collect_sorted_tuples(result_df.drop("com_insee")) == [
        (1, "rue été", 2, 0),
        (2, "rue ete", 1, 1),
        (3, "14 rue ete", 1, 0),
    ]


def test_road_segment_is_end_exclusive_and_uses_minimum_position_per_accident(run):
    positions = [
        ("0", "1", "0"),
        ("1", "2", "0"),
        ("1", "2", "10"),
        ("2", "2", "999"),
        ("3", "3", "0"),
        ("4", "(1)", "0"),
    ]
    result_df = run(
        "road_blackspots",
        caract=accidents((5, "1/1/2023", "01014")),
        lieux=rows(
            "num_acc pr pr1 catr voie",
            *((*position, "2", "07") for position in positions),
        ),
    )
    assert collect_sorted_tuples(result_df) == [("01", 2, 7, 2000, 2, 0, 4)]


def test_accident_rates_use_latest_population_of_each_absorbed_commune(run):
    population_rows = [
        ("13055", 2020, 700),
        ("13055", 2020, 800),
        ("13001", 2023, 200),
        ("13001", 2024, 9),
    ]
    result_df = run(
        "commune_accident_rates",
        caract=accidents(
            *((2, f"1/1/{year}", "13201") for year in (2019, 2022, 2023)),
            (1, "1/1/2023", "01331"),
        ),
        populations=rows(
            "code annee habitants",
            *population_rows,
            ("13002", 2022, -1),
            ("1331", 2023, 0),
        ),
    )
    assert collect_sorted_tuples(
        result_df.selectExpr(
            "com_insee", "year(month_start)", "habitants", "accidents_per_100k"
        )
    ) == [
        ("01331", 2023, 0, None),
        ("13055", 2019, None, None),
        ("13055", 2022, 800, 250),
        ("13055", 2023, 1000, 200),
    ]


def test_cube_distinguishes_unknown_values_from_subtotals(run):
    result_df = run(
        "conditions_cube",
        caract=rows("num_acc lum", ("a", "077"), ("a", "077"), ("b", " -1")),
        usagers=rows(
            PERSON_COLUMNS, ("a", "p", "v", "1", "2"), ("a", "q", "v", "1", "2")
        ),
    )
    assert result_df.count() == 3 * 8
    assert collect_sorted_tuples(
        result_df.filter("atm = 'all' AND surf = 'unknown' AND catr = 'all'").drop(
            "atm", "surf", "catr"
        )
    ) == [("77", 1, 1, 2, 1), ("all", 2, 1, 2, 0.5), ("unknown", 1, 0, 0, 0)]


def test_age_bands_are_contiguous_and_shares_exclude_unknown_outcomes(run):
    persons = [
        ("2006", "2", "2"),
        ("2023", "2", "1"),
        ("2023", "2", "10"),
        ("2005", "1", "10"),
        ("2024", "9", "3"),
    ]
    result_df = run(
        "casualties_by_age_sex",
        caract=accidents((1, "1/1/2023", "01014")),
        usagers=rows(
            "num_acc id_usager an_nais sexe grav",
            *(("0", str(n), *p) for n, p in enumerate(persons)),
        ),
    )
    assert collect_sorted_tuples(result_df.drop("year", "road_user")) == [
        ("female", "0-17", 3, 1, 0, 0, 0.5),
        ("male", "18-24", 1, 0, 0, 0, None),
        ("unknown", "unknown", 1, 0, 1, 0, 1),
    ]


def test_collision_matrix_counts_all_ordered_pairs_and_excludes_pedestrians(run):
    result_df = run(
        "vehicle_collision_matrix",
        caract=rows("num_acc", ("a",)),
        vehicules=rows(
            "num_acc id_vehicule catv",
            ("a", "u", "7"),
            ("a", "u", "33"),
            ("a", "v", "7"),
            ("a", "w", "?"),
        ),
        usagers=rows(
            PERSON_COLUMNS, *[("a", "p", "u", "1", "3")] * 2, ("a", "q", "w", "3", "2")
        ),
    )
    assert collect_sorted_tuples(result_df) == [
        (-1, 7, 2, 1, 0),
        (7, -1, 2, 1, 1),
        (7, 7, 2, 1, 1),
    ]


def test_pedestrian_risk_includes_wilson_interval(run):
    outcomes = [("v", "2"), ("v", "4"), ("v", "10"), (None, "1")]
    result_df = run(
        "pedestrian_risk_by_speed",
        caract=rows("num_acc", ("a",)),
        vehicules=rows("num_acc id_vehicule catv", ("a", "v", "37")),
        usagers=rows(
            PERSON_COLUMNS,
            *(
                ("a", str(n), vehicle_id, "3", grav)
                for n, (vehicle_id, grav) in enumerate(outcomes)
            ),
        ),
    )
    assert collect_sorted_tuples(result_df) == [
        (
            -1,
            "heavy",
            2,
            1,
            0.5,
            pytest.approx(0.0945, abs=1e-4),
            pytest.approx(0.9055, abs=1e-4),
        ),
        (-1, "other", 1, 0, 0, 0, pytest.approx(3.8416 / 4.8416)),
    ]


def test_adjusted_odds_ratio_removes_confounding_by_area_type(run):
    outcomes_by_group = {
        ("town", "1"): "21111" * 2,
        ("town", "0"): "21111",
        ("country", "1"): "21",
        ("country", "0"): "21" * 3,
    }
    persons = [
        (*group, grav)
        for group, outcomes in outcomes_by_group.items()
        for grav in outcomes
    ] + [("town", "8", "2")]
    drivers = [
        (str(person_id), "v", "1", *person) for person_id, person in enumerate(persons)
    ]
    result_df = run(
        "safety_equipment_effect",
        caract=rows("num_acc agg", ("town", "2"), ("country", None)),
        vehicules=rows(
            "num_acc id_vehicule catv", ("town", "v", "7"), ("country", "v", "7")
        ),
        usagers=rows("id_usager id_vehicule catu num_acc secu1 grav", *drivers),
    )
    assert collect_sorted_tuples(result_df) == [
        (7, 12, 11, pytest.approx(3 * 7 / (9 * 4)), pytest.approx(1))
    ]


def test_circumstance_rules_require_at_least_two_percent_support(run):
    lighting_codes = ["5", "5", "3", *[None] * 97]
    result_df = run(
        "serious_circumstance_rules",
        caract=rows(
            "num_acc lum",
            *(
                (str(accident_id), lum)
                for accident_id, lum in enumerate(lighting_codes)
            ),
        ),
        vehicules=rows("num_acc catv", ("0", "33"), ("0", "33"), ("1", "33")),
        usagers=rows(
            PERSON_COLUMNS, ("0", "p", "v", "1", "3"), ("9", "p", "v", "1", "2")
        ),
    )
    frequent_itemsets = ["catv=33", "catv=33,lum=5", "lum=5"]
    assert collect_sorted_tuples(result_df) == [
        (items, items.count("="), 2, 1, 0.5, 25) for items in frequent_itemsets
    ]
