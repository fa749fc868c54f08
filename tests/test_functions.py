"""Test column expressions against hand-calculated values and Python reference results."""

import itertools
import json
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.functions import (
    classes,
    codes,
    delimited,
    formatting,
    geometry,
    sphere,
    statistics,
    text,
    values,
)
from roadtally.operators.outlines import build_outline_geometries
from tests import made_up
from tests.compare import make_dataframe
from tests.made_up import make_square_ring


def evaluate(spark, expression, **columns) -> list:
    return (
        make_dataframe(spark, **columns)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function("x"), x=list(cases)))) == cases


def test_zero_pad_preserves_signs_and_never_truncates(spark):
    inputs = ["1014", "1234567", "-1", "+1", "-", "", " 1", "--1", "é😀", "-12345"]
    assert_maps(
        spark,
        codes.zero_pad,
        {None: None, **{value: value.zfill(5) for value in inputs}},
    )


def test_city_rules_apply_before_zero_padding(spark):
    cases = {
        "75116": "75056",
        "69266": "69123",
        "69000": "69000",
        "690001": "69000",
        "13000": "13000",
    }
    cases |= {
        "1331": "13055",
        "01331": "01331",
        " 7511": " 7511",
        "2a004": "2a004",
        "": "00000",
        None: None,
    }
    assert_maps(spark, codes.commune_code, cases)


def test_city_rules_can_be_overridden(spark):
    rules = [codes.CityRule("6938", "69123", exemptions=("69380",))]
    assert_maps(
        spark,
        lambda x: codes.commune_code(x, rules),
        {"69381": "69123", "69380": "69380", "751": "00751"},
    )
    assert_maps(spark, lambda x: codes.commune_code(x, []), {"75116": "75116"})


def test_overseas_department_codes_have_three_characters(spark):
    assert_maps(
        spark,
        codes.department_code,
        {"97302": "973", "98818": "988", "2A004": "2A", None: None},
    )


def test_number_parses_only_plain_digits(spark):
    malformed = ["-1", " -1", "+1", "1.0", "", "1234567890", "2\n", "\t2", "٢", None]
    assert_maps(
        spark,
        values.number,
        {" 07 ": 7, "999999999": 999999999, **dict.fromkeys(malformed)},
    )


def test_severity_codes_are_parsed_as_finite_numbers(spark):
    malformed = ["N/A", "NaN", "Infinity", "1e999", "4d", "0x1p2", ""]
    assert_maps(
        spark,
        values.finite_number,
        {" -1": -1, "2.5": 2.5, "1e1\n": 10, **dict.fromkeys(malformed)},
    )


def test_month_label_accepts_only_integers_from_one_to_twelve(spark):
    malformed = ["0", "13", "-1", "3.0", "janv.", "", "99999999999", None]
    assert_maps(
        spark,
        values.month_label,
        {"1": "01", " 12 ": "12", "+003": "03", **dict.fromkeys(malformed)},
    )


def test_parse_date_accepts_only_valid_dates_in_this_century(spark):
    actual = evaluate(
        spark,
        values.parse_date("y", "m", "d"),
        y=["2024", "2023", "23", "2100", "2023"],
        m=["2", "02", "1", "1", "999999999"],
        d=[" 29", "29", "1", "1", "1"],
    )
    assert actual == [date(2024, 2, 29), None, None, None, None]


def test_parse_utc_timestamp_ignores_session_timezone_dst_gap(spark):
    cases = {
        "2:30": datetime(2022, 3, 13, 2, 30, tzinfo=UTC),
        **dict.fromkeys(["24:00", "14h30", "9:5", "12:60"]),
    }
    assert_maps(
        spark, lambda x: values.parse_utc_timestamp(F.lit(date(2022, 3, 13)), x), cases
    )


def test_position_is_null_unless_both_coordinates_are_valid(spark):
    actual = evaluate(
        spark,
        F.array(*values.position("lat", "lon")),
        lat=["48,5", "0", "0,0", "90,1", "48,", "48"],
        lon=[" -1.25", "180", "-0", "2", "2", None],
    )
    assert actual == [[48.5, -1.25], [0, 180], *[[None, None]] * 4]


def test_rounding_and_formatting_match_numpy_and_python(spark):
    ratios = [
        total / count
        for count in [*range(1, 81), 2000]
        for total in range(4 * count + 1)
    ] + [1234.565]
    assert evaluate(spark, formatting.round_metric(F.col("x")), x=ratios) == list(
        np.round(ratios, 2)
    )
    assert evaluate(spark, formatting.format_decimal("x", 2), x=ratios) == [
        f"{x:.2f}" for x in ratios
    ]
    percent = [x * 100 for x in ratios]
    assert evaluate(spark, formatting.format_decimal("x", 1, "%"), x=percent) == [
        f"{x:.1f}%" for x in percent
    ]
    assert_maps(spark, formatting.format_total, {0: "0", 1234567: "1,234,567"})


def test_marker_label_shows_undefined_metrics_as_na(spark):
    label = formatting.format_marker_label(
        F.col("name"),
        F.lit(4),
        F.lit(1200),
        F.col("men"),
        F.col("women"),
        F.col("grav"),
    )
    populated, missing = evaluate(
        spark, label, name=["A%s", None], men=[1, 0], women=[15, 0], grav=[3.5, None]
    )
    assert populated.split("<br>") == [
        "A%s",
        "🟥 Accidents : 4",
        "🚗 Véhicules : 1200",
        "💀 Gravité moyenne : 3.50",
        "👨 Hommes : 1 (6.2%)",
        "👩 Femmes : 15 (93.8%)",
    ]
    assert missing.count("N/A") == 4
    assert_maps(spark, formatting.marker_radius, {1: 4.0, 4: 5.0, 16: 7.0})


def test_class_breaks_are_evenly_spaced_integers(spark):
    max_counts = [*range(11, 3000), 10**12]
    expected = [
        [*np.linspace(1, max_count, 6, dtype=int), max_count + 1]
        for max_count in max_counts
    ]
    assert (
        evaluate(spark, classes.compute_class_breaks(F.col("x")), x=max_counts)
        == expected
    )
    assert_maps(
        spark,
        lambda x: classes.compute_class_breaks(F.col(x)),
        {1: [1, 2], 10: list(range(1, 12))},
    )
    breaks = classes.compute_class_breaks(F.lit(353))
    assert_maps(
        spark,
        lambda x: classes.assign_class(F.col(x), breaks),
        {1: 0, 70: 0, 71: 1, 352: 4, 353: 5},
    )


@pytest.mark.parametrize(
    ("kind", "coordinates", "area", "lon", "lat"),
    [
        ("Polygon", [make_square_ring(0, 0, 4)], 16, 2, 2),
        (
            "Polygon",
            [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)],
            15,
            61 / 30,
            61 / 30,
        ),
        (
            "MultiPolygon",
            [[make_square_ring(0, 0, 2)], [make_square_ring(4, 0, 1)[::-1]]],
            5,
            1.7,
            0.9,
        ),
        ("Polygon", [[[0, 0], [6, 0], [0, 3], [0, 0]]], 9, 2, 1),
        ("Polygon", [make_square_ring(170, -80, 0.00002)], 4e-10, 170.00001, -79.99999),
    ],
)
def test_centroid_is_weighted_by_area(spark, kind, coordinates, area, lon, lat):
    centroid = geometry.centroid(geometry.parse_shape(F.col("x")))
    (actual,) = evaluate(spark, centroid, x=[made_up.geometry(kind, coordinates)])
    assert actual["area"] == pytest.approx(area, rel=1e-6, abs=0)
    assert (actual["lon"], actual["lat"]) == pytest.approx((lon, lat), rel=1e-12)


def test_parse_shape_preserves_all_points_of_large_polygon(spark):
    ring = [
        [math.cos(step / 10_000), math.sin(step / 10_000)] for step in range(60_000)
    ]
    point_count = F.size(geometry.shape_points(geometry.parse_shape(F.col("x"))))
    assert evaluate(spark, point_count, x=[made_up.geometry("Polygon", [ring])]) == [
        60_000
    ]


def fields_by_hand(line: str) -> list[str] | None:
    if not line.startswith('"'):
        field, separator, rest = line.partition(";")
    else:
        field, closing_quote, after_quote = line[1:].replace('""', "\0").partition('"')
        field, (separator, rest) = field.replace("\0", '"'), (
            after_quote[:1],
            after_quote[1:].replace("\0", '""'),
        )
        if not closing_quote or separator not in ("", ";"):
            return None
    remaining_fields = fields_by_hand(rest) if separator else []
    return None if remaining_fields is None else [field, *remaining_fields]


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a;"', repeat=length)
    ]
    assert evaluate(spark, delimited.split_fields(F.col("x")), x=lines) == list(
        map(fields_by_hand, lines)
    )


def test_street_name_normalization_preserves_accents(spark):
    cases = {
        "12, RUE DE L'ÉTÉ": "rue de l'été",
        " 3\u00a0rue  de l'e\u0301te\u0301\r\n": "rue de l'été",
    }
    cases |= {
        "12 14 Rue Ete": "14 rue ete",
        "12,rue": "12,rue",
        "12": "12",
        "ΟΔΟΣ": "οδος",
        None: None,
    }
    assert_maps(spark, text.street_name, cases)


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    metres = sphere.great_circle_metres("a", "b", "c", "d")
    actual = evaluate(
        spark,
        metres,
        a=[0, 89.5, 10],
        b=[179.5, 0, 20],
        c=[0, 89.5, -10],
        d=[-179.5, 180, -160],
    )
    assert actual == pytest.approx(np.array([1, 1, 180]) * sphere.METRES_PER_DEGREE)


def test_wilson_interval(spark):
    ci_none, ci_some, ci_all = evaluate(
        spark, F.array(*statistics.wilson_interval(F.col("x"), F.lit(10))), x=[0, 3, 10]
    )
    assert (ci_none[0], ci_all[1]) == (0, 1)
    assert ci_some == pytest.approx([0.10779, 0.60323], abs=1e-5)


def random_squares(seed: int) -> tuple[list, set]:
    cells = np.argwhere(np.random.default_rng(seed).random((9, 9)) < 0.6).tolist()
    edges = set()
    for x, y in cells:
        edges ^= {
            (*min(edge), *max(edge))
            for edge in itertools.pairwise(make_square_ring(x, y, 1))
        }
    return cells, edges


@pytest.fixture(scope="module")
def outlines(spark) -> dict[int, dict]:
    """Return outline geometries of random squares keyed by seed, plus a single open edge under key -1."""
    edges = [(seed, edge) for seed in range(30) for edge in random_squares(seed)[1]] + [
        (-1, (0.0, 0.0, 1.0, 1.0))
    ]
    outlines_df = build_outline_geometries(
        make_dataframe(spark, **dict(zip(["seed", "edge"], zip(*edges)))), "seed"
    )
    return {row.seed: json.loads(row.geometry) for row in outlines_df.collect()}


@pytest.mark.parametrize("seed", range(30))
def test_outline_of_random_squares_preserves_total_area(outlines, seed):
    (cells, edges), outline = random_squares(seed), outlines[seed]
    areas = [
        [
            sum(a[0] * b[1] - b[0] * a[1] for a, b in itertools.pairwise(ring)) / 2
            for ring in polygon
        ]
        for polygon in outline["coordinates"]
    ]
    assert outline["type"] == "MultiPolygon"
    assert all(
        exterior > 0 and all(hole < 0 for hole in holes) for exterior, *holes in areas
    )
    assert sum(map(sum, areas)) == len(cells)
    assert sum(
        len(ring) - 1 for polygon in outline["coordinates"] for ring in polygon
    ) == len(edges)
    assert all(
        len(set(map(tuple, ring))) == len(ring) - 1
        for polygon in outline["coordinates"]
        for ring in polygon
    )


def test_unclosed_edges_produce_multilinestring(outlines):
    assert outlines[-1] == {
        "type": "MultiLineString",
        "coordinates": [[[0, 0], [1, 1]]],
    }
