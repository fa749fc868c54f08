"""Test the batch, report and load CLI commands on a small synthetic dataset with hand-calculated results."""

import json
import logging
import uuid

import pytest

from roadtally.cli import main
from roadtally.errors import InputError
from roadtally.plans.monthly.batch import run_monthly_batch
from roadtally.plans.report.from_files import run_month_report
from roadtally.schemas import MONTHS
from roadtally.sources.monthly_folders import scan_archive
from tests.compare import read_csv_rows, collect_sorted_tuples
from tests.made_up import make_square_ring
from tests.sessions import count_rows_read

RAW_FILES = {
    "caract": "Num_Acc;mois;com a1;01;75101 a2;01;75116 a3;01;69266 a4;01;69000 a5;01;1331 a6;01;1014 a7;01;2A004 "
    "a8;01; a9;02;9730299 a10;13;01014 a11;2;13000 a11;2;13000",
    "vehicules": "Num_Acc;id_vehicule a1;v1 a1;v2 a2;v3 a3;v4 a5;v5 a6;v6 a8;v7 a9;v8 a11;v9 zz;N/A",
    "usagers": "Num_Acc;sexe;grav a1;1;1 a1;2;4 a1;1;2 a2;2;3 a3;1;2 a3;-1;-1 a4;2;4 a5;1;3 a6;-1;4 a8;1;4 a9;1;10 "
    "a9;2;4 a11;1;3 zz;1;4",
}
EXPECTED_STATS = [
    ("01", "01014", 1, 1, 0, 0, 4.0),
    ("01", "13055", 1, 1, 1, 0, 3.0),
    ("01", "2A004", 1, 0, 0, 0, None),
    ("01", "69000", 1, 0, 0, 1, 4.0),
    ("01", "69123", 1, 1, 1, 0, 2.0),
    ("01", "75056", 2, 3, 2, 2, 3.5),
    ("02", "13000", 2, 2, 2, 0, 3.0),
    ("02", "97302", 1, 1, 1, 1, 4.0),
]


def run(*args) -> int:
    return main([str(arg) for arg in args])


def write_raw_files(folder):
    folder.mkdir()
    for table, lines in RAW_FILES.items():
        (folder / f"{table}-2023.csv").write_text(lines.replace(" ", "\n"))
    return folder


@pytest.fixture
def raw(spark, tmp_path):
    return write_raw_files(tmp_path / "raw")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("published")
    assert run("batch", write_raw_files(folder / "raw"), folder / "archive") == 0
    return folder / "archive"


@pytest.fixture(scope="module")
def boundaries(tmp_path_factory):
    shapes = {
        "75056": [make_square_ring(2, 48, 1)],
        "1014": [make_square_ring(5, 46, 2)],
        "2A004": None,
        "33063": [make_square_ring(0, 44, 1)],
    }
    features = [
        {
            "type": "Feature",
            "properties": {"code": code, "nom": f'Ville, "{code}" é'},
            "geometry": rings and {"type": "Polygon", "coordinates": rings},
        }
        for code, rings in shapes.items()
    ]
    path = tmp_path_factory.mktemp("boundaries") / "communes.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}))
    return path


def test_batch_publishes_expected_stats(spark, archive, capsys):
    assert collect_sorted_tuples(scan_archive(spark, archive)) == EXPECTED_STATS
    assert run("months", archive) == 0
    assert capsys.readouterr().out.split() == [f"{month:02d}" for month in range(1, 13)]


def test_batch_rerun_overwrites_complete_and_partial_months(
    spark, raw, tmp_path, caplog
):
    output_dir = tmp_path / "archive"
    run("batch", raw, output_dir, "--months", 1)
    (output_dir / "02/_temporary").mkdir(parents=True)
    (output_dir / "02/part-0.csv").write_text("com_insee,nbr_accidents\n13000,2\n")
    caplog.clear()
    run("batch", raw, output_dir, "--months", 1, 2)
    assert collect_sorted_tuples(scan_archive(spark, output_dir)) == EXPECTED_STATS
    assert sorted(message[:8] for message in caplog.messages) == [
        "Month 01",
        "Month 02",
    ]


@pytest.mark.parametrize("months", [["03"], MONTHS], ids=["one month", "all"])
def test_batch_scans_accident_file_once(spark, raw, tmp_path, months):
    accidents = [f"a{n};{n % 12 + 1};01014" for n in range(1200)]
    (raw / "caract-2023.csv").write_text("\n".join(["Num_Acc;mois;com", *accidents]))
    n_read = count_rows_read(
        spark, lambda: run_monthly_batch(spark, raw, tmp_path / "archive", months)
    )
    assert len(accidents) <= n_read < 2 * len(accidents)


@pytest.mark.parametrize("months", [["01", "03"], MONTHS], ids=["two months", "all"])
def test_batch_aggregates_null_keys_duplicates_and_malformed_rows_as_is(
    large, raw, tmp_path, months
):
    retained_lines = [
        *["a1;1;75101"] * 50,
        "a2; +01 ;75116;extra",
        ";001;1014",
        "a3;01;N/A",
        "a5;2;1331",
    ]
    dropped_lines = ["a4;01;", "a6;;1014", "a6;1.0;1014", "a8;01", ";;", ""]
    (raw / "caract-2023.csv").write_text(
        "\n".join(["Num_Acc;mois;com", *dropped_lines, *retained_lines])
    )
    expected = [
        ("01", "00N/A", 1, 1, 1, 0, 2.0),
        ("01", "01014", 0, 0, 0, 0, None),
        ("01", "75056", 51, 101, 100, 51, 3.98),
        ("02", "13055", 1, 1, 1, 0, 3.0),
    ]
    published_df = run_monthly_batch(large, raw, tmp_path / "archive", months)
    assert collect_sorted_tuples(published_df) == [
        row for row in expected if row[0] in months
    ]


def test_batch_writes_header_only_csv_for_month_without_accidents(spark, raw, tmp_path):
    assert run_monthly_batch(spark, raw, tmp_path, [7]).isEmpty()
    assert len(read_csv_rows(tmp_path / "07")) == 1


def test_batch_writes_nothing_on_invalid_input(raw, tmp_path, capsys):
    assert run("batch", raw, tmp_path / "archive", "--months", 13) == 2
    (raw / "usagers-2023.csv").write_text("Num_Acc;grav\n")
    assert run("batch", raw, tmp_path / "archive") == 2
    assert "usagers-2023.csv lacks the column sexe" in capsys.readouterr().err
    assert not (tmp_path / "archive").exists()


def test_report_includes_only_communes_with_a_boundary_feature(
    spark, archive, boundaries, tmp_path
):
    report = run_month_report(spark, archive, boundaries, tmp_path)
    assert collect_sorted_tuples(report.summary) == [
        ("01", 4, 4, 2, 2, 3.75, "4", "4", "2", "2", "3.75")
    ]
    assert collect_sorted_tuples(report.shapes.select("com_insee", "class_index")) == [
        ("01014", 0),
        ("2A004", 0),
        ("75056", 1),
    ]
    assert collect_sorted_tuples(report.markers.select("com_insee", "lat", "lon")) == [
        ("01014", 47, 6),
        ("75056", 48.5, 2.5),
    ]
    assert collect_sorted_tuples(report.top.select("position", "com_insee")) == [
        (1, "75056"),
        (2, "01014"),
        (3, "2A004"),
    ]
    assert read_csv_rows(tmp_path / "01/accidents_mois_01") == [
        [
            "com_insee",
            "nom_commune",
            "nbr_accidents",
            "nbr_vehicules",
            "nb_hommes",
            "nb_femmes",
            "grav_moyenne",
        ],
        ["75056", 'Ville, "75056" é', "2", "3", "2", "2", "3.5"],
        ["01014", 'Ville, "1014" é', "1", "1", "0", "0", "4.0"],
        ["2A004", 'Ville, "2A004" é', "1", "0", "0", "0", ""],
    ]


def test_min_accidents_filters_layers_but_not_totals_or_breaks(
    spark, archive, boundaries, tmp_path
):
    assert (
        run("report", archive, boundaries, tmp_path, "--month", 1, "--min-accidents", 2)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/01/summary").first().total_accidents == 4
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/01/shapes").select("com_insee", "class_index")
    ) == [("75056", 1)]
    assert len(read_csv_rows(tmp_path / "01/accidents_mois_01")) == 2


def test_missing_metrics_display_as_zero_or_na_and_are_not_exported(
    spark, boundaries, tmp_path
):
    (tmp_path / "archive/07").mkdir(parents=True)
    (tmp_path / "archive/07/accidents_07.csv").write_text(
        "com_insee,nbr_accidents\n1014,12345\n"
    )
    report = run_month_report(spark, tmp_path / "archive", boundaries, tmp_path)
    assert collect_sorted_tuples(report.summary) == [
        ("07", 12345, 0, 0, 0, None, "12,345", "0", "0", "0", "N/A")
    ]
    assert (
        "Véhicules : 0<br>💀 Gravité moyenne : N/A<br>👨 Hommes : 0 (N/A)"
        in report.markers.first().label
    )
    assert read_csv_rows(tmp_path / "07/accidents_mois_07")[0] == [
        "com_insee",
        "nom_commune",
        "nbr_accidents",
    ]


@pytest.mark.parametrize(
    ("month", "minimum", "message"),
    [("13", 1, "not in"), ("01", 0, "1 to 2"), ("01", 3, "1 to 2")],
)
def test_report_rejects_missing_month_or_out_of_range_minimum(
    spark, archive, boundaries, tmp_path, month, minimum, message
):
    with pytest.raises(InputError, match=message):
        run_month_report(spark, archive, boundaries, tmp_path, month, minimum)
    assert not list(tmp_path.iterdir())


def test_report_warns_and_writes_nothing_for_month_without_active_communes(
    spark, archive, boundaries, tmp_path, caplog
):
    assert run_month_report(spark, archive, boundaries, tmp_path, "02") is None
    assert [record.levelno for record in caplog.records] == [logging.WARNING]
    assert not list(tmp_path.iterdir())


def test_cli_runs_jobs_by_name_on_loaded_tables_and_imported_boundaries(
    spark, raw, boundaries, tmp_path, capsys
):
    tables_dir = tmp_path / "tables"
    (raw / "lieux.csv").write_text("Num_Acc\n")
    assert (
        run(
            "load",
            raw,
            "--database",
            f"raw{uuid.uuid4().hex}",
            "--location",
            tables_dir,
        )
        == 0
    )
    assert run("boundaries", boundaries, tables_dir) == 0
    assert (
        run(
            "run",
            "top_communes",
            tables_dir,
            "--set",
            "size=2",
            "--save",
            tmp_path / "top",
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/top").select("position", "com_insee")
    ) == [(1, "75056"), (2, "01014")]
    assert run("run", "top_communes", tables_dir, "--output-dir", tmp_path) == 2
    assert run("run", "top_communes", tables_dir, "--save", tables_dir) == 2
    assert run("run", "top_communes", tables_dir, "--set", "size=many") == 2
    assert run("run", "accident_history", tables_dir) == 2
    assert run("jobs") == 0
    captured = capsys.readouterr()
    assert "top_communes: List the twenty" in captured.out
    assert "Its options: size, min_accidents" in captured.err
    assert "rectifications.parquet does not exist" in captured.err
