"""Test that jobs that persist tables are idempotent across reruns and restarts after an interruption."""

from datetime import UTC, datetime

import pytest

from roadtally.plans.corrections.feed import apply_corrections
from roadtally.plans.corrections.refresh import refresh_archive, scheduled_refresh
from roadtally.plans.corrections.republish import merge_stats_changes, replace_one_month
from roadtally.plans.facts.accidents import clean_accidents
from roadtally.plans.loading.ledger import DeliveryStore, load_deliveries_once
from roadtally.plans.monthly.extracts import monthly_raw_extracts
from roadtally.plans.monthly.stats import monthly_commune_stats, compute_monthly_stats
from roadtally.schemas import MONTHS, STATS_SCHEMA
from roadtally.sources import filesystem
from roadtally.sources.monthly_folders import (
    list_months,
    scan_archive,
    write_each_month,
    write_monthly_csv,
)
from roadtally.sources.stored import BatchTable, SnapshotTable
from roadtally.sources.tables import TableFolder
from roadtally.statements import build_statement
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.made_up import rows, write_tables

EARLY = datetime(2023, 1, 1, tzinfo=UTC)
LATE = datetime(2023, 6, 1, tzinfo=UTC)


def test_apply_corrections_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = apply_corrections(spark, awkward_dir, tmp_path).toArrow()
    assert_same_rows(apply_corrections(spark, awkward_dir, tmp_path), first_result)


def test_merge_persists_changes_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert not merge_stats_changes(spark, awkward_dir, tmp_path).isEmpty()
    assert merge_stats_changes(spark, awkward_dir, tmp_path).isEmpty()
    stats_table = SnapshotTable(spark, tmp_path / "stored_stats", STATS_SCHEMA)
    assert stats_table.numbers() == [0, 1]
    assert_same_rows(
        stats_table.read(), run_sql(build_statement("corrected_stats"), awkward_dir)
    )


def test_republishing_can_empty_a_month_without_modifying_others(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        caract=rows("num_acc mois com", ("a", "3", "01014"), ("b", "4", "01014")),
        rectifications=rows(
            "change_id received_at op num_acc", (1, LATE, "D", "a"), (2, LATE, "D", "b")
        ),
    )
    archive_dir = tmp_path / "archive"

    def get_other_month_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in archive_dir.glob("[0-9]*/*")
            if path.parent.name != "03"
        }

    assert monthly_commune_stats(spark, tables_dir, archive_dir).count() == 2
    mtimes_before = get_other_month_mtimes()
    for _ in range(2):
        assert collect_sorted_tuples(
            replace_one_month(spark, tables_dir, archive_dir, [3])
        ) == [("04", "01014", 1, 0, 0, 0, None)]
    assert get_other_month_mtimes() == mtimes_before


def test_republishing_backfills_partially_written_archive(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        caract=rows("num_acc mois com", *((m, m, "01014") for m in MONTHS)),
    )
    write_monthly_csv(
        compute_monthly_stats(TableFolder(spark, tables_dir)),
        tmp_path / "archive",
        [1, 2],
    )
    (tmp_path / "archive/05/_temporary").mkdir(parents=True)
    assert collect_sorted_tuples(
        replace_one_month(spark, tables_dir, tmp_path / "archive")
    ) == [(month, "01014", 1, 0, 0, 0, None) for month in MONTHS]


def test_month_stays_readable_when_overwrite_is_interrupted(
    spark, tmp_path, monkeypatch
):
    def publish(count_expr: str) -> None:
        stats_df = spark.sql("SELECT '01' AS mois, '01014' AS com_insee")
        write_each_month(
            stats_df,
            ["01"],
            ["com_insee", f"{count_expr} AS nbr_accidents"],
            lambda month: f"{tmp_path}/{month}",
        )

    def read_published_rows() -> list[tuple]:
        return collect_sorted_tuples(
            scan_archive(spark, tmp_path).select("mois", "nbr_accidents")
        )

    def rename_then_interrupt(
        session, path, new_path, original_rename=filesystem.rename
    ):
        original_rename(session, path, new_path)
        raise KeyboardInterrupt

    publish("1")
    with pytest.raises(Exception, match="stopped"):
        publish("int(raise_error('stopped'))")
    assert read_published_rows() == [("01", 1)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "rename", rename_then_interrupt)
        publish("2")
    assert read_published_rows() == [("01", 2)]
    publish("3")
    assert (read_published_rows(), list_months(spark, tmp_path)) == (
        [("01", 3)],
        ["01"],
    )


def test_refresh_loads_incrementally_and_rewrites_only_changed_months(spark, tmp_path):
    before_cutoff = datetime(2022, 12, 31, 23, 59, tzinfo=UTC)
    tables_dir = write_tables(
        tmp_path / "tables",
        caract=rows(
            "num_acc mois com",
            ("a", "1", "01014"),
            ("b", "2", "01014"),
            ("c", "3", "01014"),
        ),
        livraisons=rows(
            "file_id received_at table_name file_name contenu",
            (1, before_cutoff, "usagers", "u", "num_acc;sexe;grav\nnew;2;3"),
            (2, EARLY, "caract", "c", "num_acc;mois;com\nnew;1;1014\ngone;4;1014"),
            (3, LATE, "usagers", "u", "num_acc;sexe;grav\nnew;2;3"),
        ),
        rectifications=rows(
            "change_id received_at op num_acc",
            (1, before_cutoff, "D", "gone"),
            (2, LATE, "D", "b"),
        ),
    )
    assert collect_sorted_tuples(scheduled_refresh(spark, tables_dir, tmp_path)) == [
        ("01", "01014", 2, 0, 0, 1, 3.0, 1),
        ("03", "01014", 1, 0, 0, 0, None, 1),
    ]
    assert sorted(
        path.name[:2] for path in (tmp_path / "archive/_previous").iterdir()
    ) == ["01", "02"]
    store = DeliveryStore(spark, f"{tmp_path}/deliveries")
    assert (
        refresh_archive(TableFolder(spark, tables_dir), store, f"{tmp_path}/archive")
        == []
    )


def test_rerun_fully_overwrites_previous_outputs(spark, awkward_dir, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        caract=rows("num_acc mois com", ("a", " 3", "1"), (None, "x", "2")),
    )
    for input_dir in (awkward_dir, tables_dir):
        extracts_df = monthly_raw_extracts(spark, input_dir, tmp_path / "extracts")
        cleaned_df = clean_accidents(spark, input_dir, tmp_path / "clean")
    assert collect_sorted_tuples(extracts_df) == [("03", "caract", 1, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/extracts/caract").select("mois", "com")
    ) == [(" 3", "1")]
    assert collect_sorted_tuples(cleaned_df.select("num_acc")) == [("a",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/clean/quarantine").select("mois", "com")
    ) == [("x", "2")]


def test_load_interrupted_before_ledger_write_creates_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = BatchTable.write

    def interrupt_ledger_write(table, *args):
        if table.path.endswith("ledger"):
            raise KeyboardInterrupt
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchTable, "write", interrupt_ledger_write)
        load_deliveries_once(spark, awkward_dir, tmp_path)
    expected = run_sql(build_statement("load_deliveries_once"), awkward_dir)
    assert_same_rows(load_deliveries_once(spark, awkward_dir, tmp_path), expected)


def test_file_redelivered_in_later_run_is_marked_duplicate(spark, tmp_path):
    columns = "file_id received_at table_name file_name contenu"
    delivery_batches = [
        rows(columns, (5, LATE, "lieux", "a", "vma\n50")),
        rows(
            columns,
            (1, EARLY, "lieux", "b", "vma\n50"),
            (2, EARLY, "lieux", "a", "vma\n80"),
        ),
    ]
    for part, files in enumerate(delivery_batches):
        tables_dir = write_tables(tmp_path / "tables", part=str(part), livraisons=files)
        ledger_df = load_deliveries_once(spark, tables_dir, tmp_path / "store")
    assert collect_sorted_tuples(
        ledger_df.select("file_id", "duplicate_of", "n_rows")
    ) == [(1, 5, 0), (2, None, 1), (5, None, 1)]
    stored_df = DeliveryStore(spark, tmp_path / "store").raw_tables["lieux"].read()
    assert collect_sorted_tuples(stored_df.select("file_id", "vma")) == [
        (2, "80"),
        (5, "50"),
    ]
