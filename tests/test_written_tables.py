"""Test the persisted output of jobs that write more data than they return."""

import json

from roadtally.plans.corrections.feed import accident_history
from roadtally.plans.facts.documents import accident_documents
from roadtally.plans.spatial.black_spots import heatmap_pyramid
from roadtally.schemas import RAW_COLUMNS
from roadtally.statements import build_statement
from roadtally.streaming.changes import stream_distinct_changes
from tests.compare import assert_same_rows, run_sql


def test_accident_documents_are_written_as_json_lines(spark, awkward_dir, tmp_path):
    accident_documents(spark, awkward_dir, tmp_path)
    documents = [
        json.loads(line)
        for path in tmp_path.rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    expected = run_sql(
        f"{build_statement('accident_documents')} ORDER BY num_acc", awkward_dir
    ).to_pylist()
    assert sorted(documents, key=lambda document: document["num_acc"]) == expected


def test_history_table_preserves_all_accident_columns(spark, awkward_dir, tmp_path):
    accident_history(spark, awkward_dir, tmp_path)
    written_df = spark.read.parquet(f"{tmp_path}/accident_history").filter(
        "NOT withdrawn"
    )
    expected_sql = f"""
        SELECT DISTINCT * EXCLUDE (received_at, op)
        FROM rectifications SEMI JOIN ({build_statement("accident_history")}) USING (change_id)
        WHERE op <> 'D'
    """
    assert_same_rows(
        written_df.select("change_id", *RAW_COLUMNS["caract"]),
        run_sql(expected_sql, awkward_dir),
    )


def test_changes_table_preserves_all_columns(spark, awkward_dir, tmp_path):
    stream_distinct_changes(spark, awkward_dir, tmp_path)
    written_df = spark.read.parquet(f"{tmp_path}/changes").drop("valid")
    assert_same_rows(
        written_df, run_sql("SELECT DISTINCT * FROM rectifications", awkward_dir)
    )


def test_heatmap_is_partitioned_by_zoom_level(spark, awkward_dir, tmp_path):
    heatmap_pyramid(spark, awkward_dir, tmp_path)
    assert {path.name for path in tmp_path.glob("heatmap/*/")} == {
        f"zoom={zoom}" for zoom in range(6, 17)
    }
