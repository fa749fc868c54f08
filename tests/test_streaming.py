"""Test streaming jobs across multiple micro-batches, restarts and interruptions."""

import os
import threading
import time

import pytest

from roadtally.jobs import all_jobs
from roadtally.sources.stored import BatchTable
from roadtally.streaming.alerts import (
    stream_accident_bursts,
    stream_join_casualties,
    stream_threshold_alerts,
)
from roadtally.streaming.changes import stream_distinct_changes
from roadtally.streaming.runner import STATE_PARTITIONS_SETTING, Pace, StreamRun
from tests.compare import collect_sorted_tuples
from tests.made_up import make_edge_case_tables, rows, write_tables
from tests.sessions import session_with

# The tables that each job reads as a stream. Its other input tables are static.
STREAMED_TABLES = {
    "stream_accident_bursts": ["caract"],
    "stream_corrected_counts": ["rectifications"],
    "stream_distinct_changes": ["rectifications"],
    "stream_join_casualties": ["caract", "usagers"],
    "stream_late_report_windows": ["rectifications"],
    "stream_load_deliveries": ["livraisons"],
    "stream_monthly_commune_stats": ["caract"],
    "stream_threshold_alerts": ["caract"],
}
UNKEYED_JOBS = {
    "stream_distinct_changes",
    "stream_late_report_windows",
    "stream_load_deliveries",
}


@pytest.fixture
def session(spark):
    return session_with(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.roadtally.heavyKeyRows": "20"},
    )


def remove_last_commit(output_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (output_dir / "progress/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def accidents_at(*times: str):
    return rows(
        "num_acc jour mois an hrmn com",
        *((time, "1", "2", "2023", time, "01014") for time in times),
    )


def test_late_accident_merges_two_bursts(session, tmp_path):
    burst_sizes = []
    for part, times in enumerate(
        [("1:00", "1:10", "2:10", "4:10", "5:10", "5:11", "6:12"), ("3:10",)]
    ):
        tables_dir = write_tables(
            tmp_path / "tables", part=str(part), caract=accidents_at(*times)
        )
        burst_sizes.append(
            collect_sorted_tuples(
                stream_accident_bursts(session, tables_dir, tmp_path / "output").select(
                    "n_events"
                )
            )
        )
    assert burst_sizes == [[(3,), (3,)], [(7,)]]


def test_alert_is_appended_in_batch_that_reaches_threshold(session, tmp_path):
    for part, batch_size in enumerate([1, 1, 12, 20]):
        accidents = accidents_at(*(f"{hour}:00" for hour in range(batch_size)))
        stream_threshold_alerts(
            session,
            write_tables(tmp_path / "tables", str(part), caract=accidents),
            tmp_path,
        )
    alerts_table = BatchTable(session, tmp_path / "alerts", "threshold int")
    assert [
        collect_sorted_tuples(alerts_table.read(before=batch_id))
        for batch_id in (2, 3, 4)
    ] == [[], [(2,), (10,)], [(2,), (10,)]]


def get_shuffle_write_bytes(session) -> int:
    """Return the total shuffle bytes written by all stages so far."""
    spark_context = session.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("name", sorted(STREAMED_TABLES.keys() - UNKEYED_JOBS))
def test_single_row_batch_does_not_shuffle_stored_tables(
    spark, tmp_path, monkeypatch, name
):
    def make_input_tables(ids):
        accidents = [
            (f"a{n}", "1", "2", "2023", f"3:{n % 3}0", f"{n // 3:05d}") for n in ids
        ]
        return {
            "caract": rows("num_acc jour mois an hrmn com", *accidents),
            "usagers": rows(
                "num_acc id_usager grav", *((f"a{n}", f"p{len(ids)}", "2") for n in ids)
            ),
            "rectifications": rows(
                "change_id op num_acc", *((n, "D", f"a{n % 30_000}") for n in ids[:1])
            ),
        }

    def instrumented_for_each_batch(
        run,
        stream,
        store,
        mode="append",
        original_for_each_batch=StreamRun.for_each_batch,
    ):
        def store_and_measure_shuffle(batch_df, batch_id):
            bytes_before = get_shuffle_write_bytes(spark)
            store(batch_df, batch_id)
            shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)

        original_for_each_batch(run, stream, store_and_measure_shuffle, mode)

    shuffle_bytes = []
    session = session_with(spark, {STATE_PARTITIONS_SETTING: "2"})
    monkeypatch.setattr(StreamRun, "for_each_batch", instrumented_for_each_batch)
    for part, ids in enumerate([range(30_000), [30_001]]):
        all_jobs()[name](
            session,
            write_tables(tmp_path / "tables", str(part), **make_input_tables(ids)),
            tmp_path,
        )
    assert len(shuffle_bytes) == 2
    assert shuffle_bytes[1] < 5000


def test_accident_key_skewed_after_restart_is_distributed_across_partitions(
    large, tmp_path
):
    large.conf.set(STATE_PARTITIONS_SETTING, "3")
    casualties = rows(
        "num_acc id_usager grav",
        *(("a", str(person_id), "2") for person_id in range(200)),
    )
    for part, input_tables in enumerate(
        [{"caract": rows("num_acc com", ("a", "1014"))}, {"usagers": casualties}]
    ):
        joined_df = stream_join_casualties(
            large,
            write_tables(tmp_path / "tables", str(part), **input_tables),
            tmp_path,
        )
    assert collect_sorted_tuples(joined_df) == sorted(
        ("a", str(person_id), "01014", "killed") for person_id in range(200)
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy("_metadata.file_path").count().collect()
        )
        < 150
    )
    assert len(list((tmp_path / "progress/state/0").glob("[0-9]*"))) == 3


def test_job_with_trigger_interval_runs_until_stopped(session, awkward_dir, tmp_path):
    def stop_once_caught_up():
        while not session.streams.active:
            time.sleep(0.1)
        (query,) = session.streams.active
        query.processAllAvailable()
        query.stop()

    threading.Thread(target=stop_once_caught_up, daemon=True).start()
    assert (
        stream_distinct_changes(
            session, awkward_dir, tmp_path, Pace(interval="1 second")
        ).count()
        == 300
    )
