"""Test the shared operators against brute-force references, with skewed keys and many partitions."""

import itertools
import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtally.functions.sphere import EARTH_RADIUS_M
from roadtally.operators.chains import resolve_chain_ends
from roadtally.operators.components import connected_components
from roadtally.operators.containment import join_containing_shapes
from roadtally.operators.itemsets import find_frequent_itemsets
from roadtally.operators.nearest import find_nearest_site
from roadtally.operators.ordering import OrderedGroups
from roadtally.operators.proximity import (
    SPACE_TIME_AXES,
    prepare_events,
    cluster_nearby_events,
    find_nearby_pairs,
    aggregate_prior_events,
)
from roadtally.operators.reshape import get_max_row_per_key
from roadtally.operators.sizing import MAX_SAMPLED_FOOTERS, estimate_rows
from roadtally.operators.skew import HEAVY_ROWS_SETTING, find_heavy_keys, salted_join
from roadtally.plans.spatial.black_spots import summarize_prior_accidents
from roadtally.sources import filesystem
from roadtally.sources.tables import write_table
from tests.compare import assert_same_rows, make_dataframe, collect_sorted_tuples
from tests.sessions import session_with


def group_by_label(node_labels) -> set[frozenset]:
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return set(map(frozenset, members.values()))


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return group_by_label((node, id(members)) for node, members in components.items())


def pairwise_distances_metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Return the great-circle distance matrix from the first points (rows) to the second (columns)."""

    def to_unit_vectors(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vectors(lat1, lon1)
    b = to_unit_vectors(lat2, lon2)
    return EARTH_RADIUS_M * np.arctan2(
        np.linalg.norm(np.cross(a[:, None], b), axis=2), a @ b.T
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large, how):
    left = make_dataframe(
        large, key=["hot"] * 300 + [None] * 300 + ["lost"] * 300 + list("abc")
    )
    right = make_dataframe(
        large, key=["hot", "hot", None, "a", "z"], value=[1, 2, 3, 4, 5]
    )
    assert find_heavy_keys(left, ["key"]).table.rows.count() == 3
    assert_same_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(large):
    left = large.range(0, 9000, numPartitions=30).selectExpr(
        "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = salted_join(left, large.range(9000).toDF("key"), ["key"])
    partition_sizes = Counter(
        row.task
        for row in joined_df.select(F.spark_partition_id().alias("task")).collect()
    )
    assert partition_sizes.total() == 9000
    assert max(partition_sizes.values()) < 3000


@pytest.mark.parametrize("partitions", ["2", "2000"])
def test_key_replication_depends_on_row_count_not_shuffle_partitions(spark, partitions):
    session = session_with(
        spark, {"spark.sql.shuffle.partitions": partitions, HEAVY_ROWS_SETTING: "100"}
    )
    heavy_keys = find_heavy_keys(
        make_dataframe(session, key=["a"] * 1500 + ["b"] * 101 + ["c"] * 100).coalesce(
            1
        ),
        ["key"],
    )
    replicated_df = heavy_keys.copied(make_dataframe(session, key=list("abc")), ["key"])
    assert Counter(row.key for row in replicated_df.collect()) == {
        "a": 15,
        "b": 2,
        "c": 1,
    }


def test_salting_has_no_limit_on_number_of_heavy_keys(large):
    left = large.range(1200 * 30).selectExpr("id", "id % 1200 AS key")
    salted_df = find_heavy_keys(left, ["key"]).drawn(left, ["key"])
    assert salted_df.select("key", "salt").distinct().count() == 2400


def test_count_rows_option_finds_same_heavy_keys(spark):
    session = session_with(spark, {HEAVY_ROWS_SETTING: "1000"})
    df = session.range(20_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    heavy_keys = find_heavy_keys(df, ["key"], count_rows=True)
    salt_counts = dict(heavy_keys.table.rows.collect())
    assert (heavy_keys.n_rows, len(salt_counts)) == (20_000, 2)
    assert (
        salt_counts.keys()
        == dict(find_heavy_keys(df, ["key"]).table.rows.collect()).keys()
    )
    # Each heavy key's row count is exactly four times the threshold, so the estimate may give 4 or 5 salts.
    assert set(salt_counts.values()) <= {4, 5}
    assert not find_heavy_keys(df.filter("key > 0"), ["key"], count_rows=True)


def test_salted_join_rejects_full_join_and_mismatched_key_types(large):
    left = make_dataframe(large, key=[1] * 100)
    with pytest.raises(ValueError, match="full"):
        salted_join(left, left, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(left, left.selectExpr("int(key) AS key"), ["key"])


def test_row_estimate_from_sampled_footers_handles_uneven_files(spark, tmp_path):
    for n_rows, n_files, value in [
        (100_000, 1, "md5(string(id))"),
        (80_000, 40, "'copy'"),
        (400, 40, "string(id)"),
    ]:
        df = spark.range(0, n_rows, numPartitions=n_files).selectExpr(
            f"{value} AS value"
        )
        df.write.parquet(str(tmp_path), mode="append")
    with mock.patch.object(
        filesystem, "footer_rows", wraps=filesystem.footer_rows
    ) as footer_rows_spy:
        assert estimate_rows(spark.read.parquet(str(tmp_path))) == pytest.approx(
            180_400, rel=0.05
        )
    assert footer_rows_spy.call_count <= MAX_SAMPLED_FOOTERS


def test_row_estimate_is_exact_for_few_files_empty_files_and_other_formats(
    spark, tmp_path
):
    folder = tmp_path / "é [1] 100%"
    df = spark.range(0, 1000, numPartitions=3)
    write_table(df, str(folder))
    (folder / "empty.parquet").touch()
    assert (
        estimate_rows(
            spark.read.schema(df.schema).parquet(filesystem.escape_glob(folder))
        )
        == 1000
    )
    assert estimate_rows(write_table(df.limit(0), f"{tmp_path}/none")) == 0
    df.write.orc(f"{tmp_path}/orc")
    assert estimate_rows(spark.read.orc(f"{tmp_path}/orc")) == estimate_rows(df) == 1000


def test_max_row_per_key_compares_columns_in_order_with_nulls_lowest(spark):
    df = make_dataframe(
        spark,
        key=[1, 1, 1, 2],
        a=[None, "", "", None],
        b=["z", "10", "4", None],
        c=["z", "z", "a", "b"],
    )
    assert collect_sorted_tuples(
        get_max_row_per_key(df, ["key"], "abc", needed="c")
    ) == [(1, "", "4", "a"), (2, None, None, "b")]
    assert collect_sorted_tuples(
        get_max_row_per_key(df, ["key"], "abc", needed="a")
    ) == [(1, ""), (2, None)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(large, keys):
    df = large.range(2000).selectExpr(
        "if(id % 4 = 0, id % 40, 7) key", "hash(id) place", "nullif(id % 2, 0) value"
    )
    ordered = OrderedGroups.of(df, keys, [F.desc("place")])
    window = Window.partitionBy(*keys).orderBy(F.desc("place"))
    expected = {
        "position": F.row_number().over(window).cast("long"),
        "before": F.lag("value").over(window),
        "after": F.lead("place").over(window),
    }
    actual = (
        ordered.with_position("position")
        .with_previous("before", "value")
        .with_next("after", "place")
    )
    assert ordered.stored.filter("key = 7").select("_slice").distinct().count() > 4
    assert_same_rows(actual.result(), df.withColumns(expected))


def test_connected_components_handles_long_chain_hub_and_random_edges(large):
    rng = random.Random(0)
    edges = list(itertools.pairwise(f"chain{n}" for n in rng.sample(range(400), 400)))
    edges += (
        [("hub", f"spoke{n}") for n in range(400)]
        + [("alone", "alone")]
        + [("a", "b"), ("b", "a")] * 50
    )
    edges += [(str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(250)]
    actual = connected_components(
        make_dataframe(large, **dict(zip("ab", zip(*edges))))
    ).collect()
    nodes = set(itertools.chain(*edges))
    assert len(actual) == len(nodes)
    assert group_by_label(actual) == reference_connected_components(nodes, edges)


def test_connected_components_handles_multiple_arrow_batches_per_partition(spark):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    edges_df = session.range(2000).selectExpr("id AS a", "id + 3 AS b")
    assert group_by_label(connected_components(edges_df).collect()) == {
        frozenset(range(start, 2003, 3)) for start in range(3)
    }


def test_resolves_chain_ends_and_returns_null_for_cycles(spark):
    successors = {n: n + 1 for n in range(70)} | {
        100: 101,
        101: 102,
        102: 103,
        103: 101,
        200: 200,
        300: 35,
    }
    actual_df = resolve_chain_ends(
        make_dataframe(
            spark, node=list(successors), successor=list(successors.values())
        )
    )
    cycle_rows = [(node, None, None) for node in (100, 101, 102, 103, 200)]
    assert collect_sorted_tuples(actual_df) == [
        *((n, 70, 70 - n) for n in range(70)),
        *cycle_rows,
        (300, 70, 36),
    ]


def make_clustered_events(spark, span_minutes: int):
    """Return events with their pairwise distances in metres and time differences in minutes.

    The events cluster around a junction, the North Pole and the antimeridian. A third share one location.
    """
    rng = np.random.default_rng(0)
    n_events = 900
    lat, lon, lon_spread = np.array(
        [(48, 2, 0.004), (89.997, 0, 179), (10, 180, 0.003)]
    )[rng.integers(3, size=n_events)].T
    lat = lat + rng.uniform(-0.003, 0.003, n_events)
    lon = (lon + rng.uniform(-1, 1, n_events) * lon_spread + 180) % 360 - 180
    lat[::3], lon[::3] = 48, 2
    minute_offsets = rng.integers(200, size=n_events) * span_minutes // 200
    timestamps = [
        datetime(2022, 1, 1, tzinfo=UTC) + timedelta(minutes=int(m))
        for m in minute_offsets
    ]
    events_df = prepare_events(
        make_dataframe(
            spark, id=range(n_events), lat=lat, lon=lon, occurred_at=timestamps
        )
    )
    return (
        events_df,
        pairwise_distances_metres(lat, lon, lat, lon),
        minute_offsets[:, None] - minute_offsets,
    )


@pytest.mark.parametrize("heavy_rows", ["100000", "20"])
def test_nearby_pairs_and_clusters_match_brute_force_with_and_without_heavy_keys(
    spark, heavy_rows
):
    events_df, distances, time_diffs = make_clustered_events(
        session_with(spark, {HEAVY_ROWS_SETTING: heavy_rows}), span_minutes=200
    )
    expected = [
        (a, b)
        for a, b in np.argwhere((distances <= 100) & (abs(time_diffs) <= 10)).tolist()
        if a < b
    ]
    assert (
        collect_sorted_tuples(
            find_nearby_pairs(events_df, "id", 100, 10).select("id", "other_id")
        )
        == expected
    )
    clustered_df = cluster_nearby_events(events_df, 100, 10).select("id", "component")
    assert group_by_label(clustered_df.collect()) == reference_connected_components(
        range(len(distances)), expected
    )


def test_clusters_hotspot_too_dense_to_enumerate_pairs(spark):
    hotspot_df = spark.range(150_000).selectExpr(
        "48 + rand(1) / 500 + int(id = 0) AS lat",
        "2 + rand(2) / 500 AS lon",
        "timestamp_seconds(0) AS occurred_at",
    )
    cluster_sizes_df = (
        cluster_nearby_events(prepare_events(hotspot_df), 100, 10)
        .groupBy("component")
        .count()
        .select("count")
    )
    assert collect_sorted_tuples(cluster_sizes_df) == [(1,), (149_999,)]


@pytest.mark.parametrize("session", ["spark", "large"])
def test_prior_event_aggregates_match_brute_force_with_and_without_heavy_keys(
    request, session
):
    year_minutes = 365 * 24 * 60
    events_df, distances, time_diffs = make_clustered_events(
        request.getfixturevalue(session), span_minutes=2 * year_minutes
    )
    measures_df = events_df.selectExpr(*SPACE_TIME_AXES, "1L AS n", "id AS top")
    aggregates_df = aggregate_prior_events(
        events_df, measures_df, 200, year_minutes, {"n": "sum", "top": "max"}
    )
    in_range = (distances <= 200) & (time_diffs > 0) & (time_diffs <= year_minutes)
    expected = [
        (event_id, mask.sum(), mask.nonzero()[0].max())
        for event_id, mask in enumerate(in_range)
        if mask.any()
    ]
    assert (
        collect_sorted_tuples(
            events_df.join(aggregates_df, SPACE_TIME_AXES).select("id", "n", "top")
        )
        == expected
    )


@pytest.mark.parametrize("heavy_rows", ["100000", "100"])
def test_prior_accidents_in_hotspot_match_brute_force_without_materializing_pairs(
    spark, monkeypatch, heavy_rows
):
    year_minutes = 365 * 24 * 60
    written_row_counts = []

    def write_and_count(df, path):
        written_df = write_table(df, path)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr("roadtally.sources.tables.write_table", write_and_count)
    events_df, distances, time_diffs = make_clustered_events(
        session_with(spark, {HEAVY_ROWS_SETTING: heavy_rows}),
        span_minutes=2 * year_minutes,
    )
    actual_df = summarize_prior_accidents(
        events_df.selectExpr(
            *SPACE_TIME_AXES,
            "string(id) AS num_acc",
            "1 AS n_killed",
            "id % 2 = 1 AS serious",
        )
    )
    expected = []
    for event_id, mask in enumerate(
        (distances <= 200) & (time_diffs > 0) & (time_diffs <= year_minutes)
    ):
        prior_ids = mask.nonzero()[0]
        _, latest_id = min(
            ((time_diffs[event_id, prior_id], str(prior_id)) for prior_id in prior_ids),
            default=(0, None),
        )
        expected.append((str(event_id), len(prior_ids), sum(prior_ids % 2), latest_id))
    assert collect_sorted_tuples(actual_df) == sorted(expected)
    assert max(written_row_counts) <= len(distances)


def make_star_ring(
    rng, x: float, y: float, radius: float, n_vertices: int
) -> list[list[float]]:
    angles = np.linspace(0, 2 * math.pi, n_vertices, endpoint=False)
    radii = radius * rng.uniform(0.4, 1, n_vertices)
    ring = np.column_stack(
        [x + radii * np.cos(angles), y + radii * np.sin(angles)]
    ).tolist()
    return [*ring, ring[0]]


def ring_contains(ring, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    vertex_offsets = np.array([complex(*vertex) for vertex in ring])[:, None] - (
        lon + 1j * lat
    )
    return abs(np.angle(vertex_offsets[1:] / vertex_offsets[:-1]).sum(axis=0)) > 1


def test_containment_matches_winding_numbers_for_shapes_of_any_size(large):
    rng = np.random.default_rng(0)
    centres = rng.uniform(-1, 1, (40, 2))
    shapes = [
        [
            [make_star_ring(rng, x, y, 0.3, 60), make_star_ring(rng, x, y, 0.1, 9)],
            [make_star_ring(rng, y, x, 0.02, 5)],
        ]
        for x, y in centres
    ]
    shapes += [
        [[make_star_ring(rng, 0, 0, 1000, 7), make_star_ring(rng, 0, 0, 1, 500)]],
        [[make_star_ring(rng, 500, 0, 1, 5)]],
    ]
    lon, lat = rng.uniform(-1.2, 1.2, (2, 3000))
    expected = {
        (point_id, fid)
        for fid, shape in enumerate(shapes)
        for exterior, *holes in shape
        for point_id in np.flatnonzero(
            ring_contains(exterior, lon, lat)
            > sum(ring_contains(h, lon, lat) for h in holes)
        )
    }
    actual_df = join_containing_shapes(
        make_dataframe(large, id=range(3000), lat=lat, lon=lon),
        make_dataframe(large, fid=range(42), shape=shapes),
    )
    assert set(collect_sorted_tuples(actual_df.select("id", "fid"))) == expected


def test_nearest_site_matches_brute_force_worldwide(large):
    rng = np.random.default_rng(0)
    sites = np.vstack(
        [rng.normal((46, 2), 1.5, (300, 2)), [(-21, 55), (10, 179.9), (46, 2), (46, 2)]]
    )
    points = np.vstack(
        [
            rng.normal((46, 2), 2, (300, 2)),
            rng.uniform((-90, -180), (90, 180), (200, 2)),
        ]
    )
    points = np.vstack(
        [points, [(90, 180), (-90, -180), (10, -179.9)], [(46, 2)] * 200]
    )
    distance_matrix = pairwise_distances_metres(*points.T, *sites.T)
    actual_df = find_nearest_site(
        make_dataframe(
            large, id=range(len(points)), lat=points[:, 0], lon=points[:, 1]
        ),
        "id",
        make_dataframe(large, fid=range(len(sites)), lat=sites[:, 0], lon=sites[:, 1]),
    )
    _, fids, distances = zip(*collect_sorted_tuples(actual_df))
    assert list(fids) == distance_matrix.argmin(axis=1).tolist()
    assert distances == pytest.approx(distance_matrix.min(axis=1))


def test_frequent_itemsets_match_brute_force_subset_counts(spark):
    rng = random.Random(0)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randrange(7))), rng.randrange(1, 5))
        for _ in range(200)
    ]
    support = Counter()
    for basket, weight in baskets:
        for size in (1, 2, 3):
            support.update(dict.fromkeys(itertools.combinations(basket, size), weight))
    actual_df = find_frequent_itemsets(
        make_dataframe(spark, **dict(zip(["basket", "n"], zip(*baskets)))), ["n"], 50, 3
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (",".join(items), len(items), n) for items, n in support.items() if n >= 50
    )
