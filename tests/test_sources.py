"""Test file readers, writers and crash-safe tables. All file contents are synthetic."""

import gzip
import json
from types import SimpleNamespace

import pytest
from hypothesis import given

from roadtally.errors import InputError
from roadtally.plans.boundaries.shapes import describe_shapes
from roadtally.schemas import STATS_SCHEMA
from roadtally.sources import stored, workspace
from roadtally.sources.geojson import scan_geojson
from roadtally.sources.monthly_folders import (
    list_months,
    scan_archive,
    scan_month,
    write_monthly_csv,
)
from roadtally.sources.stored import BatchTable, SnapshotTable
from roadtally.sources.tables import TableFolder
from tests.compare import assert_same_rows, read_csv_rows, collect_sorted_tuples
from tests.made_up import geometry, make_square_ring, write_tables
from tests.sessions import LARGE_DATA_SETTINGS, session_with


def write_file(path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def test_monthly_csv_round_trip_preserves_codes_and_nulls(large, tmp_path):
    codes = [" 1014", "01014", '0a,"b', "00x\ny", "2A00 "]
    stats_df = large.createDataFrame(
        [("01", code, 2, 3, 1, 0, None) for code in codes[::-1]], STATS_SCHEMA
    )
    write_monthly_csv(stats_df, tmp_path, [1, "2"])
    assert list_months(large, tmp_path) == ["01", "02"]
    assert read_csv_rows(tmp_path / "01")[1:] == [
        [code, "2", "3", "1", "0", ""] for code in sorted(codes)
    ]
    assert read_csv_rows(tmp_path / "02") == [STATS_SCHEMA.names[1:]]
    assert_same_rows(scan_archive(large, tmp_path), stats_df)


def test_external_archive_columns_are_resolved_by_header(spark, tmp_path):
    write_file(
        tmp_path / "01/accidents_01.csv",
        "nb_femmes,nbr_accidents,com_insee\r\n3.0,2,1014\r\n",
    )
    write_file(
        tmp_path / "2/a.csv",
        "com_insee,nbr_accidents,grav_moyenne,note\n2A004,1,3.5,x\n",
    )
    write_file(tmp_path / "2/b.csv", "nbr_accidents,com_insee\n7,75056\n")
    write_file(tmp_path / "old/a.csv", "com_insee,nbr_accidents\n2A004,9\n")
    write_file(tmp_path / "03", "a file, not a folder")
    assert collect_sorted_tuples(scan_archive(spark, tmp_path)) == [
        ("01", "01014", 2, 0, 0, 3, None),
        ("2", "2A004", 1, 0, 0, 0, 3.5),
        ("2", "75056", 7, 0, 0, 0, None),
    ]
    january_df = scan_month(spark, tmp_path, "01")
    assert january_df.columns == ["mois", "com_insee", "nbr_accidents", "nb_femmes"]
    assert len(january_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({}, "does not exist"),
        ({"old/a.csv": ""}, "holds no month"),
        ({"01/notes.txt": ""}, "no CSV file"),
        ({"01/a.csv": "com_insee,nb_hommes\n"}, "lacks the column nbr_accidents"),
        (
            {"01/a.csv": "com_insee,nbr_accidents\n", "01/_temporary/0": ""},
            "unfinished",
        ),
    ],
)
def test_invalid_archive_raises_descriptive_error(spark, tmp_path, files, message):
    for name, content in files.items():
        write_file(tmp_path / "archive" / name, content)
    with pytest.raises(InputError, match=message):
        scan_archive(spark, tmp_path / "archive")


def make_boundary_features(name: str = 'É "Feature" }') -> list[dict]:
    return [
        {
            "type": "Feature",
            "properties": {"fid": 7, "code": 1014, "nom": name},
            "geometry": None,
        },
        *(
            {
                "id": str(fid),
                "type": "Feature",
                "geometry": {
                    "type": "MultiPolygon",
                    "coordinates": [[make_square_ring(fid / 7, 2, 3)]],
                },
                "properties": {"fid": fid},
            }
            for fid in range(8, 60)
        ),
    ]


def to_feature_collection_json(features: list[dict], **json_options) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "crs": {"type": "name"}, "features": features},
        **json_options
    )


def assert_read_as(spark, path, expected_features: list[dict]):
    actual_df = scan_geojson(spark, path)
    for row, feature in zip(
        actual_df.orderBy("fid").collect(), expected_features, strict=True
    ):
        properties = feature["properties"]
        assert row[:3] == (
            properties["fid"],
            "1014" if "code" in properties else None,
            properties.get("nom"),
        )
        assert (
            row[3]
            and {"type": row[3].type, "coordinates": json.loads(row[3].coordinates)}
        ) == feature["geometry"]
    return actual_df


@pytest.mark.parametrize(
    "text",
    [
        to_feature_collection_json(make_boundary_features(), separators=(",", ":")),
        "\ufeff"
        + to_feature_collection_json(
            make_boundary_features(), indent=1, ensure_ascii=False
        )
        + "\n",
        "\n".join(map(json.dumps, make_boundary_features())),
    ],
    ids=["one line", "indented", "sequence"],
)
def test_single_boundary_file_is_split_across_partitions(spark, tmp_path, text):
    write_file(tmp_path / "communes.geojson", text)
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "997"})
    assert (
        assert_read_as(
            session, tmp_path / "communes.geojson", make_boundary_features()
        ).rdd.getNumPartitions()
        > 10
    )


@pytest.mark.parametrize(
    ("name", "sort_keys"), [("Feature", False), ('V{i"}l\\}le\\', True)]
)
def test_boundary_file_is_split_regardless_of_json_layout(
    spark, tmp_path, name, sort_keys
):
    write_file(
        tmp_path / "communes.geojson",
        to_feature_collection_json(make_boundary_features(name), sort_keys=sort_keys),
    )
    session = session_with(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.files.maxPartitionBytes": "2500"}
    )
    assert (
        assert_read_as(
            session, tmp_path / "communes.geojson", make_boundary_features(name)
        ).rdd.getNumPartitions()
        > 1
    )


@pytest.mark.parametrize(
    ("split_bytes", "sort_keys"), [("499", False), ("1m", False), ("1500", True)]
)
def test_missing_feature_ids_default_to_position(
    spark, tmp_path, split_bytes, sort_keys
):
    features = [
        {"type": "Feature", "properties": {"code": str(i)}, "geometry": None}
        for i in range(40)
    ]
    write_file(
        tmp_path / "communes.geojson",
        to_feature_collection_json(features, sort_keys=sort_keys),
    )
    actual_df = scan_geojson(
        session_with(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}),
        tmp_path,
    )
    assert collect_sorted_tuples(actual_df.select("fid", "code")) == [
        (i, str(i)) for i in range(40)
    ]


def test_duplicate_feature_id_is_rejected(spark, tmp_path):
    features = [
        {"type": "Feature", "properties": properties}
        for properties in ({"fid": 1}, {}, {})
    ]
    write_file(tmp_path / "communes.geojson", to_feature_collection_json(features))
    with pytest.raises(InputError, match="the fid or the position 1"):
        scan_geojson(spark, tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        None,
        "code;nom",
        '{"type": "Topology"}',
        to_feature_collection_json(make_boundary_features())[:-2] + ",",
        to_feature_collection_json(make_boundary_features()).replace("]]]]", "]]]", 1),
    ],
    ids=["missing", "not JSON", "other JSON", "cut off", "broken feature"],
)
def test_invalid_boundary_file_raises_descriptive_error(spark, tmp_path, content):
    if content is not None:
        write_file(tmp_path / "communes.geojson", content)
    with pytest.raises(
        InputError, match="not a GeoJSON" if content else "does not exist"
    ):
        scan_geojson(spark, tmp_path / "communes.geojson")


def test_describe_shapes_reports_part_counts_and_bounding_box(spark, tmp_path):
    shapes = [
        geometry(
            "MultiPolygon",
            [
                [make_square_ring(2, 48, 2), make_square_ring(3, 49, 0.5)],
                [make_square_ring(-1, 44, 1)],
            ],
        ),
        None,
    ]
    communes = [
        {"fid": fid, "code": "1014", "geometry": shape}
        for fid, shape in enumerate(shapes)
    ]
    assert collect_sorted_tuples(
        describe_shapes(
            TableFolder(spark, write_tables(tmp_path, communes=communes))["communes"]
        )
    ) == [
        (0, "01014", None, "MultiPolygon", 2, 3, 27, -1, 44, 4, 50),
        (1, "01014", *[None] * 9),
    ]


def failing_rows(spark):
    return spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")


def test_snapshot_is_replaced_atomically(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id bigint")
    assert table.read().isEmpty()
    for n_rows in range(1, 7):
        table.write(spark.range(n_rows), table.next_number())
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_rows(spark), table.next_number())
    assert (
        table.read().count(),
        table.read(before=5).count(),
        table.next_number(),
    ) == (6, 5, 6)
    assert len(list(tmp_path.iterdir())) == 4


def test_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "id bigint")
    for batch_id in (0, 1, 1):
        table.write(spark.range(10), batch_id)
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_rows(spark), 2)
    assert (table.read().count(), table.read(before=1).count(), table.numbers()) == (
        20,
        10,
        [0, 1],
    )


def test_batches_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGED_FOLDERS", 2)
    table = BatchTable(spark, tmp_path, "id bigint")
    for batch_id in [*range(9), 8, *range(9, 20)]:
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_tuples(table.read()) == [
        (batch_id,) for batch_id in range(20)
    ]
    assert (table.read(before=19).count(), table.next_number()) == (19, 20)
    assert len(table.read().inputFiles()) == 4
    assert len(list(tmp_path.iterdir())) < 16


def test_output_path_resolves_under_configured_checkpoint_dir(spark):
    assert workspace.resolve_output_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
