"""Test map job outputs by reading and decoding them in pure Python."""

import itertools
import json
import math
import random
from collections import Counter, defaultdict

from roadtally.functions.tiles import BUFFER_PIXELS, TILE_PIXELS
from roadtally.operators.outlines import build_outline_geometries
from roadtally.plans.boundaries.departments import department_map_layer
from roadtally.plans.boundaries.vector_tiles import choropleth_vector_tiles
from roadtally.plans.spatial.repairs import repair_positions
from tests.compare import collect_sorted_tuples
from tests.made_up import geometry, rows, make_square_ring, write_tables


def signed_area(ring) -> float:
    return (
        sum(a[0] * b[1] - b[0] * a[1] for a, b in itertools.pairwise([*ring, ring[0]]))
        / 2
    )


def read_written_features(folder) -> list[dict]:
    return [
        json.loads(line)
        for path in folder.rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]


def test_department_enclosing_another_is_written_with_a_hole(spark, tmp_path):
    communes = [
        {
            "fid": n,
            "code": f"0100{n}",
            "geometry": geometry("Polygon", [make_square_ring(n % 3, n // 3, 1)]),
        }
        for n in range(9)
    ]
    communes[4]["code"] = "02001"
    layer_df = department_map_layer(
        spark, write_tables(tmp_path / "tables", communes=communes), tmp_path / "layer"
    )
    features = sorted(
        read_written_features(tmp_path / "layer"), key=lambda feature: feature["id"]
    )
    assert [
        tuple(feature["properties"].values()) for feature in features
    ] == collect_sorted_tuples(layer_df)
    areas = [
        [list(map(signed_area, rings)) for rings in feature["geometry"]["coordinates"]]
        for feature in features
    ]
    assert areas == [[[9, -1]], [[1]]]


def test_touching_and_nested_outlines_preserve_total_area(spark):
    rng = random.Random(3)
    regions = {
        f"random {n}": {
            (x, y) for x in range(9) for y in range(9) if rng.random() < 0.6
        }
        for n in range(4)
    }
    regions["nested"] = {
        (x, y)
        for x in range(9)
        for y in range(9)
        if max(abs(x - 4), abs(y - 4)) % 2 == 0
    }
    edges = [("open", [0.0, 0.0, 1.0, 1.0])]
    for name, cells in regions.items():
        rings = [map(tuple, make_square_ring(x, y, 1)) for x, y in cells]
        edge_counts = Counter(
            sum(sorted(edge), ()) for ring in rings for edge in itertools.pairwise(ring)
        )
        edges += [
            (name, list(edge)) for edge, count in edge_counts.items() if count == 1
        ]
    outlines_df = build_outline_geometries(
        spark.createDataFrame(edges, "region string, edge array<double>"), "region"
    )
    geometries = {row.region: json.loads(row.geometry) for row in outlines_df.collect()}
    assert geometries["open"] == {
        "type": "MultiLineString",
        "coordinates": [[[0, 0], [1, 1]]],
    }
    areas = {
        name: [
            list(map(signed_area, rings)) for rings in geometries[name]["coordinates"]
        ]
        for name in regions
    }
    assert sorted(areas["nested"]) == [[1], [25, -9], [81, -49]]
    for name, cells in regions.items():
        assert sum(map(sum, areas[name])) == len(cells)
        assert all(
            exterior > 0 and all(hole < 0 for hole in holes)
            for exterior, *holes in areas[name]
        )


def test_repaired_positions_must_fall_within_declared_commune(large, tmp_path):
    shapes = {
        "75056": [make_square_ring(2, 48, 1), make_square_ring(2.8, 48.8, 0.1)],
        "97401": [make_square_ring(55, -21, 1)],
    }
    shapes |= {
        "1001": [make_square_ring(-1, 44, 1.5)],
        "13001": [make_square_ring(5, 43, 0.5)],
        "13004": [make_square_ring(4, 43, 0.9)],
    }
    folder = write_tables(
        tmp_path,
        communes=[
            {"fid": n, "code": c, "geometry": geometry("Polygon", shapes[c])}
            for n, c in enumerate(shapes)
        ],
        caract=rows(
            "num_acc com lat long",
            *[
                ("sound", "75101", "48,5", "2,5"),
                ("sound either way", "01001", "44,5", "0,25"),
            ],
            *[("swapped", "75101", "2,5", "48,5")] * 50,
            *[
                ("comma", "75056", "4850000000", " 2,5"),
                ("west", "01001", "44,5", "0,75"),
            ],
            *[
                ("south", "97401", "20,5", "55,5"),
                ("into the hole", "75056", "2,85", "48,85"),
            ],
            *[
                ("elsewhere", "97401", "2,5", "48,5"),
                ("no commune", None, "2,5", "48,5"),
            ],
            *[("junk", "75056", "N/A", "2,5"), (None, "75056", "2,5", "48,5")],
            *[("next door", "13001", "4,5", "43,5"), ("home", "13004", "4,5", "43,5")],
            ("six decimals", "01001", "44500000", "-0250000"),
        ),
    )
    assert collect_sorted_tuples(repair_positions(large, folder)) == [
        ("comma", "75056", "lost_comma", 48.5, 2.5),
        ("home", "13004", "swapped", 43.5, 4.5),
        ("six decimals", "01001", "lost_comma", 44.5, -0.25),
        ("south", "97401", "latitude_sign", -20.5, 55.5),
        ("swapped", "75056", "swapped", 48.5, 2.5),
        ("west", "01001", "longitude_sign", 44.5, -0.75),
    ]


def decode_varints(data):
    value = shift = 0
    for byte in data:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of values keyed by field number."""
    stream, fields = iter(data), defaultdict(list)
    varints = decode_varints(stream)
    for key in varints:
        value = next(varints)
        fields[key >> 3].append(
            bytes(itertools.islice(stream, value)) if key & 7 == 2 else value
        )
    return fields


def decode_rings(data: bytes) -> list[list[tuple[int, int]]]:
    varints, rings, cursor = decode_varints(data), [], (0, 0)
    for command in varints:
        if command & 7 == 1:
            rings.append([])
        for _ in range(0 if command & 7 == 7 else command >> 3):
            cursor = tuple(
                coord + (zigzag >> 1 ^ -(zigzag & 1))
                for coord, zigzag in zip(cursor, varints)
            )
            rings[-1].append(cursor)
    return rings


def decode_tile(data: bytes) -> list[dict]:
    layer = message(message(data)[3][0])
    assert (layer[15], layer[1], layer[5]) == ([2], [b"communes"], [TILE_PIXELS])
    values = [
        value[1][0].decode() if 1 in value else value[4][0]
        for value in map(message, layer[4])
    ]
    features = []
    for feature in map(message, layer[2]):
        tags = list(decode_varints(feature[2][0]))
        properties = {
            layer[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2])
        }
        features.append(
            {"fid": feature[1][0], "rings": decode_rings(feature[4][0]), **properties}
        )
    return features


def make_wavy_commune_grid(
    grid_size: int = 6, steps: int = 25
) -> list[list[list[float]]]:
    """Build rings for a grid of communes with densely sampled, wavy shared borders."""

    def to_lon_lat(i: int, j: int) -> list[float]:
        return [
            -1.5 + i / 50 + 0.03 * math.sin(j / 3),
            44 + j / 50 + 0.03 * math.sin(i / 4),
        ]

    offsets = [(k, 0) for k in range(steps)] + [(steps, k) for k in range(steps)]
    offsets += [(steps - i, steps - j) for i, j in offsets] + [(0, 0)]
    return [
        [to_lon_lat(x * steps + i, y * steps + j) for i, j in offsets]
        for x in range(grid_size)
        for y in range(grid_size)
    ]


def test_simplified_tiles_have_no_gaps_between_adjacent_communes(spark, tmp_path):
    commune_rings = make_wavy_commune_grid()
    folder = write_tables(
        tmp_path,
        communes=[
            {
                "fid": n,
                "code": f"01{n:03d}",
                "geometry": geometry("Polygon", [ring[:: 1 if n % 2 else -1]]),
            }
            for n, ring in enumerate(commune_rings)
        ],
        caract=rows(
            "num_acc mois com",
            *((str(n), "1", f"01{n:03d}") for n in range(len(commune_rings))),
        ),
    )
    tiles = choropleth_vector_tiles(spark, folder, zooms=[3, 9]).collect()
    rings = {
        row[1:4]: [
            ring for feature in decode_tile(row.tile) for ring in feature["rings"]
        ]
        for row in tiles
    }

    buffered_tile_area = (TILE_PIXELS + 2 * BUFFER_PIXELS) ** 2
    interior_tiles = [(9, x, y) for x in (255, 256) for y in (181, 182, 183, 184)]
    assert [sum(map(signed_area, rings[tile])) for tile in interior_tiles] == [
        buffered_tile_area
    ] * len(interior_tiles)

    low_zoom_tiles = [rings[tile] for tile in rings if tile[0] == 3]
    assert (
        sum(len(ring) for tile in low_zoom_tiles for ring in tile)
        < sum(map(len, commune_rings)) / 2
    )
    for tile in low_zoom_tiles:
        edge_counts = Counter(
            edge for ring in tile for edge in itertools.pairwise([*ring, ring[0]])
        )
        xs, ys = zip(*(start for start, _ in edge_counts))
        interior_edges = [
            (a, b)
            for a, b in edge_counts
            if min(xs) + 2 < a[0] < max(xs) - 2 and min(ys) + 2 < a[1] < max(ys) - 2
        ]
        assert interior_edges
        assert all(edge_counts[a, b] == edge_counts[b, a] for a, b in interior_edges)
