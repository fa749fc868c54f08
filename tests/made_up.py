"""Synthetic test tables. No row describes a real accident, and the malformed values are intentional."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadtally.schemas import RAW_COLUMNS, TABLE_SCHEMAS

Rows = list[dict]

HEAVY_ACCIDENT = "2022000000007"
HEAVY_ORPHAN = "2023000000000"
GRID_SIDE, GRID_STEP = 6, 0.01
GRID_CODES = [
    *[
        "75056",
        "69123",
        "13055",
        "69000",
        "2A004",
        "1014",
        "97302",
        "97401",
        "-1",
        "75101",
        "0101499",
        " 1014",
    ],
    *(
        f"{department}{number:03d}"
        for department in ("01", "02")
        for number in range(100, 112)
    ),
]
EDGE_CASE_CODES = [
    "75116",
    "69266",
    "13000",
    "1331",
    "2a004",
    "9730299",
    "",
    "+7",
    "N/A",
    "é😀",
    'a,"b',
    "x\ny",
    "x\r",
    None,
]
RETIRED_CODES = ["50000", "50011", "51000", "52000", "52003", "53000", "54000", "55000"]
EDGE_CASE_NUMBERS = [
    " -1",
    "-1",
    None,
    "",
    " ",
    "N/A",
    "?",
    "77",
    "07",
    " 2",
    "3 ",
    "+1",
    "1.0",
    "2\n",
    "1234567890",
    "٢",
]
EDGE_CASE_POSITIONS = [
    *[
        ("0,0", "-0"),
        ("0", "2,5"),
        ("91", "2"),
        ("48", "180,5"),
        ("48,", "2"),
        ("4e1", "2"),
        (None, "2"),
        ("N/A", "-"),
    ],
    *[
        ("90", "0"),
        ("89,9996", "120"),
        ("89,9996", "-60"),
        ("-85", "-180"),
        ("2,013", "48,021"),
        ("-48,03", "-177,9"),
    ],
    *[
        ("10,5", "179,9997"),
        ("10,5", "-179,9998"),
        ("10,5", "180"),
        ("-20,9013", "55,5021"),
        ("-0,0003", "-0,0004"),
    ],
]
ADDRESSES = [
    *[
        "Rue de l'Été",
        "12, RUE DE L'ÉTÉ",
        " 3\xa0rue  de l'e\N{COMBINING ACUTE ACCENT}té\t",
    ],
    *["12 14 rue Haute", "12,rue Haute"],
    *[
        'Place "Verte"; nord',
        "C:\\route\\",
        "ligne\r\nsuivante",
        "12",
        "7 N/A",
        "NULL",
        "",
        " ",
        None,
        "#1",
        "😀" * 900,
    ],
    *(
        f"Allée {letter}"
        for letter in ["A", "B", "C", "D", "\0", "\ufeff", "\x85", '""']
    ),
]


def write_tables(data_dir: Path, part: str | None = None, **tables: Rows) -> str:
    """Write every input table as Parquet, empty by default. With ``part``, add a part file to each table directory."""
    for name, schema in TABLE_SCHEMAS.items():
        path = data_dir / f"{name}.parquet"
        if part is not None:
            path = path / f"{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)), path
        )
    return str(data_dir)


def rows(columns: str, *values: tuple) -> Rows:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_square_ring(x: float, y: float, side: float) -> list[list[float]]:
    """Build a closed, counter-clockwise square ring with a vertex at each corner and edge midpoint."""
    offsets = [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (1, 2), (0, 2), (0, 1), (0, 0)]
    return [
        [round(x + dx * side / 2, 9), round(y + dy * side / 2, 9)] for dx, dy in offsets
    ]


def geometry(geom_type: str | None, coordinates) -> dict:
    """Build a geometry struct. List coordinates are serialized to JSON; other values pass through unchanged."""
    return {
        "type": geom_type,
        "coordinates": (
            json.dumps(coordinates) if isinstance(coordinates, list) else coordinates
        ),
    }


def _make_communes() -> Rows:
    enclave = make_square_ring(2.003, 48.003, 0.004)
    features = []
    for index, code in enumerate(GRID_CODES):
        ring = make_square_ring(
            2 + index % GRID_SIDE * GRID_STEP,
            48 + index // GRID_SIDE * GRID_STEP,
            GRID_STEP,
        )
        features.append(
            (
                code,
                geometry(
                    "Polygon",
                    [ring[::-1] if index % 2 else ring, *[enclave] * (index == 0)],
                ),
            )
        )
    unit_ring = "[[0,0],[1,0],[1,1],[0,0]]"
    invalid_coordinates = [
        *[
            "[]",
            "[[]]",
            "[[[]]]",
            "",
            "null",
            f"[{unit_ring}",
            f"[{unit_ring}]]",
            f"[{unit_ring}] x",
            f"[{unit_ring}],[{unit_ring}]",
            unit_ring,
        ],
        *[
            f"[[{unit_ring}]]",
            f"[{unit_ring},]",
            f"[{unit_ring},null]",
            '[[[0,0],["1",0],[1,1],[0,0]]]',
            "[[[0,0],[1],[1,1],[0,0]]]",
        ],
        *[
            "[[[0,0],[NaN,0],[1,1],[0,0]]]",
            "[[[0,0],[01,0],[1,1],[0,0]]]",
            "[[[0,0],[null,0],[1,1],[0,0]]]",
        ],
        *[
            "[[[0,0],[1,0],[0,0]]]",
            "[[[0,0],[1,0],[1,1],[0,1]]]",
            "[[[0,0],[1,1],[2,2],[0,0]]]",
            f"[{unit_ring},{unit_ring}]",
        ],
    ]
    features += [
        ("75999", geometry("Polygon", [enclave])),
        features[13],
        ("03001", features[20][1]),
        (
            "97401",
            geometry(
                "MultiPolygon",
                [
                    [make_square_ring(55.5, -20.95, 0.1)],
                    [make_square_ring(55.7, -20.95, 0.02)[::-1]],
                ],
            ),
        ),
        (
            "04001",
            geometry(
                "Polygon",
                "[ [[-70, -30, 5],\n[2.5e1,-30,5],[25,4.7E1,6], [25,47,6],[-70,-30,7]] ]",
            ),
        ),
        ("04002", geometry("Polygon", [make_square_ring(179.5, 10, 0.9)])),
        (None, geometry("Polygon", [make_square_ring(1.99, 47.99, 0.2)])),
        *(
            (None, geom)
            for geom in [None, geometry(None, "[]"), geometry("Polygon", None)]
        ),
        *(
            ("05001", geometry(geom_type, f"[{unit_ring}]"))
            for geom_type in ["polygon", "MultiPolygon", "MultiLineString"]
        ),
        ("13000", geometry("Point", [2, 48])),
        *(
            (f"06{index:03d}", geometry("Polygon", text))
            for index, text in enumerate(invalid_coordinates)
        ),
    ]
    names = [
        "Saint-Étienne",
        "L'Isle",
        'Mont, dit "le Haut"',
        None,
        "",
        "  ",
        "Bourg\\Neuf",
        "Val\nBas",
        "100% <b>",
    ]
    return [
        {
            "fid": 500 - index,
            "code": code,
            "nom": names[index % len(names)],
            "geometry": geom,
        }
        for index, (code, geom) in enumerate(features)
    ]


def _random_code(rng: random.Random, *common_codes: int) -> str | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.1
        else str(rng.choice(common_codes))
    )


def _make_accident(rng: random.Random, accident_id: str | None) -> dict:
    peak_start = rng.choice(
        [
            datetime(2021, 12, 31, 22, 30),
            datetime(2022, 3, 13, 1),
            datetime(2023, 3, 13, 1),
        ]
    )
    occurred_at = rng.choice(
        [
            peak_start,
            peak_start,
            datetime(2021, 1, 1) + timedelta(days=rng.randrange(1095)),
        ]
    )
    occurred_at += timedelta(
        minutes=rng.choice(
            [rng.randrange(240), rng.randrange(8) * 60, rng.randrange(5) * 10]
        )
    )
    spread = rng.choice([0, 0.0015, 0.006, 0.07])
    lat, lon = (
        f"{centre + rng.uniform(-spread, spread) / 2:.7f}1"
        for centre in (48.0251, 2.0251)
    )
    row = {
        "num_acc": accident_id,
        "jour": f"{occurred_at.day:02d}",
        "mois": rng.choice(
            [
                f"{occurred_at.month:02d}",
                str(occurred_at.month),
                f" {occurred_at.month} ",
            ]
        ),
        "an": str(occurred_at.year),
        "hrmn": rng.choice(
            [f"{occurred_at:%H:%M}", f" {occurred_at.hour}:{occurred_at:%M}"]
        ),
        "dep": rng.choice(["75", "1", None]),
        "com": rng.choice(
            rng.choice(
                [["75101"], GRID_CODES, GRID_CODES[:3], EDGE_CASE_CODES + RETIRED_CODES]
            )
        ),
        "adr": rng.choice(ADDRESSES),
        "lat": lat.replace(".", ","),
        "long": f" {lon}",
        **{
            column: _random_code(rng, 1, 1, 2, 3)
            for column in ("lum", "agg", "int", "atm", "col")
        },
    }
    if rng.random() < 0.2:
        row["lat"], row["long"] = rng.choice(EDGE_CASE_POSITIONS)
    if rng.random() < 0.15:
        edge_cases = {
            "mois": ["13", "00", "janv.", None, "+3", "003", "3.0", "02"],
            "jour": ["31", "29", "0", None],
            "an": ["23", "1999", "2100", " 02022", None],
            "hrmn": ["24:00", "14h30", "9:5", "12:60", "012:00", None],
        }
        column = rng.choice(list(edge_cases))
        row[column] = rng.choice(edge_cases[column])
    return row


def _add_child_rows(
    rng: random.Random, accident_id: str | None, tables: dict[str, Rows], size: int
) -> None:
    def make_base_row(table: str) -> dict:
        return {column: _random_code(rng, 0, 1, 2) for column in RAW_COLUMNS[table]} | {
            "num_acc": accident_id
        }

    def make_id() -> str | None:
        return (
            rng.choice([None, "", "😀", "\uffee"])
            if rng.random() < 0.08
            else f"1\u00a0{rng.randrange(9999)}"
        )

    vehicle_ids = [make_id() for _ in range(rng.randrange(size // 2, size))]
    tables["vehicules"] += [
        make_base_row("vehicules")
        | {"id_vehicule": v, "catv": _random_code(rng, 7, 7, 33, 14)}
        for v in vehicle_ids
    ]
    for _ in range(rng.randrange(size // 2, 2 * size)):
        tables["usagers"].append(
            make_base_row("usagers")
            | {
                "id_usager": make_id(),
                "id_vehicule": rng.choice([*vehicle_ids * 3, None, "9"]),
            }
            | {
                "catu": _random_code(rng, 1, 2, 3),
                "grav": _random_code(rng, 1, 2, 3, 4, 4, 10),
                "secu1": _random_code(rng, 0, 1, 2, 8),
            }
            | {
                "an_nais": _random_code(
                    rng, 1900, 1912, 1957, 1958, 1978, 1998, 2004, 2005, 2022, 2030, 85
                )
            }
        )
    for _ in range(rng.randrange(size + 1)):
        tables["lieux"].append(
            make_base_row("lieux")
            | {
                "catr": _random_code(rng, 1, 1, 2, 4),
                "voie": _random_code(rng, 7, 7, 12),
                "vma": _random_code(rng, 5, 30, 50, 80, 130, 500),
            }
            | {
                "pr": _random_code(rng, 0, 1, 2, 3, 999999999),
                "pr1": _random_code(rng, 0, 1, 250, 500, 999, 1000, 1750),
            }
        )


def _with_duplicates(rng: random.Random, table: Rows) -> Rows:
    duplicates = [dict(row) for row in rng.choices(table, k=len(table) // 6)]
    for row in duplicates[::2]:
        column = rng.choice([column for column in row if column != "num_acc"])
        row[column] = rng.choice([None, rng.choice(table)[column]])
    return rng.sample(table + duplicates, len(table) + len(duplicates))


def _make_changes(rng: random.Random, accident_ids: list[str]) -> Rows:
    payloads = [_make_accident(rng, None) for _ in range(3)] + [{}]
    changes = []
    for change_id in rng.sample(range(1, 400), 300):
        accident_id = rng.choice(
            [
                accident_ids[1],
                accident_ids[1],
                rng.choice(accident_ids[20:60]),
                f"late{change_id % 30}",
                None,
            ]
        )
        op = rng.choice(["I", "I", "U", "U", "D", "D", "u", "X"])
        payload = (
            {}
            if op == "D" and change_id % 2
            else rng.choice([*payloads, _make_accident(rng, None)])
        )
        hours = rng.choice([0, 0, 23, 24, rng.randrange(-9000, 9000)])
        received_at = datetime(2022, 4, 12, tzinfo=UTC) + timedelta(
            hours=hours, microseconds=rng.choice([0, 0, 999999])
        )
        changes.append(
            payload
            | {
                "change_id": change_id,
                "received_at": received_at,
                "op": op,
                "num_acc": accident_id,
            }
        )
    changes += [changes[0]] * 100 + changes[:30]
    return rng.sample(changes, len(changes))


def _make_deliveries(rng: random.Random) -> Rows:
    lines = [
        "1;a;b",
        '"2";"x;""y""";"N/A"',
        "3",
        "",
        " ",
        ";;",
        ";;;",
        '4;"open',
        '5;"a"b;c;d;e',
        '6;a"b;"',
    ]
    lines += [
        '"";nan; NA',
        '7;a"b; "c"',
        "8;é😀;x\ry",
        '"""";"";""""""',
        "1;a;b",
        '9;"' + 'long""' * 3000 + '"',
    ]
    body = "\n".join(lines)
    files = [
        ("caract", f"Num_Acc;adr;com\n{body}\n"),
        (
            "caract",
            "\ufeff\r\n\r\n"
            + ' COM ;" Int ";"long"\r\n'
            + body.replace("\n", "\r\n")
            + "\r",
        ),
        *(
            (table, f"num_acc;{';'.join(columns[-2:])}\n{body}")
            for table, columns in RAW_COLUMNS.items()
        ),
        *(
            ("lieux", text)
            for text in [
                "",
                "\ufeff",
                "\n\r\n",
                "Num_Acc",
                "\ufeff\ufeffNum_Acc\n1",
                " \n1",
            ]
        ),
        *(
            ("caract", f"{header}\n1;2")
            for header in ["com;COM", "com;vma", 'com;"adr', "com;", ' "com";adr']
        ),
        *(
            (table, "Num_Acc\n1")
            for table in ["Caract", "autre", "", "usagers", "vehicules"]
        ),
        ("autre", ""),
    ]
    files += [files[0]] * 25 + files
    start = datetime(2023, 3, 11, 23, 30, tzinfo=UTC)
    return [
        {
            "file_id": file_id,
            "table_name": table,
            "file_name": "envoi.csv",
            "contenu": content,
        }
        | {"received_at": start + timedelta(hours=rng.choice([0, 1, 1, 26]))}
        for file_id, (table, content) in enumerate(rng.sample(files, len(files)))
    ]


def _make_mergers() -> Rows:
    early, late = date(2019, 1, 1), date(2022, 1, 1)
    return rows(
        "ancien_code nouveau_code date_effet",
        *((f"500{step:02d}", f"500{step + 1:02d}", early) for step in range(20)),
        *[
            ("50020", "01100", None),
            ("50020", "01100", None),
            ("51000", "51000", late),
            (None, "01100", late),
        ],
        *[
            ("52000", "52001", early),
            ("52001", "52002", early),
            ("52002", "52003", late),
            ("52003", "52001", late),
        ],
        *[
            ("53000", "01102", late),
            ("53000", "01101", late),
            ("53000", "01100", early),
            ("53000", "01099", None),
        ],
        *[("54000", None, late), ("54000", "01101", None), ("55000", None, late)],
    )


def make_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate all ten input tables with skewed keys.

    One accident ID accounts for a third of the accident rows, and one orphan key for many of the person rows.
    """
    rng = random.Random(seed)
    accident_ids = [f"2022{index:09d}" for index in range(700)] + [
        "",
        " 2022000000003",
        "😀",
        "\uffee",
        "N/A",
    ]
    tables = {table: [] for table in RAW_COLUMNS}
    tables["caract"] = [
        _make_accident(rng, accident_id)
        for accident_id in [*accident_ids, *[None] * 25]
    ]
    tables["caract"] += [_make_accident(rng, HEAVY_ACCIDENT)] * 350
    for accident_id in [*accident_ids, "late1", "late2", "orphan", None, None]:
        _add_child_rows(rng, accident_id, tables, rng.choice([1, 2, 3, 4]))
    for accident_id in (HEAVY_ACCIDENT, HEAVY_ORPHAN):
        _add_child_rows(rng, accident_id, tables, 200)
    coded_columns = [
        ("caract", "lum"),
        ("caract", "int"),
        ("usagers", "grav"),
        ("vehicules", "catv"),
        ("lieux", "num_acc"),
    ]
    coded_columns += [("caract", "LUM"), ("caract", "grav"), ("autre", "lum")]
    return {
        **{
            table: [
                *_with_duplicates(rng, tables[table]),
                dict.fromkeys(RAW_COLUMNS[table]),
            ]
            for table in tables
        },
        "communes": _make_communes(),
        "rectifications": _make_changes(rng, accident_ids),
        "livraisons": _make_deliveries(rng),
        "fusions": _make_mergers(),
        "populations": [
            {
                "code": code,
                "annee": year,
                "habitants": rng.choice([None, -1, 0, 40, 2_000_000_000]),
            }
            for code in [*GRID_CODES, *EDGE_CASE_CODES, "01014"]
            for year in rng.choices([None, 2019, 2021, 2022, 2023, 2024], k=5)
        ],
        "nomenclature": rows(
            "table_name column_name code libelle",
            *(
                (*column, code, f"label {code}")
                for column in coded_columns
                for code in ["-1", "1", "2", "7", "9", " 3"]
            ),
        ),
    }
