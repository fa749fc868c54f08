"""Detect anomalous accidents by ranking how unlikely their code combinations are.

A *record* is one person with their vehicle, road and accident codes. A vehicle or accident without persons also
counts as a record. The model is a Chow-Liu tree: each column is conditioned on one parent column, chosen to
maximize mutual information over the whole tree, and falls back to its marginal frequency if the parent is missing.
Training counts code pairs and scoring joins records to those counts, so codes are used and reported without
re-encoding.
"""

from collections.abc import Mapping, Sequence
from itertools import batched, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.ordering import OrderedGroups
from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.skew import SizedTable, find_heavy_keys, salted_join
from roadtally.plans.facts.persons import persons_with
from roadtally.sources.tables import TableFolder, Tables, stage_table, write_table
from roadtally.sources.workspace import resolve_output_path

# Input columns of a record. Age is bucketed by decade so it can be treated as a categorical code.
RECORD_COLUMNS = "lum agg inter atm col catr vma surf catv catu sexe secu1 grav n_vehicles age".split()
CODE_COLUMNS = [*RECORD_COLUMNS[:-1], "age_decade"]
COLUMN_PAIRS = list(combinations(CODE_COLUMNS, 2))

# Ten blocks of six columns, such that every column pair appears in at least one block.
COLUMN_BLOCKS = [
    (*left, *right) for left, right in combinations(batched(CODE_COLUMNS, 3), 2)
]

# Weight split across an accident's records, so a large accident cannot make its own codes look common.
ACCIDENT_WEIGHT = 720_720

# Smoothing weight added to every distribution, so unseen codes and pairs get a small nonzero probability.
PRIOR_WEIGHT = ACCIDENT_WEIGHT

# Surprisal is summed as integer millionths of a bit, so ranks do not depend on row order.
UNITS_PER_BIT = 1_000_000

_CELL_KEY = ["name", "code", "given_code"]

# Codes have at most nine digits, so a code and its parent code can be packed into one integer for fast lookups.
_KEY_BASE = 2**32


def build_coded_records(tables: Tables) -> DataFrame:
    """Return a staged table with ``num_acc``, ``id_usager`` and the ``CODE_COLUMNS`` of every record."""
    persons = persons_with(tables, RECORD_COLUMNS, keep_unoccupied=True)
    records = persons.selectExpr("*", "int(age div 10 * 10) AS age_decade")
    return stage_table(
        records.select(
            "num_acc", "id_usager", *(F.col(name).cast("long") for name in CODE_COLUMNS)
        )
    )


def _with_weights(records: DataFrame) -> DataFrame:
    weights = summarize(
        records, ["num_acc"], weight=f"greatest({ACCIDENT_WEIGHT} div count(*), 1)"
    )
    return salted_join(records, weights, ["num_acc"], has_copies=False)


def _count_block_combinations(records: DataFrame) -> DataFrame:
    """Return the total ``weight`` of each combination of ``codes`` in each ``block``."""
    code_aliases = [f"code_{index}" for index in range(len(COLUMN_BLOCKS[0]))]
    stack_args = ", ".join(
        f"{block_id}, {', '.join(block)}"
        for block_id, block in enumerate(COLUMN_BLOCKS)
    )
    blocks = _with_weights(records).selectExpr(
        "weight",
        f"stack({len(COLUMN_BLOCKS)}, {stack_args}) (block, {', '.join(code_aliases)})",
    )
    counts = summarize(blocks, ["block", *code_aliases], weight="sum(weight)")
    return counts.select("block", F.array(*code_aliases).alias("codes"), "weight")


def _locate_columns_in_blocks(
    spark: SparkSession, pairs: Sequence[tuple[str | None, str]]
) -> DataFrame:
    """Map each ``pos`` in ``pairs`` to the first ``block`` containing its columns and their indices in that block."""
    lookup_rows = []
    for pos, (parent, name) in enumerate(pairs):
        block = next(
            block
            for block in COLUMN_BLOCKS
            if name in block and (parent or name) in block
        )
        lookup_rows.append(
            f"({pos}, {COLUMN_BLOCKS.index(block)}, {block.index(parent) if parent else 'NULL'}, {block.index(name)})"
        )
    return spark.sql(
        f"VALUES {', '.join(lookup_rows)} AS places(pos, block, given_place, place)"
    )


def compute_code_counts(records: DataFrame) -> DataFrame:
    """Return weighted counts ``n`` per column and ``code``, both marginal and joint with each other column.

    Pair counts are rolled up from ``COLUMN_BLOCKS`` counts, so each record expands to ten rows, not one per pair.
    """
    pairs = [*COLUMN_PAIRS, *((None, name) for name in CODE_COLUMNS)]
    block_counts = _count_block_combinations(records).join(
        F.broadcast(_locate_columns_in_blocks(records.sparkSession, pairs)), "block"
    )
    code_pairs = block_counts.selectExpr(
        "weight",
        "pos",
        "if(given_place IS NULL, 0L, codes[given_place]) AS given_code",
        "codes[place] AS code",
    )
    counts = summarize(
        code_pairs.dropna(), ["pos", "given_code", "code"], n="sum(weight)"
    )
    parent_name, column_name = (
        F.array([F.lit(name) for name in names])[F.col("pos")] for names in zip(*pairs)
    )
    named_counts = stage_table(
        counts.withColumns({"given": parent_name, "name": column_name})
    )
    return union_all(
        [
            named_counts.selectExpr(
                "given",
                "if(given IS NULL, NULL, given_code) AS given_code",
                "name",
                "code",
                "n",
            ),
            named_counts.dropna().selectExpr(
                "name given", "code given_code", "given name", "given_code code", "n"
            ),
        ]
    )


def _compute_entropies(counts: DataFrame, value_columns: list[str]) -> DataFrame:
    """Return the entropy of ``value_columns``, in ``bits``, for each column pair."""
    value_counts = summarize(
        counts, ["given", "name", *value_columns], n="double(sum(n))"
    )
    return summarize(
        value_counts, ["given", "name"], bits="log2(sum(n)) - sum(n * log2(n)) / sum(n)"
    )


def build_max_spanning_tree(
    mutual_information: Mapping[tuple[str, str], float],
) -> list[tuple[str, str]]:
    """Return the ``(parent, child)`` edges of the tree that maximizes mutual information, using Prim's algorithm."""
    visited, edges = CODE_COLUMNS[:1], []
    while len(visited) < len(CODE_COLUMNS):
        candidate_edges = [
            (parent, child)
            for parent in visited
            for child in CODE_COLUMNS
            if child not in visited
        ]
        edges.append(
            max(candidate_edges, key=lambda edge: mutual_information.get(edge, 0.0))
        )
        visited.append(edges[-1][1])
    return edges


def train_code_model(records: DataFrame) -> DataFrame:
    """Fit the Chow-Liu tree and return the ``compute_code_counts`` rows for its marginals and edges."""
    counts = compute_code_counts(records)
    neg_joint_entropy = _compute_entropies(counts, ["given_code", "code"]).withColumn(
        "bits", -F.col("bits")
    )
    entropy_terms = union_all(
        [
            _compute_entropies(counts, ["given_code"]),
            _compute_entropies(counts, ["code"]),
            neg_joint_entropy,
        ]
    )
    mutual_information = summarize(
        entropy_terms, ["given", "name"], bits="round(sum(bits), 9)"
    ).collect()
    edges = [
        " ".join(edge)
        for edge in build_max_spanning_tree(
            {(row.given, row.name): row.bits for row in mutual_information}
        )
    ]
    return counts.filter(
        F.isnull("given") | F.concat_ws(" ", "given", "name").isin(edges)
    )


def _compute_surprisals(model: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each distinct cell's surprisal minus its column's entropy. A ``given_code`` of -1 means missing."""
    marginal_counts = model.filter("given IS NULL")
    joint_counts = model.filter("given IS NOT NULL")
    lookups = [
        (["name"], summarize(marginal_counts, ["name"], n_all="sum(n)")),
        (
            ["name"],
            _compute_entropies(marginal_counts, ["code"]).selectExpr(
                "name", "bits AS usual"
            ),
        ),
        (["name", "code"], marginal_counts.selectExpr("name", "code", "n AS n_code")),
        (
            ["name", "given_code"],
            summarize(joint_counts, ["name", "given_code"], n_given="sum(n)"),
        ),
        (_CELL_KEY, joint_counts.select(*_CELL_KEY, "n")),
    ]
    for join_key, lookup in lookups:
        cells = cells.join(lookup, join_key, "left")
    marginal_prob = f"(n_code + {PRIOR_WEIGHT} / 2) / (n_all + {PRIOR_WEIGHT})"
    conditional_prob = (
        f"(n + {PRIOR_WEIGHT} * {marginal_prob}) / (n_given + {PRIOR_WEIGHT})"
    )
    return cells.fillna(0).selectExpr(
        *_CELL_KEY,
        f"bigint(rint({UNITS_PER_BIT} * (-log2({conditional_prob}) - usual))) AS surprise",
    )


def _packed_key_sql(code: str, given_code: str) -> str:
    return f"{code} * {_KEY_BASE} + {given_code} + 1"


def _distinct_cells(records: DataFrame) -> DataFrame:
    """Unpack the ``key_<name>`` columns into distinct ``(name, code, given_code)`` cells."""
    keys = records.select(
        F.posexplode(F.array([f"key_{name}" for name in CODE_COLUMNS])).alias(
            "pos", "key"
        )
    )
    distinct_keys = (
        keys.dropna().distinct().withColumn("name", F.lit(CODE_COLUMNS)[F.col("pos")])
    )
    return distinct_keys.selectExpr(
        "name", f"key div {_KEY_BASE} AS code", f"key % {_KEY_BASE} - 1 AS given_code"
    )


def _with_surprisals(records: DataFrame, surprisals: SizedTable) -> DataFrame:
    """Add ``surprise_<name>`` for each ``key_<name>``, so records can be scored without unpivoting."""
    scored = records
    for name in CODE_COLUMNS:
        join_key = [f"key_{name}"]
        lookup = surprisals.rows.filter(F.col("name") == name).selectExpr(
            _packed_key_sql("code", "given_code"), "surprise"
        )
        lookup = lookup.toDF(*join_key, f"surprise_{name}")
        if surprisals.is_small or SizedTable.of(lookup).is_small:
            scored = scored.join(F.broadcast(lookup), join_key, "left")
        else:
            scored = salted_join(
                scored,
                lookup,
                join_key,
                "left",
                find_heavy_keys(records, join_key),
                has_copies=False,
            )
    return scored


def score_accidents(model: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``score``, ``id_usager`` and ``reason`` of each accident's most anomalous record.

    The score is excess surprisal in bits, so missing codes contribute zero and sparse records remain comparable.
    """
    parents = dict(model.select("name", "given").dropna().distinct().collect())
    records = records.selectExpr(
        "*",
        *(
            f"coalesce({parents.get(name, 'NULL')}, -1L) AS given_{name}"
            for name in CODE_COLUMNS
        ),
    )
    records = records.selectExpr(
        "*",
        *(
            f"{_packed_key_sql(name, f'given_{name}')} AS key_{name}"
            for name in CODE_COLUMNS
        ),
    )
    scored = _with_surprisals(
        records,
        SizedTable.of(
            stage_table(_compute_surprisals(model, _distinct_cells(records)))
        ),
    )
    peak_cases = " ".join(
        f"WHEN surprise_{name} THEN struct(peak AS surprise, '{name}' AS name, {name} AS code, given_{name} given_code)"
        for name in sorted(CODE_COLUMNS, reverse=True)
    )
    scored = scored.withColumn(
        "peak", F.greatest(*(f"surprise_{name}" for name in CODE_COLUMNS))
    ).selectExpr(
        "num_acc",
        "id_usager",
        f"({' + '.join(f'zeroifnull(surprise_{name})' for name in CODE_COLUMNS)}) / {UNITS_PER_BIT} AS score",
        f"CASE peak {peak_cases} END AS cell",
    )
    top_records = summarize(
        scored, ["num_acc"], record="max(struct(score, id_usager, cell))"
    ).select("num_acc", "record.*")
    parent_name = F.create_map(
        [F.lit(text) for name in CODE_COLUMNS for text in (name, parents.get(name, ""))]
    )[F.col("cell.name")]
    parent_suffix = F.when(
        F.expr("cell.given_code >= 0"),
        F.format_string(" with %s=%d", parent_name, "cell.given_code"),
    )
    reason = F.concat(
        "cell.name",
        F.lit("="),
        F.col("cell.code").cast("string"),
        parent_suffix.otherwise(""),
    )
    return top_records.select("num_acc", "score", "id_usager", reason.alias("reason"))


def unusual_accident_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the anomaly model, then rank all accidents by score for review.

    Each row identifies the person, if any, with the highest-scoring record, and that record's most anomalous code.
    """
    records = build_coded_records(TableFolder(spark, data_dir))
    model = write_table(
        train_code_model(records), resolve_output_path(spark, "code_model", output_dir)
    )
    ordered = OrderedGroups.of(
        stage_table(score_accidents(model, records)), [], [F.desc("score"), "num_acc"]
    )
    return (
        ordered.with_position("rank")
        .result()
        .select("rank", "num_acc", "score", "id_usager", "reason")
    )
