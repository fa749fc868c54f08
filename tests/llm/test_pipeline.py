"""Tests for the corpus pipeline, using synthetic documents that specific stages should filter out."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from roadtally.llm.queries import MULTILINGUAL_RANKS
from roadtally.sources.tables import stage_table
from tests.compare import make_dataframe, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    junk,
    generate_prose,
    tiktoken_encoding,
)

CLEAN_TEXTS = [generate_prose(seed, 300) for seed in range(100)]
QUESTION = generate_prose(-1000, 25)
INJECTED_TEXTS = {
    100: None,
    101: "too short",
    102: "again and " * 100,
    103: junk(1, 3000),
    104: CLEAN_TEXTS[0],
    105: f"{CLEAN_TEXTS[1]} and a few more words",
    106: f"{generate_prose(500, 20_000)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, [*CLEAN_TEXTS, *INJECTED_TEXTS.values()]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.range(0, 100, 2).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    make_dataframe(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_expected_documents_per_stage_and_tokenizes_the_rest(
    spark, corpus_dir, tmp_path
):
    encoded = sort_by_id(run(spark, corpus_dir, str(tmp_path)))
    assert [row.token_ids for row in encoded] == tiktoken_encoding(
        MULTILINGUAL_RANKS
    ).encode_ordinary_batch(CLEAN_TEXTS)
    assert all(row.decodes_to_text for row in encoded)
    remaining_ids_by_stage = []
    for stage_name, _ in STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        remaining_ids_by_stage.append(
            [row.doc_id for row in sort_by_id(stage_df.filter("doc_id >= 100"))]
        )
    assert remaining_ids_by_stage == [[104, 105, 106], [104, 105, 106], [106], []]


@pytest.mark.parametrize(("number", "rows_kept"), list(enumerate([3, 10, 9, 10, 10])))
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus_dir, number, rows_kept
):
    colliding_columns = {
        name: F.lit("mine")
        for name in ("kept", "score", "quality", "n_words", "component_id", "n_tokens")
    }
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[1]],
        [*range(200, 207), 0, 0, None],
    )
    docs, (_, run_stage) = (
        stage_table(docs.withColumns(colliding_columns)),
        STAGES[number],
    )
    result = stage_table(run_stage(spark, docs, corpus_dir))
    assert result.count() == rows_kept
    if number < len(STAGES) - 1:
        assert result.columns == docs.columns
        assert set(collect_sorted_tuples(result)) <= set(collect_sorted_tuples(docs))
    assert run_stage(spark, docs.limit(0), corpus_dir).collect() == []
