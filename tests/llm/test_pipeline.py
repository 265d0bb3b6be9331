"""End-to-end pipeline tests and SQL parity checks. The toxic text and credentials are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

import corpus_pipeline
from tarnflow.llm import queries, queries_sql
from tests.llm.support import create_documents_df, random_text
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
RANDOM = Random(0)
ITEM = random_text(RANDOM, 30)
STORY = random_text(RANDOM, 200)
CLEAN = random_text(RANDOM, 900)
TEXTS = {
    1: f"{STORY}. You worthless idiot",
    2: STORY,
    3: f"{STORY} again",
    4: f"{random_text(RANDOM, 50)} {ITEM}",
    5: "the key is password=opensesame here",
    6: CLEAN,
    7: None,
    8: "",
    None: "no id",
}


def write_tables(spark, output_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    for name, table_rows in {
        "documents": rows + rows[1:2],
        "labels": [],
        "benchmark": [(1, ITEM)],
    }.items():
        create_df(spark, SCHEMAS[name], table_rows).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, TEXTS)
    docs_df, doc_ids_by_stage = (
        create_documents_df(spark, [*TEXTS.items(), (2, STORY)]).withColumnRenamed(
            "n_words", "n_chars"
        ),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 2, 2, 3, 4, 5, 6, 7, 8],
        [0, 2, 4, 5, 6, 7, 8],
        *[[0, 2, 5, 6, 7, 8]] * 2,
    ]
    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in (2, 6, 7, 8, None)} | {
        5: "the key is <SECRET> here"
    }
    assert collect_sorted_rows(
        docs_df.select("doc_id", "text", "n_chars")
    ) == sort_rows(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts.items()
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir)
    ) == collect_sorted_rows(corpus_pipeline.pack_sequences(spark, docs_df, input_dir))


def test_stages_process_long_texts_without_truncation_and_preserve_schema(
    spark, tmp_path
):
    input_dir = write_tables(spark, tmp_path, {})
    rng = Random(1)
    bodies = [random_text(rng, 25_000) for _ in range(3)]
    texts = [
        f"{bodies[0]}. I will kill you. You idiot",
        f"{bodies[1]} {ITEM}",
        f"{bodies[2]} token=opensesame",
    ]
    docs_df = create_df(
        spark,
        "text string, doc_id bigint",
        [(text, doc_id) for doc_id, text in enumerate([*texts, bodies[2]])],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert collect_sorted_rows(docs_df) == [(f"{bodies[2]} <SECRET>", 2)]
    segments = corpus_pipeline.pack_sequences(spark, docs_df, input_dir).collect()
    assert (
        sum(segment.length for segment in segments) == segments[0].doc_tokens > 25_000
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passage_report, queries_sql.REMOVE_REPEATED_PASSAGES_SQL),
        (queries.duplicate_groups, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["repeated_passages", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir('sf0.01')}/documents.parquet'"
    )
    assert_matches_sql(query(spark, data_dir("sf0.01")), connection, sql)
