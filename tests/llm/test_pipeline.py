"""Test the pipeline stages on injected and edge-case rows, and queries on the standard tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import write_micro_batch, stopped_before
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
    spoiled,
    split_words,
)
from weirwatch.llm import queries
from weirwatch.session import create_local_df
from weirwatch.sources import store, tables

CLEAN_DOCS = [(i, prose(i)) for i in range(100, 400)]
LOW_QUALITY_DOCS = [(i, spoiled(i)) for i in range(400, 490)]
ONE_LINE = prose(1, n_lines=1, n_words=3_000)
PASSAGE = prose(2, n_lines=30)
INJECTED_DOCS = [
    (500, ONE_LINE),
    (501, ONE_LINE),
    (502, f"{ONE_LINE} Fin."),
    (503, f"{prose(3)}\n{PASSAGE}"),
    (504, f"{prose(4)}\n{PASSAGE}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    docs_with_length = docs.withColumn("n_chars", F.length("text").cast("long"))
    add_conflicting_columns(docs_with_length).coalesce(2).write.parquet(
        tables.table_path(base_dir, "documents")
    )
    labels = [(i, int(i < 400)) for i in range(100, 490, 2)]
    create_local_df(spark, labels, "doc_id long, quality int").coalesce(
        1
    ).write.parquet(tables.table_path(base_dir, "labels"))
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, folder):
    chunks_df = corpus_pipeline.run(spark, corpus_dir, folder)
    *stage_outputs, _ = (
        store.read_table(spark, f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        docs.dtypes == tables.load(spark, corpus_dir, "documents").dtypes
        for docs in stage_outputs
    )
    rule_filtered, classified, trimmed, deduplicated = (
        docs.collect() for docs in stage_outputs
    )

    def count_ids(rows):
        return to_multiset(row[:1] for row in rows)

    valid_edge_cases = [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 20]
    assert (
        count_ids(rule_filtered) - count_ids(LOW_QUALITY_DOCS)
        == count_ids(classified)
        == count_ids(CLEAN_DOCS + INJECTED_DOCS + valid_edge_cases)
    )
    texts = {row.doc_id: row.text for row in trimmed}
    assert count_ids(trimmed) == count_ids(classified)
    assert (
        texts.items()
        >= (dict(CLEAN_DOCS + INJECTED_DOCS[:4]) | {7: "", 501: ""}).items()
    )
    assert texts[504].startswith(prose(4)) and texts[504].count("\n") < 10
    assert all(
        row.n_chars == len(row.text) and row.kept == row.row == "mine"
        for row in trimmed
    )
    assert count_ids(trimmed) - count_ids(deduplicated) == to_multiset(
        [(501,), (502,), (6,)]
    )
    assert count_ids(chunks_df.where("start = 0").collect()) == count_ids(deduplicated)


def test_resumes_after_interruption_and_reruns_when_inputs_change(
    spark, folder, monkeypatch
):
    stages = [
        ("upper", lambda _, docs, __: docs.withColumn("text", F.upper("text"))),
        ("reversed", lambda _, docs, __: docs.withColumn("text", F.reverse("text"))),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_micro_batch(
        make_documents(spark, [(1, "ab")]), tables.table_path(folder, "documents")
    )
    labels = create_local_df(spark, [(1, 1)], "doc_id long, quality int")
    write_micro_batch(labels, tables.table_path(folder, "labels"))

    def run_pipeline():
        rows = sorted(corpus_pipeline.run(spark, folder, f"{folder}/work").collect())
        return rows, [
            len([*Path(folder, "work", name).glob("version=*")]) for name, _ in stages
        ]

    with stopped_before("reversed"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ([(1, "BA")], [1, 1])
    write_micro_batch(
        make_documents(spark, [(2, "cd")]), tables.table_path(folder, "documents")
    )
    assert run_pipeline() == ([(1, "BA"), (2, "DC")], [2, 2])


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = tables.load(spark, corpus_dir, "documents").limit(0)
    assert not any(
        stage(spark, empty_df, corpus_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    )


def test_predicts_holdout_labels_and_keeps_high_quality_documents(spark, data_dir):
    labels = tables.load(spark, data_dir, "labels")
    scores = (
        queries.quality_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    result = scores.join(queries.quality_verdicts(spark, data_dir), "doc_id").toPandas()
    assert (result.predicted == result.quality).mean() >= 0.97
    assert result.kept[(result.quality == 1) & ~result.base_failed].mean() >= 0.99
    assert result.kept[result.quality == 0].mean() <= 0.1


def test_extracts_article_text_from_standard_pages(spark, data_dir):
    articles = duckdb.sql(
        r"""SELECT page_id, trim(regexp_replace(
                regexp_extract(html, '(?s)<article>(.*)</article>', 1), '(<[^>]*>|\s)+', ' ', 'g'
            )).replace('&quot;', '"').replace('&amp;', '&')
        FROM read_parquet(?) ORDER BY page_id""",
        params=[tables.table_path(data_dir, "pages")],
    )
    result = queries.main_texts(spark, data_dir).select("page_id", "text")
    assert sorted(result.collect()) == articles.fetchall()
