"""Tests for the LLM corpus queries and pipeline on the sample tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from puddlecast.llm import queries, queries_sql
from puddlecast.session import materialise
from puddlecast.sources.tables import empty_table
from tests.helpers import assert_same_rows, rows, sample_data_dir
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "embedding_duplicates",
        "rule_verdicts",
        "document_perplexities",
    ],
)
def test_query_matches_reference_sql(spark, name):
    data_dir = sample_data_dir("sf0.01")
    connection = duckdb.connect()
    for table in queries.TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
    result = getattr(queries, name)(spark, data_dir)
    expected = connection.sql(getattr(queries_sql, name.upper()))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang"),
        (queries.predicted_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, query, table, is_right):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_corpus_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= 0.98


@pytest.mark.parametrize(
    "name",
    [
        "stored_token_digests",
        "predicted_languages",
        "predicted_quality",
        "rule_verdicts",
        "source_mix_usage",
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, name):
    for table, schema in queries.TABLES.items():
        empty_table(spark, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


def iter_stage_outputs(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, "unused"), name)
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark):
    valid_rows = [
        (n, generate_text(n, 100), "xx", "small" if n < 2 else "large")
        for n in range(14)
    ]
    unknown_language_row = (50, generate_text(1, 90, "ба ко ми ре"), None, "large")
    near_duplicate_row = (51, f"{generate_text(5, 100)} more", "xx", "small")
    docs_df = documents(
        spark,
        [
            *valid_rows,
            unknown_language_row,
            near_duplicate_row,
            *make_edge_case_rows()[:9],
        ],
    )
    rule_filtered_df, language_filtered_df, deduplicated_df, mixed_df, packed_df = (
        iter_stage_outputs(spark, docs_df)
    )
    assert (
        rule_filtered_df.columns
        == language_filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == docs_df.columns
    )
    assert [
        len(rows(df, "doc_id")) for df in (rule_filtered_df, language_filtered_df)
    ] == [16, 15]
    assert rows(deduplicated_df, "doc_id", "text", "lang", "source") == valid_rows
    assert Counter(rows(mixed_df, "source")) == {("large",): 10, ("small",): 4}
    token_count = sum(
        len(reference_token_ids(text, queries.BYTE_TOKENIZER)) + 1
        for (text,) in rows(mixed_df, "text")
    )
    assert packed_df.agg(F.sum("length")).first()[0] == token_count


@pytest.mark.parametrize("corpus", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_subset_of_empty_or_edge_case_input(spark, name, corpus):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, corpus), "unused"
    )
    output_rows = set(
        rows(
            result,
            *[column for column in ("doc_id", "text") if column in result.columns],
        )
    )
    assert bool(output_rows) == bool(corpus) and output_rows <= {
        row[:width] for row in corpus for width in (1, 2)
    }


def test_pipeline_packs_sequences_near_capacity(spark):
    packed_df = corpus_pipeline.run(spark, sample_data_dir("sf0.001"))
    sequence_lengths_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n")
    )
    max_length, mean_length = sequence_lengths_df.agg(F.max("n"), avg("n")).first()
    assert 0.95 * 2048 < mean_length <= max_length <= 2048
