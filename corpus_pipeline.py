"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of ``docs``, including any columns beyond ``doc_id``, ``text``, ``lang`` and ``source``. Every
stage accepts an empty table, and no stage truncates text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from puddlecast.llm.jaccard_join import drop_near_duplicates
from puddlecast.llm.language_id import fit_language_model, filter_by_language
from puddlecast.llm.mixing import mix_sources
from puddlecast.llm.packing import pack_documents
from puddlecast.llm.quality_rules import filter_by_rules
from puddlecast.llm.queries import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    compute_piece_digests,
    read_corpus_table,
)
from puddlecast.llm.tokens import resolve_tokenizer_path
from puddlecast.operators.frames import spread
from puddlecast.session import materialise_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or not prose. Null and empty texts count as short."""
    return filter_by_rules(spread(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels in ``docs`` and drop documents not mainly in one of those languages.

    Documents with a null ``lang`` are classified by their text like any other. If every label is null, none are dropped.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match the source weights. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document occurrence, repeats included, into 2048-token sequences and return the pieces with their ids."""
    return compute_piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID), "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a data folder's ``documents`` table, materialising each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
