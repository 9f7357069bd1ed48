"""Queries that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from puddlecast.llm import quality_rules
from puddlecast.llm.backoff import compute_backoff_scores
from puddlecast.llm.chat import audit_windows, build_chat_windows
from puddlecast.llm.embedding_dedup import cluster_by_cosine_similarity
from puddlecast.llm.jaccard_join import cluster_by_jaccard_similarity
from puddlecast.llm.language_id import fit_language_model, identify_language
from puddlecast.llm.mixing import mix_sources
from puddlecast.llm.packing import pack_documents
from puddlecast.llm.quality_classifier import fit_quality_model, predict_quality_score
from puddlecast.llm.token_store import read_token_store, write_token_store
from puddlecast.llm.tokens import resolve_tokenizer_path
from puddlecast.operators.frames import spread
from puddlecast.session import unique_run_dir
from puddlecast.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return cluster_by_jaccard_similarity(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, token count and checksum."""
    output = output or unique_run_dir(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir),
        output,
        resolve_tokenizer_path(WORD_TOKENIZER),
        WORD_END_ID,
    )
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out perplexity from the trigram counts of all other documents."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and span count, excluding one of five folds (``held_out``) from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    prediction = identify_language(fit_language_model(docs.filter(~held_out)))
    labelled = spread(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    n_spans = size("found.spans").alias("n_spans")
    return labelled.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        n_spans,
    )


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of one of three folds (``held_out``) from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = spread(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        predict_quality_score(model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict = quality_rules.evaluate_cascade(
        quality_rules.plan_cascade(docs), report=metric_cols
    )
    evaluated = (
        spread(docs)
        .select("doc_id", verdict.alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    is_repetitive = 100 * col(
        "n_repeat_words"
    ) > quality_rules.MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < quality_rules.MIN_WORDS) | is_repetitive
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def compute_packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir)
    return compute_piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    )


def compute_piece_digests(pieces: DataFrame, *more: str) -> DataFrame:
    """Replace each packed piece's token ids with a checksum and append the extra columns named in ``more``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *more
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking pairs with the same label and cosine similarity >= 0.98."""
    return cluster_by_cosine_similarity(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` into 2048-token windows and return an audit summary for each conversation."""
    return audit_windows(
        build_chat_windows(turns, resolve_tokenizer_path(BYTE_TOKENIZER))
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used from each document in a corpus-sized mix, with each source capped at three epochs."""
    return mix_sources(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).usage()


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
