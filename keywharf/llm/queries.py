"""Queries that run the operators on a folder of tables with production settings and return flat, comparable results."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from keywharf.llm import (
    chat_format,
    decontamination,
    importance,
    jaccard_join,
    language_id,
    language_model,
    packing,
    quality_rules,
    suffix_dedup,
    token_counts,
)
from keywharf.llm.frames import in_fold
from keywharf.llm.jaccard_sets import JaccardSimilarity
from keywharf.sources.tables import Source, scan_table, table_ref
from keywharf.workspace import make_unique_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named table with its schema from :data:`TABLE_SCHEMAS`."""
    return scan_table(spark, table_ref(source, name), TABLE_SCHEMAS[name])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's quality metrics and evaluate it against the base and current policies."""
    results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(read_table(spark, source, "documents"))
    )
    base_failed = (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    groups = jaccard_join.find_similar_groups(
        read_table(spark, source, "documents"), JaccardSimilarity(4, Fraction(85, 100))
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Use importance resampling to select documents similar to those labeled high-quality and non-toxic."""
    examples = labels.selectExpr(
        "doc_id", "quality = 1 AS wanted", "toxic = 1 AS unwanted"
    )
    return importance.gumbel_top_k(
        importance.importance_weights(docs, importance.fit_importance(docs, examples))
    )


def quality_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's importance weight against the high-quality examples and whether it was sampled."""
    resampled = resample_by_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    reason = "CASE WHEN n_words = 0 THEN 'no_words' WHEN unwanted THEN 'toxic' WHEN NOT kept THEN 'not_drawn' END"
    return resampled.selectExpr(
        "doc_id", "kept", "log_weight", "gumbel_key", "n_words", f"{reason} AS reason"
    )


def chat_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """Format every conversation as training text, with the spans that the loss applies to."""
    turns = read_table(spark, source, "conversations").withColumn(
        "parts", chat_format.text_parts(col("text"))
    )
    return chat_format.format_conversations(turns)


def document_tokens(
    spark: SparkSession,
    source: Source,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens and report how many of its characters fit within the token limit."""
    docs = read_table(spark, source, "documents")
    counts = token_counts.prefix_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    prefix_len = token_counts.longest_prefix_within(limit).alias("chars_within_limit")
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        prefix_len,
    )


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every document's language using a model trained with one of five folds held out."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and hash each document's remaining bytes."""
    return suffix_dedup.remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document using a trigram model trained with one of seven folds held out."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(2, 7)
    model_dir = make_unique_path(spark, "trigram-model")
    language_model.train_language_model(docs.where(~held_out), model_dir)
    scores = language_model.score_documents(docs, model_dir)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and hash the matching item ids."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement and token id checksum."""
    docs = read_table(spark, source, "documents")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
