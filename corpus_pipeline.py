"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels and
benchmark tables. Every stage except the last preserves the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from keywharf.llm import decontamination, jaccard_join, packing, suffix_dedup
from keywharf.llm.frames import keep_documents, exclude_texts, written_steps
from keywharf.llm.queries import (
    PACKING_TOKENIZER,
    read_table,
    resample_by_quality,
    tokenizer_path,
)
from keywharf.workspace import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling.

    Null texts and texts with no words are dropped. Duplicate rows are kept or dropped together.
    """
    return keep_documents(
        docs,
        resample_by_quality(docs, read_table(spark, sf_dir, "labels")).where("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Null ids sort last. Null texts and texts with no words are not clustered and are kept. Duplicate rows are kept once.
    """
    return keep_documents(
        docs, jaccard_join.find_similar_groups(docs).where("is_first"), once=True
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte span that duplicates an earlier one, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Those without duplicate spans, including null and empty
    ones, are unchanged.
    """
    deduped_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_row = deduped_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    remaining_df = suffix_dedup.remove_repeats(docs).where(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    row = when(col("n_removed") > 0, deduped_row).otherwise(col("row"))
    return remaining_df.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Rows are matched by their text."""
    overlap_df = decontamination.benchmark_overlap(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_texts(
        docs,
        materialize(overlap_df.where("n_hit > 0").select("text_id"), "contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the chunks with their token ids and positions."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with written_steps(spark, "corpus") as scratch:
        for _name, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir)).rows
        return materialize(last_stage(spark, docs, sf_dir), last_name)
