"""Small synthetic test corpora, including the edge cases that every operator must handle."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "text_id",
    "key",
    "start",
    "spans",
    "kept",
    "n_words",
    "length",
    "count",
    "score",
    "a.b",
)


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "to", "ri", "mé", "su", "lo", "ne", "vi"),
) -> str:
    """Generate random sentences with some common and many rare words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, blank, tiny, unusual and very long texts, and null and duplicate ids."""
    duplicate_text = generate_text(9001, 80)
    return [
        (9000, None),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9001, generate_text(9002, 70)),
        (None, generate_text(9003, 60)),
        (None, duplicate_text),
        (None, None),
        (9004, ""),
        (9005, " \t\n\v\f\r "),
        (9006, "One"),
        (9007, "one"),
        (
            -9008,
            "ÀB\u00a0c\u0085d \x00 😀😀 e\u0301 ▁x <s> </s> <|endoftext|> 漢字かな\r\nİ ß #*$%&|<>",
        ),
        (9009, "a" * 5000),
        (9010, "ab " * 1500),
        (2**62, generate_text(9011, 30_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .coalesce(num_partitions)
        .select("*", *extra_columns)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
