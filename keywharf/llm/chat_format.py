"""Format conversations of typed content parts as training text, using only Spark expressions.

Each turn is rendered as ``<|turn|>role<|say|>content<|end|>`` plus a newline. The content concatenates the parts in
order: text inline, and each attachment as a placeholder such as ``<|image|>`` that a model later expands into tokens.

Text is escaped to prevent control token injection. A backslash is inserted after the first character of each control
string, so ``</s>`` becomes ``<\\/s>``. :func:`unescape` restores the original text exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from keywharf.llm.frames import let

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

TURN = "<|turn|>"
SAY = "<|say|>"
END = "<|end|>\n"

# This template's marker prefix, and the strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL_START_CHARS = sorted({control[0] for control in CONTROL_STRINGS})


def _escape_pattern(opener: str) -> str:
    """Build a regex matching ``opener`` when followed by a backslash, the rest of a control string, or a
    partial control string at the end of the text that the next part could complete."""
    suffixes = [control[1:] for control in CONTROL_STRINGS if control[0] == opener]
    partial_patterns = sorted(
        {
            re.escape(suffix[:size]) + r"\z"
            for suffix in suffixes
            for size in range(len(suffix))
        }
    )
    lookahead = "|".join([r"\\", *map(re.escape, suffixes), *partial_patterns])
    return f"{re.escape(opener)}(?={lookahead})"


def escape(text: Column) -> Column:
    """Escape every control string in the text. Null becomes an empty string."""
    return regexp_replace(
        coalesce(text, lit("")),
        "|".join(map(_escape_pattern, _CONTROL_START_CHARS)),
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return regexp_replace(
        text, rf"([{re.escape(''.join(_CONTROL_START_CHARS))}])\\", "$1"
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into its rendered text (``piece``) and, for attachments, ``type``, ``uri`` and ``tokens``.

    The fields configure how many tokens a model's encoders produce per attachment. A missing or non-positive size
    counts as one tile, second or page. Override a ``visit_`` method for a model that counts tokens differently.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and unknown types render only their text, if any."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render the part as escaped text."""
        return self._flattened(escape(part["text"]), lit(None), lit(None), lit(None))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting tokens for each square tile needed to cover the image."""
        tiles_x, tiles_y = (
            self._units(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return self._placeholder(part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens for the duration rounded up to whole seconds."""
        return self._placeholder(
            part, self._units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens for each page."""
        return self._placeholder(
            part, self._units(part["pages"]) * self.tokens_per_page
        )

    def _placeholder(self, part: Column, tokens: Column) -> Column:
        return self._flattened(
            concat(lit("<|"), part["type"], lit("|>")),
            part["type"],
            part["uri"],
            tokens,
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")

    @staticmethod
    def _flattened(
        text: Column, part_type: Column, uri: Column, tokens: Column
    ) -> Column:
        return struct(text, part_type, uri, tokens).cast(
            "struct<piece: string, type: string, uri: string, tokens: long>"
        )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def _extract_attachments(rendered_parts: Column, content_start: Column) -> Column:
    """Extract the attachments from a turn's rendered parts, each with its placeholder's ``start`` byte offset."""

    def accumulate_part(acc: Column, part: Column) -> Column:
        fields = [part[name].alias(name) for name in ("type", "uri", "tokens")]
        attachment = struct(acc["start"].alias("start"), *fields)
        attachments = when(part["type"].isNull(), acc["found"]).otherwise(
            array_append(acc["found"], attachment)
        )
        return struct(
            (acc["start"] + octet_length(part["piece"])).alias("start"),
            attachments.alias("found"),
        )

    empty_array = array().cast(
        "array<struct<start: long, type: string, uri: string, tokens: long>>"
    )
    return aggregate(
        rendered_parts,
        struct(content_start.alias("start"), empty_array.alias("found")),
        accumulate_part,
    )["found"]


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of :data:`PART_SCHEMA`).

    Returns one row per ``conv_id`` and ``segment``, with:

    - ``formatted``: the rendered turns in ascending order.
    - ``loss_spans``: the ``start`` and ``end`` UTF-8 byte offsets of the content of each ``loss_role`` turn.
    - ``attachments``: the ``start``, ``type``, ``uri`` and expanded ``tokens`` count of each placeholder, in order.
    - ``attachment_tokens``: the sum of those token counts.

    By default, each conversation is one row with segment 0. For conversations too long for one row,
    ``turns_per_segment`` splits them by turn number into segments that separate tasks can format. Concatenating
    the segments in order gives the same text.

    Null roles and null or empty parts render as empty strings. Turns with a null number sort last, in a null segment
    if segmentation is enabled. Ties are broken by role and content, and duplicate rows produce duplicate turns. Rows
    with a null ``conv_id`` form one conversation. Empty input gives empty output, text is never truncated, and other
    columns are ignored.
    """
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment
        else lit(0).cast("long")
    )
    rendered_parts = transform(coalesce("parts", array()), visitor.visit)
    rendered_df = turns_df.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        "role",
        rendered_parts.alias("pieces"),
    )

    header = concat(lit(TURN), escape(col("role")), lit(SAY))
    content = array_join("pieces.piece", "")
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "pieces"
    )
    turn_bytes = octet_length(header) + octet_length(content) + len(END)
    turn_start = zeroifnull(
        F.sum(turn_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, -1))
    )

    content_start = col("start") + octet_length(header)
    span = struct(
        content_start.alias("start"),
        (content_start + octet_length(content)).alias("end"),
    )
    formatted_turn = struct(
        "start",
        concat(header, content, lit(END)).alias("text"),
        when(col("role") == loss_role, span).alias("loss_span"),
        _extract_attachments(col("pieces"), content_start).alias("attachments"),
    )
    attachments = flatten("turns.attachments")
    total_tokens = aggregate(
        attachments,
        lit(0).cast("long"),
        lambda total, attachment: total + attachment["tokens"],
    )
    return (
        rendered_df.withColumn("start", turn_start)
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(formatted_turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.loss_span").alias("loss_spans"),
            attachments.alias("attachments"),
            total_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, SAY, 1)
        content = substring_index(substring_index(turn, SAY, -1), END, 1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(formatted, re.escape(TURN)), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of the loss spans, without a separator."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return transform(loss_spans, extract_span)

    return array_join(let(formatted.cast("binary"), extract_spans), "")


def conversation_digests(conversations_df: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, parse them back, and compute checksums.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the
    text under the loss mask. Comparing them with the source verifies that the round trip is lossless. SHA-256 digests
    cannot be merged across segments, so unlike formatting, this requires each conversation to fit in one row.
    """
    turns_df = conversations_df.select(
        "conv_id", "turn", "role", text_parts(col("text")).alias("parts")
    )
    formatted = col("formatted")
    parsed_df = format_conversations(turns_df).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )
