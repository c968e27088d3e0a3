"""Format multimodal conversations as training text, with a loss mask and attachment metadata.

A turn is a list of parts: text, images, audio and documents. Visitors build a column expression for each part type, so
text is escaped, each attachment becomes a numbered placeholder, and everything runs in the JVM::

    <s>user<|content|>What is this?
    <|image_1|></s><s>assistant<|content|>A parcel.</s>
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Schema of a part. All fields except ``type`` are optional.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
ATTACHMENT_TYPES = ("image", "audio", "document")
TURNS_PER_ROW = 1024

TURN_START = "<s>"
ROLE_END = "<|content|>"
TURN_END = "</s>"
PART_SEPARATOR = "\n"
# Matches the first character of a control string, even if backslashes separate it from the rest. Covers <s>, </s>,
# anything starting with <|, and [INST] and [/INST], which many tokenizers also treat as control tokens.
_CONTROL_START = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    r"""Escape control strings with a backslash, as in ``<\/s>``. Already escaped strings get another backslash."""
    return F.regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_START + r"\\", "$1")


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(F.named_struct(F.lit("type"), F.lit("text"), F.lit("text"), text))


def get_segment_index(turns_per_row: int = TURNS_PER_ROW) -> Column:
    """Return the segment index of ``turn`` within its conversation. Null and negative turns map to segment 0."""
    return F.floor(F.greatest("turn", F.lit(0)) / turns_per_row).cast("long")


class PartVisitor(ABC):
    """Builds a column expression by dispatching on part type. Unknown and null types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder. ``number`` is the running attachment count."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.format_string("<|image_%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio_%d|>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document_%d|>", self.number)


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """Computes the number of tokens that a model's encoders substitute for a placeholder.

    Images are counted as one overview plus the square tiles that cover them, audio in frames, and documents in pages.
    A missing or invalid size defaults to one tile, frame or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: float = 25
    tokens_per_page: int = 512

    def text(self, part: Column) -> Column:
        return F.lit(0)

    def image(self, part: Column) -> Column:
        num_tiles = _ceil_or_one(part["width"] / self.tile_pixels) * _ceil_or_one(
            part["height"] / self.tile_pixels
        )
        return (1 + num_tiles) * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        return _ceil_or_one(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_or_one(part["pages"]) * self.tokens_per_page


def format_conversations(
    turns_df: DataFrame,
    expansion: PartVisitor = TokenExpansion(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format ``turns_df`` (``conv_id``, ``turn``, ``role``, ``parts``) as one training row per conversation segment.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_spans`` (``start`` and ``length`` of each text part from
    ``loss_roles``), ``attachments`` (``number``, ``type``, ``uri``, the placeholder's ``start`` and ``length``, and the
    ``tokens`` it expands to) and their token total, ``attachment_tokens``. Offsets are zero-based, in UTF-8 bytes.

    Requires one shuffle. ``turn`` is zero-based. Conversations longer than ``turns_per_row`` are split into segments
    that separate tasks can format, each with its own offsets and attachment numbers. Otherwise ``segment`` is 0.

    Turns are ordered by ``turn`` (nulls first), then by role and content. Duplicate rows become repeated turns. A null
    role, text, part or parts array is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces an empty result.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    role = F.coalesce("role", F.lit("")).alias("role")
    segment_window = Window.partitionBy("conv_id", "segment")
    running_window = segment_window.orderBy("turn", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part = F.col("part")
    is_attachment = F.coalesce(F.col("part.type").isin(*ATTACHMENT_TYPES), F.lit(False))
    turn_header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    prefix = F.when(F.col("place") > 0, PART_SEPARATOR).otherwise(turn_header)
    suffix = F.when(F.col("place") < F.col("last_place"), "").otherwise(TURN_END)
    parts_df = (
        turns_df.select(
            "conv_id",
            get_segment_index(turns_per_row).alias("segment"),
            "turn",
            role,
            _normalize_parts(turns_df),
        )
        .withColumn(
            "turn", F.row_number().over(segment_window.orderBy("turn", "role", "parts"))
        )
        .withColumn("last_place", F.size("parts") - 1)
        .select(
            "conv_id",
            "segment",
            "turn",
            "role",
            "last_place",
            F.posexplode_outer("parts").alias("place", "part"),
        )
        .withColumn("number", F.count_if(is_attachment).over(running_window))
        .withColumns(
            {
                "content": PartRenderer(F.col("number")).visit(part),
                "tokens": expansion.visit(part).cast("long"),
            }
        )
        .withColumns(
            {
                "piece": F.concat(prefix, "content", suffix),
                "length": F.octet_length("content").cast("long"),
            }
        )
        .withColumn("end", F.sum(F.octet_length("piece")).over(running_window))
        .withColumn("start", F.col("end") - F.octet_length(suffix) - F.col("length"))
    )
    is_loss_span = F.col("role").isin(list(loss_roles)) & ~is_attachment
    attachment = F.struct(
        "number", "part.type", "part.uri", "start", "length", "tokens"
    )
    return parts_df.groupBy("conv_id", "segment").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(is_loss_span, F.struct("start", "length")))
        ).alias("loss_spans"),
        F.sort_array(F.collect_list(F.when(is_attachment, attachment))).alias(
            "attachments"
        ),
        F.zeroifnull(F.sum(F.when(is_attachment, F.col("tokens")))).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into each turn's unescaped ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(turn, F.lit(len(TURN_START) + 1)), rf"\Q{ROLE_END}\E", 2
        )
        return F.struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def extract_spans(formatted: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each span from a formatted conversation."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: unescape(
                data.substr(span["start"] + 1, span["length"]).cast("string")
            ),
        )

    # Wrap the bytes in a single-element array so that the text is encoded once rather than once per span.
    return F.transform(F.array(F.encode(formatted, "UTF-8")), slice_spans)[0]


def _normalize_parts(turns_df: DataFrame) -> Column:
    """Conform ``parts`` to the ``PART_FIELDS`` schema, filling missing fields with null and dropping extra fields."""
    input_fields = turns_df.schema["parts"].dataType.elementType.names

    def normalize_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else F.lit(None)
            for name in PART_FIELDS
        }
        return F.struct(
            *(
                field.try_cast(PART_FIELDS[name]).alias(name)
                for name, field in fields.items()
            )
        )

    return F.transform("parts", normalize_part).alias("parts")


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < 1e7), F.ceil(value)).otherwise(1)
