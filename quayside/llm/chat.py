"""Formatting conversations of typed content parts for training, with built-in expressions alone.

A message is a role and a list of text, image, audio and document parts. It is written as::

    <|im_start|>user<|im_sep|>What is this?<|image:1|><|im_end|>

Each attachment leaves a numbered placeholder, and is recorded with its reference and the number of
tokens that the placeholder will expand to. No content can forge a control string: all of those
begin with ``<|``, which :func:`escape` breaks up reversibly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.lambdas import bind

# ``type`` is text, image, audio or document. A part leaves the fields that it doesn't need null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

# Spans are cut from pages of this many code points.
_PAGE_LENGTH = 512


def content_part(kind: str, **fields: Column) -> Column:
    """A part of a message, such as ``content_part("text", text=F.col("question"))``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"parts have no field {min(unknown)!r}")
    values = {**dict.fromkeys(PART_FIELDS, F.lit(None)), "type": F.lit(kind), **fields}
    return F.struct(
        *(values[name].cast(ddl).alias(name) for name, ddl in PART_FIELDS.items())
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give plain messages their ``text`` as their one part."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def escape(text: Column) -> Column:
    """Put a backslash after each ``<`` that precedes ``|``, a backslash or whatever comes next."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes. Subclass it to count tokens for another model.

    A ``visit_`` method takes a part and the number that it has if it is an attachment. It returns
    the part's text and its expanded tokens. A missing or impossible measure counts as one tile,
    second or page.
    """

    tile_pixels: int = 512
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 512

    def visit_text(self, part: Column, number: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(0)

    def visit_image(self, part: Column, number: Column) -> tuple[Column, Column]:
        across, down = (
            _ceil_units(part[side] / self.tile_pixels) for side in ("width", "height")
        )
        return _placeholder("image", number), across * down * self.tile_tokens

    def visit_audio(self, part: Column, number: Column) -> tuple[Column, Column]:
        return (
            _placeholder("audio", number),
            _ceil_units(part["seconds"]) * self.second_tokens,
        )

    def visit_document(self, part: Column, number: Column) -> tuple[Column, Column]:
        return (
            _placeholder("document", number),
            _ceil_units(part["pages"]) * self.page_tokens,
        )

    def visit_unknown(self, part: Column, number: Column) -> tuple[Column, Column]:
        return _placeholder("attachment", number), F.lit(0)

    def visit(self, part: Column, number: Column) -> Column:
        """Dispatch on the part's type. The result is a struct of ``text`` and ``tokens``."""

        def visited(
            method: Callable[[Column, Column], tuple[Column, Column]],
        ) -> Column:
            text, tokens = method(part, number)
            return F.struct(text.alias("text"), tokens.cast("long").alias("tokens"))

        return (
            F.when(_is_text(part), visited(self.visit_text))
            .when(part["type"] == "image", visited(self.visit_image))
            .when(part["type"] == "audio", visited(self.visit_audio))
            .when(part["type"] == "document", visited(self.visit_document))
            .otherwise(visited(self.visit_unknown))
        )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _ceil_units(measure: Column) -> Column:
    return F.when(measure.between(1, 2**31), F.ceil(measure)).otherwise(1)


def _placeholder(kind: str, number: Column) -> Column:
    return F.concat(F.lit(f"<|{kind}:"), number.cast("string"), F.lit("|>"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, an integer ``turn``, ``role`` and ``parts`` in one shuffle.

    Returns a row for each ``conv_id`` and ``segment``. A segment spans ``segment_turns`` turn
    numbers, so that an endless conversation fills neither one row nor one task; with None, a
    conversation is one segment. Each has

    - ``formatted``: its text, and ``n_turns``;
    - ``loss_spans``: ``start`` (from 0) and ``length``, in code points, of each text part of the
      ``trained_role``;
    - ``attachments``: ``number``, ``type``, ``uri``, ``tokens`` and the placeholder's ``start``;
    - ``attachment_tokens``: the sum of those tokens.

    A null role, text, part or list of parts is empty, and a part without a type is text. Null turns
    come last. Messages with the same turn are ordered by role and content, and repeated ones all
    stay. A null ``conv_id`` is one conversation. Texts are never cut, other columns are ignored,
    and an empty table gives an empty table.
    """
    segment = ["conv_id", "segment"]
    within = Window.partitionBy(*segment)
    in_order = within.orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "parts"
    )
    numbered = messages.select(
        "conv_id",
        F.floor(F.col("turn") / segment_turns if segment_turns else F.lit(0)).alias(
            "segment"
        ),
        "turn",
        F.col("role").cast("string"),
        "parts",
    ).withColumn("message", F.row_number().over(in_order))
    parts = numbered.select(
        *segment,
        "message",
        "role",
        F.array_size("parts").alias("n_parts"),
        F.posexplode_outer("parts").alias("place", "part"),
    )

    so_far = within.orderBy("message", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    part, place = F.col("part"), F.col("place")
    opening = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    reference = F.struct("number", "part.type", "part.uri", "visited.tokens")
    pieces = (
        parts.withColumn("number", F.count_if(~_is_text(part)).over(so_far))
        .withColumn("visited", visitor.visit(part, F.col("number")))
        .select(
            *segment,
            "message",
            "place",
            F.when(place > 0, "").otherwise(opening).alias("before"),
            F.col("visited.text").alias("body"),
            F.when(place < F.col("n_parts") - 1, "").otherwise(TURN_END).alias("after"),
            (_is_text(part) & (F.col("role") == trained_role)).alias("trained"),
            F.when(~_is_text(part), reference).alias("attachment"),
        )
    )

    rest = F.length("body") + F.length("after")
    placed = pieces.withColumn(
        "start", F.sum(F.length("before") + rest).over(so_far) - rest
    )
    text = F.struct(
        "message", "place", F.concat("before", "body", "after").alias("text")
    )
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    attachment = F.col("attachment").withField("start", F.col("start"))
    return placed.groupBy(*segment).agg(
        F.array_join(F.sort_array(F.collect_list(text))["text"], "").alias("formatted"),
        F.max("message").cast("long").alias("n_turns"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
            "loss_spans"
        ),
        F.sort_array(F.collect_list(attachment)).alias("attachments"),
        F.zeroifnull(F.sum("attachment.tokens")).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Read a formatted text back as a list of ``role`` and ``text``, with placeholders left in."""

    def parse(turn: Column) -> Column:
        content = F.substring_index(F.substring_index(turn, ROLE_END, -1), TURN_END, 1)
        role = F.substring_index(turn, ROLE_END, 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order and unescaped.

    A code point is found by reading all those before it. So the text is cut into pages once, and
    each span reads only its own, which keeps the time linear in a conversation's length.
    """

    def cut(pages: Column, span: Column) -> Column:
        first = F.floor(span["start"] / _PAGE_LENGTH)
        offset = span["start"] % _PAGE_LENGTH
        touched = F.slice(
            pages, first + 1, F.ceil((offset + span["length"]) / _PAGE_LENGTH)
        )
        return unescape(F.substr(F.array_join(touched, ""), offset + 1, span["length"]))

    paged = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}+"), 0)
    return bind(
        paged, lambda pages: F.transform(loss_spans, lambda span: cut(pages, span))
    )
