r"""Formatting conversations of typed content parts as training text.

A turn becomes `<|im_start|>role\ncontent<|im_end|>\n`. In its content, text parts stand as they are
and each image, audio clip or document as a placeholder, in the order of the parts.

No text can forge a control string: a backslash is put after every `<` that is followed by `|`, by a
backslash, or by the end of its part. Removing one backslash after each `<` undoes that.
"""

from __future__ import annotations

import hashlib
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.llm import text
from wattshed.llm.bpe import Encoder

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A line break ends the role, so one inside it is written like this.
ROLE_BREAK = "<|line_break|>"

# The fields of a part. Any may be absent or null; `text` beside an attachment is its caption.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


class PartVisitor(ABC):
    """Computes a value from a content part by its type. A null or unknown type is text."""

    def visit(self, part: Column) -> Column:
        """The value for a part of any type."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """The value for plain text."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """The value for an image of `width` by `height` pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """The value for a clip of some `seconds`."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """The value for a document of some `pages`."""


class PlaceholderVisitor(PartVisitor):
    """The control string that stands for a part's attachment."""

    def text(self, part: Column) -> Column:
        return lit("")

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """How many tokens a model's encoders put in place of a placeholder.

    An attachment whose size is missing, not positive or not finite takes `unknown_size_tokens`.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    unknown_size_tokens: int = 256

    def text(self, part: Column) -> Column:
        return lit(0).cast("long")

    def image(self, part: Column) -> Column:
        across, down = (
            self._whole(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self._or_default(across * down)

    def audio(self, part: Column) -> Column:
        return self._or_default(self._whole(part["seconds"] * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._or_default(self._whole(part["pages"]) * self.tokens_per_page)

    @staticmethod
    def _whole(amount: Column) -> Column:
        return when((amount > 0) & (amount < 2**31), ceil(amount))

    def _or_default(self, n_tokens: Column) -> Column:
        return coalesce(n_tokens, lit(self.unknown_size_tokens))


def to_text_parts(content: Column) -> Column:
    """The `parts` of a turn that is one plain text."""
    return array(struct(lit("text").alias("type"), content.alias("text")))


def format_conversations(
    turns: DataFrame,
    learned_role: str = "assistant",
    expansion: TokenExpansion = TokenExpansion(),
    turns_per_section: int = 1024,
    chars_per_chunk: int = 4 << 20,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `parts`), with DataFrame functions only.

    Returns `conv_id`, `section`, `chunk`, `n_turns`, `text`, and in order of appearance:

    - `loss_spans` (`start`, `end`): the texts of the `learned_role`, without placeholders
    - `attachments` (`type`, `uri`, `start`, `end`, `n_tokens`): what each placeholder stands for

    Offsets count code points of `text` from 0, ends excluded. An ordinary conversation is one row.
    A huge one goes on in further rows, ordered by section and chunk, and is never cut inside a
    turn: sections are ranges of turn numbers that go to different tasks, and chunks bound a row's
    size.

    A null role, text or list of parts is empty. Null turn numbers come last, tied ones are ordered
    by role and content, and repeated rows are repeated turns. Null ids form one conversation. Other
    columns are ignored, and an empty table stays empty. One task holds a whole turn, however long.
    """
    section = floor(col("turn") / turns_per_section).alias("section")
    formatted = _format_turns(turns, learned_role, expansion).select("*", section)
    order = col("turn").asc_nulls_last(), "text", "attachments", "loss_spans"
    earlier = Window.partitionBy("conv_id", "section").orderBy(*order)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    in_order = sort_array(
        collect_list(struct("start", "text", "loss_spans", "attachments"))
    )
    chunks = (
        formatted.withColumn(
            "start", coalesce(F.sum(length("text")).over(earlier), lit(0))
        )
        .groupBy(
            "conv_id", "section", floor(col("start") / chars_per_chunk).alias("chunk")
        )
        .agg(
            F.count("*").alias("n_turns"),
            F.min("start").alias("origin"),
            in_order.alias("turns"),
        )
    )

    def gathered(name: str) -> Column:
        def in_chunk(turn: Column) -> Column:
            shift = turn["start"] - col("origin")
            return transform(turn[name], lambda span: _shift_span(span, shift))

        return F.flatten(transform("turns", in_chunk)).alias(name)

    joined = array_join("turns.text", "").alias("text")
    spans = gathered("loss_spans"), gathered("attachments")
    return chunks.select("conv_id", "section", "chunk", "n_turns", joined, *spans)


def _format_turns(
    turns: DataFrame, learned_role: str, expansion: TokenExpansion
) -> DataFrame:
    """Each turn's `text`, with its `loss_spans` and `attachments` at offsets in that text."""
    present = turns.schema["parts"].dataType.elementType.fieldNames()

    def flatten(given: Column) -> Column:
        part = struct(
            *(
                (given[name] if name in present else lit(None))
                .try_cast(kind)
                .alias(name)
                for name, kind in PART_FIELDS.items()
            )
        )
        return struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            PlaceholderVisitor().visit(part).alias("placeholder"),
            escape_control_tokens(part["text"]).alias("text"),
            expansion.visit(part).alias("n_tokens"),
        )

    def shown(part: Column) -> Column:
        return concat(part["placeholder"], part["text"])

    def advance(starts: Column, part: Column) -> Column:
        return array_append(starts, element_at(starts, -1) + length(shown(part)))

    def attachment(part: Column, number: Column) -> Column:
        start = col("starts")[number]
        ends = start.alias("start"), (start + length(part["placeholder"])).alias("end")
        reference = part["type"].alias("type"), part["uri"].alias("uri")
        return struct(*reference, *ends, part["n_tokens"].alias("n_tokens"))

    def loss_span(part: Column, number: Column) -> Column:
        end = col("starts")[number + 1]
        return struct((end - length(part["text"])).alias("start"), end.alias("end"))

    def is_filled(span: Column) -> Column:
        return span["start"] < span["end"]

    role = replace(escape_control_tokens(col("role")), lit("\n"), lit(ROLE_BREAK))
    flat = turns.select(
        "conv_id",
        "turn",
        col("role").eqNullSafe(learned_role).alias("is_learned"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        coalesce(transform("parts", flatten), array()).alias("parts"),
    ).withColumn(
        "starts", aggregate("parts", array(length("header").cast("long")), advance)
    )
    content = array_join(transform("parts", shown), "")
    learned = F.filter(
        transform("parts", loss_span), lambda x: col("is_learned") & is_filled(x)
    )
    return flat.select(
        "conv_id",
        "turn",
        concat("header", content, lit(TURN_END)).alias("text"),
        learned.alias("loss_spans"),
        F.filter(transform("parts", attachment), is_filled).alias("attachments"),
    )


def _shift_span(span: Column, shift: Column) -> Column:
    return span.withField("start", span["start"] + shift).withField(
        "end", span["end"] + shift
    )


def escape_control_tokens(content: Column) -> Column:
    """A text that neither holds a control string nor can begin one; null becomes empty."""
    valid = coalesce(make_valid_utf8(content), lit(""))
    return regexp_replace(valid, r"<(?=[|\\]|\z)", r"<\\")


def unescape(escaped: str) -> str:
    """The inverse of `escape`."""
    return escaped.replace("<\\", "<")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and content of each turn of a formatted text. Placeholders stay in the content."""
    return [
        (unescape(role.replace(ROLE_BREAK, "\n")), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


def with_token_counts(chats: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`: the texts' tokens, one per turn marker, and every placeholder's expansion.

    It takes rows of `format_conversations`, whose texts are never null. A column of that name is
    replaced, others pass through, and an empty table stays empty.
    """
    encoder = chats.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text.slices(texts):
                runs = pc.split_pattern_regex(texts[part], _CONTROL_TOKEN_PATTERN)
                firsts = runs.offsets.to_numpy()
                _, bounds = encoder.value.encode(runs.values)
                yield pa.array(np.diff(bounds[firsts]) + np.diff(firsts) - 1)

    added = aggregate(
        "attachments", lit(0).cast("long"), lambda n, a: n + a["n_tokens"] - 1
    )
    return chats.withColumn("n_tokens", arrow_udf(count, "long")("text") + added)


def digest_conversations(chats: DataFrame) -> DataFrame:
    r"""Read formatted conversations back, so that they can be checked against their source.

    Returns per `conv_id`: `n_turns`; `turns_sha256` of role, \n, content, \n for each turn;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; `formatted_chars`;
    `n_attachments` and `attachment_tokens`. A digest cannot be computed in parts, so the chunks of
    one conversation stream through one task, one at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in text.slice_batches(batches) for row in batch.to_pylist()
        )
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while some := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    schema = StructType.fromDDL(
        f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, n_turns long, "
        "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "n_attachments long, attachment_tokens long"
    )
    arrow_schema = to_arrow_schema(schema)
    order = "conv_id", col("section").asc_nulls_last(), "chunk"
    return (
        chats.repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(digest, schema)
    )


def _digest_conversation(conv_id: object, chunks: Iterable[dict]) -> dict:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    totals = Counter()
    for chunk in chunks:
        said = parse_turns(chunk["text"])
        masked = (
            chunk["text"][span["start"] : span["end"]] for span in chunk["loss_spans"]
        )
        learned = "".join(map(unescape, masked))
        turns.update("".join(f"{role}\n{content}\n" for role, content in said).encode())
        loss.update(learned.encode())
        totals.update(
            n_turns=len(said),
            loss_chars=len(learned),
            formatted_chars=len(chunk["text"]),
            n_attachments=len(chunk["attachments"]),
            attachment_tokens=sum(
                attachment["n_tokens"] for attachment in chunk["attachments"]
            ),
        )
    return dict(
        totals,
        conv_id=conv_id,
        turns_sha256=turns.hexdigest(),
        loss_sha256=loss.hexdigest(),
    )
