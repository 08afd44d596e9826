"""Format conversations as training examples with rendered text, token ids and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    iter_chunk_slices,
    from_lists,
    lengths_to_offsets,
    pack,
    to_lists,
    unpack,
)
from offblock.llm.bpe import Tokenizer
from offblock.plans.ordered import OrderedGroups

# Estimated bytes per turn for the role and control strings, used when sizing conversations.
_TURN_OVERHEAD = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``<turn>role<text>text</turn>``.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character
    of each control string. This prevents content from injecting a turn or a ``reserved`` special token.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(re.fullmatch(r"<[^<>\\]+>", control) for control in self.controls):
            raise ValueError("a control string is a name in angle brackets")
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, content: str) -> str:
        content = content.replace("\\", "\\\\")
        for control in self.controls:
            content = content.replace(control, f"<\\{control[1:]}")
        return content

    def unescape(self, content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def pieces(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        return (
            f"{self.turn_start}{self.escape(role)}{self.text_start}",
            self.escape(text),
            self.turn_end,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, tokenize once, and build the loss mask.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``token_ids`` and ``loss_mask``. Token ids
    come from ``tokenizer.with_specials(template.controls)``. Control strings are special tokens, so
    no token crosses a text boundary and the mask covers exactly the text of ``loss_roles`` turns.

    Each conversation produces one row (part 0) unless it exceeds ``part_bytes``. Larger ones are split at
    turn boundaries into ordered parts whose text, ids and masks concatenate to the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    """
    if unreserved := set(tokenizer.specials) - {
        control.encode() for control in template.controls
    }:
        raise ValueError(
            f"the template must reserve the special tokens {sorted(unreserved)}"
        )
    tokenizer, loss_roles = tokenizer.with_specials(template.controls), frozenset(
        loss_roles
    )

    @F.arrow_udf("formatted string, token_ids array<int>, loss_mask array<boolean>")
    def encode_udf(conversations: pa.Array) -> pa.Array:
        flat_turns, offsets = from_lists(conversations)
        chunks = iter_chunk_slices(unpack(flat_turns.field("text"))[1][offsets])
        return pa.concat_arrays(
            [
                _encode_conversations(
                    conversations[rows], tokenizer, template, loss_roles
                )
                for rows in chunks
            ]
        )

    rendered = _group_turns_into_parts(turns, part_bytes).withColumn(
        "example", encode_udf("turns")
    )
    return rendered.select("conv_id", "part", "is_whole", "example.*")


def _group_turns_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Group sorted turns into parts by cumulative size, computed across tasks for very large conversations."""
    sort_cols = ["unplaced", "turn", "role", "text"]
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_bytes = F.octet_length("text").cast("long") + _TURN_OVERHEAD
    with_sizes = (
        OrderedGroups.of(normalized, ["conversation"], sort_cols)
        .with_sums(size=turn_bytes)
        .rows
    )
    part = F.floor((F.col("size_so_far") - turn_bytes) / part_bytes).alias("part")
    grouped = with_sizes.groupBy(
        "conversation", part, (F.col("size_total") <= part_bytes).alias("is_whole")
    )
    parts = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    )
    return parts.select("conversation.conv_id", "part", "is_whole", "turns")


def _encode_conversations(
    conversations: pa.Array,
    tokenizer: Tokenizer,
    template: ChatTemplate,
    loss_roles: frozenset,
) -> pa.Array:
    flat_turns, turn_offsets = from_lists(conversations)
    roles = flat_turns.field("role").to_pylist()
    texts = flat_turns.field("text").to_pylist()
    segments = [
        segment for turn in zip(roles, texts) for segment in template.pieces(*turn)
    ]
    data, segment_offsets = unpack(pa.array(segments, pa.string()))
    formatted = pack(data, segment_offsets[3 * turn_offsets]).cast(pa.string())
    token_ids = tokenizer.encode(formatted)

    # Tokens cover the text contiguously, so cumulative lengths give their offsets. Spans and tokens are both sorted.
    ids, id_offsets = from_lists(token_ids)
    token_offsets = lengths_to_offsets(
        np.diff(unpack(tokenizer.tokens)[1])[ids.to_numpy()]
    )
    is_loss_turn = np.array([role in loss_roles for role in roles], bool)
    mask = build_span_mask(
        token_offsets,
        segment_offsets[1::3][is_loss_turn],
        segment_offsets[2::3][is_loss_turn],
    )
    columns = [formatted, token_ids, to_lists(mask, id_offsets)]
    return pa.StructArray.from_arrays(columns, ["formatted", "token_ids", "loss_mask"])


def build_span_mask(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens that overlap any span, using binary search to find each span's token range."""
    starts, ends = starts[starts < ends], ends[starts < ends]
    start_idx = np.searchsorted(token_offsets, starts, side="right") - 1
    end_idx = np.searchsorted(token_offsets, ends, side="left")
    deltas = np.bincount(start_idx, minlength=len(token_offsets)) - np.bincount(
        end_idx, minlength=len(token_offsets)
    )
    return np.cumsum(deltas)[:-1] > 0
