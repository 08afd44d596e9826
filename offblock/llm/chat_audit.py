"""Round-trip audit of formatted conversations, to verify that the template and loss mask preserve content exactly."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from offblock.llm.arrays import from_lists, lengths_to_offsets, to_lists
from offblock.llm.bpe import Tokenizer
from offblock.llm.chat import DEFAULT_TEMPLATE, ChatTemplate

_ROWS_PER_BATCH = 4096
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(
    examples: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one audit row per integer ``conv_id``, using only the output of ``format_conversations``.

    ``n_turns`` and ``turns_sha256`` (a hash of each turn's role and text, both newline-terminated) come
    from parsing the text. ``loss_chars`` and ``loss_sha256`` come from decoding the tokens selected by
    the loss mask. Only multi-part conversations are shuffled, and their parts are hashed incrementally.
    """
    tokenizer = tokenizer.with_specials(template.controls)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _read_parts(batch, tokenizer))
        rows = (
            _summarize_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter(0))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_AUDIT_SCHEMA)

    multi_part = (
        examples.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part, multi_part = (
        df.mapInArrow(audit, from_arrow_schema(_AUDIT_SCHEMA))
        for df in (examples.where("is_whole"), multi_part)
    )
    return single_part.union(multi_part)


def _read_parts(
    batch: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[tuple[int, str, bytes]]:
    """Yield each row's conversation id, formatted text, and the decoded tokens selected by its loss mask."""
    ids, offsets = from_lists(batch["token_ids"])
    mask, _ = from_lists(batch["loss_mask"])
    loss_bytes = tokenizer.decode(
        to_lists(
            ids.filter(mask),
            lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[offsets],
        )
    )
    return (
        tuple(value.as_py() for value in row)
        for row in zip(batch["conv_id"], batch["formatted"], loss_bytes)
    )


def _summarize_conversation(
    conv_id: int, parts: Iterable[tuple[int, str, bytes]], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, loss_bytes in parts:
        turns, loss_text = template.parse(formatted), template.unescape(
            loss_bytes.decode()
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
