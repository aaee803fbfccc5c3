"""Conversations as training text, with the assistant's words marked for the loss.

The template, for a conversation of a user and an assistant::

    <s>[INST]user
    text[/INST]text</s>[INST]...

Every role but the assistant's is written as the user's is, under its own name.
A control string inside a text gets a backslash after its bracket, and one that
already has backslashes there gets one more, so the texts can be read back
exactly. Texts are assembled as columns: the lengths of all segments give
their places in one buffer, into which headers and texts are copied at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"

_CONTROL = r"([\[<]/?)(\\*)(INST\]|s>)"
_ESCAPED = re.compile(r"([\[<]/?)\\(\\*)(INST\]|s>)")


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), _CONTROL, r"\1\\\2\3")


def _assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave equally long string columns row by row into one buffer.

    Returns the buffer and a (rows + 1, segments) array of where each segment
    starts; the last row holds only the end.
    """
    offsets = [np.frombuffer(s.buffers()[1], np.int64)[s.offset : s.offset + len(s) + 1] for s in segments]
    lengths = np.stack([np.diff(o) for o in offsets], axis=1)
    places = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(places[-1], np.uint8)
    for k, (segment, source) in enumerate(zip(segments, offsets)):
        size, target = lengths[:, k], places[:-1].reshape(lengths.shape)[:, k]
        if size.sum():
            data = np.frombuffer(segment.buffers()[2], np.uint8)[source[0] : source[-1]]
            out[np.repeat(target - (source[:-1] - source[0]), size) + np.arange(len(data))] = data
    starts = np.full((len(lengths) + 1, len(segments)), places[-1])
    starts[:-1] = places[:-1].reshape(lengths.shape)
    return out, starts


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            turns = part.column("turns")
            bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False)))).astype(np.int64)
            flat = turns.flatten()
            spoken = pc.fill_null(pc.equal(flat.field("role"), ASSISTANT), False)
            opens = np.zeros(len(flat), bool)
            opens[bounds[:-1]] = True
            text = lambda yes, no, where: pc.if_else(where, pa.scalar(yes, pa.large_string()), pa.scalar(no, pa.large_string()))
            role = pc.replace_substring(_escaped(flat.field("role")), "\n", "\\n")
            data, starts = _assemble(
                [
                    text("<s>", "", pa.array(opens)),
                    text("", "[INST]", spoken),
                    pc.if_else(spoken, pa.scalar("", pa.large_string()), role),
                    text("", "\n", spoken),
                    _escaped(flat.field("text")),
                    text("</s>", "[/INST]", spoken),
                ]
            )
            begins = starts[bounds, 0]
            own = np.flatnonzero(spoken.to_numpy(zero_copy_only=False))
            conversation = np.searchsorted(bounds, own, "right") - 1
            spans = np.stack((starts[own, 4], starts[own, 5]), axis=1) - begins[conversation][:, None]
            counts = np.concatenate(([0], np.cumsum(np.bincount(conversation, minlength=part.num_rows)))).astype(np.int32)
            pairs = pa.ListArray.from_arrays(np.arange(0, 2 * len(own) + 1, 2, dtype=np.int32), spans.ravel())
            formatted = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(begins), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), formatted.cast(pa.string()), pa.ListArray.from_arrays(counts, pairs)],
                ["conv_id", "formatted", "loss_spans"],
            )


def format_chats(conversations: DataFrame) -> DataFrame:
    """One training text per conversation.

    Takes ``conversations`` (conv_id, turn, role, text), ignoring other
    columns. Turns are put in order; equal turn numbers are ordered by role and
    text, and all are kept. A null text or role counts as empty. Returns
    conv_id, formatted and loss_spans: the first byte of each assistant text in
    the UTF-8 of ``formatted``, and the byte after its last.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .mapInArrow(_format, f"conv_id {kind}, formatted string, loss_spans array<array<long>>")
    )


def unescaped(text: str) -> str:
    """A text as it was before it was put into the template."""
    return _ESCAPED.sub(r"\1\2\3", text)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], len("<s>")
    while at < len(formatted):
        if formatted.startswith("[INST]", at):
            stop = formatted.index("[/INST]", at)
            role, _, text = formatted[at + len("[INST]") : stop].partition("\n")
            turns.append((unescaped(role.replace("\\n", "\n")), unescaped(text)))
            at = stop + len("[/INST]")
        else:
            stop = formatted.index("</s>", at)
            turns.append((ASSISTANT, unescaped(formatted[at:stop])))
            at = stop + len("</s>")
    return turns
