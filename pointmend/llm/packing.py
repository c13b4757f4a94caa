"""Packing of training examples into fixed-length sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (examples or pieces of
them) and loss-bearing tokens. Sequences are filled one after the other; each
time the example goes in whose demands, weighed by the room that is left, have
the largest dot product with that room. When nothing fits and cutting is
allowed, the largest example is cut so that its first part fills the gap.

Examples are packed where they are read, in blocks of a few thousand: nothing
is shuffled, and a block wastes at most its last sequences' padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.llm.arrow_text import slices
from pointmend.llm.token_ids import END_ID, MAX_CACHED_WORDS, encoder

BLOCK_EXAMPLES = 4096
BLOCK_BYTES = 16 << 20
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. Gaps under ``min_cut`` tokens are padded, not filled with a cut piece."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048
    min_cut: int = 32


def pack_block(tokens: np.ndarray, prompt: np.ndarray, limits: Limits, cut: bool = True) -> np.ndarray:
    """Place examples into sequences; returns rows (example, start, length, sequence, offset).

    ``tokens`` are the examples' lengths and ``prompt`` how many of their first
    tokens bear no loss. An example that breaks a limit by itself is always cut.
    Examples without tokens are left out.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    start = np.zeros(len(tokens), np.int64)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def loss(i, begin, end):
        return np.maximum(0, end - np.maximum(begin, prompt[i]))

    def longest(i: int, left: np.ndarray) -> int:
        """How many of example i's next tokens fit into ``left``."""
        free = max(0, int(prompt[i]) - int(start[i]))
        return int(min(tokens[i] - start[i], left[0], free + left[2])) if left[1] >= 1 else 0

    def demands(i) -> np.ndarray:
        return np.stack([tokens[i] - start[i], np.ones_like(start[i]), loss(i, start[i], tokens[i])], axis=-1) / room

    for i in np.flatnonzero((tokens > limits.tokens) | (loss(np.arange(len(tokens)), 0, tokens) > limits.loss_tokens)):
        while (size := longest(i, room)) < tokens[i] - start[i]:
            pieces.append((i, int(start[i]), size, sequence, 0))
            start[i] += size
            sequence += 1

    waiting = np.flatnonzero(tokens > start)
    need = demands(waiting)
    left = np.ones(3)
    offset = 0
    while len(waiting):
        score = np.where((need <= left + 1e-9).all(axis=1), need @ left, -1.0)
        at = int(score.argmax())
        size = 0
        if score[at] >= 0:
            size = int(tokens[waiting[at]] - start[waiting[at]])
        elif cut and left[0] * room[0] >= limits.min_cut:
            at = int(need[:, 0].argmax())
            size = longest(waiting[at], np.round(left * room))
            size = size if size >= limits.min_cut else 0
        if size:
            i = int(waiting[at])
            begin = int(start[i])
            pieces.append((i, begin, size, sequence, offset))
            start[i] += size
            offset += size
            left = left - np.array([size, 1, loss(i, begin, begin + size)]) / room
            if start[i] < tokens[i]:
                need[at] = demands(i)
            else:  # the last one takes the freed place
                waiting[at], need[at] = waiting[-1], need[-1]
                waiting, need = waiting[:-1], need[:-1]
        if not size or left[0] * room[0] < 0.5:
            sequence, offset, left = sequence + 1, 0, np.ones(3)
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    cut: bool = True,
    keep_ids: bool = True,
    most_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Encode texts, end each with the end id, and pack them; one row per piece of a text.

    ``prompt_column`` names how many first tokens of an example bear no loss
    (null or no column: none). A null or empty text is its end id alone; rows
    with a repeated or null id are packed like any other. ``sequence_id`` is
    unique over the whole result; ``ids`` holds little-endian unsigned 32-bit
    ids, or null if ``keep_ids`` is off. ``most_words`` bounds the words whose
    ids a worker remembers: fewer take less memory and more time.
    """
    prompt = F.coalesce(F.col(prompt_column).cast("long"), F.lit(0)) if prompt_column else F.lit(0).cast("long")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"), prompt.alias("prompt")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, most_words).encode_all
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES, BLOCK_EXAMPLES):
                ids = [np.append(x, END_ID).astype("<u4") for x in encode(part.column("text").to_pylist())]
                tokens = np.array([len(x) for x in ids], np.int64)
                prompts = part.column("prompt").to_numpy(zero_copy_only=False)
                i, start, length, sequence, offset = pack_block(tokens, prompts, limits, cut).T
                raw = [ids[k][a : a + n].tobytes() for k, a, n in zip(i, start, length)]
                loss = np.maximum(0, start + length - np.maximum(start, prompts[i]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(i)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(x) for x in raw], pa.int64()),
                        pa.array(tokens[i]),
                        pa.array(sequence + first),
                        pa.array(offset),
                        pa.array(loss),
                        pa.array(raw if keep_ids else [None] * len(raw), pa.binary()),
                    ],
                    names=[x.split()[0] for x in PIECES.split(", ")],
                )
                first += int(sequence.max(initial=-1)) + 1

    return rows.mapInArrow(pack, PIECES)
