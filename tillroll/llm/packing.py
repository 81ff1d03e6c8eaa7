"""Documents packed into training sequences of a fixed length.

Each task packs its own documents as they come: a piece goes to the open
sequence with the least free space that still holds it.  A bitset has a bit
for every amount of free space that an open sequence has, so the best fit is
one shift and one lowest set bit.  The number of open sequences is fixed; when
a new one is needed beyond it, the fullest closes first.  No row is moved
between tasks, and a task leaves only its last few sequences partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tillroll.llm.batches import ragged
from tillroll.llm.bpe import WordEncoder, encode_texts


class OpenSequences:
    """Best fit over at most ``most`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int, first: int = 0):
        self.size, self.most, self.next = size, most, first
        self.by_free: dict[int, list[int]] = {}
        self.mask, self.open = 0, 0

    def take(self, free: int) -> int:
        """Remove and return an open sequence with exactly ``free`` tokens left."""
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.mask ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset there."""
        if fits := self.mask >> length:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.size, self.next
            self.next += 1
        if left := free - length:
            if self.open == self.most:
                self.take((self.mask & -self.mask).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.mask |= 1 << left
            self.open += 1
        return sequence, self.size - free


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, open_sequences: int = 1024,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, place in the document, token ids, sequence and offset there.

    A document is its token ids and ``end_id``; a null or empty text is the
    end alone.  Only documents over ``size`` tokens are cut, into pieces of
    ``size`` and a rest.  ``ids`` holds little-endian unsigned 32-bit numbers.
    Rows with equal ids, or a null id, are packed like any others.
    """
    schema = StructType([StructField(doc_id, docs.schema[doc_id].dataType), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType()), StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, offsets = encode_texts(encoder, batch.column(1))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            lengths = np.diff(offsets) + 1
            pieces = -(-lengths // size)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            piece = ragged(np.zeros(len(pieces), np.int64), pieces)
            length = np.minimum(size, lengths[owner] - piece * size)
            placed = np.array([sequences.place(n) for n in length.tolist()], np.int64).reshape(-1, 2)
            ends = np.concatenate([[0], np.cumsum(length)])
            for at in range(0, len(owner), 2000):  # small batches keep the ids' memory low
                part = slice(at, at + 2000)
                data = pa.py_buffer(ids[ends[at]:ends[min(at + 2000, len(owner))]].tobytes())
                cuts = ((ends[at:at + len(owner[part]) + 1] - ends[at]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner[part])), pa.array(piece[part].astype(np.int32)),
                    pa.array(piece[part] * size), pa.array(length[part]),
                    pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.tobytes()), data]),
                    pa.array(placed[part, 0]), pa.array(placed[part, 1])], names=schema.names)

    return docs.select(doc_id, text).mapInArrow(run, schema)
