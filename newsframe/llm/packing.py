"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences; what is left of each waits in a pool.  A
sequence is filled from the pool by the minimum bin slack rule: it takes the
longest remainder, and a subset-sum over the lengths of the others, held as the
bits of one integer, finds the counts of each length that come closest to the
capacity.  If a gap stays, one more remainder is cut to close it.

Every task packs its own documents and holds a bounded pool, so nothing is
shuffled.  A task's last tokens, fewer than one sequence, go to sequences whose
lengths are powers of two, which need no padding.

Defined results: every document ends with the end id, so a null or empty text
gives one token; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.bpe import SLICE_BYTES, Encoder, read_tokenizer
from newsframe.llm.tables import map_batches, shared
from newsframe.llm.textarrays import slices
from newsframe.operators.common import widen

# Remainders that a task holds before it fills sequences with half of them.
POOL = 4096


def closest_counts(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, taken at most as often as counted, whose sum is closest below ``capacity``."""
    reach, steps, mask = 1, [], (2 << capacity) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & mask
            left, take = left - take, take * 2
        if reach >> capacity & 1:
            break
    target, chosen = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> target & 1:
            chosen += [length] * take
            target -= length * take
    return chosen


class Packer:
    """Fills sequences from documents' ids and collects the pieces as rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.capacity):
            piece = (doc, start, ids[start : start + self.capacity], len(ids))
            if len(piece[2]) == self.capacity:
                self._emit([piece])
            else:  # a copy, since a view would keep the whole document
                self._keep((doc, start, piece[2].copy(), len(ids)))
        if self.waiting >= POOL:
            while self.waiting > POOL // 2:
                self._fill(self.capacity)

    def finish(self) -> None:
        while self.tokens:
            self._fill(min(self.capacity, 1 << self.tokens.bit_length() - 1))

    def _keep(self, piece: tuple) -> None:
        self.pool[len(piece[2])].append(piece)
        self.waiting += 1
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= 1
        self.tokens -= length
        return piece

    def _fill(self, size: int) -> None:
        pieces = [self._take(max((n for n in self.pool if n <= size), default=max(self.pool)))]
        gap = size - len(pieces[0][2])
        if gap > 0:
            for length in closest_counts({n: len(p) for n, p in self.pool.items()}, gap):
                pieces.append(self._take(length))
                gap -= length
        if gap > 0 and self.pool:
            pieces.append(self._take(min((n for n in self.pool if n > gap), default=max(self.pool))))
            gap -= len(pieces[-1][2])
        if gap < 0:
            doc, start, ids, total = pieces.pop()
            pieces.append((doc, start, ids[:gap], total))
            self._keep((doc, start + len(ids) + gap, ids[gap:], total))
        self._emit(pieces)

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` those
    before it in its sequence; ``ids`` are little-endian unsigned 32-bit ids.
    """
    get = shared(docs.sparkSession, Encoder, *read_tokenizer(tokenizer_path))
    source = widen(docs.select(F.col(id_col), F.col(text_col).alias("_text")))
    schema = source.select(id_col).schema
    for field in docs.sparkSession.createDataFrame([], PIECES).schema:
        schema = schema.add(field)
    names = schema.names
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get()
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        id_type = None

        def made() -> pa.RecordBatch:
            columns = list(zip(*packer.rows))
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [id_type, *kinds])], names=names)

        for batch in batches:
            id_type = batch.column(0).type
            docs_ids = batch.column(0).to_pylist()
            for first, _, texts in slices(batch.column(1), SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ends = offsets.tolist()
                for k in range(texts.count):
                    own = np.empty(ends[k + 1] - ends[k] + 1, np.int32)
                    own[:-1] = ids[ends[k] : ends[k + 1]]
                    own[-1] = end_id
                    packer.add(docs_ids[first + k], own)
                if packer.rows:
                    yield made()
        packer.finish()
        if packer.rows:
            yield made()

    return map_batches(source, run, schema)
