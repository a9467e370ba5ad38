"""Pack tokenised documents into training sequences of a fixed length, by minimum bin slack.

Documents longer than a sequence are cut into full ones. What remains of each waits in a pool
with the others. A sequence takes the longest piece that waits; a bitset of reachable sums
then tells which of the other lengths, and how many of each, fill it closest to capacity.
Where no choice fills it, a waiting piece is cut to fit. The last tokens of a task go into
sequences whose lengths are powers of two, which need no padding.

Every task packs its own documents while it encodes them, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import shared_encoder
from dealscope.llm.tables import read_table, tokenizer_path, whole_texts
from dealscope.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
# Pieces and tokens that wait in a task before sequences are filled, down to half as many.
WAITING_PIECES = 20_000
WAITING_TOKENS = 4_000_000
ROWS_AT_A_TIME = 5_000
PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_PACKED = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class Piece(NamedTuple):
    """A run of a document's ids, as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` ids and the rest."""
        at = 4 * tokens
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


def fullest(counts: dict[int, int], present: int, capacity: int) -> list[tuple[int, int]]:
    """Lengths, and how many of each, whose sum comes closest to ``capacity`` from below.

    ``counts`` tells how many pieces of each length there are, and ``present`` has a bit for
    each of these lengths. Bit s of ``reach`` says whether some choice sums to s.
    """
    reach, steps, full = 1, [], (2 << capacity) - 1
    left = present & full
    while left and not reach >> capacity:
        length = left.bit_length() - 1
        left ^= 1 << length
        many, step = min(counts[length], capacity // length), 1
        # Counts of 1, 2, 4, ... and a rest make up every number of pieces.
        while many and not reach >> capacity:
            step = min(step, many)
            more = reach | reach << step * length & full
            if more != reach:
                steps.append((length, step, reach))
            reach, many, step = more, many - step, step * 2
    at, chosen = reach.bit_length() - 1, []
    for length, step, before in reversed(steps):
        if not before >> at & 1:
            chosen.append((length, step))
            at -= length * step
    return chosen


class Pool:
    """Pieces that wait for a sequence, by their length."""

    def __init__(self, capacity: int):
        self.capacity, self.present, self.tokens, self.pieces = capacity, 0, 0, 0
        self.waiting: dict[int, list[Piece]] = {}
        self.counts: dict[int, int] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids) // 4
        self.waiting.setdefault(length, []).append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.present |= 1 << length
        self.tokens, self.pieces = self.tokens + length, self.pieces + 1

    def take(self, length: int) -> Piece:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length
        self.tokens, self.pieces = self.tokens - length, self.pieces - 1
        return self.waiting[length].pop()

    def longest(self) -> Piece:
        return self.take(self.present.bit_length() - 1)

    def sequence(self) -> list[Piece]:
        """The pieces of one full sequence; there must be enough tokens for it."""
        found = [self.longest()]
        slack = self.capacity - len(found[0].ids) // 4
        for length, many in fullest(self.counts, self.present, slack):
            found += [self.take(length) for _ in range(many)]
            slack -= length * many
        if slack:
            # Every piece that waits is longer than the slack, or it would have been chosen.
            part, rest = self.longest().cut(slack)
            found.append(part)
            self.add(rest)
        return found

    def remainder(self) -> Iterator[list[Piece]]:
        """All that waits, less than a sequence, as sequences of 2 ** k tokens, the longest first."""
        while self.tokens:
            left, found = 1 << self.tokens.bit_length() - 1, []
            while left:
                piece = self.longest()
                if len(piece.ids) // 4 > left:
                    piece, rest = piece.cut(left)
                    self.add(rest)
                found.append(piece)
                left -= len(piece.ids) // 4
            yield found


def packed(pieces: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of whole documents' ``pieces``, each document given as one piece."""
    pool = Pool(capacity)
    for piece in pieces:
        whole = len(piece.ids) // (4 * capacity) * capacity
        for at in range(0, whole, capacity):
            yield [piece._replace(start=at, ids=piece.ids[4 * at : 4 * (at + capacity)])]
        piece = piece.cut(whole)[1]
        if piece.ids:
            pool.add(piece)
        if pool.pieces > WAITING_PIECES or pool.tokens > WAITING_TOKENS:
            while pool.tokens >= capacity and (pool.pieces > WAITING_PIECES // 2 or pool.tokens > WAITING_TOKENS // 2):
                yield pool.sequence()
    while pool.tokens >= capacity:
        yield pool.sequence()
    yield from pool.remainder()


def pack_documents(docs: DataFrame, tokenizer: str, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text, end it with END_ID, and store its pieces in sequences at ``path``.

    Per piece: ``doc_id``, ``start`` (ids of its document before it), ``ids``, ``doc_tokens``
    (all ids of its document), ``sequence_id`` and its ``offset`` there. Every id lies in one
    piece. Sequences hold ``capacity`` ids, but for the last few of each task, which hold a
    power of two. Their ids are unique, but not consecutive.

    A null or empty text is its end id alone. A null ``doc_id`` is kept, rows that share one
    are packed each for itself, and other columns are ignored. An empty table gives no piece.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()
    shared = shared_encoder(docs.sparkSession, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = shared.value.encoder
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for part in encoder.encode(batch["text"]):
                yield from (Piece(next(doc_ids), 0, raw + end, len(raw) // 4 + 1) for raw in part)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)], schema=_PACKED)
        first = TaskContext.get().partitionId() << 40
        for sequence_id, pieces in enumerate(packed(encoded(batches), capacity), first):
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += len(piece.ids) // 4
            if len(rows) >= ROWS_AT_A_TIME:
                yield table()
                rows.clear()
        if rows:
            yield table()

    whole_texts(docs).mapInArrow(pack, PACKED).write.parquet(path)
    return docs.sparkSession.read.schema(PACKED).parquet(path)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents and report every piece as it was stored."""
    docs, path = read_table(spark, data_dir, "documents"), new_run_dir(spark, "packed")
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE), path).select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
