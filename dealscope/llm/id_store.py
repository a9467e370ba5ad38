"""Token ids of a corpus as compressed byte or bit planes, and the way back.

A store is a Parquet table with one row per shard: a run of whole documents in ascending
``doc_id`` order. Its ids lie in blocks of a fixed size. Each block is transposed, so that
the first plane holds the lowest byte (or bit) of all its ids, the next plane the second,
and so on; high planes of small ids are then all zeros. Every plane is compressed with
zstandard on its own. The chunk index beside the blocks says where each one begins, and
the document index gives the ids of each document, so a shard is read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.encoding import shared_encoder
from dealscope.llm.tables import read_table, tokenizer_path, whole_texts
from dealscope.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 65_536
SHARD_IDS = 1_000_000
PLANE_KINDS = ("byte", "bit")

_BLOCK = pa.struct([("first", pa.int64()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])
_STORE = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("plane_kind", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("blocks", pa.list_(_BLOCK)),
])
STORE_SCHEMA = (
    "part int, first long, n_ids long, plane_kind string, doc_ids array<long>, doc_lengths array<long>, "
    "blocks array<struct<first: long, n_ids: int, planes: array<binary>>>"
)


def pack_block(ids: np.ndarray, plane_kind: str = "byte") -> list[bytes]:
    """Compressed planes of one block of unsigned 32-bit ids, the lowest plane first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if plane_kind == "bit":
        planes = [np.packbits(p >> bit & 1) for p in planes for bit in range(8)]
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(p).tobytes()) for p in planes]


def unpack_block(planes: list[bytes], n_ids: int, plane_kind: str = "byte") -> np.ndarray:
    """The ids that ``pack_block`` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), dtype=np.uint8) for p in planes]
    if plane_kind == "bit":
        bits = [np.unpackbits(p, count=n_ids) for p in raw]
        raw = [sum(bits[8 * byte + bit] << bit for bit in range(8)).astype(np.uint8) for byte in range(4)]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").reshape(-1)


def _shard_row(part: int, first: int, docs: list[tuple[int | None, bytes]], plane_kind: str) -> dict:
    ids = np.frombuffer(b"".join(raw for _, raw in docs), dtype="<u4")
    blocks = [
        {"first": at, "n_ids": len(block), "planes": pack_block(block, plane_kind)}
        for at in range(0, len(ids), BLOCK_IDS)
        for block in [ids[at : at + BLOCK_IDS]]
    ]
    return {
        "part": part, "first": first, "n_ids": len(ids), "plane_kind": plane_kind,
        "doc_ids": [d for d, _ in docs], "doc_lengths": [len(raw) // 4 for _, raw in docs], "blocks": blocks,
    }


def write_id_store(docs: DataFrame, tokenizer: str, path: str, plane_kind: str = "byte") -> None:
    """Encode every whole text, end each document with id 0 and store the ids at ``path``.

    Documents are range-partitioned and sorted by ``doc_id`` (null first, rows with the
    same id by their text), so the parts and shards of the store are in global order. A
    null or empty text is stored as its end id alone; other columns are ignored; an empty
    table gives an empty store.
    """
    if plane_kind not in PLANE_KINDS:
        raise ValueError(f"plane_kind must be one of {PLANE_KINDS}")
    end = np.array([END_ID], dtype="<u4").tobytes()
    shared = shared_encoder(docs.sparkSession, tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first, held, size = shared.value.encoder, TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for encoded in encoder.encode(batch["text"]):
                for raw in encoded:
                    held.append((next(doc_ids), raw + end))
                    size += len(raw) // 4 + 1
                    if size >= SHARD_IDS:
                        yield pa.RecordBatch.from_pylist([_shard_row(part, first, held, plane_kind)], _STORE)
                        first, held, size = first + size, [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_shard_row(part, first, held, plane_kind)], _STORE)

    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, STORE_SCHEMA).write.parquet(path)


def read_id_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    as little-endian unsigned 32-bit integers in one binary value."""
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    # One row per part of the store, at most as many as the write had tasks.
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([unpack_block(b["planes"], b["n_ids"], shard["plane_kind"]) for b in shard["blocks"]])
                ends = np.cumsum(shard["doc_lengths"])
                begins = ends - shard["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(begins + shard["first"] + shard["part_start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], schema=schema)

    return store.join(starts, "part").mapInArrow(documents, "doc_id long, start long, ids binary")


def id_store_digest(stored: DataFrame) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens`` (end id included) and the
    unsigned CRC-32 of its ids."""
    return stored.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def store_and_read_back(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the id store of ``docs`` below the shared checkpoint folder and digest what it holds."""
    path = new_run_dir(docs.sparkSession, "id-store")
    write_id_store(docs, tokenizer, path)
    return id_store_digest(read_id_store(docs.sparkSession, path))


def run_store_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all stored documents and report each document from the files."""
    return store_and_read_back(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE))
