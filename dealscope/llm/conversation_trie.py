"""A prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations are sorted by their turns, so those that begin alike are neighbours. Within a
block of sorted conversations, union-find joins neighbours over edges in descending order of
the turns they have in common. Each merge of two components is a branching node: everything
in the component begins with the same turns, and nothing else in the block does.

Only openings of a block's first and last conversation can also occur in other blocks. These
two paths stay open: a block hands them on, together with what hangs below them, to the next
round, which treats them as conversations of their own. Every round leaves two paths per
block, until one block holds all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import checked_broadcast, new_run_dir

# Conversations and turns that one block holds at most; a longer conversation stands alone.
BLOCK_CONVERSATIONS = 2_000
BLOCK_TURNS = 500_000
# Ids of equal conversations that are gathered at a time.
IDS_AT_A_TIME = 10_000
WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
# Besides finished nodes, a block returns its open paths, told apart by their ``path``.
_RESULT = f"{NODE}, key binary, parent_key binary, path binary, words array<long>, held array<array<long>>, ends array<string>"
_ARROW = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("path", pa.binary()),
    ("words", pa.list_(pa.int64())), ("held", pa.list_(pa.list_(pa.int64()))), ("ends", pa.list_(pa.string())),
])
_NO_END = hashlib.sha256().hexdigest()
_NOBODY = np.iinfo(np.int64).max
# Rows of ``held``: members, smallest member, children, leaves and savings.
_MEMBERS, _LEAST, _CHILDREN, _LEAVES, _SAVED = range(5)


def conversations_of(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, as structs of ``role`` and ``text``.

    A null turn number comes first, and turns with the same number are ordered by role and
    text; a null role or text is read as empty. Repeated rows are turns of their own. Rows
    without a ``conv_id`` are left out, and so are other columns.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), role, text)
    grouped = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def paths(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns as a ``path`` of digests with the ``words`` of every turn,
    and the conversations that hold it, at most IDS_AT_A_TIME a row: ``ids``, ``n`` and ``least``."""
    digest = lambda t: F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    path = F.unhex(F.array_join(F.transform("turns", digest), ""))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long"))
    rows = conversations.select("conv_id", path.alias("path"), words.alias("words"), F.expr(f"conv_id DIV {IDS_AT_A_TIME}").alias("part"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return rows.groupBy("path", "part").agg(
        F.first("words").alias("words"), ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least")
    )


@dataclass
class Entry:
    """A sequence of turns in sorted order. ``held`` has a column for each of its last depths
    that something is attached to, and ``ends`` the digest of the members that end there."""

    path: bytes
    words: list[int]
    held: np.ndarray
    ends: list[str]

    @property
    def depth(self) -> int:
        return len(self.path) // DIGEST_BYTES


def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    """Rows of ``paths`` in the order of ``path`` and ``part``, one entry per distinct path."""
    last: tuple | None = None

    def entry() -> Entry:
        path, words, digest, n, least = last
        return Entry(path, words, np.array([[n], [least], [0], [0], [0]]), [digest.hexdigest()])

    for batch in batches:
        for row in batch.to_pylist():
            if last and last[0] == row["path"]:
                last[2].update(f",{row['ids']}".encode())
                last = (*last[:3], last[3] + row["n"], last[4])
                continue
            if last:
                yield entry()
            last = row["path"], row["words"], hashlib.sha256(row["ids"].encode()), row["n"], row["least"]
    if last:
        yield entry()


def open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    """Open paths of an earlier round in order; equal ones are put together."""
    last: Entry | None = None
    for batch in batches:
        for row in batch.to_pylist():
            held = np.array(row["held"], dtype=np.int64)
            if last and last.path == row["path"]:
                least = np.minimum(last.held[_LEAST], held[_LEAST])
                last.held = last.held + held
                last.held[_LEAST] = least
                last.ends = [a if b == _NO_END else b for a, b in zip(last.ends, row["ends"])]
                continue
            if last:
                yield last
            last = Entry(row["path"], row["words"], held, row["ends"])
    if last:
        yield last


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    if a[: high * DIGEST_BYTES] == b[: high * DIGEST_BYTES]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        size = middle * DIGEST_BYTES
        low, high = (middle, high) if a[:size] == b[:size] else (low, middle)
    return low


def merge_neighbours(depths: list[int], common: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth, parent and an entry of every branching node and leaf; the first ones are the leaves.

    ``common[i]`` is what entry i has in common with the one before it. The deepest edges are
    merged first, so a component's newest node is the root of everything below it.
    """
    depth, entry, parent = list(depths), list(range(len(depths))), [-1] * len(depths)
    leader, top = list(range(len(depths))), list(range(len(depths)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def above(node: int, at: int) -> int:
        parent[node] = len(depth)
        depth.append(at)
        entry.append(entry[node])
        parent.append(-1)
        return len(depth) - 1

    for i in sorted(range(1, len(depths)), key=lambda i: -common[i]):
        left, right = find(i - 1), find(i)
        node = top[left] if depth[top[left]] == common[i] else above(top[left], common[i])
        parent[top[right]] = node
        leader[right], top[left] = left, node
    root = top[find(0)]
    if depth[root]:
        above(root, 0)
    return np.array(depth), np.array(parent), np.array(entry)


class Trie:
    """All nodes of one block: those that merges created, and those between them."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        depths = [e.depth for e in entries]
        self.common = [0, *(common_turns(a.path, b.path) for a, b in zip(entries, entries[1:]))]
        depth, self.up, entry = merge_neighbours(depths, self.common)
        above = np.where(self.up >= 0, depth[self.up], -1)
        self.sizes = depth - above
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(depth)), self.sizes)
        self.depth = np.arange(len(owner)) - self.starts[owner] + above[owner] + 1
        bottom = self.starts + self.sizes - 1
        self.parent = np.arange(-1, len(owner) - 1)
        self.parent[self.starts] = np.where(self.up >= 0, bottom[self.up], -1)
        words = np.concatenate([np.asarray([0, *e.words], dtype=np.int64) for e in entries])
        self.words = words[(np.cumsum(depths) - depths + np.arange(len(depths)))[entry[owner]] + self.depth]
        self.held = np.zeros((5, len(owner)), dtype=np.int64)
        self.held[_LEAST] = _NOBODY
        self.ends = np.full(len(owner), _NO_END, dtype=object)
        for i, e in enumerate(entries):
            at = bottom[i : i + 1] if len(e.ends) == 1 else self.nodes_of(i)[-len(e.ends) :]
            least = np.minimum(self.held[_LEAST, at], e.held[_LEAST])
            self.held[:, at] += e.held
            self.held[_LEAST, at] = least
            for node, end in zip(at, e.ends):
                if end != _NO_END:
                    self.ends[node] = end

    def nodes_of(self, i: int) -> np.ndarray:
        """The nodes from the root to the end of entry i."""
        parts = []
        while i >= 0:
            parts.append(np.arange(self.starts[i], self.starts[i] + self.sizes[i]))
            i = self.up[i]
        return np.concatenate(parts[::-1])

    def close(self, left_open: np.ndarray) -> None:
        """Finish all nodes but those left open, the deepest first, and add each to its parent."""
        held, order = self.held, np.argsort(-self.depth, kind="stable")
        order = order[~left_open[order]]
        for nodes in np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1):
            held[_LEAVES, nodes] = np.where(held[_CHILDREN, nodes] == 0, 1, held[_LEAVES, nodes])
            held[_SAVED, nodes] += (held[_MEMBERS, nodes] - 1) * self.words[nodes]
            below = nodes[self.parent[nodes] >= 0]
            parents = self.parent[below]
            np.minimum.at(held[_LEAST], parents, held[_LEAST, below])
            np.add.at(held[_CHILDREN], parents, 1)
            for row in (_MEMBERS, _LEAVES, _SAVED):
                np.add.at(held[row], parents, held[row, below])


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, the empty one included."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, DIGEST_BYTES):
        keys.append(digest.copy().digest())
        digest.update(path[at : at + DIGEST_BYTES])
    return keys


def _table(n: int, **columns) -> pa.RecordBatch:
    """Columns of the result by name; the others are null."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _ARROW], schema=_ARROW
    )


def block_nodes(entries: list[Entry], last_round: bool, named: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes and open paths of one block. ``named`` nodes carry the key by which nodes
    of earlier rounds know their parent."""
    trie = Trie(entries)
    left_open = np.zeros(len(trie.depth), dtype=bool)
    keys = np.full(len(trie.depth), None, dtype=object)
    ends = [] if last_round else sorted({0, len(entries) - 1})
    for i in range(len(entries)) if named else ends:
        keys[trie.nodes_of(i)] = prefix_keys(entries[i].path)
    for i in ends:
        left_open[trie.nodes_of(i)] = True
    trie.close(left_open)
    closed = np.flatnonzero(~left_open)
    parent = trie.parent[closed]
    waiting, known = (parent >= 0) & left_open[parent], (parent >= 0) & ~left_open[parent]
    long = lambda values, mask=None: pa.array(values.astype(np.int64), mask=mask)
    held = trie.held[:, closed]
    yield _table(
        len(closed), conv_id=long(held[_LEAST]), depth=long(trie.depth[closed]), parent_conv_id=long(trie.held[_LEAST, parent], ~known),
        n_convs=long(held[_MEMBERS]), n_children=long(held[_CHILDREN]), n_leaves=long(held[_LEAVES]), saved_tokens=long(held[_SAVED]),
        ends_sha256=pa.array(trie.ends[closed], pa.string()), key=pa.array(keys[closed], pa.binary()),
        parent_key=pa.array(np.where(waiting, keys[parent], None), pa.binary()),
    )
    for i in ends:
        nodes = trie.nodes_of(i)
        yield _table(
            1, path=pa.array([entries[i].path], pa.binary()), words=pa.array([entries[i].words], pa.list_(pa.int64())),
            held=pa.array([trie.held[:, nodes].tolist()], pa.list_(pa.list_(pa.int64()))), ends=pa.array([trie.ends[nodes].tolist()], pa.list_(pa.string())),
        )
        # What both paths have in common is handed on once.
        trie.held[:, nodes] = 0
        trie.held[_LEAST, nodes] = _NOBODY
        trie.ends[nodes] = _NO_END


def one_round(rows: DataFrame, first: bool, last: bool) -> DataFrame:
    """Build the tries of all blocks of some sorted rows."""
    size, most_turns = BLOCK_CONVERSATIONS, BLOCK_TURNS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, turns = [], 0
        for entry in (sequences if first else open_paths)(batches):
            if entries and not last and (len(entries) >= size or turns + entry.depth > most_turns):
                yield from block_nodes(entries, last, not first)
                entries, turns = [], 0
            entries.append(entry)
            turns += entry.depth
        if entries:
            yield from block_nodes(entries, last, not first)

    return rows.mapInArrow(build, _RESULT)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, as one node of their prefix trie.

    ``conversations`` has ``conv_id`` and ``turns`` as ``conversations_of`` returns them, each
    id once. A node of depth d stands for a sequence of d turns; its members are the
    conversations that begin with it, and the root, which all have in common, has depth 0.
    Per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes below it, itself included), ``saved_tokens`` (words that need not be
    read again if each opening is read once) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end here, in ascending order, joined by commas).

    Conversations without turns are members of the root alone. Equal conversations share all
    nodes. Without conversations there is no node.
    """
    spark = conversations.sparkSession
    path = new_run_dir(spark, "conversation-trie")
    paths(conversations).write.parquet(f"{path}/paths")
    rows, order, level, n = spark.read.parquet(f"{path}/paths"), ["path", "part"], 0, None
    while n is None or n > BLOCK_CONVERSATIONS:
        n = rows.count()
        last = n <= BLOCK_CONVERSATIONS
        # A few blocks per task: each leaves two paths, so their number falls in every round.
        dealt = rows.coalesce(1) if last else rows.repartitionByRange(-(-n // (4 * BLOCK_CONVERSATIONS)), "path")
        built = one_round(dealt.sortWithinPartitions(*order), first=level == 0, last=last)
        built.write.parquet(f"{path}/level={level}")
        rows = spark.read.schema(_RESULT).parquet(f"{path}/level={level}").where(F.col("path").isNotNull()).select("path", "words", "held", "ends")
        order, level = ["path"], level + 1
    nodes = spark.read.schema(_RESULT).parquet(*[f"{path}/level={i}" for i in range(level)]).where(F.col("path").isNull())
    # Only nodes of later rounds are named, a few per block.
    named = nodes.where(F.col("key").isNotNull()).select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named_id"))
    found = nodes.join(checked_broadcast(named), "parent_key", "left")
    return found.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named_id")).select(*[c.split()[0] for c in NODE.split(", ")])
