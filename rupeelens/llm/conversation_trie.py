"""The prefix trie of conversations: which first turns are shared, by whom, and what sharing saves.

Every distinct sequence of first turns is a node. The conversations are sorted
by their turns, so the members of a node stand next to each other, and the
least common-prefix length (LCP) between neighbours over a run of conversations
says how many first turns the whole run shares. A sparse table answers such
range minima in one step; each candidate prefix looks for the left and the
right end of its run by binary search, independently of all others.

The sort is a range partition on digests of the turns. Tasks work on blocks of
bounded size and report what each block knows of a node. All these figures add
up, so nodes that reach over several blocks, as the most common openings do,
are put together from one row per block. A block gets the conversation before
its first one, which tells what is new in it.
"""

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.sources.warehouse import checkpoint_root

_DIGEST = 16
_ROOT = b""


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``turns``: a digest and the length of every turn, in order.

    ``rows`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first, and by their digest where that is equal. Null roles and texts
    count as empty, and rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


class RangeMin:
    """Sparse table: the minima of an array over every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        rows, width = [values], 1
        while 2 * width <= len(values):
            row = rows[-1].copy()
            row[:-width] = np.minimum(row[:-width], rows[-1][width:])
            rows.append(row)
            width *= 2
        self.table = np.stack(rows)

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each range from ``first`` to ``last``, both included."""
        power = np.frexp((last - first + 1).astype(float))[1] - 1
        return np.minimum(self.table[power, first], self.table[power, last + 1 - (1 << power)])

    def right_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position up to which all values after ``start`` are ``least`` or more."""
        at, n = start.copy(), self.table.shape[1]
        for power in reversed(range(len(self.table))):
            width = 1 << power
            fits = at + width < n
            fits[fits] = self.table[power, at[fits] + 1] >= least[fits]
            at[fits] += width
        return at

    def left_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position after which all values up to ``start`` are ``least`` or more."""
        at = start.copy()
        for power in reversed(range(len(self.table))):
            width = 1 << power
            fits = at >= width
            fits[fits] = self.table[power, at[fits] + 1 - width] >= least[fits]
            at[fits] -= width
        return at


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """Number of first elements that two lists share."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def _sum_after(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of the values after each ``first`` up to ``last``."""
    sums = np.cumsum(values)
    return sums[last] - sums[first]


def block_nodes(before: list[bytes] | None, ids: list[int], paths: list[list[bytes]], chars: list[list[int]]) -> pa.RecordBatch:
    """What a block of sorted conversations adds to every node that it has members of.

    ``paths`` and ``chars`` hold the digests and lengths of each conversation's
    turns; ``before`` is the path of the conversation before the block, if any.
    """
    n = len(ids)
    ids, lengths = np.array(ids, np.int64), np.array([len(path) for path in paths], np.int64)
    previous = [before or [], *paths[:-1]]
    lcp = np.array([_shared(a, b) for a, b in zip(previous, paths)], np.int64)
    # A conversation that only continues the one before it, or repeats it, ends at no further leaf.
    new_leaf = lcp < np.array([len(path) for path in previous])
    new_leaf[0] |= before is None

    # Candidates: each whole conversation, and what it shares with the one before it.
    at = np.concatenate([np.arange(n), np.arange(1, n)])
    depth = np.concatenate([lengths, lcp[1:]])
    minima = RangeMin(lcp)
    runs = np.stack([minima.left_end(at, depth), minima.right_end(at, depth), depth])
    (left, right, deepest), run_of = np.unique(runs, axis=1, return_inverse=True)
    branches = np.bincount(run_of.ravel()[n:], weights=lengths[1:] > lcp[1:], minlength=len(left)).astype(np.int64)

    # Shorter prefixes with the same members are nodes too: down to what the run shares with its neighbours.
    edge = np.concatenate([[-1], lcp[1:], [-1]])
    count = deepest - np.maximum(edge[left], edge[right + 1])
    run = np.repeat(np.arange(len(left)), count)
    depth = deepest[run] - (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count))
    left, right = left[run], right[run]

    # Characters before each turn, and names of all prefixes, conversation after conversation.
    start = np.cumsum(lengths + 1) - lengths - 1
    so_far = np.concatenate([np.cumsum([0, *some]) for some in chars]).astype(np.int64)
    names: list[bytes] = []
    chain: list[bytes] = []
    for path, shared in zip(paths, [0, *lcp[1:].tolist()]):
        chain = chain[: shared + 1] or [_ROOT]
        for turn in path[shared:]:
            chain.append(hashlib.md5(chain[-1] + turn).digest())
        names += chain
    total = so_far[start + lengths]
    above = np.maximum(depth - 1, 0)
    said = total[left] + _sum_after(total, left, right) - (right - left + 1) * so_far[start[left] + above]
    once_said = total[left] - so_far[start[left] + np.maximum(above, lcp[left])] + _sum_after(total - so_far[start + lcp], left, right)

    opens = depth > lcp[left]  # no member stands before the block
    children = np.where(depth == deepest[run], branches[run], 0) + ((lengths[left] > depth) & (lcp[left] <= depth))
    changes = np.append(np.flatnonzero((lcp[1:] < lengths[1:]) | (lcp[1:] < lengths[:-1])) + 1, n)
    ends = [
        ",".join(map(str, ids[a : changes[np.searchsorted(changes, a, "right")]].tolist())) if whole else None
        for a, whole in zip(left.tolist(), (lengths[left] == depth).tolist())
    ]
    return pa.RecordBatch.from_pydict(
        {
            "node": pa.array([names[k] for k in (start[left] + depth).tolist()], pa.binary()),
            "parent": pa.array([names[k] if d else None for k, d in zip((start[left] + above).tolist(), depth.tolist())], pa.binary()),
            "depth": depth,
            "conv_id": RangeMin(ids).over(left, right),
            "n_convs": right - left + 1,
            "n_children": children.astype(np.int64),
            "n_leaves": np.where(opens, 1, new_leaf[left]) + _sum_after(new_leaf.astype(np.int64), left, right),
            "saved_tokens": said - once_said,
            "first_end": ids[left],
            "ends": pa.array(ends, pa.string()),
        }
    )


_NODE_COLUMNS = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, first_end long, ends string"
)


def _nodes_of_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted (part, conv_id, turns) into blocks; a row without conv_id is the last one of the part before."""
    part, before, size = None, None, 0
    ids, paths, chars = [], [], []
    for batch in batches:
        turns = batch.column("turns")
        digests, lengths = (turns.flatten().field(k).to_pylist() for k in (0, 1))
        ends = np.cumsum([0, *turns.value_lengths().to_pylist()]).tolist()
        for row, (its_part, conv_id) in enumerate(zip(batch.column("part").to_pylist(), batch.column("conv_id").to_pylist())):
            if ids and (its_part != part or size > block_turns):
                yield block_nodes(before, ids, paths, chars)
                before, size = paths[-1], 0
                ids, paths, chars = [], [], []
            if its_part != part:
                part, before = its_part, None
            path = digests[ends[row] : ends[row + 1]]
            if conv_id is None:
                before = path
                continue
            ids.append(conv_id)
            paths.append(path)
            chars.append(lengths[ends[row] : ends[row + 1]])
            size += len(path) + 1
    if ids:
        yield block_nodes(before, ids, paths, chars)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``ends`` of every node, read piece by piece in the order given."""
    node, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for its_node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if its_node == node:
                digest.update(f",{ends}".encode())
                continue
            if node is not None:
                nodes.append(node)
                hashes.append(digest.hexdigest())
            node, digest = its_node, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(hashes, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _sorted_parts(conversations: DataFrame) -> DataFrame:
    """The conversations in sorted parts, each led by the last conversation of the part before it (with null conv_id)."""
    spark = conversations.sparkSession
    stored_at = os.path.join(checkpoint_root(spark), f"conversations-{uuid.uuid4().hex}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = conversations.select("conv_id", "turns").repartitionByRange(parts, "turns", "conv_id")
    # Range bounds are sampled, so the parts are fixed by writing them.
    ranged.withColumn("part", F.spark_partition_id()).write.parquet(stored_at)
    stored = spark.read.parquet(stored_at)
    last = stored.groupBy("part").agg(F.max("turns").alias("turns"))
    following = F.lead("part").over(Window.orderBy("part"))  # one row per part
    leading = last.select(F.lit(None).cast("long").alias("conv_id"), "turns", following.alias("part")).where("part is not null")
    return stored.unionByName(leading).repartition(parts, "part").sortWithinPartitions("part", "turns", F.asc_nulls_first("conv_id"))


def prefix_nodes(conversations: DataFrame, block_turns: int = 500_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``conversations`` is what ``gather_turns`` returns: one row per conv_id.
    Conversations without turns are members of the root only; repeated
    conversations are members each; without conversations there is no node.

    Columns: conv_id (the smallest member) and depth, which together name the
    node; parent_conv_id; n_convs (members); n_children; n_leaves (nodes without
    children in the subtree, the node included); saved_tokens (characters of the
    subtree's turns that need not be stored or computed again for each member);
    ends_sha256 (digest of the comma-joined, ascending ids of the conversations
    that end here).

    Tasks hold about ``block_turns`` turns at a time, as digests of 16 bytes.
    """
    pieces = _sorted_parts(conversations).mapInArrow(lambda batches: _nodes_of_blocks(batches, block_turns), _NODE_COLUMNS)
    stored_at = os.path.join(checkpoint_root(pieces.sparkSession), f"prefixes-{uuid.uuid4().hex}")
    pieces.write.parquet(stored_at)
    pieces = pieces.sparkSession.read.parquet(stored_at)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = pieces.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    ends = pieces.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    hashed = ends.select("node", "ends").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(hashed, "node", "left")
        .join(parents, "parent", "left")
        .select(
            *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
