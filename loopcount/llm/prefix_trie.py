"""The trie of conversation beginnings: which conversations share their first turns.

Conversations are sorted by the digests of their turns, so that those with a common
beginning lie side by side. Sorted blocks are worked through one at a time. Within a block
the length of the common prefix of neighbours (LCP) is kept in a sparse table of range
minima; for every candidate prefix, two binary searches over that table find how far its
members reach to the left and to the right. Only prefixes that reach a block's edge may go
on in the next block: these are few (those of the first and the last conversation of a
block), and are put together afterwards. No task holds more than one block, however many
conversations start alike or are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopcount.session import cut_lineage

#: Turns of a block; a conversation is never divided.
BLOCK_TURNS = 500_000

#: Ids of equal conversations that travel as one text when they continue in another block.
IDS_A_PIECE = 1000

DIGEST_BYTES = 16
NOBODY = hashlib.sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

COMPLETE, OPEN, ENDS = 0, 1, 2
PART_SCHEMA = ("kind int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
               "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends string")
PART_COLUMNS = [part.split()[0] for part in PART_SCHEMA.split(", ")]
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                "ends_sha256"]


def turn_steps(turns: DataFrame) -> DataFrame:
    """Per conversation its ``steps``, in order of turn: digest and number of words of each.

    A null role or text counts as an empty one, a null turn comes first; turns with the same
    number follow each other by digest. Repeated rows are turns of their own. Rows without
    a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    step = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn",
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    ordered = F.sort_array(F.collect_list(step))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("s"))
            .select("conv_id", F.transform("s", lambda s: F.struct(s["digest"], s["words"])).alias("steps")))


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the minimum of the 2^k values from i on."""
    table, width = [values], 1
    while 2 * width <= len(values):
        table.append(np.minimum(table[-1][:-width], table[-1][width:]))
        width *= 2
    return table


def extents(lcp: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns with ``row``, for each candidate.

    ``lcp[i]`` is the common prefix of rows i - 1 and i. Each side is a binary search of
    its own: from wide to narrow, a step is taken if all common prefixes on it are long enough.
    """
    table, left, right = range_minima(lcp), row.copy(), row.copy()
    for level in reversed(range(len(table))):
        minima, width = table[level], 1 << level
        at = np.minimum(right + 1, len(minima) - 1)
        right += width * ((right + width < len(lcp)) & (minima[at] >= depth))
        at = np.maximum(left - width + 1, 0)
        left -= width * ((left >= width) & (minima[at] >= depth))
    return left, right


def smallest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` from ``first`` to ``last``, for each pair."""
    table, found = range_minima(values), np.empty(len(first), np.int64)
    level = np.frexp(last - first + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        found[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << k) + 1])
    return found


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    so_far = hashlib.md5()
    keys = [so_far.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        so_far.update(path[at:at + DIGEST_BYTES])
        keys.append(so_far.digest())
    return keys


def _id_texts(ids: np.ndarray) -> Iterator[tuple[int, str]]:
    for at in range(0, len(ids), IDS_A_PIECE):
        yield ids[at], ",".join(map(str, ids[at:at + IDS_A_PIECE].tolist()))


def block_nodes(conv_ids: np.ndarray, paths: list[bytes], words: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nodes of one sorted block, complete or open at its edges, and the ends of open ones."""
    n = len(paths)
    sizes = np.array([len(p) // DIGEST_BYTES for p in paths])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(n), sizes)
    depth = np.arange(begins[-1]) - begins[row] + 1
    digests = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)

    before = np.maximum(row - 1, 0)
    paired = (row > 0) & (depth <= sizes[before])
    same = np.zeros(len(row), bool)
    same[paired] = (digests[paired] == digests[(begins[before] + depth - 1)[paired]]).all(axis=1)
    lcp = np.zeros(n, np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        lcp[filled] = np.minimum.reduceat(np.where(same, sizes[row], depth - 1), begins[filled])

    left, right = extents(lcp, row, depth)
    node = begins[left] + depth - 1  # the candidate in the first row stands for all
    parent = np.where(depth > 1, np.concatenate([[0], node[:-1]])[:len(node)], -1)
    starts = left == row
    is_open = (left == 0) | (right == n - 1)
    done = starts & ~is_open

    n_convs = right - left + 1
    children = np.bincount(parent[done & (depth > 1)], minlength=len(row))
    leaves = np.concatenate([[0], np.cumsum(done & (children == 0))])
    saved = np.concatenate([[0], np.cumsum(np.where(done, (n_convs - 1) * words, 0))])
    until = begins[right + 1]

    keys: dict[int, bytes] = {}
    for i in {0, n - 1}:
        path_keys = _prefix_keys(paths[i])
        keys |= zip(node[begins[i]:begins[i + 1]].tolist(), path_keys[1:])
    keys[-1] = path_keys[0]

    last_turn = np.where(sizes > 0, begins[1:] - 1, -1)
    ends_at = np.where(last_turn >= 0, node[last_turn] if len(node) else -1, -1)
    cuts = np.flatnonzero(np.diff(ends_at, prepend=-2, append=-2))
    ends, pieces = {}, []
    for a, b in zip(cuts, cuts[1:]):
        if (at := int(ends_at[a])) in keys:
            pieces += [(keys[at], *piece) for piece in _id_texts(conv_ids[a:b])]
        else:
            ends[at] = hashlib.sha256(",".join(map(str, conv_ids[a:b].tolist())).encode()).hexdigest()

    found = np.flatnonzero(starts)
    yield pd.DataFrame({
        "kind": np.where(is_open[found], OPEN, COMPLETE), "key": [keys.get(f) for f in found.tolist()],
        "parent_key": [keys.get(p) for p in parent[found].tolist()],
        "conv_id": smallest(conv_ids, left[found], right[found]), "depth": depth[found],
        "parent_conv_id": smallest(conv_ids, left[parent[found]], right[parent[found]]),
        "n_convs": n_convs[found], "n_children": children[found],
        "n_leaves": (leaves[until] - leaves[:-1])[found], "saved_tokens": (saved[until] - saved[:-1])[found],
        "words": words[found], "ends": [ends.get(f, NOBODY) for f in found.tolist()]})
    yield pd.DataFrame([(OPEN, keys[-1], None, conv_ids.min(), 0, None, n, (done & (depth == 1)).sum(),
                         leaves[-1], saved[-1], 0, None)], columns=PART_COLUMNS)
    yield pd.DataFrame([(ENDS, key, None, first, *[None] * 7, text) for key, first, text in pieces],
                       columns=PART_COLUMNS)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def nodes_of(block: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(block)
        found = block_nodes(rows["conv_id"].to_numpy(), rows["path"].tolist(),
                            np.concatenate([*rows["words"], np.empty(0, np.int64)]).astype(np.int64))
        yield from (part for part in found if len(part))

    block, turns = [], 0
    for batch in batches:
        if len(batch):
            block.append(batch)
            turns += batch["words"].map(len).sum() + len(batch)
        if turns >= BLOCK_TURNS:
            yield from nodes_of(block)
            block, turns = [], 0
    if block:
        yield from nodes_of(block)


def _close_tree(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over subtrees for the nodes that cross blocks, from the deepest up."""
    nodes = nodes.sort_values("depth", ascending=False)
    at = {key: i for i, key in enumerate(nodes["key"])}
    above = [at.get(key, -1) for key in nodes["parent_key"]]
    children = nodes["n_children"].tolist()
    saved = ((nodes["n_convs"] - 1) * nodes["words"]).tolist()
    leaves = [0] * len(saved)  # like ``saved``, of the crossing nodes alone
    for i, parent in enumerate(above):
        leaves[i] += children[i] == 0
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    ids = nodes["conv_id"].tolist()
    return nodes.assign(n_children=children, n_leaves=nodes["n_leaves"] + leaves,
                        saved_tokens=nodes["saved_tokens"] + saved,
                        parent_conv_id=[ids[p] if p >= 0 else None for p in above])


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's texts in order, joined by commas; the rows come sorted by key."""
    key = digest = None
    for batch in batches:
        done = []
        for next_key, text in zip(batch["key"], batch["ends"]):
            if next_key == key:
                digest.update(b"," + text.encode())
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (``conv_id``, ``steps``).

    ``steps`` is as ``turn_steps`` gives it, and may be empty. A node of depth d stands for
    the first d turns that its members have in common; the root (d = 0) has all as members.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above (root:
    null). ``n_leaves`` counts the childless nodes of the subtree, itself included;
    ``saved_tokens`` sums, over the subtree, the words of a node's last turn for every
    member but one: what need not be computed again if shared beginnings are computed once.
    ``ends_sha256`` identifies the members that end here (SHA-256 of their ids, ascending,
    comma-joined). No conversations have no nodes, not even a root.
    """
    def path(steps: Column) -> Column:
        return F.unhex(F.array_join(F.transform(steps, lambda s: s["digest"]), ""))

    parts = cut_lineage(
        conversations.select("conv_id", path(F.col("steps")).alias("path"), F.col("steps.words").alias("words"))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInPandas(_parts, PART_SCHEMA))

    # Two paths per block at most lead to an edge: few enough for one task at any size.
    crossing = parts.where(F.col("kind") == OPEN).groupBy("key").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("parent_key", "depth", "words")],
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    crossing = cut_lineage(crossing.groupBy().applyInPandas(_close_tree, crossing.schema))
    ends = (parts.where(F.col("kind") == ENDS).select("key", "conv_id", "ends")
            .repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInPandas(_hash_ends, "key binary, ends_sha256 string"))

    above = crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above_conv_id"))
    inner = (parts.where(F.col("kind") == COMPLETE).join(above, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("above_conv_id", "parent_conv_id"))
             .withColumnRenamed("ends", "ends_sha256"))
    outer = crossing.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY)))
    return inner.select(NODE_COLUMNS).unionByName(outer.select(NODE_COLUMNS))
