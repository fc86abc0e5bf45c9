"""Near duplicates by SimHash: fingerprints that differ in few bits.

A text's fingerprint has a bit set when more than half of its shingle hashes have it set.
Distinct fingerprints are compared exactly, tile against tile, with exclusive-or and bit
counts. Two measures keep that from growing with the square of the corpus:

* The 64 bits are cut into ``radius + 2`` blocks. Fingerprints within the radius agree in
  at least two whole blocks, so only those that share a pair of blocks are compared.
* Where many share one, they are split into tiles by their number of set bits, and tiles
  whose numbers differ by more than the radius never meet.

From each tile only the links that hold its groups together leave, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.operators.components import connected_components
from loopcount.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE_ROWS = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; zero without words.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
    n = len(hashes) // 8
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 8 << 16):
        block = np.frombuffer(hashes, dtype=np.uint8, offset=at, count=min(8 << 16, 8 * n - at))
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def block_pairs(radius: int) -> list[int]:
    """Masks of two blocks each, as signed numbers; close fingerprints agree under one."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all fingerprints within reach of each other.

    Starting from one fingerprint, everything reached so far is compared with everything
    not yet reached, tile by tile, until nothing is added.
    """
    left, right = [], []
    todo = np.arange(len(prints))
    front = todo[:0]
    while len(todo):
        if not len(front):
            front, todo = todo[:1], todo[1:]
        reached = []
        for at in range(0, len(front), 256):
            tile = front[at:at + 256]
            near = np.bitwise_count(prints[tile, None] ^ prints[None, todo]) <= radius
            hit = near.any(axis=0)
            left.append(tile[near.argmax(axis=0)[hit]])
            right.append(todo[hit])
            reached.append(todo[hit])
            todo = todo[~hit]
        front = np.concatenate(reached)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between nodes whose fingerprints differ in ``radius`` bits or fewer.

    ``prints`` has one row (``node``, ``print``) per distinct fingerprint. Not every close
    pair is listed, but every two that are close are connected through the links.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(block_pairs(radius))]))
    keyed = prints.select("node", "print", F.bit_count("print").alias("ones"), keys.alias("k"))
    keyed = keyed.select("node", "print", "ones", "k.part", "k.key")
    # Tiles per shared key and number of set bits: at most 65 entries in a list.
    shared = (
        keyed.groupBy("part", "key", "ones").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("part", "key")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct(
            "ones", F.ceil(F.col("n") / tile_rows).cast("int").alias("tiles"))).alias("levels"))
        .where("total > 1"))
    tile = F.expr("pmod(xxhash64(print), filter(levels, x -> x.ones = ones)[0].tiles)")
    meetings = F.expr("""
        flatten(transform(filter(levels, x -> abs(x.ones - ones) <= radius),
            x -> transform(sequence(0, x.tiles - 1), t -> struct(
                least(struct(ones as o, tile as t), struct(x.ones as o, cast(t as long) as t)) as low,
                greatest(struct(ones as o, tile as t), struct(x.ones as o, cast(t as long) as t)) as high
            ))))""")
    whole = F.expr("array(struct(struct(-1 as o, 0L as t) as low, struct(-1 as o, 0L as t) as high))")
    dealt = (
        keyed.join(shared, ["part", "key"])
        .withColumn("radius", F.lit(radius)).withColumn("tile", tile)
        .withColumn("meet", F.explode(F.when(F.col("total") > tile_rows, meetings).otherwise(whole)))
        .select("part", "key", "meet.low", "meet.high", "node", "print")
        .select(F.xxhash64("part", "key", "low", "high").alias("place"), "node", "print"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            place, node = rows["place"].to_numpy(), rows["node"].to_numpy()
            values = rows["print"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]]))
            out = [np.zeros((2, 0), dtype=np.int64)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a > 1:
                    out.append(node[a + np.stack(spanning_links(values[a:b], radius))])
            a, b = np.concatenate(out, axis=1)
            return pd.DataFrame({"a": a, "b": b})

        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            done = int(np.searchsorted(rows["place"].to_numpy(), rows["place"].iloc[-1]))
            if done:
                yield links(rows[:done])
            rest = rows[done:]
        if rest is not None:
            yield links(rest)

    return (dealt.repartition("place").sortWithinPartitions("place")
            .mapInPandas(compare, "a long, b long"))


def _grouped(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``print`` and ``first`` per document.

    ``first`` is the smallest (``doc_id``, ``text_hash``) of the document's group.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = cut_lineage(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), prints_of("text").alias("print")))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min(named).alias("first")))
    found = connected_components(near_links(distinct.select(F.col("print").alias("node"), "print"), radius))
    groups = distinct.join(found.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    firsts = cut_lineage(groups.groupBy("component").agg(F.min("first").alias("first")))
    return prints.join(groups.drop("first").join(firsts, "component").drop("component"), "print")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    ``component_id`` is the smallest id reachable through fingerprints that differ in at most
    ``radius`` bits; a document without a near copy has its own. Null and empty texts share
    fingerprint zero and are linked like any other. Rows with a null id get the component of
    their fingerprint, null if no row in it has an id.
    """
    return _grouped(documents, shingle, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """The documents without near copies: the smallest id of each group stays.

    Rows that share an id are told apart by their texts. Rows without an id stay.
    """
    dropped = (_grouped(documents, shingle, radius)
               .where(F.struct("doc_id", "text_hash") != F.col("first")).where("doc_id is not null")
               .select("doc_id", F.col("text_hash").alias("_text_hash")))
    return (documents.withColumn("_text_hash", F.xxhash64("text"))
            .join(dropped, ["doc_id", "_text_hash"], "left_anti").select(*documents.columns))
