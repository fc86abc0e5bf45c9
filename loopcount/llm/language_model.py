"""Scores of texts under a model of word triples learnt from the corpus itself.

The model is a weighted automaton. Its states are the last two words, the last word, or no
context at all. From a state, an arc leads on for each word seen after it in the corpus. For any
other word a failure arc leads to the state with one word less, and costs what the first state
leaves for words not seen there:

    P(w | u v) = (count(u v w) + STRENGTHS[1] * P(w | v)) / (count(u v) + STRENGTHS[1])
    P(w | v)   = (count(v w)   + STRENGTHS[0] * P(w))     / (count(v)   + STRENGTHS[0])

P(w) is the smoothed share of w among all words, unknown ones included. A text starts in the
state "end of text" and is read once from left to right; its score is the sum of the
log-probabilities on its way.

The automaton grows with the corpus and is never held in one place. Documents are dealt into
blocks; each block asks for the counts of just the words, pairs and triples it contains. The
questions meet in ranges of their hashes, are added up there, and the totals return to the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of the shorter context in the probability after one word and after two.
STRENGTHS = (500.0, 20.0)
ADDED = 0.1

#: Text in a block at most, on average; small corpora are dealt to all partitions as long as
#: each block still has the second amount.
BLOCK_BYTES = 8 << 20
LEAST_BYTES = 1 << 20

#: Pairs and triples are told apart by this many bits more than the corpus has bytes (in powers of
#: two), so that fewer than one in 4096 unseen ones is taken for a seen one.
SPARE_BITS = 12
LEAST_BITS = 40

END_OF_TEXT = np.uint64(2)
NO_PAIR = np.uint64(4)  # before the first word of a text stands an end alone
ODD = np.uint64(0x9E3779B97F4A7C15)


def _then(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of what was read before, each with one more word."""
    return (before ^ (before >> np.uint64(29))) * ODD + words


class Block:
    """Words, pairs and triples of some documents, as hashes, with their distinct ones sorted.

    ``places`` tells for each of the three which distinct hash stands at each word.
    """

    def __init__(self, texts: pd.Series, bits: int):
        read = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").lower().split()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            read += [hashes, [END_OF_TEXT]]
        self.sizes = np.array([len(h) + 1 for h in read[::2]], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate([np.zeros(0, np.uint64), *read]).astype(np.uint64)
        pairs = _then(self.before(words, END_OF_TEXT), words)
        triples = _then(self.before(pairs, NO_PAIR), words)
        # The lowest bit tells words (0) from pairs and triples (1), whose last bits are cleared.
        cleared = np.uint64(2 ** 64 - 2 ** (64 - bits))
        asked = np.concatenate([
            words & ~np.uint64(1), pairs & cleared | np.uint64(1), triples & cleared | np.uint64(1)])
        order = np.argsort(asked)
        ranked = asked[order]
        first = np.ones(len(ranked), dtype=bool)
        first[1:] = ranked[1:] != ranked[:-1]
        self.distinct = ranked[first]
        place = np.empty(len(asked), dtype=np.int64)
        place[order] = np.cumsum(first) - 1
        self.places = place.reshape(3, -1)

    def before(self, values: np.ndarray, at_start) -> np.ndarray:
        """The value one word earlier; ``at_start`` for the first word of a text."""
        moved = np.roll(values, 1)
        moved[self.starts] = at_start
        return moved

    def counts(self, learnt: np.ndarray) -> np.ndarray:
        """How often each distinct hash occurs in the documents to learn from."""
        weight = np.repeat(learnt, self.sizes).astype(np.float64)
        return np.bincount(self.places.ravel(), np.tile(weight, 3), len(self.distinct)).astype(np.int64)


def read_text(steps) -> float:
    """Log-probability of one text, read from left to right through the automaton.

    ``steps`` gives for each word the weights of the arcs that read it after two words, after
    one and without context (0: no such arc), and of the failure arcs that leave the first two.
    """
    total, context = 0.0, 1  # a text starts after the end of another
    for after_two, after_one, alone, leave_two, leave_one in steps:
        if context == 2:
            if after_two:
                total += after_two
                continue
            total += leave_two
        if after_one:
            total += after_one
            context = 2
        else:
            total += leave_one + alone
            context = 1
    return total


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place, after one byte that tells their width."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return bytes([values.itemsize]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    width = data[0]
    planes = pa.decompress(data[1:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(f"u{width}").ravel()


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _ask(rows: pd.DataFrame, ranges: int, bits: int) -> pd.DataFrame:
    block = Block(rows["text"], bits)
    counts = block.counts(rows["learnt"].to_numpy())
    borders = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2 ** 64 // ranges)
    cuts = [0, *np.searchsorted(block.distinct, borders).tolist(), len(counts)]
    filled = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame({
        "block": rows["block"].iloc[0], "range": [i for i, _, _ in filled],
        "size": [b - a for _, a, b in filled],
        # Sorted hashes lie close together: their steps need fewer bytes.
        "hashes": [_packed(np.diff(block.distinct[a:b], prepend=np.uint64(0))) for _, a, b in filled],
        "counts": [_packed(_narrow(counts[a:b])) for _, a, b in filled]})


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    sizes = rows["size"].tolist()
    hashes = np.concatenate([np.cumsum(_unpacked(h, n)) for h, n in zip(rows["hashes"], sizes)])
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(rows["counts"], sizes)]).astype(np.int64)
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
    sums = np.add.reduceat(counts[order], first) if len(first) else counts
    totals = np.empty(len(hashes), dtype=np.int64)
    totals[order] = np.repeat(sums, np.diff(np.append(first, len(ranked))))
    words = sums[ranked[first] & np.uint64(1) == 0]
    cuts = np.cumsum([0, *sizes])
    known = np.zeros(len(rows), dtype=np.int64)
    tokens = known.copy()
    known[0], tokens[0] = (words > 0).sum(), words.sum()
    return pd.DataFrame({
        "block": rows["block"], "range": rows["range"], "size": rows["size"], "known": known, "tokens": tokens,
        "counts": [_packed(_narrow(totals[a:b])) for a, b in zip(cuts, cuts[1:])]})


def score_texts(documents: DataFrame, learnt: Column, strengths: tuple[float, float] = STRENGTHS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text, by a model of those where ``learnt`` is true.

    Returns ``doc_id``, ``learnt``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in what was learnt), ``train_tokens``, ``base_score`` (words alone, without context)
    and ``score``. Words are runs without white space, A-Z lower-cased. A null text counts as
    empty: it is scored as one end. A null ``learnt`` counts as false. Repeated rows are
    learnt from and scored each. Words are told apart by 63 bits of hash, pairs and triples by
    at least 40 and more in larger corpora.
    """
    bytes_all = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2, bytes_all // block_bytes + 1, min(partitions, bytes_all // LEAST_BYTES))
    bits = min(63, max(LEAST_BITS, bytes_all.bit_length() + SPARE_BITS))
    dealt = documents.select(
        "doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))
    answers = (
        dealt.groupBy("block")
        .applyInPandas(lambda rows: _ask(rows, blocks, bits),
                       "block long, range long, size long, hashes binary, counts binary")
        .groupBy("range")
        .applyInPandas(_add_up, "block long, range long, size long, known long, tokens long, counts binary"))
    # All in one query, so that the dealt documents are shuffled once and read twice.
    totals = [answers.agg(F.sum(c)).scalar().alias(f"all_{c}") for c in ("known", "tokens")]
    answers = answers.select("block", "range", "size", "counts", *totals)

    def score(rows: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"], bits)
        answer = answer.sort_values("range")
        counts = np.concatenate(
            [_unpacked(c, n) for c, n in zip(answer["counts"], answer["size"])]).astype(np.int64)
        known, tokens = int(answer["all_known"].iloc[0]), int(answer["all_tokens"].iloc[0])
        word, pair, triple = counts[block.places]
        ends = word[block.starts + block.sizes - 1]
        one, two = block.before(word, ends), block.before(pair, 0)
        alone = (word + ADDED) / (tokens + ADDED * (known + 1))
        after_one = (pair + strengths[0] * alone) / (one + strengths[0])
        after_two = (triple + strengths[1] * after_one) / (two + strengths[1])
        weights = np.stack([
            np.where(triple > 0, np.log10(after_two), 0), np.where(pair > 0, np.log10(after_one), 0),
            np.log10(alone), np.log10(strengths[1] / (two + strengths[1])),
            np.log10(strengths[0] / (one + strengths[0]))])
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "learnt": rows["learnt"], "n_tokens": block.sizes,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), block.starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(weights[2], block.starts),
            "score": [read_text(zip(*weights[:, a:a + n].tolist())) for a, n in zip(block.starts, block.sizes)]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"doc_id {id_type}, learnt boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")
