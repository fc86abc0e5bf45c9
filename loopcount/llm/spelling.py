"""Spelling variants: words that differ by one letter, grouped under the usual form.

With one error allowed, one half of a word is always spelt alike in both words. Words are
therefore dealt out by their halves, and every task indexes the words it receives: an
FM-index (ranks over the sorted suffixes of the delimited vocabulary) of the words as they
are and one of the words reversed. A search matches one half exactly, then goes on across
the other half letter by letter, with one letter inserted, dropped or replaced anywhere.
It follows intervals of suffix ranks, so no pairs of words are ever compared, and only the
number of near words and the best of them leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.session import cut_lineage

LETTER_RUN = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 7
MIN_COUNT = 2

#: A word's form must occur this many times as often as the word itself.
FORM_RATIO = 10

#: Counts that one index may hold (its characters times its letters), and rows of a partition.
INDEX_CELLS = 20_000_000
PARTITION_ROWS = 150_000

DEALT_SCHEMA = "word string, n_near long, near struct<rarity: long, word: string>"


def letter_runs(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of letters of ``min_chars`` or more.

    Only A-Z are lower-cased. A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER_RUN}{{{min_chars},}}"), F.lit(0))
    low = "abcdefghijklmnopqrstuvwxyz"
    return (documents.select("doc_id", F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", low.upper(), low).alias("word")))


def count_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary: every distinct ``word`` that is long and frequent enough, with its count ``n``."""
    return (words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


class SuffixRanks:
    """FM-index of distinct words without NUL characters: extends matches to the left."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(text, return_inverse=True)
        n, ends = len(codes), codes == 0
        word_of = np.cumsum(ends) - ends
        # Ends sort before letters, and by word among themselves: no two suffixes are equal.
        rank = np.where(ends, word_of, codes + len(words)).astype(np.int64)
        width, sorted_out = 1, False
        while not sorted_out:
            following = np.concatenate([rank[width:], np.zeros(min(width, n), np.int64)])
            keys = rank * (2 * n) + following
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
            width, sorted_out = 2 * width, rank[order[-1]] == n - 1
        before = codes[order - 1]
        self.n_words = len(words)
        self.whole = word_of[order[before == 0]]
        # One more letter than there are, for those that the index lacks.
        counts = np.zeros((n + 1, len(self.alphabet) + 1), np.int32)
        counts[np.arange(1, n + 1), before] = 1
        self.counts = np.cumsum(counts, axis=0, out=counts)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(self.alphabet)))])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of all words in a row, and where each word ends."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        codes[self.alphabet[codes] != text] = len(self.alphabet)
        return codes, np.cumsum([len(w) for w in words])

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.first[letter] + self.counts[low, letter], self.first[letter] + self.counts[high, letter]


def one_error(index: SuffixRanks, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, indexed word) that end in the same ``exact`` letters and differ by one before.

    A query never finds itself; a pair may come up more than once.
    """
    codes, ends = index.encode(words)
    sizes = np.diff(ends, prepend=0)
    found = []

    def joined(parts):
        return tuple(np.concatenate(column) for column in zip(*parts))

    def matched(query, low, high, at):
        """Intervals extended by each query's next letter; those that still match."""
        low, high = index.extend(low, high, codes[ends[query] - 1 - at])
        alive = low < high
        return query[alive], low[alive], high[alive]

    query = np.arange(len(words))
    clean = query, np.zeros(len(words), np.int64), np.full(len(words), index.n_words, np.int64)
    erred = tuple(np.empty(0, np.int64) for _ in range(3))
    at = 0
    while len(clean[0]) or len(erred[0]):
        free = at >= exact[clean[0]]
        query, low, high = (c[free] for c in clean)
        less, more = index.counts[low, 1:-1], index.counts[high, 1:-1]
        branch, letter = np.nonzero(more > less)
        other = query[branch], index.first[letter + 1] + less[branch, letter], index.first[letter + 1] + more[branch, letter]
        going_on = at < sizes[other[0]]
        replaced = going_on.copy()
        replaced[going_on] = codes[ends[other[0][going_on]] - 1 - at] != letter[going_on] + 1
        dropped = at < sizes[query]
        later = [tuple(c[replaced] for c in other), (query[dropped], low[dropped], high[dropped])]

        query, low, high = joined([erred, other])  # ``other`` has one letter inserted here
        over = at == sizes[query]
        first, last = index.counts[low[over], 0], index.counts[high[over], 0]
        whole = first < last
        found.append((query[over][whole], index.whole[first[whole]]))
        erred = joined([*later, matched(query[~over], low[~over], high[~over], at)])
        unfinished = at < sizes[clean[0]]
        clean = matched(*(c[unfinished] for c in clean), at)
        at += 1
    return joined(found) if found else (np.empty(0, np.int64),) * 2


def _near_words(rows: pd.DataFrame, backwards: bool) -> pd.DataFrame:
    """Number and best of the near words for the queries among the rows of one side."""
    ids, names = pd.factorize(rows["word"])
    counts = np.zeros(len(names), np.int64)
    counts[ids] = rows["n"]
    spelt = [w[::-1] for w in names] if backwards else list(names)
    lengths = np.array([len(w) + 1 for w in names])
    keys, exact = rows["half"].to_numpy(), rows["exact"].to_numpy()
    asked = np.flatnonzero(exact > 0)
    asked = asked[np.argsort(keys[asked], kind="stable")]
    held = np.flatnonzero(exact == 0)
    held = held[np.argsort(keys[held], kind="stable")]
    n_letters = len(set().union(*names)) + 2 if len(names) else 2
    blocks = np.cumsum(lengths[ids[held]]) * n_letters // INDEX_CELLS
    pairs = []
    for block in np.unique(blocks):
        part = held[blocks == block]
        first, last = keys[part[0]], keys[part[-1]]
        queries = asked[np.searchsorted(keys[asked], first):np.searchsorted(keys[asked], last, "right")]
        if len(queries):
            indexed = np.unique(ids[part])
            a, b = one_error(SuffixRanks([spelt[i] for i in indexed]), [spelt[i] for i in ids[queries]], exact[queries])
            pairs.append(ids[queries][a] * len(names) + indexed[b])
    pairs = np.unique(np.concatenate([*pairs, np.empty(0, np.int64)]))
    word, near = pairs // max(len(names), 1), pairs % max(len(names), 1)
    if backwards:  # where both halves could hold the error, the other side reports the pair
        halves = [w[len(w) // 2:] for w in names]
        apart = np.array([not names[b].endswith(halves[a]) for a, b in zip(word.tolist(), near.tolist())], bool)
        word, near = word[apart], near[apart]
    by_name = np.argsort(np.argsort(names))
    order = np.lexsort((by_name[near], -counts[near], word))
    word, near = word[order], near[order]
    begin = np.flatnonzero(np.diff(word, prepend=-1))
    return pd.DataFrame({"word": names[word[begin]], "n_near": np.diff(begin, append=len(word)),
                         "near": [{"rarity": -n, "word": w} for n, w in
                                  zip(counts[near[begin]].tolist(), names[near[begin]])]})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([*batches, pd.DataFrame(columns=["word", "n", "half", "backwards", "exact"])])
    for backwards, side in rows.groupby("backwards"):
        yield _near_words(side, bool(backwards))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word its number of near words and the most frequent of them, in up to two rows."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    first, second = F.substring("word", F.lit(1), half), F.expr("substring(word, CAST(length(word) DIV 2 AS int) + 1)")

    def row(text, backwards: bool, exact):
        return F.struct(text.alias("half"), F.lit(backwards).alias("backwards"), exact.cast("int").alias("exact"))

    asked = [row(first, True, half), row(second, False, size - half)]
    # A near word may be one letter shorter or longer, so its half may be, too.
    kept = [row(F.substring("word", F.lit(1), n), True, F.lit(0)) for n in ((size - 1) / 2, (size + 1) / 2)
            for n in [F.floor(n).cast("int")]]
    kept += [row(F.right("word", n), False, F.lit(0)) for n in (size / 2, (size + 2) / 2)
             for n in [F.floor(n).cast("int")]]
    parts = max(1, -(-6 * vocabulary.count() // PARTITION_ROWS))
    return (vocabulary.select("word", "n", F.inline(F.array(*asked, *kept)))
            .repartition(parts, "half", "backwards").mapInPandas(_search, DEALT_SCHEMA))


def follow_forms(words: DataFrame) -> DataFrame:
    """Adds ``root``: the last word reached from a word by way of forms, itself if it has none.

    Each form is more frequent than the word before by a factor, so ways are short.
    """
    forms = cut_lineage(words.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("form").alias("next")))
    ways = forms.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while True:
        ways = cut_lineage(ways.join(forms, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not ways.where("moved").limit(1).count():
            break
        ways = ways.select("word", "root")
    return words.join(ways.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct word.

    ``vocabulary`` has distinct words of three letters or more with their counts ``n``. Two
    words are near if one inserted, deleted or replaced letter makes the difference. The form
    of a word is its most frequent near word (of equal ones the first in code-point order),
    if that occurs ``ratio`` times as often; else it is null, as is its count.
    """
    counted = cut_lineage(vocabulary.where(F.col("word").isNotNull()).select("word", "n"))
    none = F.lit(None).cast("struct<rarity: long, word: string>")
    rows = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.alias("near")).unionByName(
        near_words(counted).withColumn("n", F.lit(None).cast("long")))
    found = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.rarity") >= ratio * F.col("n")
    words = cut_lineage(found.select("word", F.when(usual, F.col("near.word")).alias("form"), "n", "n_near",
                                     F.when(usual, -F.col("near.rarity")).alias("form_n")))
    return follow_forms(words).select("word", "form", "root", "n", "n_near", "form_n")
