"""Licence texts found inside files, also when incomplete or interrupted.

All templates go into one suffix automaton of their words. A text streams through it word by
word; at each word the automaton holds the longest stretch of any template that ends there.
Long stretches of the same template, in its order and close to each other, are chained into
a span, and a span that covers enough of the template is a find, unless it lies inside another
one. Templates are whole notices and those of their parts that are also quoted alone, such as
disclaimers. Phrases that name a licence are short templates and count wherever they stand in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.llm.licence_texts import NAMES, PARTS, TEXTS

MATCH_WORDS = 5
GAP_WORDS = 30
COVERED = 0.5

#: Bytes outside words become spaces, A-Z become a-z: words are runs of letters, digits and
#: anything beyond ASCII.
FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower()
             else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class SuffixAutomaton:
    """All stretches of the template texts, with the places where each ends."""

    def __init__(self, templates: list[list[bytes]], names: list[tuple[list[bytes], str]]):
        self.sizes = [len(t) for t in templates]
        self.next: list[dict] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, words in enumerate(templates + [w for w, _ in names]):
            last = 0
            for at, word in enumerate(words):
                last = self._add(last, word, (number, at + 1))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            self.ends[self.link[state]] |= self.ends[state]
        # Names that end wherever a state's stretch ends, given that it is long enough.
        own: dict[int, list] = {}
        for words, label in names:
            state = 0
            for word in words:
                state = self.next[state][word]
            own.setdefault(state, []).append((len(words), label))
        self.names: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in reversed(order):
            self.names[state] = self.names[self.link[state]] + own.get(state, [])

    def _add(self, last: int, word: bytes, end: tuple[int, int]) -> int:
        if word in self.next[last]:  # another template has come this way
            state = self._exact(last, word)
            self.ends[state].add(end)
            return state
        state = self._state(self.length[last] + 1, {}, {end})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        self.link[state] = self._exact(last, word) if last >= 0 else 0
        return state

    def _exact(self, last: int, word: bytes) -> int:
        """The state of just ``last``'s longest stretch and the word, split off if need be."""
        old = self.next[last][word]
        if self.length[old] == self.length[last] + 1:
            return old
        copy = self._state(self.length[last] + 1, dict(self.next[old]), set())
        self.link[copy], self.link[old] = self.link[old], copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict, ends: set) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.next) - 1

    def stretches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, length, state) of the longest stretch ending at each word that has one."""
        following, link, lengths = self.next, self.link, self.length
        start = following[0]
        state = length = 0
        for at, word in enumerate(words):
            if word not in start:
                state = length = 0
                continue
            while word not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state][word]
            length += 1
            yield at, length, state


@cache
def automaton() -> tuple[SuffixAutomaton, list[str]]:
    templates = [*TEXTS.items(), *PARTS]
    return SuffixAutomaton([words_of(text) for _, text in templates],
                           [(words_of(name), label) for name, label in NAMES.items()]), [t[0] for t in templates]


def outermost(spans: list[dict]) -> list[dict]:
    """The spans that lie in no other, by position; of equal ones the one with the most covered words.

    ``size``, the words of the template, is left out of the result.
    """
    kept, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["words"], -s["covered"] * s["size"], -s["covered"])):
        if span["start"] + span["words"] > end:
            end = span["start"] + span["words"]
            kept.append({name: value for name, value in span.items() if name != "size"})
    return kept


def find_licences(text: str | None) -> dict:
    """Words, name places and template spans of one whole text."""
    machine, labels = automaton()
    words = words_of(text)
    names: list[dict] = []
    longest: list[tuple[int, int, int]] = []  # stretches that the next word does not extend
    previous = None
    for at, length, state in machine.stretches(words):
        for size, label in machine.names[state]:
            if length >= size:
                names.append({"label": label, "start": at - size + 1, "words": size})
        if previous and previous[1] >= MATCH_WORDS and (at, length) != (previous[0] + 1, previous[1] + 1):
            longest.append(previous)
        previous = at, length, state
    if previous and previous[1] >= MATCH_WORDS:
        longest.append(previous)

    chains: dict[int, list] = {}  # template -> [first, end, end in the template, words covered]
    spans = []

    def close(template: int) -> None:
        first, end, _, covered = chains.pop(template)
        share = covered / machine.sizes[template]
        if share >= COVERED:
            spans.append({"label": labels[template], "start": first, "words": end - first, "covered": share,
                          "size": machine.sizes[template]})

    for at, length, state in longest:
        for template, stop in sorted(machine.ends[state]):
            if template >= len(labels):
                continue
            chain = chains.get(template)
            if chain and at + 1 - length > chain[1] + GAP_WORDS or chain and stop <= chain[2]:
                close(template)
                chain = None
            if chain:
                new = min(length, at + 1 - chain[1], stop - chain[2])
                chains[template] = [chain[0], at + 1, stop, chain[3] + max(new, 0)]
            else:
                chains[template] = [at + 1 - length, at + 1, stop, length]
    for template in list(chains):
        close(template)
    return {"n_words": len(words), "names": names, "spans": outermost(spans)}


def scan_licences(documents: DataFrame) -> DataFrame:
    """All documents with ``n_words``, ``names`` and ``spans``, in place of columns so named.

    ``names`` lists every place of a phrase that names a licence, ``spans`` every stretch of
    text that covers at least half of a licence's notice or disclaimer, both by word position. A null or
    empty text has no words and no finds. Rows are scanned one by one, repeated ones too.
    """
    @F.pandas_udf("n_words long, names array<struct<label: string, start: long, words: long>>, "
                  "spans array<struct<label: string, start: long, words: long, covered: double>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_licences(t) for t in texts], columns=["n_words", "names", "spans"])

    added = ["n_words", "names", "spans"]
    return documents.withColumn("_found", found("text")).select(
        *[c for c in documents.columns if c not in added], "_found.*")
