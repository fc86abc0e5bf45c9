"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each partition packs its own documents as they stream by: a fixed number of sequences is
open at a time, filed by their free space, and a bitset marks the free spaces in use. A
piece goes to the open sequence it fills best (the smallest free space that still holds
it). When one sequence too many is open, the fullest is closed. No data is shuffled and
memory per task does not depend on the input's size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
TOKENIZER_FILE = "word_bpe_49k.json"

#: Distinct words whose tokens a worker remembers; then it starts to collect anew.
REMEMBERED_WORDS = 1_000_000

END_MARKS = b".,;:!?)"

#: Documents tokenised at a time.
TOGETHER = 200

PIECE_SCHEMA = ("piece int, start long, length long, tokens binary, "
                "sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Token ids of whole texts, little-endian 32-bit, by way of their distinct words.

    For tokenizers that drop white space and never join characters across it, nor a letter
    and the mark after it: a text's ids are then those of its words in a row, and what was
    seen before need not be split again. A text that holds one of the tokenizer's special
    strings is tokenised as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # no word by itself is special
        letters = [self.tokenizer.encode(" ".join(s), add_special_tokens=False).ids
                   for s in (ascii_uppercase, ascii_lowercase)]
        self.ignores_case = letters[0] == letters[1]
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode words in one call and cut the ids at the word borders."""
        marked = {}
        for word in words:
            stem = word.rstrip(END_MARKS)
            if stem != word and stem.decode().lower()[-1:].isalpha():
                marked[word] = stem, word[len(stem):]
        new = [w for w in (words - marked.keys()).union(*marked.values()) if w not in self.known]
        plain = [w.decode() for w in new]
        encoded = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        begins = np.array([begin for begin, _ in encoded.offsets], dtype=np.int64)
        ends = np.cumsum([0, *(len(w) + 1 for w in plain)])
        cuts = (np.searchsorted(begins, ends) * 4).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(new, cuts, cuts[1:]))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in marked.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").encode("utf-8", "replace") for text in texts]
        split = [(text.lower() if self.ignores_case else text).split() for text in split]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found = [list(map(self.known.get, words)) for words in split]
        self.learn({w for words, ids in zip(split, found) if None in ids
                    for w, known in zip(words, ids) if known is None})
        encoded = [b"".join(map(self.known.__getitem__, words) if None in ids else ids)
                   for words, ids in zip(split, found)]
        for i, text in enumerate(texts):
            if text and any(s in text for s in self.special):
                encoded[i] = self.encode_whole(text)
        return encoded

    def encode_whole(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker: its next tasks go on with the words that it knows."""
    return WordTokenizer(path)


class OpenSequences:
    """The open sequences of one task, filed by free space."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.in_use = 0  # bit f is set while a sequence with f free places is open
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of 1 to ``size`` tokens."""
        fitting = self.in_use >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.in_use |= 1 << left
            self.n_open += 1
            if self.n_open > self.limit:
                self._take((self.in_use & -self.in_use).bit_length() - 1)
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.in_use &= ~(1 << free)
        self.n_open -= 1
        return sequence


def pack(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES, end_token: int = 0, keep_words: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, tokens, sequence_id, offset.

    Every document becomes its token ids and ``end_token`` (so a null or empty text is one
    token). Documents of more than ``size`` tokens are cut into pieces of that size, the
    last one shorter; others stay whole. ``tokens`` holds the ids as little-endian 32-bit
    numbers; laid at ``offset`` in its sequence, each piece follows the previous without a
    gap. Repeated rows are packed each. ``tokenizer`` is a file of a tokenizer that drops
    white space; by default the word tokenizer in the folder ``$TOKENIZER_DIR``. With
    ``keep_words`` Python workers hold on to the tokens of known words between tasks, which
    saves time and takes some 200 MB each for as long as they live.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_token], dtype="<u4").tobytes()
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path) if keep_words else WordTokenizer(path)
        bins = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 36)
        names = ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"]
        types = [None, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            types[0] = batch.column(0).type
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                rows = []
                texts = words.encode(part.column(1).to_pylist())
                for doc_id, ids in zip(part.column(0).to_pylist(), texts):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), size * 4)):
                        tokens = ids[at:at + size * 4]
                        length = len(tokens) // 4
                        rows.append((doc_id, piece, at // 4, length, tokens, *bins.place(length)))
                yield as_batch(rows)

    return documents.select("doc_id", F.col("text")).mapInArrow(
        pack_partition, f"doc_id {id_type}, {PIECE_SCHEMA}")
