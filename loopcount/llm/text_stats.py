"""Counts over whole texts, shared by the quality rules and the quality classifier.

Words are maximal runs without a space, tab or line control (``bytes.split`` cuts at
exactly these). A null text counts as an empty one.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 3

#: Name of each count, in the order in which ``count_text`` gives them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_marks", "n_long_words",
          "n_short_words", "n_sentence_ends", "n_wide_chars")

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
MARKS = b"!?.,;:'\"()-_/\\[]{}=+~^@`"


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    mark = b"\1" * size
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i:i + size] = mark
    return covered.count(1)


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    lengths = list(map(len, words))
    return (
        len(words), len(text) - count(SPACES), count(SYMBOLS),
        len(lines), len(lines) - len(set(lines)), repeated_window_words(words),
        len(set(words)), count(UPPER), count(LOWER), count(DIGITS), count(MARKS),
        sum(n > 15 for n in lengths), lengths.count(1) + lengths.count(2),
        data.count(b". ") + data.count(b".\n") + data.endswith(b"."),
        len(data) - len(text),
    )


def text_counts(text: str) -> Column:
    """One struct of counts per text; only this column travels to Python."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")

    return counted(text)
