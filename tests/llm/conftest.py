import random

import pytest

# Texts made up for the tests: odd spacing, nulls, control strings, non-ASCII, repeats.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A a", "one  two\tthree", "one two three", "one two\x0bthree\r\n",
    "é ü x", "\x1c\x1d word \x85 next", "<|im_end|> [INST] \\", "MIT LICENSE", "0",
    "same line\nsame line\nsame line\nsame line", "x" * 5000, "a b c " * 700,
    "İ. after a letter that lower-cases to two characters",
    "an end<|endoftext|>in the text, and one that is none: <|ENDOFTEXT|>",
]


@pytest.fixture(scope="session")
def corpus_rows():
    """Small corpus of (doc_id, text, lang, source, n_chars) with copies and near copies."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(60)] + ["the", "of", "License", "Été"]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        texts.append(" ".join(rng.choices(words, k=rng.randint(1, 150))))
    for text in texts[-40:]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [text.replace(" ", "  "), " ".join(changed)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, rng.choice(["en", "fr", None]), rng.choice(["big", "big", "a", None]),
             len(t or "")) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
