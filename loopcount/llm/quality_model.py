"""Quality classifier: boosted trees over document statistics.

The trees are grown on histograms of binned features from a bounded sample of labelled
documents, then laid out as flat arrays: node n has the children 2n+1 and 2n+2, so that all
documents of a batch walk down all trees in a few NumPy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.llm.text_stats import COUNTS, count_text

#: Labelled documents to learn from at most; beyond a few thousand the trees hardly change.
SAMPLE_ROWS = 20_000

THRESHOLD = 0.3


def features(texts: pd.Series) -> np.ndarray:
    """One row of numbers per text; a null text counts as an empty one."""
    counts = np.array([count_text(t) for t in texts], dtype=float).reshape(-1, len(COUNTS))
    c = dict(zip(COUNTS, counts.T))
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    chars = np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), np.log1p(c["n_lines"]), chars / words, words / lines,
        c["n_symbols"] / chars, c["n_upper"] / chars, c["n_lower"] / chars,
        c["n_digits"] / chars, c["n_marks"] / chars, c["n_wide_chars"] / chars,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_distinct_words"] / words,
        c["n_long_words"] / words, c["n_short_words"] / words, c["n_sentence_ends"] / words,
    ])


@dataclass
class Trees:
    """Full binary trees as arrays (tree, node); ``value`` belongs to the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 2.0) -> Trees:
    """Boosted trees for labels 0 and 1 by second-order logistic loss."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner = 2 ** depth - 1
    trees = Trees(np.zeros((n_trees, inner), int), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    score = np.full(len(y), trees.start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=int)  # number within the level
        for level in range(depth):
            width = 2 ** level
            best = np.zeros(width)
            first = width - 1
            for f, cuts in enumerate(edges):
                place = node * bins + binned[:, f]
                g, h = (np.bincount(place, w, width * bins).reshape(width, bins).cumsum(axis=1)
                        for w in (slope, curve))
                gain = (g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, :len(cuts)]
                if not gain.size:
                    continue
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = top > best + 1e-9
                best = np.where(better, top, best)
                trees.feature[t, first:first + width][better] = f
                trees.threshold[t, first:first + width][better] = cuts[at][better]
            here = first + node
            node = 2 * node + (x[np.arange(len(y)), trees.feature[t, here]] > trees.threshold[t, here])
        g, h = (np.bincount(node, w, inner + 1) for w in (slope, curve))
        trees.value[t] = rate * g / (h + ridge)
        score += trees.value[t][node]
    return trees


def learn_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees from at most ``sample_rows`` of the labels (``doc_id``, ``quality`` 0 or 1).

    The sample is chosen by hash of the id, so it is the same in every run. Without any
    usable label, every document scores one half.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    names = [f"f{i}" for i in range(features(pd.Series([""])).shape[1])]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(features(texts), columns=names)

    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", "doc_id", measured("text").alias("f")).select("doc_id", "quality", "f.*")
            .toPandas().sort_values(["doc_id", *names]))
    return fit(rows[names].to_numpy(float), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """All documents with ``score``, the probability that their whole text is good."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.predict(features(texts)))

    return documents.withColumn("score", score("text"))
