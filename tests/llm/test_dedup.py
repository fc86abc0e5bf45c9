"""Exact, near and line duplicates against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from loopcount.llm import exact_dedup, line_dedup, simhash
from loopcount.operators.components import connected_components


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(corpus, corpus_rows, no_documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus_rows:
        groups[normal(text)].append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(corpus).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_text(spark):
    """Made-up rows: id 5 has two texts, of which one is a copy of document 3's."""
    words = [" ".join(f"{kind}{i}" for i in range(40)) for kind in "ab"]
    rows = [(5, words[0], {"n": 1}), (5, words[1], None), (3, words[0].replace(" ", "\n"), {"n": 2}),
            (7, words[1] + " ", None), (5, words[1], None), (None, words[1], None), (None, "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, extra map<string, int>")
    exact = exact_dedup.drop_exact_duplicates(table)
    assert exact.schema == table.schema
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([rows[2], rows[1], (7, *rows[3][1:]), rows[6]], key=str)
    near = simhash.drop_near_duplicates(table.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))
    assert sorted((r.doc_id, r.text) for r in near.collect()) == [(3, rows[2][1]), (5, words[1])]


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.length(text))
    rows = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert got == {1: (1, 2), 2: (2, 1), 3: (1, 2)}


def slow_fingerprint(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints, radius):
    """doc_id -> smallest id reachable, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_near_duplicates(corpus, corpus_rows, no_documents):
    prints = {row[0]: slow_fingerprint(row[1]) for row in corpus_rows}
    want = slow_components(prints, 3)
    assert len(set(want.values())) < len(want)
    got = simhash.near_duplicates(corpus).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.drop_near_duplicates(corpus)
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(no_documents).count() == 0


def test_links_found_across_tiles_and_borders(spark):
    """Clouds of close fingerprints larger than a tile, and far ones beside them."""
    rng = np.random.default_rng(1)
    prints = set(map(int, rng.integers(0, 2 ** 63, 50)))
    for centre in list(prints)[:4]:
        for _ in range(60):
            centre ^= 1 << int(rng.integers(0, 63)) | 1 << int(rng.integers(0, 63))
            prints.add(centre)
    nodes = dict(enumerate(sorted(prints), 1))
    rows = spark.createDataFrame(list(nodes.items()), "node long, print long")
    want = slow_components(nodes, 3)
    for tile_rows in (8, 2048):
        found = connected_components(simhash.near_links(rows, 3, tile_rows))
        got = {i: i for i in nodes} | {r.node: r.component for r in found.collect()}
        assert got == want


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 70), (None, 3)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def slow_line_dedup(rows, window=3):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        covered = set()
        for i in range(len(filled) - window + 1):
            key = tuple(lines[j].strip(" \t\r") for j in filled[i:i + window])
            if key in seen:
                covered.update(filled[i:i + window])
            seen.add(key)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in covered)
        out[doc_id] = (None if text is None else kept, len(filled), sorted(covered))
    return out


def test_line_dedup(spark, corpus, no_documents):
    passage = "first line\n second\nthird \nfourth\nfifth"
    rows = [(1, f"intro\n{passage}\nend"), (2, f"{passage}\n\nown words"), (3, "third\nfourth\n\nfifth"),
            (4, "third\nfourth"), (5, "a\na\na\na\na"), (6, None), (7, ""), (8, f"x\n{passage}\n{passage}")]
    got = line_dedup.drop_repeated_lines(
        spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_lines int"))
    assert got.columns == ["doc_id", "text", "n_lines", "removed_lines"]
    assert {r.doc_id: (r.text, r.n_lines, r.removed_lines) for r in got.collect()} == slow_line_dedup(rows)
    assert line_dedup.drop_repeated_lines(corpus).count() == corpus.count()
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_repeats_that_do_not_follow_lines(spark):
    """Made-up words: a passage of 60 inside longer lines, and a short text that is a copy."""
    def words(kind, n):
        return " ".join(f"{kind}{i}" for i in range(n))

    passage = words("p", 60)
    rows = [(1, f"{words('a', 30)} {passage} {words('b', 30)}"), (2, words("s", 25)), (3, "a common phrase"),
            (4, f"{words('c', 7)} {passage.replace(' ', '  ')}\n{words('d', 9)}"), (5, words("s", 25)),
            (6, "a common phrase"), (7, f"{words('e', 40)}\n{passage}"), (8, f"x {words('p', 30)} y")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text for i, text in rows if i in (1, 2, 3, 6, 8))
    assert (got[5].text, got[5].removed_lines) == ("", [0])
    for i, own in ((4, [*words("c", 7).split(), *words("d", 9).split()]), (7, words("e", 40).split())):
        left = got[i].text.split()
        assert [w for w in left if w[0] != "p"] == own
        assert sum(w[0] == "p" for w in left) <= 2 * (line_dedup.PASSAGE_WORDS - line_dedup.COMPARED_WORDS)
