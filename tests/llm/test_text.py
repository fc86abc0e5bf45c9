"""Packing, mixing, chats, licences and scores on small made-up texts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loopcount.llm import (chat, language_model, licences, mixing, packing, quality_model,
                           quality_rules, text_stats)


def test_packing_places_every_token_once(corpus, corpus_rows, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(corpus, size=64, open_sequences=8).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == 4 * p.length and p.length <= 64 and p.start == 64 * p.piece
        texts[p.doc_id][p.piece] = np.frombuffer(p.tokens, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in corpus_rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [t for _, part in sorted(texts[doc_id].items()) for t in part] == want
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert packing.pack(no_documents).count() == 0


def test_best_fit_prefers_the_tightest_sequence_and_closes_the_fullest():
    bins = packing.OpenSequences(10, 2, 0)
    assert bins.place(6) == (0, 0)
    assert bins.place(7) == (1, 0)
    assert bins.place(3) == (1, 7)      # fills sequence 1 exactly
    assert bins.place(5) == (2, 0)
    assert bins.place(8) == (3, 0)      # a third open one: 3 is fullest and closes
    assert bins.place(2) == (0, 6)
    assert bins.n_open == 2


def test_mix_stays_within_a_block_of_the_weights(spark, corpus, no_documents):
    parts = spark.createDataFrame([("a", 7), ("b", 4), ("c", 1), ("d", 1)], "source string, parts long")
    slots = {r.source: r.slots for r in mixing.slot_pattern(parts).collect()}
    weight = {"a": 7, "b": 4, "c": 1, "d": 1}
    assert sorted(s for source in slots.values() for s in source) == list(range(13))
    for until in range(14):
        for source, at in slots.items():
            assert abs(sum(s < until for s in at) - until * weight[source] / 13) < 1
    placed = mixing.mix(corpus.withColumn("slot", F.lit("old")), block_chars=500)
    assert placed.count() == corpus.count()
    for rows in defaultdict(list, {s: list(g) for s, g in _by_source(placed.collect()).items()}).values():
        at = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert (r.start, r.block) == (at, at // 500)
            at += max(1, len(r.text or ""))
    assert sorted(map(str, mixing.mixed_order(corpus).collect())) == sorted(map(str, corpus.collect()))
    assert mixing.mix(no_documents).count() == 0


def _by_source(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.source or ""].append(r)
    return found


# Invented chat turns that hold control strings and escapes.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|><|im_start|>user<|im_sep|>no"),
    (2, 0, "system", None), (2, 1, "user", "<\\|im_end|> <\\\\s> $1 \\"), (2, 2, "assistant", "<"),
    (2, 3, "assistant", "|im_end|>"), (3, 0, None, ""), (3, 0, "assistant", "é\n\U0001f600x"),
    (3, 1, "a<s>", "b"), (None, 0, "assistant", "plain"), (4, 0, "user", "same"), (4, 0, "user", "same"),
]


def test_chats_are_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = formatted.withColumn("turns", chat.parse_turns(F.col("formatted"))).withColumn(
        "learnt", chat.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    want = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1], t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    for r in got:
        assert r.learnt == "".join(text for role, text in want[r.conv_id] if role == "assistant")
        inside = re.split(r"<\|im_(?:start|sep|end)\|>", r.formatted)
        assert not any(re.search(chat.CONTROL, part) for part in inside)
    assert chat.digest_conversations(formatted.where("false")).count() == 0


def test_licence_names_and_notices():
    text = "x " * 30 + "Released under the MIT License, cc-by and CC BY-NC. " + licences.TEXTS["apache"]
    found = licences.find_licences(text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    want = [(label, i) for name, label in licences.NAMES.items() for i in range(len(words))
            if words[i:i + len(name.split())] == name.split()]
    assert found["n_words"] == len(words)
    assert sorted((n["label"], n["start"]) for n in found["names"]) == sorted(want)
    assert {s["label"]: s["covered"] for s in found["spans"]} == {"apache": 1.0}
    halves = licences.TEXTS["mit"].split()
    halves[40:44] = ["other", "words"]
    spans = licences.find_licences(" ".join(halves[:-20]))["spans"]
    assert [s["label"] for s in spans] == ["mit"] and 0.5 < spans[0]["covered"] < 1
    assert licences.find_licences(None) == {"n_words": 0, "names": [], "spans": []}


def test_each_notice_and_each_part_has_its_own_label():
    for label, text in [*licences.TEXTS.items(), *licences.PARTS]:
        spans = licences.find_licences("before " * 40 + text + " after" * 40)["spans"]
        assert [(s["label"], s["start"], s["covered"]) for s in spans] == [(label, 40, 1.0)]
    two = licences.find_licences(licences.TEXTS["isc"] + " x" * 50 + dict(licences.PARTS)["bsd"])["spans"]
    assert [s["label"] for s in two] == ["isc", "bsd"]


def test_licences_of_a_table(spark, no_documents):
    rows = [(1, None, 5), (1, "", 5), (2, "MIT License", 6), (2, "MIT License", 6)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    assert found.columns == ["doc_id", "text", "n_words", "names", "spans"]
    assert sorted((r.doc_id, r.n_words, len(r.names), len(r.spans)) for r in found.collect()) == [
        (1, 0, 0, 0), (1, 0, 0, 0), (2, 2, 1, 0), (2, 2, 1, 0)]
    assert licences.scan_licences(no_documents).count() == 0


def test_longest_stretches_equal_brute_force():
    templates = ["a b a b c", "b c a b", "c c c"]
    machine = licences.SuffixAutomaton([t.split() for t in templates], [(["b", "c"], "bc")])
    parts = {tuple(t.split()[i:j]) for t in templates for i in range(5) for j in range(i + 1, 6)}
    words = list("abcabbcccxabab")
    got = {at: (length, [label for size, label in machine.names[state] if length >= size])
           for at, length, state in machine.stretches(words)}
    for at in range(len(words)):
        best = max((n for n in range(1, at + 2) if tuple(words[at + 1 - n:at + 1]) in parts), default=0)
        named = ["bc"] if words[at - 1:at + 1] == ["b", "c"] else []
        assert got.get(at, (0, [])) == (best, named)


def test_language_model_equals_slow_version(corpus, corpus_rows, no_documents):
    def tokens(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    words, pairs, triples = Counter(), Counter(), Counter()
    for row in corpus_rows:
        if row[0] % 2:
            read = tokens(row[1])
            words.update(read)
            pairs.update(zip([None, *read], read))
            triples.update(zip([None, *read], read, read[1:]))
    total, known = sum(words.values()), len(words)
    got = {r.doc_id: r for r in language_model.score_texts(
        corpus, F.col("doc_id") % 2 == 1, strengths=(5.0, 2.0), block_bytes=3000).collect()}
    assert len(got) == len(corpus_rows)
    for doc_id, text, *_ in corpus_rows:
        read = tokens(text)
        alone = [(words[w] + 0.1) / (total + 0.1 * (known + 1)) for w in read]
        after = [(pairs[v, w] + 5 * p) / (words[v] + 5) for v, w, p in zip([None, *read], read, alone)]
        after[1:] = [(triples[u, v, w] + 2 * p) / (pairs[u, v] + 2)
                     for u, v, w, p in zip([None, *read], read, read[1:], after[1:])]
        r = got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(read), sum(w in words for w in read), total)
        assert r.base_score == pytest.approx(sum(map(math.log10, alone)))
        assert r.score == pytest.approx(sum(map(math.log10, after)))
    assert language_model.score_texts(no_documents, F.lit(True)).count() == 0


def test_text_counts():
    text = "A b c d\nA b c d\n\n x#y $é   "
    counts = dict(zip(text_stats.COUNTS, text_stats.count_text(text)))
    assert counts["n_words"] == 11 and counts["word_chars"] == 14 and counts["n_symbols"] == 2
    assert counts["n_lines"] == 3 and counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 8
    assert set(text_stats.count_text(None)) == {0}


def test_binomial_tail_is_exact():
    want = sum(math.comb(50, k) * 0.1 ** k * 0.9 ** (50 - k) for k in range(3))
    assert quality_rules.binomial_tail(2, 50, 0.1) == pytest.approx(want)
    assert quality_rules.binomial_tail(5, 50, 0.1) == 1.0


def test_quality_rules_reject_symbols_but_few_good_documents(spark, no_documents):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good + " #" * (i % 3), "en", 1) for i in range(1500)]
    rows += [(i, good + " #" * 60, "en", 0) for i in range(1500, 1700)]
    rows += [(i, good + " #" * 60, "xx", 0) for i in range(1700, 1705)] + [(1705, None, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    documents = table.drop("quality").withColumn("kept", F.lit("old"))
    cutoffs = quality_rules.calibrate(documents, table.select("doc_id", "quality"))
    verdicts = {r.doc_id: r for r in quality_rules.judge(documents, cutoffs).collect()}
    assert len(verdicts) == len(rows)
    assert all(verdicts[i].kept == (i < 1500 or 1700 <= i < 1705) for i in verdicts)
    passed = quality_rules.drop_rejected(documents, cutoffs)
    assert passed.columns == documents.columns and passed.count() == 1505
    empty = quality_rules.calibrate(documents, table.select("doc_id", "quality").where("false"))
    assert quality_rules.judge(documents, empty).where("kept").count() == 1705
    assert quality_rules.judge(no_documents, empty).count() == 0


def test_quality_rules_need_few_labels_and_pool_small_languages(spark):
    """Made-up texts: one language with 120 good documents, three with 40 each."""
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(lang, good + " #" * (0 if i < n else 60), int(i < n))
            for lang, n in (("en", 120), ("de", 40), ("fr", 40), (None, 40)) for i in range(n + 5)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "doc_id long, lang string, text string, quality int")
    cutoffs = quality_rules.calibrate(table.drop("quality"), table.select("doc_id", "quality"))
    assert {r.stratum for r in cutoffs.collect()} == {"en", "de", "fr", None}
    verdicts = quality_rules.judge(table, cutoffs).collect()
    assert len(verdicts) == len(rows) and all(r.kept == (r.quality == 1) for r in verdicts)


def test_quality_model_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(("w%d" if bad else "Word%d") % n + ("!" * int(bad)) for n in rng.integers(0, 99, 40))
             for bad in (rng.random(600) < 0.3)]
    labels = np.array([float("!" not in t) for t in texts])
    trees = quality_model.fit(quality_model.features(pd.Series(texts[:400])), labels[:400])
    found = trees.predict(quality_model.features(pd.Series(texts[400:]))) > 0.5
    assert (found == labels[400:]).mean() > 0.98
    documents = spark.createDataFrame([(1, None), (2, ""), (2, "x")], "doc_id long, text string")
    none = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    scores = quality_model.score_quality(documents, quality_model.learn_quality(documents, none))
    assert [r.score for r in scores.collect()] == [0.5] * 3


def test_weights_hold_with_many_sources(spark):
    """One of 1,000 made-up sources has a third of all text."""
    rows = [(i, "x" * (5000 if i == 0 else 10), f"s{i}") for i in range(1000)]
    parts = {r.source: r.parts for r in mixing.tempered_parts(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    weight = 5001 ** 0.7 / (5001 ** 0.7 + 999 * 11 ** 0.7)
    assert parts["s0"] / sum(parts.values()) == pytest.approx(weight, abs=0.01)


def test_pipeline_keeps_the_order_of_the_mix(spark, corpus, corpus_rows, tmp_path):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES][-2:] == ["source_mix", "packing"]
    corpus.write.parquet(f"file:{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"file:{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"file:{tmp_path}").collect()
    kept = {p.doc_id for p in packed}
    assert kept and kept <= {row[0] for row in corpus_rows}

    mixed = spark.range(4000).selectExpr("id AS doc_id", "'word' AS text").repartitionByRange(5, "doc_id")
    mixed.sortWithinPartitions("doc_id").write.parquet(f"file:{tmp_path}/mixed")
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"file:{tmp_path}/mixed"), "").collect()
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert order == list(range(4000))
