"""Jobs over stored tables of made-up documents, compared with plain definitions."""

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from loopcount.llm import jobs, packing
from tests.llm.conftest import SCHEMA

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SPACE = r"[\x20\x09-\x0D]+"


def part(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def documents(corpus_rows):
    more = ["Under the MIT License or cc-by. " * 3, "The Apache License", "GNU General Public License, MIT license"]
    return [*corpus_rows, *[(1000 + i, text, "en", "big", len(text)) for i, text in enumerate(more)]]


@pytest.fixture(scope="module")
def labels(documents):
    return [(row[0], int(len(words(row[1])) > 60), 0) for row in documents]


@pytest.fixture(scope="module")
def tables(spark, documents, labels, tmp_path_factory):
    folder = f"file:{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame(documents, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_exact_copies(spark, tables, documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents:
        groups[re.sub(SPACE, " ", text or "")].append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    found = jobs.exact_duplicate_groups(spark, tables).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_licence_names(spark, tables, documents):
    found = {r.doc_id: r for r in jobs.licence_labels(spark, tables).collect()}
    assert len(found) == len(documents)
    for doc_id, text, *_ in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        read = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for name, label in NAMES.items() for i in range(len(read))
                  if read[i:i + name.count(" ") + 1] == name.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(read), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_token_checksums(spark, tables, documents):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    first = {r.doc_id: r for r in jobs.packed_sequences(spark, tables).where("piece = 0").collect()}
    assert len(first) == len(documents)
    for doc_id, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0][:2048]
        assert first[doc_id].length == len(ids)
        assert first[doc_id].ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_held_out_documents_teach_nothing(spark, tables, documents, labels, tmp_path):
    found = {r.doc_id: r for r in jobs.quality_scores(spark, tables).collect()}
    assert len(found) == len(documents)
    assert all(r.held_out == (part(i, 5) == 0) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    # The same scores must follow when the labels of held-out documents are the other way round.
    turned = [(i, quality if part(i, 5) else 1 - quality, toxic) for i, quality, toxic in labels]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"file:{tmp_path}/labels.parquet")
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"file:{tmp_path}/documents.parquet")
    again = {r.doc_id: r.score for r in jobs.quality_scores(spark, f"file:{tmp_path}").collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()})


def test_language_model_learns_from_nine_tenths(spark, tables, documents):
    found = {r.doc_id: r for r in jobs.language_model_scores(spark, tables).collect()}
    learnt = sum(len(words(text)) + 1 for i, text, *_ in documents if part(i, 10))
    for doc_id, text, *_ in documents:
        row = found[doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (part(doc_id, 10) == 0, len(words(text)) + 1, learnt)


def test_every_document_has_a_verdict_and_a_place(spark, tables, documents):
    verdicts = {r.doc_id: r for r in jobs.quality_verdicts(spark, tables).collect()}
    for doc_id, text, *_ in documents:
        read = words(text)
        windows = [tuple(read[i:i + 3]) for i in range(len(read) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        row = verdicts[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(read), sum(map(len, read)), len(repeated))
        assert row.base_failed == (len(read) < 50 or 100 * len(repeated) > 50 * len(read))
        assert not (row.base_failed and row.kept)
    ids = sorted(row[0] for row in documents)
    assert sorted(r.doc_id for r in jobs.mixed_sources(spark, tables).collect()) == ids
    assert sorted(r.doc_id for r in jobs.near_duplicate_groups(spark, tables).collect()) == ids
    assert sorted(r.doc_id for r in jobs.deduplicated_lines(spark, tables).collect()) == ids
