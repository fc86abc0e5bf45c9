"""Prefix tries, spelling variants and page texts on small made-up rows, against plain versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loopcount.llm import html_text, prefix_trie, spelling

TURNS = "conv_id long, turn int, role string, text string, note string"


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, spark):
    """Few rows share a partition, and so a block, unless partitions stay apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param == "one block"))
    yield request.param
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def expected_nodes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    nodes = set()
    for top, ids in members.items():
        below = [n for n in members if n[:len(top)] == top]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        nodes.add((min(ids), len(top), min(members[top[:-1]]) if top else None, len(ids),
                   sum(len(n) == len(top) + 1 for n in below), sum(n not in parents for n in below), saved,
                   hashlib.sha256(",".join(map(str, sorted(ends[top]))).encode()).hexdigest()))
    return nodes


def test_trie_of_conversations(spark, blocks):
    rng = random.Random(3)  # turns made up from few texts, so that many conversations start alike
    texts = [("user", "hi there"), ("user", ""), ("bot", "hi there"), ("bot", "a b  c\td")]
    conversations = {i: tuple(rng.choices(texts, [9, 2, 2, 1], k=rng.choice([1, 2, 2, 3, 5, 40])))
                     for i in rng.sample(range(1000), 150)}
    rows = [(c, t if t else None, r or None, x or None, "extra") for c, turns in conversations.items()
            for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    steps = prefix_trie.turn_steps(spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "")], TURNS))
    found = [tuple(r) for r in prefix_trie.prefix_trie(steps).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)


def test_trie_of_turnless_and_equal_conversations(spark, blocks):
    steps = prefix_trie.turn_steps(spark.createDataFrame([(i, 0, "user", "same", "") for i in range(2500)], TURNS))
    none = steps.select((-1 - F.col("conv_id")).alias("conv_id"), F.slice("steps", 1, 0).alias("steps")).limit(3)
    found = {tuple(r) for r in prefix_trie.prefix_trie(steps.union(none)).collect()}
    turnless = {r.conv_id: () for r in none.collect()}
    assert found == expected_nodes(turnless | {i: (("user", "same"),) for i in range(2500)})
    assert {r.n_convs for r in prefix_trie.prefix_trie(none).collect()} == {3}
    assert prefix_trie.prefix_trie(steps.limit(0)).count() == 0


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", [4, 2, 1], k=rng.randint(4, 9))): rng.choice([1, 3, 5, 40, 400, 6000])
             for _ in range(400)}
    words["a" * 300] = 2
    form, near = {}, {}
    for word, n in words.items():
        others = sorted((-words[v], v) for v in words if differ_by_one(word, v))
        near[word] = len(others)
        form[word] = others[0][1] if others and -others[0][0] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    vocabulary = spark.createDataFrame([(w, n, "extra") for w, n in words.items()] + [(None, 9, "")],
                                       "word string, n long, root string")
    found = {tuple(r) for r in spelling.group_variants(vocabulary).collect()}
    assert found == {(w, form[w], root(w), n, near[w], words.get(form[w])) for w, n in words.items()}
    assert any(form[form[w]] for w in words if form[w])
    assert spelling.group_variants(vocabulary.limit(0)).count() == 0


def test_words_of_documents(corpus, no_documents):
    texts = [r.text for r in corpus.collect()]
    assert {r.word for r in spelling.letter_runs(corpus).collect()} >= {"license", "changed", "x" * 5000}
    counted = {r.word: r.n for r in spelling.count_words(spelling.letter_runs(corpus)).collect()}
    assert counted["changed"] == sum((t or "").count("changed") for t in texts)
    assert spelling.count_words(spelling.letter_runs(no_documents)).count() == 0


def article(i):
    return f"<h1>Title {i}</h1><p>First {i} &amp; <b>bold</b>text<br>next<p>Second{'<ul><li>a<li>b</ul>' * (i % 2)} {i} &lt;i&gt;"


def article_text(i):
    return f"Title {i} First {i} & boldtext next Second{' a b' * (i % 2)} {i} <i>"


# Pages made up for the test: one template with named furniture, one whose furniture has no telling
# names, and one within a form.
TEMPLATES = {
    "named": "<html><head><title>t</title><script>'<p>'</script></head><body><nav><a href=/>Home</a></nav>"
             "<div id='cookieNotice'>We use {i} cookies</div><article>{article}<aside>See {i}</aside></article>"
             "<section class='reader-comments'><p>Nice {i}</p></section><!-- <p>old</p> --><footer>&copy; {i}</footer>",
    "plain": "<table><tr><td><a href=/a>News {i}</a> <a href=/b>More</a><td><div>{article}</div><div class=legal>All "
             "rights reserved</div></table>",
    "form": "<form id=page><div class='no-sidebar'>{article}</div><div class=ad>Buy {i}</div></form>",
}


def test_page_texts(spark):
    rows = [(i, f"https://{name}.example.org/{i}", TEMPLATES[name].format(i=i, article=article(i)), "old")
            for name in TEMPLATES for i in range(30)]
    want = Counter((i, article_text(i)) for _ in TEMPLATES for i in range(30))
    odd = [(-1, None, None, ""), (-2, "no address", "", ""), (-3, "http://x/", "a < b &nbsp; c", ""),
           (-4, "http://deep/", "<div>" * 3000 + "deep", ""), (-5, "http://x/", "<p title='a>b'>one</p><!-- never closed", "")]
    want += Counter({(-1, ""): 1, (-2, ""): 1, (-3, "a < b c"): 1, (-4, "deep"): 1, (-5, "one"): 1})
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string").repartition(5)
    found = html_text.extract_text(pages)
    assert found.columns == pages.columns
    assert Counter((r.page_id, r.text) for r in found.collect()) == want
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_wrapper_generalises_where_pages_differ():
    pages = ["<ul><li>a</li></ul><p>same</p>", "<ul><li>b</li><li>c</li></ul><h2>x</h2><p>same</p>"]
    wrapper, other = map(html_text.page_wrapper, pages)
    merged = html_text.merge_wrappers(wrapper, other)
    assert html_text.expression(merged) == "<ul>(<li>#TEXT</li>)+</ul>(<h2>x</h2>)?<p>same</p>"
    assert html_text.align([["a"], ["b"], ["c"]], [["b"], ["a"], ["d"]]) == [["a", "b"], ["d"], ["c"]]


def test_pages_that_are_all_copies_keep_their_text():
    page = "<body><h1>Title</h1><p>Only text</p></body>"
    wrapper = html_text.page_wrapper(page)
    for _ in range(20):
        wrapper = html_text.merge_wrappers(wrapper, html_text.page_wrapper(page))
    assert html_text.main_text(page, html_text.page_furniture(wrapper)) == "Title Only text"
