"""Main text of web pages, found with a wrapper inferred for every host.

A wrapper is a union-free regular expression over the tags of a host's pages: elements in
order, each required or optional, single or repeated, with slots for text. It starts as the
token stream of one page, and every further page is aligned with it. Where the two do not
match, an element missing in one of them becomes optional, and elements that come again
fold into a repeated group; text that differs becomes a slot, text that never does is part of
the template. Slots and groups then show what is article and what is page furniture.
Neighbours with the same tag and class are one repeated group, and so are judged alike.

Every task folds its own pages into one wrapper per host, and wrappers are merged as pages
are; so a host with a third of all pages is spread over all tasks, and no page is left out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopcount.session import cut_lineage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|svg|select|textarea|iframe|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>",
    re.IGNORECASE | re.DOTALL)

#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Open elements that a start tag closes, up to the nearest of the containers given.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: Elements, and words in class names, ids and roles, that mark what surrounds an article.
FURNITURE_TAGS = set("nav header footer aside form menu dialog head".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets "
    "contentinfo complementary dialog hidden".split())
ARTICLE = ("article", "main")

#: Deeper elements count as part of the one at this depth.
MAX_DEPTH = 60
#: Differently named elements at one place; with more, only their tags are told apart.
MAX_NAMES = 60
#: Longer text is never taken for part of the template.
TEMPLATE_CHARS = 300
#: Pages with different articles that must agree before text counts as part of the template.
WITNESSES = 8
#: Share of the plain words of a host's pages below which the rest of a page is no article.
LEAST_ARTICLE = 0.02
LINKED = 0.8
HOSTS_IN_MEMORY = 2000

WRAPPER_SCHEMA = "host string, part long, wrapper string"


@lru_cache(100_000)
def element_name(tag: str, attrs: str) -> str:
    """Tag with the words of its class, id and role; ``!`` in front marks page furniture."""
    values = re.findall(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", attrs, re.IGNORECASE)
    spelt = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(values))
    words = [w.lower() for w in re.findall(r"[^\W_]+", spelt) if w.isalpha()]
    if re.search(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", attrs, re.IGNORECASE):
        words.append("hidden")
    if "main" in words and tag == "div":
        tag = "main"
    furniture = tag in FURNITURE_TAGS or (tag not in ("html", "body") and FURNITURE_WORDS.intersection(words))
    return ("!" if furniture else "") + ".".join([tag, *dict.fromkeys(words)])


def read_page(html: str, start: Callable[[str], None], text: Callable[[str, int], None],
              end: Callable[[], None]) -> None:
    """Report the blocks of a page in order; every start has its end, also where the page lacks it."""
    tags: list[str] = []
    run: list[str] = []
    linked = [0, 0]  # depth of open links, characters in them

    def flush() -> None:
        if run:
            whole = " ".join(unescape("".join(run)).split())
            if whole:
                text(whole, min(linked[1], len(whole)))
            run.clear()
        linked[1] = 0

    def close(until: int) -> None:
        flush()
        while len(tags) > until:
            tags.pop()
            end()

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            run.append(html[at:token.start()])
            linked[1] += (token.start() - at) * (linked[0] > 0)
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                linked[0] = 0 if token["end"] else 1
            elif tag == "br":
                run.append(" ")
        elif tag in VOID:
            flush()
        elif token["end"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            else:
                flush()
        else:
            if tags and tags[-1] == "p":
                close(len(tags) - 1)
            if tag in IMPLIED_ENDS:
                closed, within = IMPLIED_ENDS[tag]
                for i in range(len(tags) - 1, -1, -1):
                    if tags[i] in closed:
                        close(i)
                    if i >= len(tags) or tags[i] in within:
                        break
            flush()
            if len(tags) < MAX_DEPTH:
                tags.append(tag)
                start(element_name(tag, token["attrs"]))
    run.append(html[at:])
    close(0)


def new_node() -> dict:
    """An element of a wrapper: pages with it, repeated or not, groups of names in order, children.

    A text slot (named ``#``) also has its words, those in links, and its text while that is
    always the same.
    """
    return {"pages": 1, "again": 0, "groups": [], "inside": {}}


def align(groups: list[list[str]], others: list[list[str]]) -> list[list[str]]:
    """Two sequences of groups as one that matches both.

    Groups that share a name are matched. Where that would cross, all groups in between fold
    into one, whose elements come again in any number; what has no match is put in between.
    """
    if groups == others:
        return groups
    merged, last = list(groups), -1
    for other in others:
        hits = [i for i, group in enumerate(merged) if not set(group).isdisjoint(other)]
        if hits:
            first, until = hits[0], max(hits[-1], last)
            folded = list(dict.fromkeys(name for group in [*merged[first:until + 1], other] for name in group))
            merged[first:until + 1] = [folded]
            last = first
        else:
            last += 1
            merged.insert(last, list(other))
    return merged


def merge(node: dict, other: dict, same_page: bool = False) -> dict:
    """``node`` generalised so that it also matches ``other``."""
    node["pages"] = max(node["pages"], other["pages"]) if same_page else node["pages"] + other["pages"]
    node["again"] |= other["again"]
    if "words" in node:
        node["words"] += other["words"]
        node["links"] += other["links"]
        if node["text"] != other["text"]:
            node["text"] = None
        return node
    node["groups"] = align(node["groups"], other["groups"])
    inside = node["inside"]
    for name, child in other["inside"].items():
        inside[name] = merge(inside[name], child, same_page) if name in inside else child
    if len(inside) > MAX_NAMES:
        _forget_names(node)
    return node


def _plain_name(name: str) -> str:
    return name.split(".")[0]


def _forget_names(node: dict) -> None:
    inside: dict[str, dict] = {}
    for name, child in node["inside"].items():
        tag = _plain_name(name)
        inside[tag] = merge(inside[tag], child, True) if tag in inside else child
    groups: list[list[str]] = []
    for group in node["groups"]:
        groups = align(groups, [list(dict.fromkeys(map(_plain_name, group)))])
    node["inside"], node["groups"] = inside, groups


def page_wrapper(html: str) -> dict:
    """The wrapper that matches one page, with a hash of its longest text as a witness."""
    root = new_node()
    open_nodes, names, longest = [root], [], ""

    def add(name: str, child: dict) -> None:
        node = open_nodes[-1]
        if name in node["inside"]:
            merge(node["inside"][name], child, True)["again"] = 1
            at = next(i for i, group in enumerate(node["groups"]) if name in group)
            if at < len(node["groups"]) - 1:
                node["groups"][at:] = [list(dict.fromkeys(n for group in node["groups"][at:] for n in group))]
        else:
            node["inside"][name] = child
            node["groups"].append([name])

    def start(name: str) -> None:
        names.append(name)
        open_nodes.append(new_node())

    def text(whole: str, linked: int) -> None:
        nonlocal longest
        longest = max(longest, whole, key=len)
        words = whole.count(" ") + 1
        add("#", {"pages": 1, "again": 0, "words": words, "links": round(words * linked / len(whole)),
                  "text": whole if len(whole) <= TEMPLATE_CHARS else None})

    def end() -> None:
        child = open_nodes.pop()
        add(names.pop(), child)

    read_page(html, start, text, end)
    root["witnesses"] = [crc32(longest.encode("utf-8", "replace"))]
    return root


def merge_wrappers(wrapper: dict, other: dict) -> dict:
    witnesses = sorted({*wrapper["witnesses"], *other["witnesses"]})[:WITNESSES]
    return merge(wrapper, other) | {"witnesses": witnesses}


def expression(node: dict) -> str:
    """A wrapper written as a regular expression, for reading."""
    parts = []
    for group in node["groups"]:
        items = []
        for name in group:
            child = node["inside"][name]
            if name == "#":
                item = "#TEXT" if child["text"] is None else child["text"]
            else:
                name = name.lstrip("!")
                item = f"<{name}>{expression(child)}</{_plain_name(name)}>"
            mark = ("+" if child["again"] and len(group) == 1 else "") or ("?" if child["pages"] < node["pages"] else "")
            items.append(f"({item}){mark}" if mark else item)
        parts.append(f"({''.join(items)})+" if len(group) > 1 else items[0])
    return "".join(parts)


def _words(node: dict, plain_only: bool = True, skip: Callable[[str], bool] = lambda name: False) -> int:
    if "words" in node:
        return node["words"] - node["links"] * plain_only
    return sum(_words(child, plain_only, skip) for name, child in node["inside"].items() if not skip(name))


def page_furniture(wrapper: dict) -> dict:
    """What to leave out of a host's pages: paths of elements and slots, and the element to stay inside.

    Out goes what is named as furniture (unless next to nothing would be left, as where a form
    spans the page), blocks and lines on every page that consist of links, and text that is part of the
    template. If most of the rest lies in article elements, only these count.
    """
    total = _words(wrapper)

    def named(name: str) -> bool:
        return name.startswith("!")

    trusted = _words(wrapper, skip=named) >= LEAST_ARTICLE * total
    templated = len(wrapper["witnesses"]) >= WITNESSES
    out: list[str] = []
    within = dict.fromkeys(ARTICLE, 0)
    left = 0

    def visit(node: dict, path: str, inside: frozenset) -> None:
        nonlocal left
        for name, child in node["inside"].items():
            here, tag = f"{path}/{name}", _plain_name(name.lstrip("!"))
            always = templated and child["pages"] == wrapper["pages"]
            links = always and _words(child) < (1 - LINKED) * _words(child, False)
            constant = always and not child["again"] and child.get("text") is not None
            own_heading = tag == "header" and "article" in inside
            furniture = named(name) and not own_heading and (trusted or tag == "head" or _words(child) < total / 2)
            if links or constant or furniture:
                out.append(here)
            elif name == "#":
                left += _words(child)
                for region in inside:
                    within[region] += _words(child)
            else:
                visit(child, here, inside | {tag} if tag in ARTICLE else inside)

    visit(wrapper, "", frozenset())
    region = next((tag for tag in ARTICLE if 2 * within[tag] > left), None)
    return {"out": out, "region": region}


def main_text(html: str, furniture: dict) -> str:
    """Text of a page without its furniture, blocks in order and joined by a space."""
    out, region = set(furniture["out"]), furniture["region"]
    open_elements = [("", True, False)]  # path, kept, inside the region
    regions: list[str] = []
    kept: list[str] = []
    everything: list[str] = []

    def start(name: str) -> None:
        path, keep, inside = open_elements[-1]
        tag = _plain_name(name)
        keep = keep and out.isdisjoint((f"{path}/{name}", f"{path}/{tag}"))
        if keep and tag == region:
            regions.append(path)
        open_elements.append((f"{path}/{name}", keep, inside or tag == region))

    def text(whole: str, linked: int) -> None:
        path, keep, inside = open_elements[-1]
        if keep and f"{path}/#" not in out:
            everything.append(whole)
            if inside:
                kept.append(whole)

    read_page(html, start, text, open_elements.pop)
    return " ".join(kept if regions else everything)


def _host(url: str) -> Column:
    """Host of an address in lower case, empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, dict] = {}
    part = TaskContext.get().partitionId()

    def flushed() -> pd.DataFrame:
        rows = [(host, part, json.dumps(wrapper)) for host, wrapper in wrappers.items()]
        wrappers.clear()
        return pd.DataFrame(rows, columns=["host", "part", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            wrapper = page_wrapper(html)
            wrappers[host] = merge_wrappers(wrappers[host], wrapper) if host in wrappers else wrapper
        if len(wrappers) > HOSTS_IN_MEMORY:
            yield flushed()
    yield flushed()


def _merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host; the rows come sorted by host, so that one is held at a time."""
    rows = ((row.host, row.part, row.wrapper) for batch in batches for row in batch.itertuples())
    for host, group in groupby(rows, key=lambda row: row[0]):
        _, part, text = next(group)
        wrapper = json.loads(text)
        for _, _, text in group:
            wrapper = merge_wrappers(wrapper, json.loads(text))
        yield pd.DataFrame([(host, part, json.dumps(wrapper))], columns=["host", "part", "wrapper"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) inferred from all pages (``url``, ``html``) of each host.

    Pages without a host share one wrapper. A null page counts as an empty one. Wrappers of a
    host meet in two steps, the first spread over up to 64 tasks.
    """
    found = pages.select(_host("url").alias("host"), F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        _infer, WRAPPER_SCHEMA)
    for keys in (["host", F.pmod("part", F.lit(64))], ["host"]):
        found = found.repartition(*keys).sortWithinPartitions("host", "part", "wrapper").mapInPandas(
            _merge_sorted, WRAPPER_SCHEMA)
    return found.select("host", "wrapper")


def extract_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (``url``, ``html``) with ``text``, the main text of the page.

    The text holds the article's headings, paragraphs, lists and tables in page order, without
    markup; character references are decoded, and white space becomes single spaces. A null,
    empty or textless page has an empty text. Other columns stay, but for one named ``text``,
    which is replaced.
    """
    @F.pandas_udf("string")
    def furniture(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: json.dumps(page_furniture(json.loads(w))))

    @F.pandas_udf("string")
    def text(pages: pd.Series, rules: pd.Series) -> pd.Series:
        parsed = {r: json.loads(r) for r in rules.unique()}
        return pd.Series([main_text(html, parsed[r]) for html, r in zip(pages, rules)], dtype=object)

    rules = cut_lineage(host_wrappers(pages).select(F.col("host").alias("_host"), furniture("wrapper").alias("_rules")))
    others = [c for c in pages.columns if c != "text"]
    return (pages.select(*others, _host("url").alias("_host")).join(rules, "_host")
            .select(*others, text(F.coalesce("html", F.lit("")), "_rules").alias("text")))
