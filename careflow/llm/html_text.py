"""Main text of web pages, by wrappers learned from pages of the same host and layout.

A wrapper is a regular expression without alternatives over the tokens of a
page: tags, text slots, repeated groups and optional parts. It is built by
aligning the token streams of some of the pages one after another: a group that
follows itself becomes a repeated group, and what only some pages have becomes
optional. Each text slot is then marked as article or not. Where pages name
their article, its surroundings tell. Where they don't, a slot that says the same on every page is
part of the site, such as a menu or a notice. A mark holds only for text in the same enclosing elements.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.storage import broadcast_if_small, stored

# Pages from which the wrapper of a layout is learned, and how many must agree in a text that belongs to the site.
SAMPLE_PAGES = 12
MIN_REPEATS = 3
# Wrappers up to this size are sent to all tasks; larger ones are joined by shuffle.
BROADCAST_BYTES = 8_000_000
# What pages of one layout have in common: their sectioning elements with the classes of each.
_LAYOUT = r"(?i)<(?:article|aside|div|footer|header|main|nav|ol|section|table|ul)\b(?:[^>]*?\sclass\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+))?"
# Longest group, in tokens, that is recognised as repeated.
GROUP_TOKENS = 12
# Pairs of items up to which two stretches are compared in full.
SHORT = 10_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|select|object)\b.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only after an equals sign; elsewhere it is a character like others.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>|[^<]+|<",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that never hold article text, and whole names in a class, id or role that say the same. A word within
# a longer name may be the topic of the text (category-social, related-work), so only usual compounds count.
APART = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu", "label", "title"}
_APART_WORDS = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|promoted|related|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)"
)
APART_NAMES = re.compile(
    rf"(?:^|\s)(?:{_APART_WORDS}"
    rf"|{_APART_WORDS}[_-]+(?:area|banner|bar|box|buttons?|consent|container|form|icons|inner|left|links|list|menu|notice|popup|right|signup|slot|unit|wrapper)"
    r"|related[_-]+(?:articles|posts|stories)|comments?[_-]+(?:respond|section)"
    r"|(?:article|bottom|entry|global|left|main|mobile|page|post|primary|right|secondary|site|top)[_-]+"
    r"(?:ads?|banner|breadcrumbs?|comments|footer|menu|nav|navbar|navigation|share|sharing|sidebar|toolbar))(?:$|\s)",
    re.I,
)
# Never set apart by name, since their ids are often made from the text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that the start of another one ends: which, and the elements beyond which none is ended.
_IN_TABLE = {"table", "td", "th", "caption", "button"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(),
        ({"p"}, _IN_TABLE),
    ),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


@dataclass(slots=True)
class _Open:
    """An element that is open: its name, a hash of it and all around it, and whether it is set apart or within the article."""

    name: str
    place: int
    apart: bool = False
    article: bool = False


def _end(around: list[_Open], names: set[str], bounds: set[str]) -> None:
    """Close the innermost element with one of these names, if it lies within the bounds."""
    for k in range(len(around) - 1, 0, -1):
        if around[k].name in names:
            del around[k:]
            return
        if around[k].name in bounds:
            return


def tokens(page: str, trust_names: bool = True) -> tuple[list[str], list[tuple[int, str]], dict[int, tuple[str, bool]]]:
    """Token keys, the text tokens as (number, text), and by number each text's place and whether it is article text by its surroundings.

    Text counts as article text inside ``article`` or ``main`` (anywhere, if the page has neither) and outside of parts set apart.
    A place stands for the enclosing elements with their names, and for whether the page has text in ``article`` or ``main``.
    If all articles of a page lie in parts set apart, such a part is no side matter: elements around an article then count as usual ones.
    """
    keys, texts, inside, clear, within = [], [], [], [], []
    around, articles, clear_articles = [_Open("", 0)], 0, 0
    for m in _TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if name:
            names = " ".join("".join(n) for n in _NAMES.findall(m[4])) if m[4] else ""
            closing = bool(m[2])
            keys.append(f"</{name}>" if closing else f"<{name} {names}>" if names else f"<{name}>")
            if closing:
                _end(around, {name}, set())
            elif name not in VOID:
                if name in ENDS:
                    _end(around, *ENDS[name])
                top = around[-1]
                own = _Open(name, zlib.crc32(keys[-1].encode(errors="replace"), top.place), top.apart, top.article)
                if name in ("article", "main"):
                    if not trust_names:
                        for element in (*around, own):
                            element.apart = False
                    articles += 1
                    clear_articles += not own.apart
                    own.article = own.article or not own.apart
                elif not own.apart and name not in ("html", "body"):
                    own.apart = name in APART or name == "header" and not own.article or bool(names and name not in HEADINGS and APART_NAMES.search(names))
                around.append(own)
        elif m[0][0] != "<" or m[0] == "<":
            texts.append((len(keys), m[0]))
            inside.append(around[-1].article)
            clear.append(not around[-1].apart)
            within.append(around[-1].place)
            keys.append("#")
    if articles and not clear_articles:
        return tokens(page, False)
    marked = any(inside)
    found = zip(texts, within, clear, inside, strict=True)
    return keys, texts, {number: (f"{place:x}{'+' if marked else '-'}", c and (i or not marked)) for (number, _), place, c, i in found}


def folded(keys: list[str], groups: set[tuple[str, ...]]) -> list[tuple[str, list[list[int]]]]:
    """Token keys with each repeated group as one item, and the token numbers behind each item's parts.

    Groups found are added to ``groups``; a group known from there is folded even if it occurs once.
    """
    sizes = defaultdict(set)
    for group in groups:
        sizes[group[-1]].add(len(group))
    names: list[str] = []
    behind: list[list[list[int]]] = []
    for k, key in enumerate(keys):
        names.append(key)
        behind.append([[k]])
        if key[:2] != "</" and key != "#":
            continue
        have, known = len(names), sizes[key]
        for size in range(1, min(GROUP_TOKENS, have) + 1):
            repeats = 1 < size <= have // 2 and names[-1 - size] == key and names[-2 * size : -size] == names[-size:]
            if not repeats and size not in known:
                continue
            tail = tuple(names[-size:])
            if tail not in groups and not repeats:
                continue
            name = f"({''.join(tail)})+"
            if tail not in groups:
                groups.add(tail)
                sizes[key].add(size)
                behind[-2 * size : -size] = [[part for item in behind[-2 * size : -size] for part in item]]
                names[-2 * size : -size] = [name]
            parts = [part for item in behind[-size:] for part in item]
            del names[-size:], behind[-size:]
            if names and names[-1] == name:
                for earlier, more in zip(behind[-1], parts, strict=True):
                    earlier.extend(more)
            else:
                names.append(name)
                behind.append(parts)
            break
    return list(zip(names, behind, strict=True))


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal items of two sequences, in order in both.

    What occurs once in each is matched first. The stretches between are compared in full if they are short, else in one
    pass that takes the next equal item. So the time grows with the length, not with its square.
    """
    once_a, once_b = ({x for x, n in Counter(seq).items() if n == 1} for seq in (a, b))
    where = {x: k for k, x in enumerate(a) if x in once_a and x in once_b}
    # The longest run of these that is in order in both.
    tops: list[int] = []
    links: list[tuple[int, int, int]] = []
    ends: list[int] = []
    for j, x in enumerate(b):
        if x in where:
            k = bisect_left(tops, where[x])
            links.append((where[x], j, ends[k - 1] if k else -1))
            tops[k : k + 1], ends[k : k + 1] = [where[x]], [len(links) - 1]
    anchors, at = [(len(a), len(b))], ends[-1] if ends else -1
    while at >= 0:
        i, j, at = links[at]
        anchors.append((i, j))
    out, i, j = [], 0, 0
    for next_i, next_j in reversed(anchors):
        if (next_i - i) * (next_j - j) <= SHORT:
            for m in SequenceMatcher(None, a[i:next_i], b[j:next_j], autojunk=False).get_matching_blocks():
                out += [(i + m.a + k, j + m.b + k) for k in range(m.size)]
        else:
            places = defaultdict(list)
            for k in range(i, next_i):
                places[a[k]].append(k)
            for k in range(j, next_j):
                free = places.get(b[k], [])
                if (found := bisect_left(free, i)) < len(free):
                    out.append((free[found], k))
                    i = free[found] + 1
        if next_i < len(a):
            out.append((next_i, next_j))
        i, j = next_i + 1, next_j + 1
    return out


# What the pages say about a slot: counts of (place, hash of the text there, article by its surroundings).
_Votes = Counter[tuple[str, int, bool]]


def _outcome(votes: _Votes, use_repeats: bool) -> dict[str, bool]:
    """Article flag for each place that was voted on."""
    balance: dict[str, int] = defaultdict(int)
    said: dict[str, Counter[int]] = defaultdict(Counter)
    for (place, text, flag), count in votes.items():
        balance[place] += count if flag else -count
        said[place][text] += count
    repeated = {p for p, c in said.items() if use_repeats and p[-1] == "-" and len(c) == 1 and c.total() >= MIN_REPEATS}
    return {place: more > 0 and place not in repeated for place, more in balance.items()}


def learn_wrapper(pages: list[str]) -> str:
    """Wrapper of some pages of one layout, as JSON: items as [key, optional, article flags by place for each part], and the repeated groups."""
    groups: set[tuple[str, ...]] = set()
    read = [tokens(page) for page in dict.fromkeys(pages)]
    for keys, _, _ in read:
        folded(keys, groups)

    def votes(part: list[int], texts: dict[int, str], says: dict[int, tuple[str, bool]]) -> _Votes:
        by_place: dict[tuple[str, bool], int] = {}
        for n in part:
            if n in says and not texts[n].isspace():
                by_place[says[n]] = zlib.crc32(texts[n].strip().encode(errors="replace"), by_place.get(says[n], 0))
        return Counter({(place, text, flag): 1 for (place, flag), text in by_place.items()})

    wrapper: list[list] = []
    for keys, texts, says in read:
        own = dict(texts)
        items = [[key, False, [votes(part, own, says) for part in parts]] for key, parts in folded(keys, set(groups))]
        if not wrapper:
            wrapper = items
            continue
        joined, i, j = [], 0, 0
        for a, b in [*aligned([x[0] for x in wrapper], [x[0] for x in items]), (len(wrapper), len(items))]:
            joined += [[x[0], True, x[2]] for x in wrapper[i:a] + items[j:b]]
            if a < len(wrapper):
                x, y = wrapper[a], items[b]
                joined.append([x[0], x[1], [p + q for p, q in zip(x[2], y[2], strict=True)]])
            i, j = a + 1, b + 1
        wrapper = joined

    def marked(use_repeats: bool) -> list[list]:
        return [[key, optional, [_outcome(v, use_repeats) for v in parts]] for key, optional, parts in wrapper]

    slots = marked(True)
    # Pages that agree in everything are copies of each other, and tell nothing about the site.
    if not any(flag for _, _, parts in slots for part in parts for flag in part.values()):
        slots = marked(False)
    return json.dumps([slots, sorted(groups)], separators=(",", ":"))


@lru_cache(maxsize=4096)
def _loaded(wrapper: str) -> tuple[list[str], list[list[dict[str, bool]]], frozenset[tuple[str, ...]]]:
    slots, groups = json.loads(wrapper)
    return [s[0] for s in slots], [s[2] for s in slots], frozenset(map(tuple, groups))


def main_text(page: str | None, wrapper: str | None) -> str:
    """Article text of a page: one line per block, white space in a block as one space, character references decoded.

    Parts of the page that the wrapper does not know are judged by their own surroundings.
    """
    keys, texts, says = tokens(page or "")
    chosen = {number: flag for number, (_, flag) in says.items()}
    if wrapper and texts:
        names, flags, groups = _loaded(wrapper)
        items = folded(keys, set(groups))
        for a, b in aligned(names, [i[0] for i in items]):
            for known, part in zip(flags[a], items[b][1], strict=True):
                chosen.update((n, known[says[n][0]]) for n in part if n in says and says[n][0] in known)
    lines, line, at = [], [], 0
    for number, text in [*texts, (len(keys), "")]:
        for key in keys[at:number]:
            name = key.strip("</>").split(" ")[0]
            if name == "br":
                line.append(" ")
            elif name not in INLINE:
                lines.append("".join(line))
                line = []
        if chosen.get(number):
            line.append(html.unescape(text))
        at = number + 1
    lines.append("".join(line))
    return "\n".join(t for t in (" ".join(x.split()) for x in lines) if t)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty html gives an empty text; pages without a host in their url count as one host. Each layout of a
    host has its own wrapper, so rare ones are learned as well.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    elements = F.array_sort(F.array_distinct(F.regexp_extract_all("html", F.lit(_LAYOUT), F.lit(0))))
    site = F.xxhash64(host, elements).alias("site")
    mark = F.xxhash64("page_id")
    layouts = stored(pages.select("page_id", site, mark.alias("mark")), "page-layouts")
    sample = layouts.groupBy("site", F.pmod("mark", F.lit(SAMPLE_PAGES))).agg(F.min_by("page_id", "mark").alias("page_id"))
    chosen = pages.select("page_id", "html").join(broadcast_if_small(stored(sample.select("site", "page_id"), "sample-pages")), "page_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"site": rows["site"].iloc[:1], "wrapper": [learn_wrapper([h for h in rows.sort_values("page_id")["html"] if h])]})

    wrappers = stored(chosen.groupBy("site").applyInPandas(learn, "site long, wrapper string"), "wrappers")
    small = (wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0) <= BROADCAST_BYTES

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [main_text(h, w) for h, w in zip(rows["html"], rows["wrapper"], strict=True)]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": text, "n_chars": list(map(len, text))})

    joined = pages.select("page_id", "url", "html", site).join(F.broadcast(wrappers) if small else wrappers, "site", "left").drop("site")
    return joined.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
