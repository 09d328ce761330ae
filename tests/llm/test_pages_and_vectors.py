"""Jobs on web pages and embeddings, on small made-up rows and against plain Python versions."""

import base64
import gzip
import hashlib
import os
import time

import numpy as np
import pytest

from careflow.llm import elias_fano, embedding_dedup, html_text, warc
from careflow.llm.storage import shared_path

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav><div class="cookie notice">We use cookies</div>
<article><h1>%s</h1>%s<aside>More</aside><div class=comments><p>Nice!</p></div><form><label>Mail</label></form></article>
<footer>&copy; us</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(k, u, h, "x") for k, (u, h) in enumerate(rows)], "page_id long, url string, html string, path string")


def test_text_of_an_article(spark):
    rows = [("http://a.org/1", PAGE % (f"T{n}", "".join(f"<p>Line <b>{k}</b> of\n {n} &amp; on</p>" for k in range(n)))) for n in range(8)]
    rows += [("http://a.org/x", None), (None, ""), ("http://b.org/", "<p>a<br>b<p>c &lt; d<nav>menu</nav>"), ("http://b.org/2", "no tags < at all"), ("http://b.org/2", "no tags < at all")]
    got = html_text.extracted(pages(spark, rows)).orderBy("page_id").collect()
    for n in range(8):
        assert got[n]["text"] == "\n".join([f"T{n}", *(f"Line {k} of {n} & on" for k in range(n))])
    assert [r["text"] for r in got[8:]] == ["", "", "a b\nc < d", "no tags < at all", "no tags < at all"]
    assert [r["n_chars"] for r in got] == [len(r["text"]) for r in got] and [r["url"] for r in got] == [u for u, _ in rows]
    assert html_text.extracted(pages(spark, rows).limit(0)).count() == 0


def test_a_rare_layout_keeps_its_article():
    usual = "<div class=notice><p>Sale</p></div><article><h1>a</h1><p>b</p><p>c</p></article>"
    rare = "<div class=content><p>one</p><p>two</p></div>"
    wrapper = html_text.learn_wrapper([usual] * 12)
    assert html_text.main_text(rare, wrapper) == "one\ntwo"
    assert html_text.main_text(usual, wrapper) == "a\nb\nc"


def test_names_that_tell_the_topic_keep_their_text():
    page = """<article class="post category-social"><h1 id=search>Search</h1><h2 id="search-methods">Methods</h2><section id="related-work"><p>Work</p></section>
        <div class="related-posts">More</div><div class="box sidebar">Side</div><div class="site-footer">Us</div></article>"""
    assert html_text.main_text(page, None) == "Search\nMethods\nWork"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><p class="notice">Ad<p>First paragraph.<p>Second.</article>', "First paragraph.\nSecond."),
        ('<article><ul><li class="share">Share<li>One<li>Two</ul><p>End</article>', "One\nTwo\nEnd"),
        ('<div class="site right-sidebar"><article><p>Text</p></article></div>', "Text"),
        ('<article><p>Text</p></article><div id="comments"><article><p>Nice!</p></article></div>', "Text"),
        ("""<article><p>See <a href="x"">here</a> and <a title='a>b' href=y">there</a></p></article>""", "See here and there"),
        ("<main><table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl></main>", "a\nb\nc\nd\ne"),
    ],
)
def test_markup_as_browsers_read_it(page, text):
    assert html_text.main_text(page, None) == text


def test_a_menu_that_all_pages_repeat_is_left_out(spark):
    page = "<div><a href=/>Home</a> <a href=/n>News</a></div><div><h1>Title {0}</h1><p>Story {0} goes on.</p><p>It ends {0}.</p></div><div>All rights reserved</div>"
    rows = [(f"http://plain.org/{k}", page.format(k)) for k in range(12)] + [("http://other.org/", page.format(1))]
    rows += [(f"http://copies.org/{k}", page.format("same")) for k in range(5)]
    got = [r["text"] for r in html_text.extracted(pages(spark, rows)).orderBy("page_id").collect()]
    assert got[:12] == [f"Title {k}\nStory {k} goes on.\nIt ends {k}." for k in range(12)]
    # A single page and copies of one page tell nothing about the site.
    assert got[12] == "Home News\nTitle 1\nStory 1 goes on.\nIt ends 1.\nAll rights reserved"
    assert got[13:] == ["Home News\nTitle same\nStory same goes on.\nIt ends same.\nAll rights reserved"] * 5


def test_each_layout_has_its_own_wrapper(spark):
    layout = "<div class={1}><b>{1}</b></div><div class=text><p>Story {0}</p></div>"
    rows = [("http://a.org/", layout.format(k, "usual")) for k in range(300)] + [("http://a.org/", layout.format(k, "rare")) for k in range(4)]
    assert {r["text"] for r in html_text.extracted(pages(spark, rows)).collect()} == {f"Story {k}" for k in range(300)}


def test_alignment_is_in_order_and_nearly_complete():
    rng = np.random.default_rng(3)
    for size in (0, 5, 60, 700):
        a = [str(x) for x in rng.integers(0, max(2, size // 2), size)]
        b = [x for x in a if rng.random() < 0.9]
        pairs = html_text.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
        assert len(pairs) >= 0.8 * len(b)


def test_long_pages_take_seconds():
    blocks = [f"<h2 class=c{k % 331}>Part {k}</h2><p>" + f"<i>{k}</i> <b>text</b> " * (k % 5) + "and more text to read</p>" for k in range(14_000)]
    page = "<body><article>" + "".join(blocks) + "</article>"
    assert len(page) > 1_000_000
    start = time.perf_counter()
    text = html_text.main_text(page, html_text.learn_wrapper([page, page.replace("more", "less")]))
    assert text.count("\n") == 2 * 14_000 - 1
    assert time.perf_counter() - start < 60


def test_wrapper_has_optional_and_repeated_groups():
    short, long = "<h1>a</h1><p>b</p>", "<h1>a</h1><i>new</i><p>b</p><p>c</p><p>d</p>"
    wrapper = html_text.learn_wrapper([short, long])
    assert '["(<p>#</p>)+",false' in wrapper and '["<i>",true' in wrapper


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 600)
    rows = [("http://a.org/1 2", "<p>é\r\n\r\nx</p>"), (None, None), ("u", ""), ("http://a.org/3", "<p>é\r\n\r\nx</p>"), ("v", "y" * 100_000), ("w\n", "<p>é\r\n\r\nx</p>")]
    table = pages(spark, rows)
    folder = shared_path(spark, "warc")
    index = warc.write_archives(table, folder)
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    first = {}
    for k, (_, text) in enumerate(rows):
        data = (text or "").encode()
        of = first.setdefault(data, k)
        assert got[k]["payload_bytes"] == len(data)
        assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if of == k else ("revisit", of))
        assert got[k]["payload"] == (data if of == k else None)
    files = {r["path"] for r in index.collect()}
    assert len(files) > 1
    whole = b"".join(gzip.open(f.removeprefix("file:")).read() for f in files)
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    some = warc.read_records(index.where("page_id in (0, 4)")).collect()
    assert sorted(r["page_id"] for r in some) == [0, 4]
    assert warc.read_records(warc.write_archives(table.limit(0), shared_path(spark, "warc"))).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], label, 1) for k, (v, label) in enumerate(rows)], "vec_id long, embedding array<float>, label int, node int")


@pytest.mark.parametrize("shard_rows,part_rows,sample_rows", [(2000, 4000, 20_000), (60, 4000, 20_000), (60, 50, 20_000), (2, 50, 60)])
def test_vector_links_match_comparing_all(spark, monkeypatch, shard_rows, part_rows, sample_rows):
    monkeypatch.setattr(embedding_dedup, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", part_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(120, 16))
    rows = [(v, k % 2) for k, v in enumerate(base)]
    rows += [(base[0] + rng.normal(size=16) * 0.03, 0) for _ in range(60)]  # one large group of near copies
    rows += [(base[5] * 2, 1), (base[5] * 2, 1), (base[5], None), (None, 1), ([], 1), ([0.0] * 16, 1), ([None] * 16, 1), ([np.inf] + [1.0] * 15, 1), ([np.nan] * 16, 0), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    table = vectors(spark, rows)
    stored_rows = table.collect()
    got = {r["vec_id"]: r for r in embedding_dedup.linked_vectors(table).collect()}
    expected = {k: set() for k in range(len(rows))}
    usable = [r for r in stored_rows if r["label"] is not None and r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])]
    for a in usable:
        for b in usable:
            x, y = np.array(a["embedding"]), np.array(b["embedding"])
            if a["vec_id"] != b["vec_id"] and a["label"] == b["label"] and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                expected[a["vec_id"]].add(b["vec_id"])
    group = {k: k for k in expected}
    for _ in expected:
        for k, links in expected.items():
            group[k] = min([group[k], *(group[j] for j in links)])
    assert all(got[k]["n_links"] <= len(links) for k, links in expected.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(map(len, expected.values()))
    assert {k: r["component_id"] for k, r in got.items()} == group
    assert all(r["kept"] == (r["component_id"] == k) for k, r in got.items())


def test_no_vectors(spark):
    assert embedding_dedup.linked_vectors(vectors(spark, [(None, None)]).limit(0)).count() == 0


def test_links_found_in_the_table(spark, sf001):
    rows = embedding_dedup.vector_groups(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).count()


def test_elias_fano_finds_exactly_the_members():
    rng = np.random.default_rng(4)
    for top in (50, 10_000, 1 << 40, (1 << 63) + 5):
        keys = np.unique(rng.integers(0, top, 400, np.uint64))
        coded = elias_fano.encode(keys)
        asked = np.unique(np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 2 * top if top < 1 << 62 else top, 400, np.uint64)]))
        place = elias_fano.find(*coded, asked)
        assert (place == [int(np.searchsorted(keys, a)) if a in keys else -1 for a in asked]).all()
