"""Near-duplicate texts and vectors against comparing all pairs, and articles in pages of several layouts."""

from __future__ import annotations

import random
import time
import re

import numpy as np
import pytest

from tickbars.llm import embeddings, groups, html_text, jaccard
from tickbars.llm.components import connected_components


def reachable(n, links):
    root = list(range(n))
    for a, b in sorted(links):
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def near_copies(rng):
    texts = []
    for _ in range(25):
        base = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(120)]
        for _ in range(rng.randint(1, 9)):
            changed = [w if rng.random() > 0.02 else "changed" + str(rng.random())[2:8] for w in base]
            texts.append(" ".join(changed))
    return texts


def test_join_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)  # so that groups split and meet in blocks
    texts = near_copies(random.Random(1))
    texts += [texts[0], texts[0].upper() + "!", None, None, "", "  ", "one two", "one two", "***", "***", "Shared line of seven words in all. x"]
    grams = []
    for text in texts:
        found = re.findall(r"[^\W_]+", (text or "").lower()) or [text] * bool((text or "").strip())
        grams.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links = [(a, b) for a in range(len(texts)) for b in range(a) if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    docs = spark.createDataFrame([(i, text, "c") for i, text in enumerate(texts)], "doc_id long, text string, links string")
    got = sorted(jaccard.near_duplicates(docs).collect())
    counts = np.bincount(np.array(links).ravel(), minlength=len(texts))
    assert [row.n_links for row in got] == counts.tolist()
    assert [row.class_id for row in got] == reachable(len(texts), links)
    kept = jaccard.keep_one_of_each(docs.union(docs.where("doc_id < 3")), jaccard.near_duplicates(docs))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(reachable(len(texts), links)))
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 5)
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(60, 24)), 6, axis=0)
    vectors = (centres + 0.2 * rng.normal(size=centres.shape)).tolist()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a in range(len(vectors)) for b in range(a) if near[a, b]]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], []]
    table = spark.createDataFrame(list(enumerate(vectors + odd)) + [(0, vectors[0])], "vec_id long, embedding array<double>")
    got = sorted(embeddings.link_vectors(table).collect())
    found = sum(row.n_links for row in got)
    assert len(got) == len(vectors + odd) and 0.97 * 2 * len(links) <= found <= 2 * len(links)
    assert all(row.n_links == 0 and row.component_id == row.vec_id and row.kept for row in got[len(vectors) :])
    assert embeddings.link_vectors(table.limit(0)).count() == 0
    assert embeddings.link_vectors(table.where("vec_id = 3")).first().kept


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (7, 7), (100, 90), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
    assert groups.link_roots(5, np.array([0, 1, 3]), np.array([1, 2, 4])).tolist() == [0, 0, 0, 3, 3]


BODY = ["A first paragraph that is long enough to count as an article, with a link in it.", "Short.", "Then &amp; more text follows, " * 4]
ARTICLE = "".join(f"<p>{text}</p>" for text in BODY).replace("a link", "<a href='/x'>a link</a>")
EXPECTED = [" ".join(text.replace("&amp;", "&").split()) for text in BODY]
ASIDES = ["advert", "comments", "newsletter", "cookie-notice", "sidebar"]
# Pages are made up for the test.
PAGES = {
    f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Head</h1>{ARTICLE}</article><footer>© x</footer>": ["Head", *EXPECTED],
    f"<body><div class='top-menu'><ul><li><a>One</a><li><a>Two</a></ul></div><div id=content>{ARTICLE}</div><div class='sidebar'>Some other text here</div>": EXPECTED,
    f"<main>{ARTICLE}</main><section id='comments'><p>{'A long comment of a reader. ' * 20}</p></section>": EXPECTED,
    f"<div><a>Home</a> <a>News</a></div><div>{ARTICLE}</div><div><a>About</a></div><script>var t='</p>';</script>": EXPECTED,
    f"<article>{ARTICLE}<aside>Advert</aside><form>Sign <input> up</form><!-- <p>no</p> --></article>": EXPECTED,
    f"<article>{ARTICLE}<table><tr><th>Year<td>1999<tr><th>Town<td>Ulm</table></article>": [*EXPECTED, "Year", "1999", "Town", "Ulm"],
    f"<div class='content has-sidebar'><article>{ARTICLE}</article><div class='sidebar'>Other text</div></div>": EXPECTED,
    f"<div class='elementor-widget widget'><div>{ARTICLE}</div></div><div class='footer'>Other text</div>": EXPECTED,
    f"<article>{ARTICLE}" + "".join(f"<div class='{name}'>Some text of its own</div>" for name in ASIDES) + "<p>End</p></article>": [*EXPECTED, "End"],
    f"<h1>Head</h1><div><p>Lead.</p></div><div>{ARTICLE}</div><div><p>Step 1</p></div><div><p>Step 2</p></div><a>More</a>": ["Head", "Lead.", *EXPECTED, "Step 1", "Step 2"],
    f"<section>{ARTICLE}</section><section><p>1 egg<p>2 figs</section><section id=social-policy><p>The end.</section><div>© x</div>": [*EXPECTED, "1 egg", "2 figs", "The end."],
    f"<article><h2 id='search'>Search</h2><section id='comments'>{ARTICLE}</section><figure><img><figcaption>Ulm</figcaption></figure></article>": ["Search", *EXPECTED, "Ulm"],
    f"<main><h1>Head</h1><article>{ARTICLE}</article><article class='comment'>Nice</article></main>": ["Head", *EXPECTED],
    "a < b <a title='>'>c</a> <b": ["a < b c"],
    "only text, no markup": ["only text, no markup"],
    "<p>a&nbsp;\n b<br>c<b>d</b></p": ["a b cd"],
    "": [],
    "<nav>menu</nav>": [],
}


def test_articles():
    for html, lines in PAGES.items():
        assert html_text.main_text(html) == "\n".join(lines), html


@pytest.mark.parametrize("piece", ["<script ", "<font>", "<a \"", "<a '>", "<!--", "</b><i>x", "<div class=ad>", "<", "&amp;<b>"])
def test_broken_pages_take_no_longer_than_others(piece):
    started = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 10


def test_null_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>é😀</p>")], "page_id long, url string, html string")
    assert [tuple(row) for row in html_text.extract_main_text(pages).orderBy("page_id").collect()] == [(1, None, "", 0), (2, "u", "é😀", 2)]


def test_vectors_of_every_length_are_compared(spark):
    """At 2, 16 and 64 dimensions, at least nine of ten links of a brute-force comparison are found."""
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for base, length in ((0, 2), (1_000, 16), (2_000, 64)):
        centres = rng.normal(size=(60, length))
        vectors = centres[rng.integers(0, 60, 300)] + rng.normal(size=(300, length)) * 0.25
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        expected[base] = int((unit @ unit.T >= 0.9).sum()) - 300
        rows += [(base + i, vector.tolist()) for i, vector in enumerate(vectors)]
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    for base, links in expected.items():
        got = sum(row.n_links for row in found if base <= row.vec_id < base + 1_000)
        assert 0.9 * links <= got <= links and links > 0, (base, got, links)


def test_equal_vectors_count_as_links_without_being_paired(spark):
    """5,000 copies of one vector, two near ones and one that is far from all."""
    copies, near, far = [1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.1], [-4.0, 3.0, -2.0, 1.0]
    rows = [(i, copies) for i in range(10, 5_010)] + [(5, near), (6, near), (7, far), (8, None)]
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4))
    got = {(row.n_links, row.component_id, row["count"]) for row in found.groupBy("n_links", "component_id").count().collect()}
    assert got == {(5_001, 5, 5_002), (0, 7, 1), (0, 8, 1)}
    assert sorted(row.vec_id for row in found.where("kept").collect()) == [5, 7, 8]
