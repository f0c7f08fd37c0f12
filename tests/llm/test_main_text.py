"""Main text of web pages: reading of odd markup, the field against enumeration, and accuracy on held-out pages."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolscope.llm import main_text
from poolscope.llm.page_blocks import page_blocks
from poolscope.llm.random_field import Chain, RandomField, fit_field

# Made-up markup with the faults that real pages have
ODD_PAGES = {
    None: [], "": [], "   ": [], "just text &amp; more": ["just text & more"],
    "<p>one<p>two <b>bold</p>three": ["one", "two bold", "three"],
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": ["a", "b", "c", "d"],
    "<head><title>t</title><body>x<br>y\n\tz&nbsp;&copy;": ["x y z ©"],
    '<script>var t="</p>text";</script><style>p{}</style><!-- no --><div>yes</div>': ["yes"],
    "</div></p>stray<div": ["stray"], "<noscript><p>off</noscript><p>on": ["on"], "a <i>b</i>c<span> d</span>": ["a bc d"],
}


@pytest.mark.parametrize("html", ODD_PAGES)
def test_blocks_of_odd_markup(html):
    assert [b.text for b in page_blocks(html)] == ODD_PAGES[html]


def test_blocks_know_their_surroundings():
    first, second = page_blocks('<main><div class="postBody"><p>in</p></div><aside id="side-bar"><a href="x">out</a></aside></main>')
    assert first.around == {"main", "div", ".post", ".body", "p"} and first.near == {"div", ".post", ".body"}
    assert (second.tag, second.near, second.linked, first.linked) == ("aside", {"aside", ".side", ".bar"}, 3, 0)


def test_decoding_finds_the_best_labels():
    random = np.random.default_rng(6)
    for n in range(1, 8):
        names = [[f"f{k}"] for k in range(n)]
        field = RandomField({f"f{k}": float(w) for k, w in enumerate(random.normal(size=n))}, random.normal(size=(2, 2, 2)))
        joined = [bool(x) for x in random.integers(0, 2, n)]

        def score(y):
            return sum(field.weights[f"f{k}"] * v for k, v in enumerate(y)) + sum(
                field.moves[int(joined[k]), y[k - 1], y[k]] for k in range(1, n))

        assert tuple(field.decode(names, joined)) == max(itertools.product((0, 1), repeat=n), key=score)
    assert len(field.decode([], [])) == 0


def test_field_learns_from_neighbours():
    # the middle item has no features of its own; only its neighbours tell its label
    chains = [Chain([[end], [], [end]], [False, True, True], [label] * 3) for end, label in (("yes", 1), ("no", 0))] * 5
    field = fit_field(chains)
    assert [field.decode(c.features, c.joined).tolist() for c in chains[:2]] == [[1, 1, 1], [0, 0, 0]]
    assert fit_field([]).decode([["x"]], [False]).tolist() == [0]


def test_main_text_of_held_out_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    field = main_text.fit_main_text(pages)
    right = total = 0
    for chain in main_text.labelled_pages(main_text.sample_sentences(pages), 300, seed=1):
        found = field.decode(chain.features, chain.joined)
        right, total = right + (found == chain.labels).sum(), total + len(found)
    assert right / total > 0.98
    # the given pages hold their text in an article element
    rows = pages.join(main_text.extract_main_text(pages, field), "page_id").select("html", "text", "n_chars").collect()
    assert len(rows) == pages.count()
    for row in rows:
        assert row.text == "\n\n".join(b.text for b in page_blocks(row.html) if "article" in b.around) and row.n_chars == len(row.text)


def test_rows_stay_as_they_are(spark):
    long = "<article>" + "".join(f"<p>Paragraph {i} of a long page.</p>" for i in range(20_000)) + "</article>"
    given = [(1, "u", None, 1), (None, None, "", 2), (2, "u", "<p>Same.</p>", 3), (2, "u", "<p>Same.</p>", 3), (3, "u", long, 4)]
    pages = spark.createDataFrame(given, "page_id long, url string, html string, text int")
    rows = main_text.extract_main_text(pages).collect()
    assert [(r.page_id, r.url) for r in rows] == [(g[0], g[1]) for g in given] and rows[0].text == rows[1].text == ""
    assert rows[2] == rows[3] and rows[4].text.count("\n\n") == 19_999
    assert main_text.extract_main_text(pages.where(F.lit(False))).count() == 0
