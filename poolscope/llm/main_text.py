"""The main text of web pages: a conditional random field labels each leaf block as article or not.

No page comes with labels, so the model learns from pages whose labels are known because they
are put together for it: sentences of real pages, placed in layouts as sites write them. The
layouts vary in elements, class names, order and nesting; some have no telling names, so that
the model also learns from the text's own shape.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.page_blocks import Block, block_features, page_blocks
from poolscope.llm.random_field import Chain, RandomField, fit_field
from poolscope.llm.tables import slices

#: Real pages whose sentences fill the layouts: those with the smallest hash of their id.
SENTENCE_PAGES = 200
#: Pages put together for training.
TRAINING_PAGES = 1000

# Parts of a page outside its article: the elements and class names that sites use for them,
# and what they hold.
_PARTS = {
    "menu": ("nav div ul", "menu nav navigation navbar links breadcrumb breadcrumbs tabs", "links"),
    "header": ("header div", "header masthead top logo branding topbar title-bar", "links words"),
    "footer": ("footer div", "footer bottom copyright legal colophon credits", "mark links words"),
    "sidebar": ("aside div section", "sidebar side widget related popular trending recommended more-stories", "links sentences"),
    "notice": ("div section dialog", "cookie notice consent alert gdpr privacy message popup modal banner", "sentences words"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsor sponsored promo promotion adslot banner", "sentences words"),
    "form": ("form", "form search newsletter signup subscribe login register contact", "words sentences"),
    "comments": ("section div ol ul", "comments comment reply replies discussion responses feedback thread", "sentences paragraphs"),
    "share": ("div ul", "share social sharing follow tools tags toolbar", "links words"),
}
_ARTICLE_NAMES = "article post entry story content text body single prose post-content article-body entry-content main-content".split()
_NEUTRAL_NAMES = "page wrap wrapper container site layout root app row col inner outer box grid".split()
#: Marks the article's blocks while a training page is read; a character that no text uses.
_MARK = "\ue000"


class _Composer:
    """Writes one page after another from given sentences."""

    def __init__(self, sentences: list[str], seed: int):
        self.random = random.Random(seed)
        self.sentences = sentences or ["Some words of a sentence."]

    def words(self, most: int) -> str:
        found = self.random.choice(self.sentences).split()
        return " ".join(found[:self.random.randint(1, most)])

    def prose(self, most: int) -> str:
        if self.random.random() < 0.1:
            return self.words(3)
        return " ".join(self.random.choices(self.sentences, k=self.random.randint(1, most)))

    def element(self, tag: str, name: str | None, content: str) -> str:
        given = f' {self.random.choice(("class", "id"))}="{name}"' if name else ""
        return f"<{tag}{given}>{content}</{tag}>"

    def part(self, kind: str) -> str:
        tags, names, contents = (x.split() for x in _PARTS[kind])
        content = self.random.choice(contents)
        if content == "links":
            items = [f'<a href="/x">{self.words(4)}</a>' for _ in range(self.random.randint(1, 8))]
            inner = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.random.random() < 0.7 else " | ".join(items)
        elif content == "words":
            inner = self.words(6)
        elif content == "mark":
            inner = f"&copy; {self.words(2)} &middot; {self.prose(1)}"
        elif content == "sentences":
            inner = self.prose(2)
        else:
            item = self.random.choice(("p", "div", "li", "article"))
            inner = "".join(self.element(item, None, self.element("p", None, self.prose(4)) if item == "article" else self.prose(4))
                            for _ in range(self.random.randint(1, 5)))
        tag = self.random.choice(tags)
        if content in ("words", "mark", "sentences") and self.random.random() < 0.5:
            inner = self.element(self.random.choice(("p", "p", "p", "div", "span")), None, inner)
        if self.random.random() < 0.25:
            heading = ("h1", "h1", "h2", "div") if kind == "header" else ("h2", "h3", "h4", "p", "div")
            inner = self.element(self.random.choice(heading), None, self.words(5)) + inner
        # an element that says what it is can do without a name
        name = self.random.choice(names) if tag in ("div", "section", "ul", "ol") or self.random.random() < 0.4 else None
        return self.element(tag, None if self.random.random() < 0.02 else name, inner)

    def article(self) -> str:
        pieces, paragraph = [], "div" if self.random.random() < 0.12 else "p"
        if self.random.random() < 0.8:
            heading = f"<h1>{_MARK}{self.words(12)}</h1>"
            pieces.append(f"<header>{heading}</header>" if self.random.random() < 0.15 else heading)
        for _ in range(self.random.randint(1, 12)):
            kind = self.random.random()
            if kind < 0.72:
                ended = paragraph == "div" or self.random.random() < 0.9
                pieces.append(f"<{paragraph}>{'<b>' * (self.random.random() < 0.1)}{_MARK}{self.prose(6)}" + f"</{paragraph}>" * ended)
            elif kind < 0.82:
                pieces.append(self.element(self.random.choice(("h2", "h2", "h3", "blockquote", "pre", "figcaption")), None, _MARK + self.words(10)))
            elif kind < 0.88:
                around, item = self.random.choice((("ul", "li"), ("ul", "li"), ("ol", "li"), ("table", "td"), ("dl", "dd")))
                items = [self.element(item, None, _MARK + self.prose(1)) for _ in range(self.random.randint(1, 5))]
                pieces.append(self.element(around, None, "".join(items)))
            else:
                pieces.append(self.part(self.random.choice(("advert", "share", "sidebar", "form", "menu", "notice"))))
        if self.random.random() < 0.08:  # text without paragraphs of its own
            pieces = [_MARK + "<br><br>".join(self.prose(6) for _ in range(self.random.randint(1, 6)))]
        pieces += [self.part("comments")] * (self.random.random() < 0.15)
        tag = self.random.choice(("article", "article", "main", "div", "div", "section"))
        if self.random.random() < 0.2:
            return "".join(pieces)
        named = tag in ("div", "section") or self.random.random() < 0.3
        return self.element(tag, self.random.choice(_ARTICLE_NAMES) if named else None, "".join(pieces))

    def wrapped(self, inner: str) -> str:
        for _ in range(self.random.randint(0, 2)):
            inner = self.element("div", self.random.choice(_NEUTRAL_NAMES), inner)
        return inner

    def page(self) -> str:
        before = self.random.sample(("header", "menu", "notice", "advert", "form", "sidebar"), self.random.choice((0, 0, 1, 2, 3, 4)))
        after = self.random.sample(("comments", "sidebar", "share", "advert", "form", "notice"), self.random.choice((0, 0, 1, 2, 3, 4)))
        after += ["footer"] * (self.random.random() < 0.7)
        middle = self.wrapped(self.article() if self.random.random() < 0.97 else "")
        return "<html><body>" + self.wrapped("".join(map(self.part, before)) + middle + "".join(map(self.part, after))) + "</body></html>"


def _joined(blocks: list[Block]) -> list[bool]:
    return [k > 0 and blocks[k - 1].parent == b.parent for k, b in enumerate(blocks)]


def labelled_pages(sentences: list[str], count: int, seed: int = 0) -> list[Chain]:
    """Pages put together from ``sentences``, with label 1 for the article's blocks."""
    composer, chains = _Composer(sentences, seed), []
    for _ in range(count):
        blocks = page_blocks(composer.page())
        labels = [int(_MARK in b.text) for b in blocks]
        blocks = [b._replace(text=b.text.replace(_MARK, "") or "-") for b in blocks]
        chains.append(Chain([block_features(b) for b in blocks], _joined(blocks), labels))
    return chains


def sample_sentences(pages: DataFrame, count: int = SENTENCE_PAGES) -> list[str]:
    """Sentences of ``count`` pages of ordinary length, to fill training pages with."""
    # ids first, so that each task sends few pages to the driver
    ordinary = pages.where("length(html) < 100000").select("page_id", "html")
    ids = ordinary.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(count).distinct()
    chosen = ordinary.join(F.broadcast(ids), "page_id", "left_semi").orderBy(F.xxhash64("page_id"), "html").limit(count)
    texts = [b.text for row in chosen.collect() for b in page_blocks(row["html"])]
    return [s.replace("<", " ").replace("&", " ") + "." for t in texts for s in t.replace(_MARK, "").rstrip(".").split(". ") if s.strip(" <&")]


def fit_main_text(pages: DataFrame) -> RandomField:
    """The model for a table of pages. Its cost is the same for every table."""
    return fit_field(labelled_pages(sample_sentences(pages), TRAINING_PAGES))


def article_text(html: str | None, field: RandomField) -> str:
    """The article's blocks in page order, joined by empty lines."""
    blocks = page_blocks(html)
    labels = field.decode([block_features(b) for b in blocks], _joined(blocks))
    return "\n\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label)


def extract_main_text(pages: DataFrame, field: RandomField | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row, from its whole ``html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms
    and readers' comments; it is empty for a null page and one without an article. Repeated
    rows stay, and ``page_id`` and ``url`` may be null.
    """
    field = field or fit_main_text(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            texts = [article_text(html, field) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
