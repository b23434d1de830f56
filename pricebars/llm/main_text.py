"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the DOM.

Each block of text has features of its ancestors and of its own text.  The field is trained on
labelled pages and weighs every block together with its neighbours; Viterbi decoding picks the most
likely labelling of a whole page.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br button canvas cite code data dfn em font i iframe img kbd label mark noscript object q s samp script select small span"
    " strike strong style sub sup svg template textarea time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style noscript template title textarea select option button svg iframe object canvas".split())
#: Elements that can stand in a head; anything else ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Features of blocks in an element that says it holds the article.
MARKED = frozenset(("<article>", "<main>"))
NAME = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """The leaf blocks of a page: text, text inside links, and the features of the open elements."""

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known  # other hints than these tell the field nothing; None keeps all
        self.open: list[tuple[str, frozenset[str]]] = []  # each with the features of all open elements down to it
        self.standing: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.linked, self.open[-1][1] if self.open else frozenset()))
            self.parts, self.linked = [], 0

    def end_head(self):
        """End a head whose end tag was left out; what stands inside its elements doesn't end it."""
        if self.open and self.open[-1][0] == "head":
            self.end_block()
            self.leave("head")

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and not self.hidden:  # what isn't shown ends no line
            self.end_block()
            if tag in ENDS_PARAGRAPH and self.standing["p"]:
                self.leave("p")
        if tag in VOID:
            return
        hints = NAME.findall(" ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)) if tag not in INLINE else []
        around = self.open[-1][1] if self.open else frozenset()
        own = set() if tag in INLINE else {hint for hint in (f"<{tag}>", *hints) if self.known is None or hint in self.known}
        self.open.append((tag, around if own <= around else around | own))
        self.standing[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE and not self.hidden:
            self.end_block()
        self.leave(tag)

    def leave(self, tag):
        if self.standing[tag]:
            while True:
                name, _ = self.open.pop()
                self.standing[name] -= 1
                self.hidden -= name in HIDDEN
                self.links -= name == "a"
                if name == tag:
                    return

    def handle_data(self, data):
        if self.hidden and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def read_blocks(html: str, known: Container[str] | None = None) -> list[tuple[str, int, frozenset[str]]]:
    reader = Blocks(known)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def features(text: str, linked: int, around: frozenset[str]) -> list[str]:
    """What the field sees of a block by itself."""
    out = [*around, f"length {min(len(text) // 40, 4)}"]
    if linked * 2 > len(text):
        out.append("mostly links")
    if text[-1] in ".!?…:\"”":
        out.append("ends a sentence")
    if text[0] in "©®" or text[:9].lower() == "copyright" or "all rights reserved" in text.lower():
        out.append("rights")
    return out


def page_features(blocks: list[tuple[str, int, frozenset[str]]]) -> Iterator[list[str]]:
    """What the field sees of each block of a page: its own features, and whether it is beside a marked-up article."""
    marked = [not MARKED.isdisjoint(around) for *_, around in blocks]
    beside = any(marked)
    for block, inside in zip(blocks, marked, strict=True):
        yield [*features(*block), "beside the article"] if beside and not inside else features(*block)


#: Labelled pages, made up for training; blocks inside <keep> are main text.
LABELLED = (
    "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class=ad>Buy now and save a lot.</div><article><keep><h1>A title</h1><p>A first long paragraph that tells the story in full.</p><p>Short one.</p></keep></article><footer>© site · a line of words.</footer>",
    "<header><h1>Site</h1><p>The daily paper of the town.</p></header><main><article><keep><h1>Title</h1><p>Text of the article that goes on for a while, with detail.</p><ul><li>a point</li><li>another</li></ul></keep><aside class=related><p>Read this other long story as well, it is good.</p></aside></article></main><footer><p>All rights reserved.</p></footer>",
    "<div id=menu class=navigation><a>One</a> <a>Two</a></div><div id=content class=post><keep><h2>Heading</h2><p>The body of the post is here and says things.</p><blockquote>Quoted words.</blockquote></keep></div><div id=comments class=comment><p>I think that this is a very good post, thank you.</p><p>Me too.</p></div><div class=footer>Imprint</div>",
    "<div class=cookie-notice><p>We use cookies to make this site better for you.</p></div><div class=sidebar><h3>Popular</h3><p>A long teaser of some other article on this site.</p></div><article class=entry><keep><p>One line.</p><p>Then comes a much longer text with several clauses, and an end.</p><table><tr><td>cell</td></tr></table></keep><form><p>Sign up for our letter with news.</p></form><section class=comments><p>First comment of a reader, quite long as they go.</p></section></article>",
    "<nav>Start Shop Contact</nav><article><keep><h1>Only a title.</h1></keep></article><footer>© words. More words in a sentence.</footer>",
    "<article><keep><p>One line without an end</keep></article>",
    "<article><keep>Cut off in</keep></article>",
    "<keep>This page holds one line of text and nothing else.</keep>",
    "<keep><p>A page of two paragraphs, the first of them.</p><p>The second one.</p></keep>",
    "<div class=banner><p>Subscribe today for a better price.</p></div><main><keep><h1>Report</h1><p>Main text without an article element, still the main text.</p><pre>x = 1</pre></keep></main><aside><p>About the author: writes long sentences.</p></aside><div class=advert>Shoes!</div><div class=share><a>Share</a></div>",
    "<article><keep><h1>Story</h1><p>Some words</p><figure><figcaption>A picture</figcaption></figure><p>The end of the story.</p></keep><footer>Filed under things</footer><div class=comment-list id=comments><article class=comment><p>A reader wrote this long comment about the story.</p></article></div></article><div class=newsletter>Join</div>",
    "<div class=ads>Ciao.</div><div class=alert role=alert>Notice: the site is down tonight.</div><div class=article-body><keep><p>Words of the article in a plain division of the page.</p><p>And more</p></keep></div><div role=navigation><a>Next</a></div><div role=contentinfo>Imprint and terms of use.</div>",
    "<nav><a>Home</a></nav><article><keep><h1>Our terms</h1><p>These are the terms of the town library, in short.</p><p>All rights reserved.</p></keep></article><footer>All rights reserved.</footer>",
    "<div><a>Home</a></div><article><keep><p>A poem of one line.</p><p>All rights reserved.</p><p>Another line.</p><p>© The poet</p></keep></article><p>© 2021</p>",
)


#: Parts of plainer pages, made up for training: menus, notices, what wraps an article, articles, and what follows them.
MENUS = (
    "<div><a>Home</a> | <a>Forum</a> | <a>Help</a></div>",
    "<table><tr><td><a>Start</a><td><a>Archive</a><td><a>Links</a></table>",
    "<ul class=menu><li><a>Home</a><li><a>Shop</a><li><a>About us</a></ul>",
    "<div class=header>The daily paper of the town</div><p><a>News</a> <a>Weather and traffic</a></p>",
    "<div class=breadcrumb><a>World</a> &gt; <a>Cities</a></div>",
)
NOTICES = (
    "<div class=ad>Two pairs for the price of one, only this week.</div>",
    "<div class=sidebar><p>Popular stories of this week, read them all.</p></div>",
    "",
    "<div class=masthead>The daily paper</div>",
    "<div class=banner><p>We use cookies to make this site better.</p></div>",
    "<div class=advert>Shoes!</div><div class=notice>The site will be closed tonight.</div>",
    "",
)
WRAPPERS = ("%s", "<p>A notice in a plain sentence, above the article.</p><article>%s</article><div>Some words below it.</div>", "<article>%s</article>", "<div>%s</div>", "<div><div>%s</div></div>", "<section>%s</section>", "<table><tr><td>%s</table>", "<div class=content>%s</div>", "<div class=page><div class=text>%s</div></div>")
ARTICLES = (
    "The whole story stands in one line of plain text.",
    "A line that stands in no element at all, as on old pages.<p>Then a second one.",
    "<h1>A title of some words</h1><p>A first long paragraph that tells the story in full, with detail.</p><p>Short one.</p>",
    "<h2>Heading</h2>Words that stand straight in it and go on for a while, as old pages have them.<p>Then another paragraph of the same story follows here.",
    "<div>The first paragraph of a text without any heading, in a plain division.</div><div>And the second one says a little more.</div>",
    "<p>Only one paragraph, but a long one that has a lot to say about the things that happened in the town last night.</p>",
    "<p>This is a story of one line only.</p><p>No more</p>",
    "<h1>Things to bring</h1><p>This is what you need for the trip:</p><ul><li>a warm coat</li><li>good shoes</li></ul><p>Have a good time!</p>",
)
ENDINGS = (
    "<div>© 2020 The town paper.</div>",
    "<p>Copyright 2019 by the owners of the site.</p>",
    "<div class=comments><p>What a good story, thank you for it.</p></div><div><a>Imprint</a> <a>Terms</a></div>",
    "<div class=promo><p>Join today and read all stories for less.</p></div><div class=footer>Made in the town.</div>",
    "<div class=related><a>Another story from the town</a></div><p>All rights reserved.</p>",
    "<form><p>Write to us, we read every letter.</p></form><table><tr><td><a>Top</a><td><a>Next</a></table>",
    "",
)


def training_pages() -> tuple[str, ...]:
    """The labelled pages, and every wrapper around every article with menus, notices and endings in turn."""
    parts = enumerate(itertools.product(WRAPPERS, ARTICLES))
    return LABELLED + tuple(
        MENUS[(i + i // 8) % len(MENUS)] + NOTICES[(i + i // 8) % len(NOTICES)] + wrapper.replace("%s", f"<keep>{article}</keep>") + ENDINGS[(i + i // 7) % len(ENDINGS)] for i, (wrapper, article) in parts)


@dataclass
class Field:
    """Weights of features and of neighbouring labels; label 1 is main text."""

    weights: dict[str, float]
    always: float
    moves: list[list[float]]

    def decode(self, blocks) -> list[bool]:
        """The most likely labels of a page's blocks together."""
        weights, always = self.weights, self.always
        (other_other, other_main), (main_other, main_main) = self.moves
        other = main = 0.0
        back = []
        for i, seen in enumerate(page_features(blocks)):
            score = always + sum(weights.get(f, 0.0) for f in seen)
            if i:
                ways = other + other_other, main + main_other, other + other_main, main + main_main
                back.append((ways[1] > ways[0], ways[3] > ways[2]))
                other, main = max(ways[:2]), max(ways[2:])
            main += score
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1] if blocks else []


def train_field(pages: tuple[str, ...] | None = None, rounds: int = 2000, rate: float = 1.0, decay: float = 0.0002) -> Field:
    """The field that makes the labels of these pages likely (by default of :func:`training_pages`), by gradient ascent."""
    seen, labels = [], []
    for page in pages or training_pages():
        blocks = read_blocks(page)
        seen.append(list(page_features([(t, n, a - {"<keep>"}) for t, n, a in blocks])))
        labels.append(["<keep>" in a for *_, a in blocks])
    names = {f: i for i, f in enumerate(sorted({f for page in seen for block in page for f in block}))}
    sizes = np.array([len(page) for page in seen])
    # all pages at once: block i of every page is one slice, and shorter pages end in unused rows
    there = np.arange(sizes.max()) < sizes[:, None]
    table, truth = np.zeros((*there.shape, len(names) + 1)), np.zeros(there.shape, dtype=int)
    for row, (page, own) in enumerate(zip(seen, labels, strict=True)):
        truth[row, : len(own)] = own
        for i, block in enumerate(page):
            table[row, i, [names[f] for f in block] + [-1]] = 1
    together = there[:, 1:]
    moved = np.zeros((2, 2))
    np.add.at(moved, (truth[:, :-1][together], truth[:, 1:][together]), 1)
    weights, moves = np.zeros(len(names) + 1), np.zeros((2, 2))
    for _ in range(rounds):
        score = np.stack([np.zeros(there.shape), table @ weights], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for i in range(1, there.shape[1]):
            ahead[:, i] += np.logaddexp(ahead[:, i - 1, :1] + moves[0], ahead[:, i - 1, 1:] + moves[1])
        for i in range(there.shape[1] - 2, -1, -1):
            later = score[:, i + 1] + behind[:, i + 1]
            behind[:, i] = np.where(there[:, i + 1, None], np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1]), 0)
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)[:, None, None]
        chance = np.exp(ahead + behind - total)[..., 1]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[..., None])
        up = np.einsum("pbf,pb->f", table, np.where(there, truth - chance, 0)) / len(sizes)
        weights, moves = weights + rate * (up - decay * weights), moves + rate * ((moved - pairs[together].sum(axis=0)) / len(sizes) - decay * moves)
    return Field({f: float(weights[i]) for f, i in names.items()}, float(weights[-1]), moves.tolist())


def main_text(html: str, field: Field) -> str:
    """The blocks of main text of a page, in order, with an empty line between."""
    blocks = read_blocks(html, field.weights)
    return "\n\n".join(block[0] for block, keep in zip(blocks, field.decode(blocks), strict=True) if keep) if blocks else ""


def extract_main_text(pages: DataFrame, field: Field | None = None, html: str = "html", text: str = "text") -> DataFrame:
    """`pages` with a column of each page's main text, from its whole html; null and empty pages have an empty one."""
    shared = pages.sparkSession.sparkContext.broadcast(field or train_field())

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py() or "", shared.value) for source in sources], pa.string())

    return pages.withColumn(text, extract(F.col(html)))
