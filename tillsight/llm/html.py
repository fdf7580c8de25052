"""Main text of web pages by a tree-structured graphical model.

Every element of a page is boilerplate, content, or a frame around both. How
likely each is depends on the element itself (tag, names, amount of text and
links) and on what its parent element is. Sum-product messages, first up and
then down the tree, give each element's probabilities given the whole page. The
potentials are learnt from pages that mark their main text with `article` or
`main`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style title template noscript textarea select button svg iframe object audio video canvas".split())
# What page authors call the parts of a page: known before any page is seen.
CONTENT_NAMES = "article main content post entry story".split()
BOILERPLATE_NAMES = (
    "nav header footer aside form menu dialog navigation navbar sidebar banner ad ads advert advertisement sponsored promo "
    "cookie consent notice popup modal newsletter subscribe share social related comment comments breadcrumb pagination "
    "widget login search copyright").split()
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are boilerplate whatever they hold.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
# Words in such names that say nothing about what is inside.
NEUTRAL_NAMES = "section area list item box bar block panel wrapper wrap container inner".split()
# Elements whose end tag may be left out: what starts after them ends them, unless
# they stand outside of the element that holds both.
ENDED_BY = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
    **dict.fromkeys(
        ("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
         "ol p pre section table ul").split(), (("p",), ("table", "td", "th", "caption", "button", "object"))),
}
# How much less likely an element with a name like boilerplate is content. The text inside
# can outweigh it, as in a section `related-work` or a wrapper `page-with-sidebar`.
NAMED_WEIGHT = 0.002
PRIOR_WEIGHT = 20.0
# Children of boilerplate, content and frames (columns in the same order) before any page is seen.
PRIOR_CHILDREN = ((1000.0, 0.1, 0.1), (1.0, 50.0, 0.1), (20.0, 20.0, 20.0))
NAME = re.compile("[a-z]+")
BOILERPLATE, CONTENT, FRAME = KINDS = range(3)
MARKS = ("article", "main")
_BOILERPLATE = frozenset(BOILERPLATE_NAMES)
_CONTENT = frozenset(CONTENT_NAMES)
_NEUTRAL = frozenset(NEUTRAL_NAMES)


class Page(HTMLParser):
    """The elements of a page, parents before children, and its pieces of text.
    End tags that match nothing are ignored. Where they are missing, an element
    ends as HTML implies, or with its parent. Inline elements count only if they have a class, id or role."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.features = [-1], [["html"]]
        self.text, self.links = [0], [0]  # characters that stand directly in the element
        self.pieces: list[tuple[int, int, str]] = []  # (block, element, text)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.n_open: Counter = Counter()  # open elements by tag
        self.unwanted = [False]  # whether all words of a name are boilerplate
        self.block = self.hidden = self.in_link = 0
        self.feed(html or "")
        self.close()

    def parse_html_declaration(self, i: int) -> int:
        """Sections such as `<![if IE]>` are comments, whatever they hold."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The id of a heading repeats its words and doesn't tell what part of the page it is.
        naming = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        named = [NAME.findall(v.lower()) for k, v in attrs if v and k in naming]
        names = [n for words in named for n in words]
        if tag in ENDED_BY:
            self._end_implied(*ENDED_BY[tag])
        self.block += tag not in INLINE
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        element = self.open[-1][1]
        if names or tag not in INLINE:
            self.parents.append(element)
            element = len(self.features)
            self.features.append([tag, *names])
            self.unwanted.append(any(
                _BOILERPLATE.issuperset(words) for words in (set(w) - _NEUTRAL for w in named) if words))
            self.text.append(0)
            self.links.append(0)
        self.open.append((tag, element))
        self.n_open[tag] += 1
        self.hidden += tag in HIDDEN
        self.in_link += tag == "a"

    def _end_implied(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        if not any(map(self.n_open.__getitem__, tags)):
            return
        for tag, _ in reversed(self.open):
            if tag in tags:
                self._end(tag)
                return
            if tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self.block += tag not in INLINE
        if tag not in VOID and self.n_open[tag]:
            self._end(tag)

    def _end(self, tag: str) -> None:
        closed = ""
        while closed != tag:
            closed, _ = self.open.pop()
            self.n_open[closed] -= 1
            self.hidden -= closed in HIDDEN
            self.in_link -= closed == "a"

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            element = self.open[-1][1]
            self.pieces.append((self.block, element, data))
            self.text[element] += len(data)
            self.links[element] += len(data) * (self.in_link > 0)

    def described(self) -> list[list[str]]:
        """Features of each element: its tag first, and what else can be learnt.
        Both the tag and the length of its own text are learnt together with the share
        of links, so that a list of links is a menu, and a list of text is not."""
        text, links = self.text.copy(), self.links.copy()
        for i in range(len(text) - 1, 0, -1):
            text[self.parents[i]] += text[i]
            links[self.parents[i]] += links[i]
        return [
            [*names, f"{names[0]} links {_share(linked, inside)}",
             f"text {min(own, 400).bit_length()} links {_share(own_linked, own)}"]
            for names, inside, linked, own, own_linked in zip(self.features, text, links, self.text, self.links)
        ]

    def frames(self) -> list[bool]:
        """Whether each element has an `article` or `main` inside."""
        around = [False] * len(self.parents)
        for i in range(len(around) - 1, 0, -1):
            around[self.parents[i]] |= around[i] or self.features[i][0] in MARKS
        return around

    def marked(self) -> list[int]:
        """Kind of each element, if the page marks its main text: content is
        what stands in `article` or `main`, but in nothing named as
        boilerplate. Empty for other pages."""
        around, kinds = self.frames(), [FRAME]
        for parent, names, frame in zip(self.parents[1:], self.features[1:], around[1:]):
            inside = kinds[parent] == CONTENT or (kinds[parent] == FRAME and names[0] in MARKS)
            named = not _BOILERPLATE.isdisjoint(names)
            kinds.append(FRAME if frame and kinds[parent] == FRAME else CONTENT if inside and not named else BOILERPLATE)
        return kinds if around[0] else []


def _share(links: int, text: int) -> int:
    return round(2 * links / text) if text else 0


def _scaled(values: list[float]) -> list[float]:
    top = max(values)
    return [v / top for v in values] if top else values


class ContentModel:
    """Potentials of elements, and of parents with their children."""

    def __init__(self, counts: dict[str, list[float]]):
        """`counts`: how often a feature, or a kind of parent (`in 0` to `in
        2`), was seen on elements of each kind."""
        inside = [[n + w for n, w in zip(counts.get(f"in {k}", (0, 0, 0)), PRIOR_CHILDREN[k])] for k in KINDS]
        self.children = [[n / sum(row) for n in row] for row in inside]
        # Pages with nothing else in their main text don't rule it out on others.
        self.children[CONTENT][BOILERPLATE] = max(self.children[CONTENT][BOILERPLATE], 0.02)
        total = [sum(row[k] for row in inside) for k in KINDS]
        self.potentials = {}
        for feature, seen in counts.items():
            rates = [(n + PRIOR_WEIGHT * t / sum(total)) / (t + PRIOR_WEIGHT) for n, t in zip(seen, total)]
            # No single feature that was learnt decides alone.
            self.potentials[feature] = [max(r / max(rates), 0.05) for r in rates]

    def _potential(self, features: list[str], frame: bool, unwanted: bool) -> list[float]:
        if features[0] in ("html", "body"):
            return [0.0, 0.0, 1.0]
        value = [1.0, 1.0, 1.0 if frame else 0.1]
        for feature in features[1:]:
            if feature in self.potentials:
                value = [a * b for a, b in zip(value, self.potentials[feature])]
        if not frame and (unwanted or features[0] in BOILERPLATE_TAGS):
            return [1.0, 0.0, 0.0]
        if not frame and not _BOILERPLATE.isdisjoint(features):
            return [value[0], value[1] * NAMED_WEIGHT, value[2] * NAMED_WEIGHT]
        return [value[0] * 1e-4, *value[1:]] if not _CONTENT.isdisjoint(features) else value

    def content_elements(self, page: Page) -> list[bool]:
        """Whether each element is most probably content, given the whole page."""
        parents, table = page.parents, self.children
        belief = list(map(self._potential, page.described(), page.frames(), page.unwanted))
        sent: list[list[float]] = [[1.0] * 3] * len(belief)
        for i in range(len(belief) - 1, 0, -1):
            x, y, z = belief[i]
            sent[i] = _scaled([row[0] * x + row[1] * y + row[2] * z for row in table])
            belief[parents[i]] = _scaled([a * b for a, b in zip(belief[parents[i]], sent[i])])
        for i in range(1, len(belief)):
            x, y, z = _scaled([a / b for a, b in zip(belief[parents[i]], sent[i])])
            down = [table[0][k] * x + table[1][k] * y + table[2][k] * z for k in KINDS]
            belief[i] = _scaled([a * b for a, b in zip(belief[i], down)])
        # Text right in a frame has no element of its own and is taken as content.
        return [b[CONTENT] + b[FRAME] > b[BOILERPLATE] for b in belief]

    def main_text(self, html: str | None) -> str:
        """The content blocks, one per line, with single spaces."""
        page = Page(html)
        kept = self.content_elements(page)
        blocks: dict[int, list[str]] = {}
        for block, element, data in page.pieces:
            if kept[element]:
                blocks.setdefault(block, []).append(data)
        lines = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n".join(filter(None, lines))


def learn_model(pages: DataFrame, html: str = "html", max_pages: int = 5000) -> ContentModel:
    """Learns from about `max_pages` pages, chosen by a hash of their html.
    Pages that don't mark their main text teach nothing."""
    share = min(1.0, max_pages / max(1, pages.count()))
    chosen = pages.select(F.col(html).alias("html")).filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in map(Page, batch["html"]):
                labels = page.marked()
                for i, fs in enumerate(page.described() if labels else ()):
                    above = [f"in {labels[page.parents[i]]}"] if i else []
                    seen.update((f, labels[i]) for f in {*fs[1:], *above})
        yield pd.DataFrame([(f, k, n) for (f, k), n in seen.items()], columns=["feature", "kind", "n"])

    counted = chosen.mapInPandas(count, "feature string, kind int, n bigint").groupBy("feature").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in KINDS])
    return ContentModel({r["feature"]: [r["n0"], r["n1"], r["n2"]] for r in counted.collect()})


def extract_text(pages: DataFrame, model: ContentModel, html: str = "html") -> DataFrame:
    """Adds `text`, the page's main text: one line per block, in page order. It
    is empty for pages that are NULL, empty or all boilerplate. An input column
    of that name is replaced."""

    @F.pandas_udf("string")
    def main_text(found: pd.Series) -> pd.Series:
        return found.map(model.main_text, na_action=None)

    return pages.withColumn("text", main_text(F.col(html)))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by a model learnt on the pages themselves."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_model(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
