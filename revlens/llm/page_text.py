"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at block-level tags. Each block is described by its words and link
density, those of its neighbours, whether it stands in an article, and how surely in a part beside
the text: navigation, adverts, forms, comments and the like. Names alone are weak evidence, since
layouts put them on elements around the whole page, so a named part counts the less, the more of
the page's words it holds. A decision tree learned from a small labelled table tells which blocks
belong to the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_extra")
#: Labelled blocks, made up after common page layouts: the features above, then 1 for main text.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (3, 1.0, 2, 1.0, 9, 0.0, 0, 1, 0), (12, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0),
    (45, 0.0, 3, 1.0, 60, 0.0, 0, 1, 0), (80, 0.0, 90, 0.0, 70, 0.0, 0, 1, 0),
    (150, 0.0, 60, 0.0, 40, 0.0, 0, 1, 0), (9, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0),
    (25, 0.1, 120, 0.0, 30, 0.0, 0, 1, 0), (6, 0.5, 40, 0.0, 3, 1.0, 0, 1, 0),
    (30, 0.0, 80, 0.0, 95, 0.0, 1, 1, 0), (8, 0.0, 60, 0.0, 75, 0.0, 1, 1, 0),
    (4, 1.0, 90, 0.0, 4, 1.0, 1, 1, 0), (110, 0.0, 100, 0.0, 40, 0.0, 1, 1, 0),
    (8, 0.0, 10, 0.0, 60, 0.0, 1, 0, 1), (3, 0.0, 8, 0.0, 4, 0.0, 1, 0, 1),
    (1, 0.0, 50, 0.0, 40, 0.0, 1, 0, 1), (5, 0.0, 1, 1.0, 2, 0.0, 1, 0, 1),
    (60, 0.0, 8, 0.0, 90, 0.0, 1, 0, 1), (120, 0.1, 60, 0.0, 75, 0.0, 1, 0, 1),
    (35, 0.3, 80, 0.0, 50, 0.0, 1, 0, 1), (12, 0.4, 30, 0.0, 45, 0.1, 1, 0, 1),
    (2, 0.0, 2, 0.0, 3, 0.0, 1, 0, 1), (6, 0.0, 6, 0.0, 5, 0.0, 1, 0, 1),
    (4, 0.0, 4, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (5, 1.0, 5, 0.0, 6, 0.0, 1, 0, 1), (3, 0.0, 2, 1.0, 3, 1.0, 1, 0, 1),
    (6, 0.8, 4, 1.0, 5, 0.9, 1, 0, 1), (12, 0.9, 10, 0.9, 11, 0.9, 1, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 1), (5, 0.0, 4, 0.0, 3, 0.0, 1, 0, 1),
    (7, 1.0, 60, 0.0, 55, 0.0, 1, 0, 1), (200, 0.0, 120, 0.0, 9, 0.0, 1, 0, 1),
    (90, 0.0, 8, 0.0, 110, 0.0, 0, 0, 1), (45, 0.1, 90, 0.0, 60, 0.0, 0, 0, 1),
    (30, 0.0, 45, 0.0, 80, 0.1, 0, 0, 1), (150, 0.2, 30, 0.0, 3, 1.0, 0, 0, 1),
    (14, 0.0, 60, 0.0, 90, 0.0, 0, 0, 1), (7, 0.0, 2, 1.0, 85, 0.0, 0, 0, 1),
    (5, 0.0, 70, 0.0, 65, 0.0, 0, 0, 1), (22, 0.0, 3, 1.0, 40, 0.0, 0, 0, 1),
    (1, 0.0, 1, 1.0, 50, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 40, 0.0, 0, 0, 1),
    (4, 0.0, 1, 1.0, 90, 0.1, 0, 0, 1), (2, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1),
    (18, 0.0, 35, 0.0, 2, 1.0, 0, 0, 1), (60, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 70, 0.0, 0, 0, 0),
    (3, 0.9, 80, 0.0, 2, 1.0, 0, 0, 0), (6, 0.8, 4, 1.0, 5, 0.9, 0, 0, 0),
    (12, 0.9, 10, 0.9, 11, 0.9, 0, 0, 0), (25, 0.8, 12, 0.9, 8, 1.0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (6, 0.2, 5, 0.8, 4, 0.9, 0, 0, 0),
    (3, 0.0, 45, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1),
    (5, 0.0, 4, 0.0, 3, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 3, 0.0, 0, 0, 1),
    (4, 0.0, 1, 1.0, 2, 0.0, 0, 0, 1), (6, 0.0, 3, 0.0, 2, 0.0, 0, 0, 1),
    (90, 0.0, 8, 0.0, 110, 0.0, 0, 0.1, 1), (45, 0.1, 90, 0.0, 60, 0.0, 0, 0.05, 1),
    (7, 0.0, 2, 1.0, 85, 0.0, 0, 0.1, 1), (18, 0.0, 35, 0.0, 2, 1.0, 0, 0.05, 1),
    (3, 1.0, 2, 1.0, 2, 1.0, 0, 0.1, 0), (5, 0.9, 80, 0.0, 4, 1.0, 0, 0.05, 0),
    (60, 0.0, 3, 0.0, 45, 0.0, 0, 0.3, 0), (90, 0.0, 4, 0.0, 70, 0.0, 0, 0.5, 0),
    (25, 0.0, 40, 0.0, 3, 0.0, 0, 0.3, 0), (40, 0.0, 60, 0.0, 50, 0.0, 1, 0.3, 0),
)

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements without page text: those that hold raw text up to their end tag, and others.
_RAW = frozenset("script style title textarea iframe".split())
_NO_TEXT = _RAW | frozenset("noscript template select button svg object canvas audio video "
                            "datalist".split())
#: Elements beside the text wherever they stand, and those that may also wrap a whole page.
_EXTRA = frozenset("nav footer aside menu dialog".split())
_FORMS = frozenset("form fieldset".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BESIDE = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|"
    r"alert|popup|modal|overlay|sidebar|side|widget|menu|nav\w*|breadcrumbs?|footer|comments?|"
    r"disqus|replies|respond|shar(?:e|ing)|social|related|recommend\w*|newsletter|subscri\w+|"
    r"signup|login|search|pagination|pager|toolbar|masthead|skip)", re.IGNORECASE)
#: Parts of names that say where or how something is shown, not what it is.
_PLACED = re.compile(
    r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|area|box|bars?|lists?|items?|"
    r"wrap|wrapper|container|block|section|inner|outer|slot|unit|links?|buttons?|icons?|form|body|"
    r"title|header|text|posts?|articles?|stories|thread|js|[a-z]?[0-9]*)", re.IGNORECASE)
_HYPHENS = re.compile("[_-]+")


@lru_cache(maxsize=4096)
def _is_beside(name: str) -> bool:
    """Whether the whole name tells of a part beside the text.

    So "comment-list" does, but neither "has-sidebar" nor "related-work".
    """
    parts = _HYPHENS.split(name)
    beside = [bool(_BESIDE.fullmatch(part)) for part in parts]
    return any(beside) and all(known or _PLACED.fullmatch(part)
                               for known, part in zip(beside, parts, strict=True))


_TAG = re.compile(r"<(?:(/?)([A-Za-z][^\s/>]*)|!--|[!?/])")
#: The rest of a tag; a ``>`` inside quotes doesn't end it.
_TAG_END = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
_LONGEST_TAG = 100_000
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"']++)))?""")
_SILENT = re.compile(rf"<(/?)({'|'.join(sorted(_NO_TEXT))})(?=[\s/>])", re.IGNORECASE)


def _silent_ends(html: str) -> dict[int, int]:
    """End tag for the start of each element without page text, if it has one."""
    ends: dict[int, int] = {}
    waiting: dict[str, list[int]] = {name: [] for name in _NO_TEXT}
    for tag in _SILENT.finditer(html):
        name = tag[2].lower()
        if not tag[1]:
            if name not in _RAW or not waiting[name]:
                waiting[name].append(tag.start())
        elif waiting[name]:
            ends[waiting[name].pop()] = tag.start()
    return ends


def tags_and_texts(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, rest)``: starts with their attributes, ends, and texts (in ``rest``).

    Broken markup loses no text: a tag that never ends is text, and an element without page text
    that is never closed hides only what stands before the next tag. Takes time in proportion to
    the page, whatever its markup.
    """
    silent = _silent_ends(html)
    at = seen = 0
    while (start := html.find("<", seen)) >= 0:
        tag = _TAG.match(html, start)
        if not tag:
            seen = start + 1
            continue
        comment = tag[0] == "<!--"
        whole = None if comment else _TAG_END.match(html, tag.end(), tag.end() + _LONGEST_TAG)
        end = whole.end() if whole else html.find("-->" if comment else ">", tag.end()) + 1
        if comment and end:
            end += 2
        elif comment:
            end = html.find(">", tag.end()) + 1
        if not end:
            break
        yield "text", "", html[at:start]
        at = seen = end
        if tag[2]:
            name = tag[2].lower()
            if name not in _NO_TEXT:
                yield "end" if tag[1] else "start", name, html[tag.end():end]
            elif not tag[1]:
                after = html.find("<", end)
                at = seen = silent.get(start, after if after >= 0 else len(html))
    yield "text", "", html[at:]


class _Blocks:
    """Collects ``[text parts, characters in links, in_article, part]`` per block.

    ``part`` is 0 for a part beside the text, the number of the innermost part that only its name
    or a form sets apart, or None. ``around`` has the part around each numbered one.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, int | None]] = []
        self.names: Counter[str] = Counter()
        self.around: list[int | None] = [None]
        self.links = 0
        self.fresh = True
        for kind, name, rest in tags_and_texts(html):
            if kind == "text":
                self.add_text(unescape(rest))
            elif kind == "start":
                self.start(name, rest)
            else:
                self.end(name)

    def start(self, tag: str, rest: str) -> None:
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.add_text(" ")
        elif tag in _BLOCKS:
            self.fresh, self.links = True, 0
            if tag not in _VOID and tag != "p":
                named = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(rest)}
                self.open.append((tag, *self._place(tag, named)))
                self.names[tag] += 1

    def _place(self, tag: str, named: dict) -> tuple[bool, int | None]:
        _, article, part = self.open[-1] if self.open else ("", False, None)
        hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "")
        if part == 0 or hidden or tag in _EXTRA or tag == "header" and not article:
            return article or tag in ("article", "main"), 0
        names = f"{named.get('class') or ''} {named.get('role') or ''}".split()
        if tag not in _HEADINGS and not (article and tag == "section"):
            names += (named.get("id") or "").split()
        apart = tag in _FORMS or any(map(_is_beside, names))
        if tag in ("article", "main"):
            # Comments are articles too: in an outer article, or named as what they are.
            inside = self.names["article"] > 0
            return True, part if apart or inside else None
        if apart and tag not in ("html", "body"):
            self.around.append(part)
            part = len(self.around) - 1
        return article, part

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in _BLOCKS:
            self.fresh = True
            while self.names[tag]:
                closed = self.open.pop()[0]
                self.names[closed] -= 1
                if closed == tag:
                    break

    def add_text(self, data: str) -> None:
        if self.fresh and data and not data.isspace():
            _, article, part = self.open[-1] if self.open else ("", False, None)
            self.blocks.append([[], 0, article, part])
            self.fresh = False
        if not self.fresh:
            self.blocks[-1][0].append(data)
            self.blocks[-1][1] += self.links * len(data.strip())


def page_blocks(html: str) -> tuple[list[str], list[tuple]]:
    """Texts of a page's blocks, white space made single, and their ``FEATURES``."""
    parser = _Blocks(html)
    texts = [" ".join("".join(parts).split()) for parts, *_ in parser.blocks]
    own = [(len(text.split()), min(1.0, block[1] / max(len(text), 1)))
           for text, block in zip(texts, parser.blocks, strict=True)]
    around = [(0, 0.0), *own, (0, 0.0)]
    held = Counter()
    for (words, _), block in zip(own, parser.blocks, strict=True):
        held[block[3]] += words
    total = max(sum(held.values()) - held[0], 1)
    for part in range(len(parser.around) - 1, 0, -1):
        held[parser.around[part]] += held[part]
    extra = {part: 1 - n / total if part else int(part == 0) for part, n in held.items()}
    return texts, [(*around[i + 1], *around[i], *around[i + 2], int(block[2]), extra[block[3]])
                   for i, block in enumerate(parser.blocks)]


def train_block_tree(spark: SparkSession, blocks=LABELLED_BLOCKS):
    """The tree as nested ``(feature, threshold, below, above)``; leaves are 0 or 1."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in blocks], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    tree = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(rows.coalesce(1))

    def nested(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        return (node.split().featureIndex(), node.split().threshold(),
                nested(node.leftChild()), nested(node.rightChild()))

    return nested(tree._call_java("rootNode"))


def _is_text(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if features[feature] <= threshold else above
    return tree == 1


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the HTML, and its length ``n_chars``.

    Blocks of main text keep the page's order, one per line. A missing page counts as empty and
    has an empty text.
    """
    tree = train_block_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        found = []
        for html in pages:
            texts, features = page_blocks(html)
            found.append("\n".join(text for text, own in zip(texts, features, strict=True)
                                   if text and _is_text(tree, own)))
        return pd.Series(found, dtype=object)

    rest = [name for name in pages.columns if name not in (html_column, "text", "n_chars")]
    return (pages.select(*rest, main_text(F.coalesce(html_column, F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
