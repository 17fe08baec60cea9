"""Parts of recipe-site pages: listing cards and images, recipe ingredients
and preparation steps.

Pages are parsed with the standard library's ``html.parser`` into a light
tree (tolerant of unclosed tags: an end tag closes the nearest open element
of that name and is ignored when none is open). Selection is by class
*token*, so ``gz-title-page`` does not match ``gz-title``. Character
references are decoded, nothing is trimmed, and script and style content is
neither markup nor text. Each page is parsed once, inside an Arrow-batched
pandas UDF, and only the extracted parts leave the Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                           "link", "meta", "param", "source", "track", "wbr"})
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})
_HTML_SPACE = re.compile(r"[ \t\n\f\r]+")

LISTING_CARD_CLASS = "gz-title"
LISTING_IMAGE_CLASS = "lazyload"
INGREDIENT_CLASS = "gz-ingredient"
STEP_CLASS = "gz-content-recipe-step"


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def has_class(self, token: str) -> bool:
        cls = self.attrs.get("class")
        return bool(cls) and token in _HTML_SPACE.split(cls)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def first(self, tag: str) -> Element | None:
        return next((e for e in self.iter() if e.tag == tag), None)

    def text(self, skip: frozenset = frozenset()) -> str:
        """All descendant text in order, leaving out script, style and ``skip`` elements."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node is self or (node.tag not in RAW_TEXT_ELEMENTS and node.tag not in skip):
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open: list[Element] = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, dict(attrs))
        self.open[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _scrub(s: str | None) -> str | None:
    """Drop what UTF-8 cannot encode (lone surrogates)."""
    return None if s is None else s.encode("utf-8", "ignore").decode("utf-8")


def listing_parts(root: Element, card_class: str = LISTING_CARD_CLASS,
                  image_class: str = LISTING_IMAGE_CLASS) -> dict:
    """Cards (title and link of each card's first ``<a>``) and lazy image sources."""
    cards, images = [], []
    for el in root.iter():
        if el.has_class(card_class):
            a = el.first("a")
            cards.append({"title": _scrub(a.attrs.get("title")) if a else None,
                          "Link": _scrub(a.attrs.get("href")) if a else None})
        if el.tag == "img" and el.has_class(image_class):
            images.append(_scrub(el.attrs.get("data-src")))
    return {"cards": cards, "images": images}


def _step_text(container: Element) -> str:
    """Texts of the container's ``<p>`` elements without ``<span>`` content.

    Text counts once even when ``<p>`` elements nest (an unclosed ``<p>``).
    """
    out: list[str] = []
    # An explicit stack: unclosed tags can nest deeper than Python recurses.
    stack = [(child, False) for child in reversed(container.children)]
    while stack:
        node, in_p = stack.pop()
        if isinstance(node, str):
            if in_p:
                out.append(node)
        elif node.tag not in RAW_TEXT_ELEMENTS and node.tag != "span":
            inside = in_p or node.tag == "p"
            stack.extend((child, inside) for child in reversed(node.children))
    return "".join(out)


def recipe_parts(root: Element, ingredient_class: str = INGREDIENT_CLASS,
                 step_class: str = STEP_CLASS) -> dict:
    """Ingredients (text of first ``<a>`` and first ``<span>``) and step texts."""
    ingredients, steps = [], []
    for el in root.iter():
        if el.has_class(ingredient_class):
            a, span = el.first("a"), el.first("span")
            ingredients.append({"name": _scrub(a.text()) if a else None,
                                "qty": _scrub(span.text()) if span else None})
        if el.has_class(step_class):
            steps.append(_scrub(_step_text(el)))
    return {"ingredients": ingredients, "steps": steps}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LISTING_PARTS_TYPE = _struct(
    ("cards", T.ArrayType(_struct(("title", T.StringType()), ("Link", T.StringType())))),
    ("images", T.ArrayType(T.StringType())))
RECIPE_PARTS_TYPE = _struct(
    ("ingredients", T.ArrayType(_struct(("name", T.StringType()), ("qty", T.StringType())))),
    ("steps", T.ArrayType(T.StringType())))


#: Pages whose parts are held at a time, as parsed pages take far more memory than their text.
PAGES_AT_ONCE = 200


def _in_pieces(batches: Iterator[pd.Series], parts_of: Callable[[Element], dict], names: list[str]) -> Iterator[pd.DataFrame]:
    """The parts of each page, null for null html, a few pages at a time."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), PAGES_AT_ONCE):
            parts = [parts_of(parse(h)) if isinstance(h, str) else dict.fromkeys(names) for h in batch.iloc[start:start + PAGES_AT_ONCE]]
            yield pd.DataFrame({name: [p[name] for p in parts] for name in names})


@F.pandas_udf(LISTING_PARTS_TYPE)
def _listing_parts_udf(html: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _in_pieces(html, listing_parts, LISTING_PARTS_TYPE.fieldNames())


@F.pandas_udf(RECIPE_PARTS_TYPE)
def _recipe_parts_udf(html: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _in_pieces(html, recipe_parts, RECIPE_PARTS_TYPE.fieldNames())


def listing_page_parts(html: Column) -> Column:
    """``struct(cards, images)`` of a listing page; null parts for null html."""
    return _listing_parts_udf(html)


def recipe_page_parts(html: Column) -> Column:
    """``struct(ingredients, steps)`` of a recipe page; null parts for null html."""
    return _recipe_parts_udf(html)
