"""Main text of web pages by a tree-structured graphical model.

Every element of a page is content or not.  Features of the element weigh the two
states, and potentials connect it with its parent.  Sum-product messages, up the
tree and down again, give each element's exact marginal.  The weights are trained
on labelled pages by the gradient of their likelihood, which needs the same
marginals.
"""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, empty svg elements, elements without readable text, tags and text.  A quote
# in a tag opens a value only after an equals sign, as in browsers.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?+)*+(?<=/)>"
                    r"|<(script|style|noscript|noframes|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of the same kind (and a paragraph).
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
BLOCKS_END_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())


class Element:
    __slots__ = ("tag", "names", "parent", "size", "linked")

    def __init__(self, tag: str, names: tuple[str, ...], parent: int):
        self.tag, self.names, self.parent, self.size, self.linked = tag, names, parent, 0, 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements, parents first, and the text runs with their element;
    a run that starts with a null character begins a new line or block."""
    elements, runs, stack, links = [Element("html", (), -1)], [], [0], 0
    for match in _TOKEN.finditer(page):
        raw, tag = match[0], match[3]
        if tag:
            tag = tag.lower()
            if tag == "a":
                links = 0 if match[2] else 1
            # All text that may stand in a head is skipped with its own element, so
            # what is left belongs to the page, whether or not the head is closed.
            if tag in INLINE or tag == "head":
                continue
            runs.append((stack[-1], " "))
            if tag in VOID:
                continue
            if match[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if elements[stack[depth]].tag == tag:
                        del stack[depth:]
                        break
                continue
            ends = CLOSES.get(tag, {"p"} if tag in BLOCKS_END_P else ())
            while len(stack) > 1 and elements[stack[-1]].tag in ends:
                stack.pop()
            names = ()
            if match[4]:
                names = tuple({part.lower() for key, value in _ATTRIBUTE.findall(match[4])
                               for part in (_NAME_PART.findall(value) if value else (key,))})
            elements.append(Element(tag, names, stack[-1]))
            stack.append(len(elements) - 1)
        elif raw[0] != "<" or raw == "<":
            element = elements[stack[-1]]
            size = len(raw.strip())
            element.size += size
            element.linked += size * links
            runs.append((stack[-1], raw))
    return elements, runs


def features(element: Element) -> tuple[str, ...]:
    linked = "none" if not element.size else "links" if 2 * element.linked > element.size else "plain"
    length = "empty" if not element.size else "long" if element.size > 80 else "short"
    return ("bias", f"tag={element.tag}", f"text={linked}", f"size={length}", *(f"name={n}" for n in element.names))


def marginals(parents: list[int], scores: np.ndarray, pair: np.ndarray) -> tuple[list[float], np.ndarray]:
    """Each element's probability of being content, and the summed probabilities
    of the (parent, child) states.  ``scores``: log weights of being content;
    ``pair``: log potentials."""
    n, table = len(parents), np.exp(pair).tolist()
    (t00, t01), (t10, t11) = table
    own1 = np.exp(np.clip(scores, -30, 30)).tolist()
    up0, up1, m0, m1 = [1.0] * n, own1, [1.0] * n, [1.0] * n
    for i in range(n - 1, 0, -1):      # upward: children come after parents
        a, b = up0[i], up1[i]
        x, y = t00 * a + t01 * b, t10 * a + t11 * b
        total = x + y
        m0[i], m1[i] = x / total, y / total
        p = parents[i]
        a, b = up0[p] * m0[i], up1[p] * m1[i]
        up0[p], up1[p] = a / (a + b), b / (a + b)
    belief, joint = [0.0] * n, np.zeros((2, 2))
    belief[0] = up1[0] / (up0[0] + up1[0])
    j00 = j01 = j10 = j11 = 0.0
    for i in range(1, n):              # downward
        q = belief[parents[i]]
        out0, out1 = (1 - q) / m0[i], q / m1[i]
        a, b, c, d = out0 * t00 * up0[i], out0 * t01 * up1[i], out1 * t10 * up0[i], out1 * t11 * up1[i]
        total = a + b + c + d
        belief[i] = (b + d) / total
        j00, j01, j10, j11 = j00 + a / total, j01 + b / total, j10 + c / total, j11 + d / total
    joint[:] = (j00, j01), (j10, j11)
    return belief, joint


def train(pages: list[str], steps: int = 120, rate: float = 0.3) -> tuple[dict[str, float], np.ndarray]:
    """Feature weights and potentials from pages whose content elements carry the
    attribute ``content-label``; elements inside inherit it up to one that carries
    ``other-label``."""
    weights, pair, data = {}, np.zeros((2, 2)), []
    for page in pages:
        elements, _ = parse(re.sub(r"(content|other)-label", r'id="\1Label"', page))
        truth = []
        for e in elements:
            own = True if {"content", "label"} <= set(e.names) else False if {"other", "label"} <= set(e.names) else None
            truth.append(own if own is not None else e.parent >= 0 and truth[e.parent])
            e.names = tuple(n for n in e.names if n not in ("label", "content", "other"))
        data.append(([e.parent for e in elements], [features(e) for e in elements], truth))
    for _ in range(steps):
        gradient, pair_gradient = {}, np.zeros((2, 2))
        for parents, found, truth in data:
            belief, joint = marginals(parents, np.array([sum(weights.get(f, 0.0) for f in fs) for fs in found]), pair)
            pair_gradient -= joint
            for i, fs in enumerate(found):
                if i:
                    pair_gradient[int(truth[parents[i]]), int(truth[i])] += 1
                for f in fs:
                    gradient[f] = gradient.get(f, 0.0) + truth[i] - belief[i]
        for f, g in gradient.items():
            weights[f] = weights.get(f, 0.0) + rate * (np.tanh(g / 3) - 0.003 * weights.get(f, 0.0))
        pair = pair + rate * (np.tanh(pair_gradient / 10) - 0.003 * pair)
    return weights, pair


# Names that sites give to the parts of a page, for the labelled pages below.
CONTENT_PARTS = ["<article>", "<main>", "<main><article>", '<div id="content">', '<div class="post-body">', '<div class="article-text">',
                 '<section class="entry">', '<div role="main">', '<div class="story">']
OTHER_NAMES = ("ad ads advert advertisement sponsored promo banner sidebar menu nav navigation breadcrumb cookie consent notice alert popup"
               " comment comments reply replies discussion newsletter subscribe related share social footer copyright header masthead widget login search form").split()
OTHER_PARTS = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<button>", "<div hidden>", '<div role="complementary">',
               *(f'<{("div", "section")[i % 5 == 4]} class="{name}">' for i, name in enumerate(OTHER_NAMES))]


def labelled_pages() -> list[str]:
    """Made-up pages that combine the usual parts, each labelled."""
    close = lambda opening: "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opening)))
    mark = lambda opening, label: re.sub(r"<(\w+)", rf"<\1 {label}-label", opening, count=1)
    line, link = "Words of a sentence that goes on for a while. " * 3, '<li><a href="/x">Some page</a></li>'
    bodies = [f"<h1>Title</h1><p>{line}</p><p>Short.</p><ul><li>Point one</li><li>{line}</li></ul><blockquote><p>{line}</p></blockquote>",
              f"<h2>Title</h2>{line}<br>{line}<p>Yes.</p><table><tr><td>Cell</td><td>12</td></tr></table><pre>code</pre>",
              f"<div><p>{line}</p><div><h3>Part</h3><p>Short text</p></div></div><figure><figcaption>Picture</figcaption></figure>"]
    others = [f"<ul>{link * 4}</ul>", f"<p>{line}</p>", "Short words.", f"<div><h3>Title</h3><p>{line}</p>{link}</div>"]
    pages = []
    for n, (part, body, turn) in enumerate(product(CONTENT_PARTS, bodies, range(4))):
        around = [OTHER_PARTS[(n * 7 + i) % len(OTHER_PARTS)] for i in range(7)]
        texts = [f"{mark(o, 'other')}{others[(n + i + turn) % len(others)]}{close(o)}" for i, o in enumerate(around)]
        pages.append(f"<html><body><div>{texts[0]}{texts[1]}{mark(part, 'content')}{texts[2]}{body}{texts[3]}{close(part)}{texts[4]}</div>{texts[5]}{texts[6]}</body></html>")
    return pages


def main_text(page: str | None, weights: dict[str, float], pair: np.ndarray) -> str:
    """The content elements' text in page order, with single spaces."""
    if not page:
        return ""
    elements, runs = parse(page)
    scores = np.array([sum([weights.get(f, 0.0) for f in features(e)]) for e in elements])
    belief, _ = marginals([e.parent for e in elements], scores, pair)
    return " ".join(html.unescape("".join([raw for i, raw in runs if belief[i] > 0.5])).split())


def extracted(pages: DataFrame, model: tuple[dict[str, float], np.ndarray]) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; null or empty pages and pages
    without content have an empty text.  Repeated rows each give a row."""
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), *model) for page in column], pa.string())
    return pages.select("page_id", "url", F.arrow_udf(extract, "string")("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def pages_text(spark, folder: str) -> DataFrame:
    """The main text of every page of a corpus folder."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"), train(labelled_pages()))
