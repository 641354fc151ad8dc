"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, with all that only serves the page: scripts, menus, forms,
adverts, comments. Each block element gives a line. A line weighs its characters, less
twice those in links; if the page marks an article, only the article's lines weigh
anything, with all their characters. Weights are summed over a window of ``WINDOW``
lines that slides down the page. Text surges where the sum rises above 0 and dives where
it falls back. The heaviest stretch between a surge and a dive is the text. Further
stretches belong to it as long as no more text lies in between than they have
themselves, and so does what lies in between: a list of links, say.

An article inside an element that only serves the page may be the text or a comment: it is
taken if no other article is there and it has more text than the rest of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumicat.llm.arrow import extend

WINDOW = 3

#: Quotes only count after an equals sign. Nothing is tried twice, so damaged markup takes no longer.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = (
    r"(?:ad|ads|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)"
)
#: Whole names made of these words only: ``cookie-banner``, but not ``has-sidebar``, which tells of a layout.
_SERVING = re.compile(rf"(?:^|\s){_WORDS}(?:[_-]+{_WORDS})*(?:$|\s)", re.IGNORECASE)
#: Elements that end the line before them; those in ``_LINES`` hold no others of their kind.
_LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "caption", "figcaption", "summary", "option", "legend"}
_BOXES = {"body", "main", "article", "section", "div", "header", "footer", "nav", "aside", "form", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "blockquote", "pre", "figure", "address", "details", "dialog", "fieldset", "menu", "select", "button", "center"}
_ALWAYS_SERVING = {"nav", "footer", "aside", "form", "menu", "select", "button", "dialog", "head"}


#: An article or the page's main element, and an article inside an element that serves the page.
ARTICLE, INNER = 2, 1


def lines(page: str) -> list[tuple[str, int, int]]:
    """The page's lines: text with single spaces, characters in links, and what holds the line: ``ARTICLE``, ``INNER`` or 0."""
    found: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked, in_link = 0, False
    stack: list[tuple[str, bool, int]] = [("", False, 0)]  # element, whether it serves the page, which article holds it

    open_elements: Counter[str] = Counter()

    def end_line():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, min(linked, len(text)), stack[-1][2]))
        parts.clear()
        linked = 0

    def close():
        open_elements[stack.pop()[0]] -= 1

    at, end = 0, page.rfind(">") + 1
    for match in _TOKEN.finditer(page, 0, end):
        if match.start() > at and not stack[-1][1]:
            text = html.unescape(page[at : match.start()])
            parts.append(text)
            linked += len(text.strip()) * in_link
        at = match.end()
        if at == end and (match[1] and not re.search(rf"</{match[1]}\s*>\Z", match[0][-40:], re.IGNORECASE) or match[0].startswith("<!--") and not match[0].endswith("-->")):
            at = len(page)  # an unfinished script or comment
        name = (match[3] or "").lower()
        if name in ("br", "td", "th", "hr"):
            parts.append(" ")
        elif name == "a":
            in_link = not match[2]
        elif name in _LINES or name in _BOXES:
            end_line()
            in_link = False
            if match[2]:
                if open_elements[name]:
                    while stack[-1][0] != name:
                        close()
                    close()
            elif not match[4].endswith("/"):
                if stack[-1][0] in _LINES and name != "ul" and name != "ol" and name != "p" or stack[-1][0] == "p" or stack[-1][0] == name and name in _LINES:
                    close()
                _, serving, article = stack[-1]
                marks = " ".join(a or b or c for a, b, c in _MARKS.findall(match[4])) if match[4] else ""
                if name in ("article", "main"):
                    article = INNER if serving and name == "article" else article or ARTICLE
                    serving = False
                serving = serving or name in _ALWAYS_SERVING or name == "header" and not article or bool(marks) and name not in ("body", "article", "main") and bool(_SERVING.search(marks))
                stack.append((name, serving, article))
                open_elements[name] += 1
    if at < len(page) and not stack[-1][1]:
        parts.append(html.unescape(re.split("<[a-zA-Z/!?]", page[at:], maxsplit=1)[0]))  # the rest is an unfinished tag
    end_line()
    return found


def main_text(page: str | None) -> str:
    """The page's main text, a blank line between its blocks; empty if it has none."""
    all_lines = lines(page or "")
    outer = [x for x in all_lines if x[2] != INNER]
    if any(article for _, _, article in outer):
        return "\n\n".join(_held(outer, ARTICLE))
    first, last = text_range([len(text) - 2 * linked for text, linked, _ in outer], [len(text) for text, _, _ in outer])
    rest = [text for text, _, _ in outer[first:last]]
    return "\n\n".join(max(rest, _held(all_lines, INNER), key=lambda found: sum(map(len, found))))


def _held(all_lines: list[tuple[str, int, int]], kind: int) -> list[str]:
    """The text of the lines that articles of this kind hold."""
    own = [len(text) * (article == kind) for text, _, article in all_lines]
    first, last = text_range(own, own)
    return [all_lines[k][0] for k in range(first, last) if own[k]]


def text_range(weights: list[int], lengths: list[int]) -> tuple[int, int]:
    """The first line of the text and the one after its last, given the weight and the characters of each line."""
    weight = np.array(weights, np.int64)
    if not (weight > 0).any():
        return 0, 0
    sums = np.convolve(weight, np.ones(WINDOW, np.int64))[WINDOW // 2 : WINDOW // 2 + len(weight)]  # the line in the middle
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (sums > 0).astype(np.int8), [0]])))
    own = np.flatnonzero(weight > 0)
    firsts, lasts = np.searchsorted(own, edges[::2]), np.searchsorted(own, edges[1::2])
    parts = [(int(own[a]), int(own[b - 1]) + 1) for a, b in zip(firsts, lasts) if a < b]  # each begins and ends with text
    if not parts:
        k = int(weight.argmax())
        return k, k + 1
    total, length = np.concatenate([[0], np.cumsum(weight)]), np.concatenate([[0], np.cumsum(lengths)])
    best = max(range(len(parts)), key=lambda k: total[parts[k][1]] - total[parts[k][0]])
    first, last = parts[best]
    for a, b in reversed(parts[:best]):
        if length[first] - length[b] > length[b] - length[a]:
            break
        first = a
    for a, b in parts[best + 1 :]:
        if length[a] - length[last] > length[b] - length[a]:
            break
        last = b
    return first, last


def with_main_text(pages: DataFrame, keep: list[str], source: str = "html") -> DataFrame:
    """The columns ``keep`` of every page, and ``_main_text``.

    A null or empty page has the empty text. Each row is judged by itself, so repeated pages give
    repeated rows and an empty table gives none. ``keep`` must not name a column ``_main_text``; other columns may have any name.
    """

    def add(batch: pa.RecordBatch) -> list:
        return [pa.array([main_text(x) for x in batch.column(batch.num_columns - 1).to_pylist()], pa.string())]

    return extend(pages, source, keep, "_main_text string", add)
