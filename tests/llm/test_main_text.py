"""Main text of pages. All pages are made up for the tests."""

import random
import time

import pytest

from lumicat.llm.main_text import main_text, text_range, with_main_text


def paragraph(k):
    return f"Paragraph {k} has quite a number of words in it, as paragraphs do."


def p(*numbers):
    return "".join(f"<p>{paragraph(k)}</p>" for k in numbers)


LINKS = "<ul>" + "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(4)) + "</ul>"
LINK_TEXTS = [f"Link {k}" for k in range(4)]


@pytest.mark.parametrize(("page", "texts"), [
    (f"<body>{LINKS}<div>{p(1, 2)}{LINKS}{p(3, 4)}</div>{LINKS}</body>", [paragraph(1), paragraph(2), *LINK_TEXTS, paragraph(3), paragraph(4)]),
    (f"<div>{p(1)}<p><a href=x>Only a link</a></p>{p(2)}</div>", [paragraph(1), "Only a link", paragraph(2)]),
    (f"<div>{p(1)}<p title=Bob's>Second</p>{p(3)}<p>It's done</p></div>", [paragraph(1), "Second", paragraph(3), "It's done"]),
    (f"<article>{p(1, 2)}</article><p>a</p><p>b</p><p>c</p><article>{p(3)}</article>", [paragraph(1), paragraph(2), paragraph(3)]),
    (f"<article>{p(1)}{LINKS}<p>End.</p></article><p>{paragraph(2) * 9}</p>", [paragraph(1), *LINK_TEXTS, "End."]),
    ("<p title=\"a > b\">Fish &amp; chips</p><script>var x = '<p>no</p>'", ["Fish & chips"]),
    ("", []),
    (None, []),
])
def test_whole_text_of_pages(page, texts):
    assert main_text(page) == "\n\n".join(texts)


def plain_range(weights, lengths):
    """The rule for lines, step by step."""
    n = len(weights)
    surging = [sum(weights[max(0, k - 1) : k + 2]) > 0 for k in range(n)]
    parts, k = [], 0
    while k < n:
        end = k
        while end < n and surging[end]:
            end += 1
        heavy = [j for j in range(k, end) if weights[j] > 0]
        if heavy:
            parts.append((heavy[0], heavy[-1] + 1))
        k = end + 1
    if not parts:
        return (weights.index(max(weights)), weights.index(max(weights)) + 1) if weights and max(weights) > 0 else (0, 0)
    best = max(range(len(parts)), key=lambda k: (sum(weights[slice(*parts[k])]), -k))
    first, last = parts[best]
    for a, b in parts[:best][::-1]:
        if sum(lengths[b:first]) > sum(lengths[a:b]):
            break
        first = a
    for a, b in parts[best + 1 :]:
        if sum(lengths[last:a]) > sum(lengths[a:b]):
            break
        last = b
    return first, last


def test_range_follows_the_rule():
    draw = random.Random(2)
    for _ in range(3000):
        lengths = [draw.randint(1, 60) for _ in range(draw.randint(0, 14))]
        weights = [n if draw.random() < 0.5 else -n if draw.random() < 0.7 else 0 for n in lengths]
        assert text_range(weights, lengths) == plain_range(weights, lengths)


@pytest.mark.parametrize("part", ["<a ", "<a x=\"", "<a x='\" ", "<div>", "<!", "<p =", "<!-- ", "<", "<p>x</p>", "<ul></p>"])
def test_damaged_markup_takes_linear_time(part):
    start = time.monotonic()
    for end in ("", ">"):
        assert main_text("<p>Begin.</p>" + part * (1_000_000 // len(part)) + end).startswith("Begin.")
    assert time.monotonic() - start < 20


def test_rows_of_a_table(spark):
    pages = spark.createDataFrame([(1, p(1), "x", "y"), (1, p(1), "x", "y"), (2, None, None, "y")], "page_id long, html string, text string, __text string")
    found = [(r.page_id, r.text, r._main_text) for r in with_main_text(pages, ["page_id", "text"]).orderBy("page_id").collect()]
    assert found == [(1, "x", paragraph(1)), (1, "x", paragraph(1)), (2, None, "")]
    assert with_main_text(pages.limit(0), ["page_id"]).count() == 0
