"""Personal data against a plain Python version of the patterns. All addresses and numbers are made up."""

import random
import re
import time

from lumicat.llm.personal_data import find_personal_data


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = [(m.start(), k, m.end(), name) for k, (name, (pattern, passes)) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if passes(m[0])]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_base_spans_of_random_texts(spark):
    draw = random.Random(12)
    pieces = ["a", "É", "😀", "@", ".", "-", " ", "+", "(", ")", "0", "1", "25", "4111 1111 1111 1111", "49 170", "me@host.org", "10.0.0.7", "5500-0000-0000-0004", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(3000)] + [None, "", "".join(draw.choices(pieces, k=5000))]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, base string, candidates string")
    found = {r.doc_id: r.base_text for r in find_personal_data(docs).collect()}
    assert found == {k: plain_spans(t) for k, t in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_a_table_of_numbers_takes_linear_time(spark):
    text = "".join(f"{1_000_000_000 + 37 * k} " for k in range(200_000))
    start = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.base_text == plain_spans(text) and time.monotonic() - start < 60
