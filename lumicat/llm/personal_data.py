"""Find personal data: exact patterns, and further spans by weak supervision.

Patterns give the base spans: e-mail and IP addresses, card numbers that pass the
Luhn check, and phone numbers with a country code. Looser patterns give candidates:
numbers and addresses written in other ways. Labelers vote on each candidate by its
form, by known beginnings and endings, and by the words around it. Expectation
maximisation estimates from their agreement how far each can be trusted, and a
logistic classifier learns from the result which forms and surroundings mark
personal data. All work on texts is done by Spark's own functions; only counts of
the few possible votes and features reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumicat.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers keep long runs linear. A run is tried at its start or where the last match has ended (\G).
_START = r"(?:\G|(?<![{0}]))"
_EMAIL = _START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = _START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9]++(?:[ -][0-9]++)*+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Numbers of at least nine digits in any grouping, and e-mail addresses with a written-out at sign.
_NUMBER = r"(?<![0-9A-Za-z])\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++)*+(?![0-9A-Za-z])"
_WRITTEN = _START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Beginnings of card numbers of the large issuers, and endings of common e-mail domains.
_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
_DOMAINS = r"\.(?:com|net|org|edu|gov|io|de|fr|es|uk|eu)$"
_BEFORE_PERSONAL = r"(?i)(?:tel|phone|call|mobile|fax|card|visa|credit|contact|mail|write|reach)[a-z]*\W{0,4}$"
_BEFORE_OTHER = r"(?i)(?:[=#\"'/_$€£]|\b(?:id|no|nr|key|token|isbn|version|order|ref|hash))\W{0,3}$"

#: Matches whose positions are summed up together.
CHUNK = 256
CANDIDATES = "array<struct<start:int,kind:int,end:int,votes:array<int>,seen:array<int>,taken:boolean>>"

LABELERS = ["form", "gazetteer", "context", "checksum"]
FEATURES = ["is_card", "is_email", "luhn", "grouped", "usual_length", "known_end", "named", "marked", "in_sentence"]


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))) % 10 == 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(items: Column) -> Column:
    """``items``, an array that isn't empty, in arrays of at most ``CHUNK``."""
    last = F.floor((F.size(items) - 1) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * CHUNK + 1, CHUNK))


def _sums_before(steps: Column) -> Column:
    """For each of a few numbers, the sum of those before it."""
    start = F.struct(F.array().cast("array<int>").alias("sums"), F.lit(0).alias("sum"))
    add = lambda done, step: F.struct(F.concat(done["sums"], F.array(done["sum"])).alias("sums"), (done["sum"] + step).alias("sum"))
    return F.aggregate(steps, start, add, lambda done: done["sums"])


def _matches(text: Column, pattern: str, there: Column) -> Column:
    """All matches as an array of ``start``, ``end`` (code points, end exclusive), ``match`` and ``before`` (up to 24 characters).

    The pieces between the matches give their positions. They are summed up by chunks, so the
    work grows with the number of matches and not with its square.
    """
    found = F.when(there, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    step = lambda pair: F.length(pair["gap"]) + F.length(pair["match"])

    def placed(pair, start):
        start = start + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"), F.substring(pair["gap"], -24, 24).alias("before"))

    def place(chunks):
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda total, pair: total + step(pair)))
        within = lambda chunk, start: F.zip_with(chunk, _sums_before(F.transform(chunk, step)), lambda pair, before: placed(pair, start + before))
        return F.flatten(F.zip_with(chunks, _sums_before(totals), within))

    def located(matches):
        pairs = F.zip_with(matches, F.slice(F.split(text, pattern, -1), 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        return F.when(F.size(matches) > 0, _let(_let(pairs, _chunks), place)).otherwise(empty)

    return _let(found, located)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _spans(matches: Column, kind: int, passes) -> Column:
    kept = F.filter(matches, lambda m: passes(m["match"]))
    return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _base_spans(text: Column) -> Column:
    digit = text.rlike("[0-9]")
    between = lambda m, least, most: F.length(_digits(m)).between(least, most)
    ip = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
    return F.concat(
        _spans(_matches(text, _EMAIL, F.contains(text, F.lit("@"))), 0, lambda m: F.lit(True)),
        _spans(_matches(text, _IP, digit), 1, lambda m: m.rlike(ip)),
        _spans(_matches(text, _CARD, digit), 2, lambda m: between(m, 14, 19) & _luhn(_digits(m))),
        _spans(_matches(text, _PHONE, F.contains(text, F.lit("+"))), 3, lambda m: between(m, 10, 15)),
    )


def _candidates(text: Column, base: Column) -> Column:
    """Candidates with all that labelers and classifier look at; ``taken`` are those that touch a base span, which only teach."""
    numbers = F.filter(_matches(text, _NUMBER, text.rlike("[0-9]")), lambda m: F.length(_digits(m["match"])).between(9, 19))
    written = _matches(text, _WRITTEN, F.contains(text, F.lit("at")) & text.rlike(r"[(\[]at[)\]]"))
    touching = lambda m, spans, kinds: F.exists(spans, lambda b: b["kind"].isin(kinds) & (b["start"] < m["end"]) & (m["start"] < b["end"]))

    def described(m, spans):
        digits, email = _digits(m["match"]), F.contains(m["match"], F.lit("at"))
        card = ~email & (F.length(digits) >= 13)
        before = m["before"]
        named, marked = before.rlike(_BEFORE_PERSONAL), before.rlike(_BEFORE_OTHER)
        grouped = m["match"].rlike(r"^(?:[0-9]{4}[ .-]){3}[0-9]{1,7}$|^\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$")
        usual = F.when(card, F.length(digits).isin(15, 16)).otherwise(F.length(digits).between(10, 12))
        known = F.when(card, digits.rlike(_ISSUERS)).when(email, m["match"].rlike(_DOMAINS)).otherwise(digits.rlike("^[2-9]"))
        luhn = card & _luhn(digits)
        vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
        votes = [vote(email | grouped | card & usual, ~usual), vote(known, ~known), vote(named, marked), vote(luhn, card)]
        seen = [card, email, luhn, grouped, usual & ~email, known, named, marked, before.rlike(r"[\p{L},.] $")]
        return F.struct(m["start"].alias("start"), F.when(email, 0).when(card, 2).otherwise(3).alias("kind"), m["end"].alias("end"), F.array(*votes).alias("votes"), F.array(*[x.cast("int") for x in seen]).alias("seen"), touching(m, spans, [2, 3]).alias("taken"))

    def of_chunk(chunk):
        """Each chunk only meets the base spans between its ends."""
        first, last = F.array_min(F.transform(chunk, lambda m: m["start"])), F.array_max(F.transform(chunk, lambda m: m["end"]))
        near = _let(F.struct(first.alias("first"), last.alias("last")), lambda ends: F.filter(base, lambda b: (b["start"] < ends["last"]) & (ends["first"] < b["end"])))
        return _let(near, lambda spans: F.transform(F.filter(chunk, lambda m: ~touching(m, spans, [0, 1])), lambda m: described(m, spans)))

    all_of = lambda found: F.when(F.size(found) > 0, F.flatten(F.transform(_chunks(found), of_chunk)))
    return F.concat(*[F.coalesce(_let(found, all_of), F.array().cast(CANDIDATES)) for found in (numbers, written)])


def label_probabilities(votes: np.ndarray, count: np.ndarray, turns: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """For each row of votes (1, 0 or -1 for none) the probability of label 1, and each labeler's reliability, by expectation maximisation."""
    voted = votes >= 0
    share = np.where(voted.any(axis=1), (votes == 1).sum(axis=1) / np.maximum(voted.sum(axis=1), 1), 0.5)
    right = np.full(votes.shape[1], 0.7)
    for _ in range(turns):
        agree = np.where(votes == 1, share[:, None], 1 - share[:, None]) * voted
        right = np.clip(((agree * count[:, None]).sum(axis=0) + 7) / ((voted * count[:, None]).sum(axis=0) + 10), 0.5, 0.99)
        prior = np.clip((share @ count + 1) / (count.sum() + 2), 0.05, 0.95)
        weight = np.log(right / (1 - right))
        share = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + (np.where(votes == 1, 1, -1) * voted) @ weight)))
    return share, right


def fit_classifier(seen: np.ndarray, share: np.ndarray, count: np.ndarray, turns: int = 25) -> np.ndarray:
    """Weights of a logistic classifier, the constant last, fitted to uncertain labels by Newton steps."""
    x = np.column_stack([seen, np.ones(len(seen))]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (share - p)) - weights
        weights += np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return weights


def _text(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """The spans of personal data in every whole text; candidates count from the probability ``least`` on.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as
    empty. Columns: ``doc_id``, ``base`` and ``added`` (arrays of ``start``, ``kind``,
    an index of ``KINDS``, and ``end``), ``base_text`` and ``all_text`` (the spans
    written out). An empty table gives no rows.
    """
    text = F.col("text")
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("base", _base_spans(text))
    read = stored(read.select("doc_id", "base", _candidates(text, F.col("base")).alias("candidates")), "spans")
    groups = read.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.seen").count().collect()  # at most one row per pattern of votes and features
    weights = np.zeros(len(FEATURES) + 1)
    if groups:
        votes, seen, count = (np.array([r[k] for r in groups]) for k in range(3))
        share, _ = label_probabilities(votes, count)
        weights = fit_classifier(seen, share, count)
    score = lambda c: sum((c["seen"][k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    added = F.transform(F.filter("candidates", lambda c: ~c["taken"] & (score(c) >= float(np.log(least / (1 - least))))), lambda c: F.struct(c["start"], c["kind"], c["end"]))
    found = read.select("doc_id", "base", added.cast("array<struct<start:int,kind:int,end:int>>").alias("added"))
    return found.select("*", _text(F.col("base")).alias("base_text"), _text(F.concat("base", "added")).alias("all_text"))
