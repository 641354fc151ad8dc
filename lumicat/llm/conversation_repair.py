"""Repair the structure of chat conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Each turn is kept (cost 0), given the role user or
assistant (1), or deleted (2); an empty user or assistant turn may be inserted
anywhere (5). Blank turns and repeated ones must be deleted. A turn that breaks off
costs 5 more unless it is deleted.

1. Spark collapses identical turns, marks faults and sorts all turns by conversation
   and turn. Runs of at most ``SEGMENT`` neighbours form segments, so that a
   conversation of any length is spread over tasks.
2. A depth-first branch-and-bound search finds the cheapest edits of each segment. Its
   explicit stack holds prefixes (cost, edits). A prefix goes if its cost and the
   least cost of the turns that are left exceed the best solution so far, or if
   another prefix reached the same turn in the same state with a lower cost, or with
   the same cost and edits that sort first.
3. The segments of a conversation are joined from state to state in the same order
   of cost and edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.tables import stored

SEGMENT = 32

#: What the last remaining turn was: none yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of a role, by the state before it.
_NEXT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Neighbouring role initials that need no repair.
_LEGAL = {"su", "ua", "au"}

#: A run of turns: role initial, fault (``t`` breaks off, ``d`` must be deleted), and how many turns it stands for.
Item = tuple[str, str, int]


class Repair(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


@lru_cache(maxsize=50_000)
def cheapest_edits(items: tuple[Item, ...], start: int = NOTHING, ends: tuple[int, ...] = (NOTHING, ASSISTANT)) -> dict[int, tuple[int, str]]:
    """The cheapest ``(cost, edits)`` that leads from state ``start`` to each of the states ``ends`` that can be reached.

    Edits are one letter for each turn or insertion: K, R, D or I. Of equally cheap ones, those that sort first win.
    """
    least = [0] * (len(items) + 1)
    for k in range(len(items) - 1, -1, -1):
        initial, fault, n = items[k]
        least[k] = least[k + 1] + (2 * n if fault == "d" else 2 if fault == "t" else initial == "x")
    found: dict[int, tuple[int, str]] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, k, state = stack.pop()
        if reached.get((k, state), (cost, edits)) != (cost, edits):
            continue  # a better prefix came here since this one was put on the stack
        if len(found) == len(ends) and cost + least[k] > max(found.values())[0]:
            continue
        if k == len(items) and state in ends:
            found[state] = min(found.get(state, (cost, edits)), (cost, edits))
        role = "a" if state == USER else "u"
        after = _NEXT[role][state]
        steps = [(cost + 5, edits + "I", k, after)]
        if k < len(items):
            initial, fault, n = items[k]
            steps.append((cost + 2 * n, edits + "D" * n, k + 1, state))
            if fault != "d":
                more = 5 if fault == "t" else 0
                steps.append((cost + 1 + more, edits + "R", k + 1, after))
                if state in _NEXT.get(initial, ()):
                    steps.append((cost + more, edits + "K", k + 1, _NEXT[initial][state]))
        for step in sorted(steps, reverse=True):  # the cheapest is taken first
            node = step[2:]
            if node not in reached or step[:2] < reached[node]:
                reached[node] = step[:2]
                stack.append(step)
    return found


def _judged(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, role initial and fault, in order of ``place``."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    same = turns.select(F.struct("conv_id").alias("conv"), "turn", text("role"), text("text")).groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    same = same.withColumn("said", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    order = F.struct(F.col("turn").isNotNull(), "turn")
    firsts = same.groupBy("conv", "said").agg(F.min(order).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    judged = same.join(firsts, ["conv", "said"]).select(
        "conv",
        "turn",
        "role",
        "text",
        "said",
        "copies",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(last == "", "blank").when(order != F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )
    keys = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")]
    return stored(judged.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "turns")


def _items(rows: list[dict]) -> tuple[Item, ...]:
    """Runs of turns; the further copies of a turn must go."""
    items = []
    for row in rows:
        must_go = row["fault"] in ("blank", "duplicate")
        items.append((row["initial"], "d" if must_go else "t" if row["fault"] else "", row["copies"] if must_go else 1))
        if not must_go and row["copies"] > 1:
            items.append((row["initial"], "d", row["copies"] - 1))
    return tuple(items)


def _reachable(items: tuple[Item, ...], start: int) -> tuple[int, ...]:
    system = start == NOTHING and any(initial == "s" and fault != "d" for initial, fault, _ in items)
    return tuple({start, USER, ASSISTANT} | ({SYSTEM} if system else set()))


def _solve_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment: its ways from state to state, and what its neighbours' roles show."""
    for batch in batches:
        ways, illegal = [], []
        for rows, first, last in zip(*(batch.column(c).to_pylist() for c in ("rows", "is_first", "is_last"))):
            items, roles = _items(rows), "".join(r["initial"] for r in rows)
            found = []
            for start in (NOTHING,) if first else range(4):
                ends = tuple({start, ASSISTANT} - {SYSTEM, USER}) if last else _reachable(items, start)
                found += [(start, *way) for way in cheapest_edits(items, start, ends).items()]
            ways.append([{"start": start, "end": end, "cost": cost, "edits": edits} for start, end, (cost, edits) in found])
            illegal.append(sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])) + sum(r["copies"] - 1 for r in rows))
        columns = [batch.column("conv"), batch.column("segment"), pa.array(ways, _WAYS), pa.array(illegal, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns + [batch.column("head"), batch.column("tail")], ["conv", "segment", "ways", "illegal", "head", "tail"])


_WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _joined(segments: list[dict]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation, and for each segment the state before it and its edits."""
    best: dict[int, tuple[int, str, tuple | None]] = {NOTHING: (0, "", None)}
    for segment in segments:
        after: dict[int, tuple[int, str, tuple | None]] = {}
        for way in segment["ways"]:
            if way["start"] in best:
                cost, edits, before = best[way["start"]]
                new = (cost + way["cost"], edits + way["edits"])
                if way["end"] not in after or new < after[way["end"]][:2]:
                    after[way["end"]] = (*new, (way["start"], way["edits"], before))
        best = after
    cost, _, chain = min((v for k, v in best.items() if k in (NOTHING, ASSISTANT)), key=lambda v: v[:2])
    parts = []
    while chain:
        parts.append(chain[:2])
        chain = chain[2]
    return cost, parts[::-1]


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, illegal, parts = [], [], []
        for segments in batch.column("segments").to_pylist():
            cost, chosen = _joined(segments)
            costs.append(cost)
            illegal.append(sum(s["illegal"] for s in segments) + sum(a["tail"] + b["head"] not in _LEGAL for a, b in zip(segments, segments[1:])))
            at, own = 0, []
            for segment, (state, edits) in zip(segments, chosen):
                own.append({"segment": segment["segment"], "at": at, "state": state, "edits": edits})
                at += len(edits)
            parts.append(own)
        kind = pa.list_(pa.struct([("segment", pa.int64()), ("at", pa.int64()), ("state", pa.int32()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(parts, kind)], ["conv", "cost", "illegal", "parts"])


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn that a segment's edits leave: where it stands, its source, and its role if that is new."""
    for batch in batches:
        out = {"conv": [], "at": [], "edit": [], "place": [], "new_role": []}
        convs = batch.column("conv")
        source = []
        for k, (rows, at, state, edits) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("rows", "at", "state", "edits")))):
            turns = iter([row for row in rows for _ in range(row["copies"])] if any(r["copies"] > 1 for r in rows) else rows)
            for i, edit in enumerate(edits):
                row = next(turns) if edit != "I" else None
                if edit == "D":
                    continue
                role = row["initial"] if edit == "K" else "a" if state == USER else "u"
                state = _NEXT[role][state]
                source.append(k)
                out["at"].append(at + i)
                out["edit"].append(edit)
                out["place"].append(row and row["place"])
                out["new_role"].append(None if edit == "K" else "assistant" if role == "a" else "user")
        arrays = [convs.take(pa.array(source, pa.int64())), pa.array(out["at"], pa.int64()), pa.array(out["edit"], pa.string()), pa.array(out["place"], pa.int64()), pa.array(out["new_role"], pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, list(out))


def repair(turns: DataFrame) -> Repair:
    """The cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    ``conversations`` has a row for each ``conv_id``, null included: ``gaps`` (turn numbers
    missing between its first and last), the number of turns that are ``blank``,
    ``duplicate`` (role and text of an earlier turn) or ``truncated`` (not ending in
    one of ``.!?``), each turn counted by the first that holds; ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit`` (the edits' letters
    in order). ``turns`` has the remaining turns: ``conv_id``, ``at`` (their order),
    ``edit``, ``role``, ``text``.

    Turns without a number come first. Those with the same number are ordered by role
    and then by a hash of their text. Null roles and texts count as empty. An empty table
    gives two empty tables.
    """
    judged = _judged(turns)
    number = lambda kind: F.sum(F.when(F.col("fault") == kind, F.col("copies")).otherwise(0)).alias(kind)
    extra = F.sum(F.when(F.col("fault").isNull() | (F.col("fault") == "truncated"), F.col("copies") - 1).otherwise(0))
    faults = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        number("blank"),
        (number("duplicate") + extra).alias("duplicate"),
        F.sum((F.coalesce("fault", F.lit("")) == "truncated").cast("long")).alias("truncated"),
        F.min("place").alias("low"),
        F.max("place").alias("high"),
    )
    faults = stored(faults, "conversation-faults")
    segment = F.floor(F.col("place") / SEGMENT).alias("segment")
    rows = F.array_sort(F.collect_list(F.struct("place", "initial", "fault", "copies"))).alias("rows")
    segments = judged.groupBy("conv", segment).agg(rows).join(faults.select("conv", "low", "high"), "conv")
    segments = segments.select(
        "conv",
        "segment",
        "rows",
        (F.element_at("rows", 1)["place"] == F.col("low")).alias("is_first"),
        (F.element_at("rows", -1)["place"] == F.col("high")).alias("is_last"),
        F.element_at("rows", 1)["initial"].alias("head"),
        F.element_at("rows", -1)["initial"].alias("tail"),
    )
    segments = stored(segments, "segments")
    conv = f"conv {judged.schema['conv'].dataType.simpleString()}"
    ways = "array<struct<start:int,end:int,cost:long,edits:string>>"
    solved = segments.mapInArrow(_solve_segments, f"{conv}, segment long, ways {ways}, illegal long, head string, tail string")
    whole = solved.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", "ways", "illegal", "head", "tail"))).alias("segments"))
    parts = "array<struct<segment:long,at:long,state:int,edits:string>>"
    chosen = stored(whole.mapInArrow(_join_segments, f"{conv}, cost long, illegal long, parts {parts}"), "edits")
    audit = F.array_join(F.transform("parts", lambda p: p["edits"]), "").alias("audit")
    conversations = faults.join(chosen, "conv").select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit)
    edits = chosen.select("conv", F.inline("parts")).join(segments.select("conv", "segment", "rows"), ["conv", "segment"])
    remaining = edits.mapInArrow(_remaining, f"{conv}, at long, edit string, place long, new_role string")
    said = judged.select("place", "role", "text")
    left = remaining.where("place is not null").join(said, "place").unionByName(remaining.where("place is null").select("*", F.lit("").alias("role"), F.lit("").alias("text")))
    return Repair(conversations, left.select("conv.conv_id", "at", "edit", F.coalesce("new_role", "role").alias("role"), "text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (hexadecimal) of the lines ``role:text`` of each conversation, in order of ``at``.

    Tasks read the turns one after the other, so a conversation of any length takes no more memory than one turn.
    """

    def digest(batches):
        kind = None
        open_id, running = None, None
        for batch in batches:
            kind = kind or batch.schema.field("conv").type
            ids, digests = [], []
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if running is None or conv != open_id:
                    if running is not None:
                        ids.append(open_id)
                        digests.append(running.hexdigest())
                    open_id, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([running.hexdigest()])], ["conv", "sha256"])

    lines = turns.select(F.struct("conv_id").alias("conv"), "at", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "at").select("conv", "line")
    return ordered.mapInArrow(digest, f"conv {lines.schema['conv'].dataType.simpleString()}, sha256 string").select("conv.conv_id", "sha256")
