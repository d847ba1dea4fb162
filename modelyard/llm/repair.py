"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn.  Keeping a turn costs nothing; giving it another role, inserting an empty turn and
keeping a cut-off one cost 3, deleting a turn costs 4.  The cheapest repair is the lightest
derivation of the goal in a weighted deduction system, found with an agenda:

* "turn i stands for role r" follows from one of the edits of that turn;
* "the first i turns leave state q" and "turn i stands for role r" give "the first i + 1
  turns leave the next state", and an insertion moves a state on by itself;
* "the first n turns leave a state that may end a conversation" gives the goal.

Conclusions are never lighter than what they follow from, so an item is final when it leaves the
agenda, and the search ends with the goal.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.batches import with_fields

ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_MAY_END = (START, ASSISTANT)
MUST_GO = "-"  # code of a blank or repeated turn; others are their role's initial, in upper case if cut off
SEGMENT = 1000  # turns that one agenda holds

Weight = tuple[int, int, str]  # cost, turns covered, edits


def _stands_for(code: str) -> list[tuple[str, str, int]]:
    """(role, edit, cost) for all edits of a turn; no role for a deleted one."""
    if code == MUST_GO:
        return [("", "D", 4)]
    own, cut_off = code.lower(), 3 * code.isupper()
    kept = [(own, "K", cut_off)] if own in ROLE_NAMES else []
    return [*kept, ("u", "R", 3 + cut_off), ("a", "R", 3 + cut_off), ("", "D", 4)]


def _derive(codes: str, starts: dict[int, Weight], last: bool) -> dict[int, Weight]:
    """Lightest weights of the states after ``codes``, or of the goal (state -1) if these are the last.

    Weights compare by cost, then by turns covered, then by edits.  Derivations of one item
    cover the same turns, so that among the cheapest the first in ASCII order wins.
    """
    # An item is (turns before it, state or role, kind); after a state come edits and insertions.
    agenda = [(weight, 0, state, "state") for state, weight in starts.items()]
    agenda += [((cost, 1, edit), i, role, "role") for i, code in enumerate(codes) for role, edit, cost in _stands_for(code)]
    heapq.heapify(agenda)
    final: set = set()
    states: list[list[tuple[int, Weight]]] = [[] for _ in range(len(codes) + 1)]
    roles: list[list[tuple[str, Weight]]] = [[] for _ in range(len(codes) + 1)]
    ends: dict[int, Weight] = {}
    while agenda:
        weight, i, what, kind = heapq.heappop(agenda)
        if (i, what, kind) in final:
            continue
        final.add((i, what, kind))
        if kind == "goal":
            return {-1: weight}
        if kind == "role":
            roles[i].append((what, weight))
            pairs = [(state, before, what, weight) for state, before in states[i]]
        else:
            states[i].append((what, weight))
            pairs = [(what, weight, role, own) for role, own in roles[i]]
            if i == len(codes) and not last:
                # Insertions here belong to the next segment.
                ends[what] = weight
                continue
            cost, turns, edits = weight
            heapq.heappush(agenda, ((cost + 3, turns, edits + "I"), i, _NEXT[what, _WANTED[what]], "inserted"))
            if i == len(codes) and what in _MAY_END:
                heapq.heappush(agenda, (weight, i, -1, "goal"))
        for state, before, role, own in pairs:
            after = _NEXT.get((state, role)) if role else state
            if after is not None:
                heapq.heappush(agenda, (tuple(map(sum, zip(before[:2], own[:2]))) + (before[2] + own[2],), i + 1, after, "state"))
    return ends


@lru_cache(maxsize=100_000)
def lightest_repair(codes: str) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) of the cheapest repair, the first in ASCII order among equals."""
    found: dict[int, Weight] = {START: (0, 0, "")}
    history: dict[int, tuple] = {START: ()}
    for at in range(0, max(1, len(codes)), SEGMENT):
        # Edits of earlier segments end with an edit of the same turn, so none starts another:
        # one character for their order stands for them.
        order = sorted(found, key=lambda q: (_edits(history[q])))
        starts = {q: (found[q][0], 0, chr(order.index(q))) for q in found}
        found = _derive(codes[at:at + SEGMENT], starts, at + SEGMENT >= len(codes))
        history = {q: (history[order[ord(w[2][0])]], w[2][1:]) for q, w in found.items()}
    return found[-1][0], _edits(history[-1])


def _edits(history: tuple) -> str:
    parts = []
    while history:
        history, part = history
        parts.append(part)
    return "".join(reversed(parts))


def _steps(codes: str, edits: str) -> list[str]:
    """For each turn its edits, each followed by the role that results; the last turn has those at the end too."""
    steps, own, state, at = [], "", START, 0
    for edit in edits:
        role = codes[at].lower() if edit == "K" else "-" if edit == "D" else _WANTED[state]
        state = _NEXT.get((state, role), state)
        own += edit + role
        if edit != "I":
            steps.append(own)
            own, at = "", at + 1
    if own:
        steps[-1] += own
    return steps


def _numbered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conversation, turn, role, text, place) with places from 0, by turn (null first), role and text."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", F.row_number().over(order) - 1)


def find_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: faults, and the cost, edits and steps of its cheapest repair.

    ``gaps`` counts missing turn numbers.  A turn is ``blank``, else a ``duplicate`` of an
    earlier one with the same role and text, else ``truncated`` if it doesn't end with ``.``,
    ``!`` or ``?``.  ``illegal`` counts neighbours whose roles don't follow each other.  Null
    roles and texts are empty; turns without a number come first.  Texts are not gathered:
    a conversation is held as one letter per turn.
    """
    rows = _numbered(turns, conversation, turn, role, text)
    earlier = Window.partitionBy("conversation", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conversation").orderBy("place")), initial)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    letter = F.when(initial.isin(*ROLE_NAMES), initial).otherwise("x")
    rows = rows.select("conversation", "turn", "place", fault.alias("fault"), letter.alias("letter"),
                       (~pair.isin("su", "ua", "au")).alias("illegal"))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter")))

    def joined(order: str, value: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct(F.col(order), value.alias("part")))).getField("part"), "")

    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    pieces = rows.groupBy("conversation", F.floor(F.col("place") / SEGMENT).alias("piece")).agg(
        joined("place", code).alias("codes"), *counts, F.count_if("illegal").alias("illegal"))
    pieces = pieces.groupBy("conversation").agg(
        joined("piece", F.col("codes")).alias("codes"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    numbers = rows.groupBy("conversation").agg(F.coalesce(F.try_add(
        F.try_subtract(F.max("turn").cast("bigint"), F.min("turn").cast("bigint")), 1 - F.count_distinct("turn")), F.lit(0)).alias("gaps"))
    found = pieces.join(numbers.withColumnRenamed("conversation", "_same"), F.col("conversation").eqNullSafe(F.col("_same"))).drop("_same")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"].to_pylist()
            repairs = [lightest_repair(c) for c in codes]
            columns = [*batch.columns, pa.array([cost for cost, _ in repairs], pa.int64()), pa.array([edits for _, edits in repairs], pa.string()),
                       pa.array([_steps(c, edits) for c, (_, edits) in zip(codes, repairs)], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cost", "audit", "steps"])

    found = found.mapInArrow(repair, with_fields(found.schema, "cost bigint, audit string, steps array<string>"))
    return found.select(F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps")


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, place, edit, role, text): the turns after the repairs of :func:`find_repairs`.

    Places rise within a conversation and have gaps where turns were deleted.
    """
    steps = repairs.select(F.col(conversation).alias("_conversation"), F.posexplode("steps").alias("_place", "step"))
    rows = _numbered(turns, conversation, turn, role, text)
    rows = rows.join(steps, F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("place") == F.col("_place")))
    edits = rows.select("conversation", "role", "text", "place", F.posexplode(F.regexp_extract_all("step", F.lit("(..)"))).alias("part", "edit"))
    kind, new = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
    names = F.create_map(*(F.lit(x) for item in ROLE_NAMES.items() for x in item))
    return edits.where(kind != "D").select(
        F.col("conversation").alias(conversation), F.struct("place", "part").alias("place"), kind.alias("edit"),
        F.when(kind == "K", F.col("role")).otherwise(names[new]).alias(role), F.when(kind == "I", "").otherwise(F.col("text")).alias(text))


def conversation_hashes(turns: DataFrame, conversation: str = "conv_id", place: str = "place", role: str = "role",
                        text: str = "text") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order, as (conversation, sha256).

    Turns pass one after the other in sorted tasks, so a long conversation is never held whole.
    """
    line = F.concat(role, F.lit(":"), text)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(place).alias("place"), line.alias("line"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for key, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if running is None or key != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256(value.encode())
                else:
                    running.update(b"\n" + value.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (batch.schema.field(0).type, pa.string()))], names=names)
                done = []
            kind = batch.schema.field(0).type
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=names)

    names = [conversation, "sha256"]
    schema = with_fields(rows.select(F.col("conversation").alias(conversation)).schema, "sha256 string")
    return rows.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """Faults, repair and the hash of the repaired text for every distinct key of ``conversations``.

    A conversation without any turn has no faults, no edits and the hash of an empty text.
    """
    repairs = find_repairs(turns, conversation, turn, role, text)
    hashes = conversation_hashes(repaired_turns(turns, repairs, conversation, turn, role, text), conversation, "place", role, text)
    keys = conversations.select(conversation).distinct()
    found = repairs.withColumnRenamed(conversation, "_found").drop("steps")
    hashes = hashes.withColumnRenamed(conversation, "_hashed")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (keys.join(found, F.col(conversation).eqNullSafe(F.col("_found")), "left")
            .join(hashes, F.col(conversation).eqNullSafe(F.col("_hashed")), "left")
            .select(conversation, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256")))
