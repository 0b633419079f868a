"""Repair conversations whose turns are out of order by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns are kept, given another role, deleted or
inserted at the lowest total cost.

A turn matters to the repair only by its role and fault, so a conversation is
a short list of runs of equal symbols.  The cost of going from one state of the
grammar to another across a turn is a small min-plus matrix, and a run of any
length is crossed with that matrix's cached powers of two.  The edits are then
unrolled block by block.  Turns pass through twice in one sorted stream, first
as symbols and then with their texts, so no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firecell.llm.rows import read_rows, write_rows
from firecell.llm.session import prepare

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
# What was said last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND_END = (NOTHING, ASSISTANT)
FOLLOWS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# Turns whose edits are unrolled at a time.
BLOCK = 1024
NEVER = float("inf")

Costs = tuple[float, ...]
EDITED = ("conv_id bigint, turn bigint, role string, text string, old_role string, fault string, edit string, cost int")
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")


def _spoken(state: int) -> int:
    """The state after the only user or assistant turn that may come next."""
    return ASSISTANT if state == USER else USER


def _with_inserts(costs: Iterable[float]) -> Costs:
    """Costs from each state when turns may be inserted first."""
    best = list(costs)
    for _ in STATES:
        best = [min(best[s], INSERT + best[_spoken(s)]) for s in STATES]
    return tuple(best)


AT_END = _with_inserts(0 if s in SOUND_END else NEVER for s in STATES)


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order: letter, cost, next state.

    A symbol is the role's initial and the fault's: ``-`` for none, ``t`` for
    truncated, ``x`` for a turn that must go.
    """
    role, fault = symbol
    yield "D", DELETE, state
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        if (role, state) in FOLLOWS:
            yield "K", extra, FOLLOWS[role, state]
        yield "R", extra + REROLE, _spoken(state)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Costs between states across ``2**k`` turns of one symbol."""
    if k == 0:
        columns = [_with_inserts(min((c for _, c, t in _edits(symbol, s) if t == to), default=NEVER) for s in STATES) for to in STATES]
        return tuple(zip(*columns))
    half = _power(symbol, k - 1)
    return tuple(tuple(min(half[s][m] + half[m][t] for m in STATES) for t in STATES) for s in STATES)


def _before(symbol: str, n: int, after: Costs) -> Costs:
    """Costs to go from before ``n`` turns of one symbol, given those after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(row[t] + after[t] for t in STATES) for row in _power(symbol, k))
    return after


def cheapest_edits(runs: list[tuple[str, int]]) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits of a conversation given as runs of ``(symbol, turns)``.

    Yields letter, cost and state after each edit: K keeps a turn, R gives it
    another role, D deletes it, I inserts one before it.  Of equally cheap
    edits, the alphabetically first sequence is taken.
    """
    ends = [AT_END]
    for symbol, n in reversed(runs):
        ends.append(_before(symbol, n, ends[-1]))
    state = NOTHING
    ends.pop()
    for symbol, n in runs:
        end = ends.pop()
        while n:
            size = min(n, BLOCK)
            n -= size
            costs = [_before(symbol, n, end)]
            for _ in range(size):
                costs.append(_before(symbol, 1, costs[-1]))
            now = costs.pop()
            while costs:
                after = costs.pop()
                while True:
                    choices = [(letter, c, t) for letter, c, t in _edits(symbol, state) if c + after[t] == now[state]]
                    inserted = _spoken(state)
                    if INSERT + now[inserted] == now[state]:
                        choices.append(("I", INSERT, inserted))
                    letter, cost, state = min(choices)
                    yield letter, cost, state
                    if letter != "I":
                        break
                now = after
    while AT_END[state]:
        state = _spoken(state)
        yield "I", INSERT, state


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited() -> Iterator[tuple]:
        for conv_id, rows in groupby(read_rows(batches), key=lambda r: r.conv_id):
            passes = groupby(rows, key=lambda r: r.with_text)
            runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(r.symbol for r in next(passes)[1])]
            edits = cheapest_edits(runs)
            for row in next(passes)[1]:
                for letter, cost, state in edits:
                    if letter != "I":
                        break
                    yield conv_id, None, ROLE_OF[state], "", None, None, "I", cost
                role = ROLE_OF[state] if letter == "R" else row.role
                yield conv_id, row.turn, role, row.text, row.role, row.fault, letter, cost
            for _, cost, state in edits:
                yield conv_id, None, ROLE_OF[state], "", None, None, "I", cost

    yield from write_rows(edited(), EDITED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit every conversation into a sound one at the lowest cost.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn`` (null first), then role and text; null roles and texts are empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.  A
    role counts by its first letter.  A turn's fault is the first that holds:
    ``blank``, ``duplicate`` (its role and text came earlier), ``truncated``
    (it does not end in ``.``, ``!`` or ``?``).  Blank and duplicate turns must
    go; a truncated one may stay at extra cost.

    Returns a row per turn and per inserted turn: ``role`` after the repair,
    ``old_role`` (null if inserted), ``fault``, ``edit`` (K, R, D or I) and
    ``cost``.  The repaired conversation is the rows whose edit is not D.
    Rows of a conversation follow one another, in order, in one partition.
    """
    prepare(turns.sparkSession)
    rows = (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .where("conv_id IS NOT NULL").withColumn("content", F.sha2(F.concat("role", F.lit("\n"), "text"), 256))
            .repartition("conv_id"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn"))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", "blank").when(copy > 1, "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                      F.when(F.col("fault").isNull(), "-").when(F.col("fault") == "truncated", "t").otherwise("x"))
    marked = rows.withColumn("place", place).withColumn("fault", fault).withColumn("symbol", symbol)
    passes = marked.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "with_text", "place", "turn", "role", F.when(F.col("with_text"), F.col("text")).alias("text"), "fault", "symbol")
    return passes.sortWithinPartitions("conv_id", "with_text", "place").mapInArrow(_repair, EDITED)


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for conv_id, rows in groupby(read_rows(batches), key=lambda r: r.conv_id):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            first = last = before = None
            distinct = illegal = cost = 0
            audit, digest, kept = [], hashlib.sha256(), False
            for row in rows:
                cost += row.cost
                audit.append(row.edit)
                if row.edit != "D":
                    digest.update(b"\n" * kept + f"{row.role}:{row.text}".encode())
                    kept = True
                if row.edit == "I":
                    continue
                if row.fault:
                    faults[row.fault] += 1
                initial = row.old_role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if row.turn is not None and row.turn != last:
                    distinct += 1
                    last = row.turn
                    first = last if first is None else first
            gaps = last - first + 1 - distinct if distinct else 0
            yield (conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())

    yield from write_rows(reports(), REPORT)


def repair_report(edited: DataFrame) -> DataFrame:
    """One row per conversation on what ``repair_conversations`` found and did.

    ``edited`` is that function's result as it is, or sorted so that each
    conversation's rows follow one another in order in one partition.  Returns
    ``gaps`` (turn numbers missing between the first and the last), turns per
    fault, ``illegal`` (neighbouring roles that may not follow one another),
    the total ``cost``, ``audit`` (all edits' letters) and ``repaired_sha256``
    of the repaired turns as lines of ``role:text``.
    """
    return edited.mapInArrow(_report, REPORT)
