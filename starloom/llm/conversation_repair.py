"""Repair of conversations: the cheapest edits after which roles alternate and no message is broken.

A repaired conversation is empty, or turns of user and assistant, with at most
one system message before them. Blank and repeated messages must go; others
may stay, change role or go, and empty messages may be put in anywhere.

The cheapest edits come from a shortest path through four states (nothing yet,
after system, after user, after assistant). A message is a matrix of costs
between them in min-plus arithmetic, where matrices of neighbours multiply to
one. Equal consecutive messages form runs, and a run's matrix comes from
cached binary powers. Conversations are cut into blocks of rows, so one of any
length is worked on by many tasks: first each block's matrix, then the costs
that lie ahead of each block, then the edits of each block's own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.order import placed
from starloom.sources.tables import stored

# Costs of the edits. A truncated message that is not deleted costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# Rows of one block.
BLOCK_ROWS = 4096

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. A
# conversation may end in 0 or 3. In each state one role can be put in next.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
AT_END = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 60

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]
SAME: Matrix = tuple(tuple(0 if s == e else FAR for e in range(4)) for s in range(4))

# A message's symbol: "x" if it must go, else the initial of its role, upper case if truncated.
MUST_GO = "x"
SPACES = " \t\n\x0b\x0c\r"


def _kept(symbol: str, state: int) -> tuple[int | None, int]:
    """State after keeping a message as it is, None if that is not allowed, and the cost."""
    after = AFTER.get(symbol.lower())
    return (after[state] if after else None), TRUNCATED if symbol.isupper() else 0


@cache
def _row(symbol: str) -> Matrix:
    """Costs between the states before and after one message, with what is put in before it."""
    plain = [[FAR] * 4 for _ in range(4)]
    for s in range(4):
        plain[s][s] = DELETE
        if symbol != MUST_GO:
            after, cost = _kept(symbol, s)
            rerole = NEXT_STATE[s]
            plain[s][rerole] = min(plain[s][rerole], cost + REROLE)
            if after is not None:
                plain[s][after] = min(plain[s][after], cost)
    out = []
    for s in range(4):
        once = NEXT_STATE[s]
        twice = NEXT_STATE[once]
        rows = zip(plain[s], plain[once], plain[twice])
        out.append(tuple(min(a, INSERT + b, 2 * INSERT + c) for a, b, c in rows))
    return tuple(out)


def _times(left: Matrix, right: Matrix) -> Matrix:
    columns = list(zip(*right))
    return tuple(tuple(min(FAR, *map(sum, zip(row, c))) for c in columns) for row in left)


@cache
def _doubled(symbol: str, k: int) -> Matrix:
    """The matrix of ``2 ** k`` equal messages."""
    return _times(_doubled(symbol, k - 1), _doubled(symbol, k - 1)) if k else _row(symbol)


def _ahead(matrix: Matrix, costs: Costs) -> Costs:
    """Costs to the end from the states before, given those from the states after."""
    return tuple(min(map(sum, zip(row, costs))) for row in matrix)


def _runs(symbols: list[str]) -> list[tuple[str, int]]:
    """Equal consecutive symbols and their number."""
    return [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]


def _powers(symbol: str, n: int) -> Iterator[Matrix]:
    """Cached matrices whose product is that of ``n`` equal messages; they may be taken in any order."""
    return (_doubled(symbol, k) for k in range(n.bit_length()) if n >> k & 1)


def _conversations(ids: list) -> list[tuple[int, int]]:
    """Begin and end of each conversation among the rows of a block."""
    edges = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
    return list(zip(edges, edges[1:]))


PIECES = "block long, conv_id long, matrix array<array<long>>"


def _outer_pieces(rows: pa.Table) -> pa.Table:
    """Matrices of a block's first and last conversation, which may go on in other blocks."""
    rows = rows.sort_by("place")
    ids, symbols = rows.column("conv_id").to_pylist(), rows.column("symbol").to_pylist()
    spans = _conversations(ids)
    pieces = []
    for b, e in {spans[0], spans[-1]}:
        powers = (m for symbol, n in _runs(symbols[b:e]) for m in _powers(symbol, n))
        pieces.append({"block": rows.column("block")[0].as_py(), "conv_id": ids[b], "matrix": reduce(_times, powers, SAME)})
    schema = pa.schema([("block", pa.int64()), ("conv_id", pa.int64()), ("matrix", pa.list_(pa.list_(pa.int64())))])
    return pa.Table.from_pylist(pieces, schema)


def _costs_ahead(pieces: pa.Table) -> pa.Table:
    """For one conversation's blocks, the costs ahead of each but the last, and whether it began before."""
    rows = pieces.sort_by([("block", "descending")]).to_pylist()
    costs, out = AT_END, []
    for k, piece in enumerate(rows):
        out.append({"block": piece["block"], "ahead": costs if k else None, "continued": k + 1 < len(rows)})
        costs = _ahead(piece["matrix"], costs)
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("ahead", pa.list_(pa.int64())), ("continued", pa.bool_())]))


class Edit(NamedTuple):
    """Edits of one message, roles put in before it, its new role (empty: the old one, None: gone), the state after it."""

    letters: str
    before: list[str]
    role: str | None
    state: int


def _edit(symbol: str, state: int, here: Costs, after: Costs) -> Edit:
    """The ASCII-least of the cheapest edits, given the costs to the end from before and after the message."""
    letters, before = "", []
    while here[state] != DELETE + after[state]:
        if here[state] == INSERT + here[NEXT_STATE[state]]:
            letters += "I"
            before.append(NEXT_ROLE[state])
            state = NEXT_STATE[state]
            continue
        kept, cost = _kept(symbol, state)
        if kept is not None and here[state] == cost + after[kept]:
            return Edit(letters + "K", before, "", kept)
        return Edit(letters + "R", before, NEXT_ROLE[state], NEXT_STATE[state])
    return Edit(letters + "D", before, None, state)


def _walk(symbols: list[str], state: int, ahead: Costs) -> Iterator[Edit]:
    """The cheapest edits of consecutive messages from ``state`` on, given the costs ahead of the last."""
    runs = _runs(symbols)
    ends = [ahead]
    for symbol, n in reversed(runs):
        ends.append(reduce(lambda costs, m: _ahead(m, costs), _powers(symbol, n), ends[-1]))
    for (symbol, n), end in zip(runs, reversed(ends[:-1])):
        costs = [end]
        for _ in range(n):
            costs.append(_ahead(_row(symbol), costs[-1]))
        while len(costs) > 1:
            here = costs.pop()
            edit = _edit(symbol, state, here, costs[-1])
            state = edit.state
            yield edit


EDITED = [
    ("edits", pa.string()), ("before", pa.list_(pa.string())), ("new_role", pa.string()), ("after", pa.list_(pa.string())),
    ("state", pa.int64()), ("entry", pa.int64()), ("open", pa.bool_()),
]


def _edited(rows: pa.Table, outer: pa.Table) -> pa.Table:
    """A block's rows with their edits. A conversation begun in an earlier block is walked from every state.

    Identical copies of a message must go, whatever happens to the first.
    """
    rows = rows.sort_by("place")
    ids, symbols, copies = (rows.column(c).to_pylist() for c in ("conv_id", "symbol", "copies"))
    known = outer.to_pylist()
    ahead = next((tuple(p["ahead"]) for p in known if p["ahead"]), None)
    continued = any(p["continued"] for p in known)
    at, edits = [], []
    for b, e in _conversations(ids):
        is_open = ahead is not None and e == len(ids)
        for entry in range(4) if continued and b == 0 else [None]:
            for k, edit in enumerate(_walk(symbols[b:e], entry or 0, ahead if is_open else AT_END), b):
                letters, after, state, end = edit.letters + "D" * (copies[k] - 1), [], edit.state, k + 1 == e
                while end and not is_open and AT_END[state]:
                    letters += "I"
                    after.append(NEXT_ROLE[state])
                    state = NEXT_STATE[state]
                at.append(k)
                edits.append((letters, edit.before, edit.role, after, state, entry, is_open and end))
    taken = rows.take(pa.array(at, pa.int64()))
    for (name, kind), values in zip(EDITED, zip(*edits)):
        taken = taken.append_column(name, pa.array(values, kind))
    return taken


def _entries(exits: pa.Table) -> pa.Table:
    """The state in which each later block of one conversation begins, from the ends of the blocks before."""
    ends = {(r["block"], r["entry"]): r["state"] for r in exits.to_pylist()}
    blocks = sorted({block for block, _ in ends})
    state, out = None, []
    for block in blocks:
        state = ends[block, state]
        out.append({"block": block + 1, "_entry": state})
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("_entry", pa.int64())]))


def _keys() -> list[Column]:
    """What tells the messages of a table apart; NULL turns come first, NULL roles and texts are empty."""
    return [
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn_key"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"),
    ]


def message_faults(messages: DataFrame) -> DataFrame:
    """One row for each distinct message of a conversation: its ``fault``, ``symbol``, ``copies`` and ``place``.

    Messages go by turn, NULL first, and within a turn by role and text, so
    that equal ones are neighbours. The first fault counts: ``blank``,
    ``duplicate`` (role and text stand earlier in the conversation) or
    ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    ended = F.substring(text, -1, 1).isin(".", "!", "?")
    fault = F.when(text == "", "blank").when(~ended, "truncated").otherwise("").alias("fault")
    keys = ["conv_id", "turn_key", "role", "digest"]
    distinct = messages.select(*_keys(), fault).groupBy(*keys, "fault").agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min("turn_key").alias("turn_key"))
    firsts = first.select(*[F.col(c).alias(f"_{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    joined = distinct.join(firsts, same, "left")
    repeated = (F.col("fault") != "blank") & F.col("_digest").isNull()
    faulty = joined.withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    rows = faulty.select(*keys, "fault", "copies", symbol.alias("symbol"))
    return placed(rows, "message-faults", *keys).withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """The rows of ``message_faults`` with the cheapest ``edits`` of each, as initials of Delete, Insert, Keep, Rerole.

    ``before`` and ``after`` list the roles of empty messages put in around
    the message; ``new_role`` is NULL if it goes, and empty if it keeps its role.
    """
    pieces = faults.select("block", "place", "conv_id", "symbol").groupBy("block").applyInArrow(_outer_pieces, PIECES)
    outer = pieces.groupBy("conv_id").applyInArrow(_costs_ahead, "block long, ahead array<long>, continued boolean")
    ahead = outer.where(F.col("ahead").isNotNull() | F.col("continued"))
    schema = (
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.schema.fields)
        + ", edits string, before array<string>, new_role string, after array<string>, state long, entry long, open boolean"
    )
    edited = stored(faults.groupBy("block").cogroup(ahead.groupBy("block")).applyInArrow(_edited, schema), "message-edits")
    exits = edited.where("open").select("conv_id", "block", "entry", "state")
    entries = exits.groupBy("conv_id").applyInArrow(_entries, "block long, _entry long")
    chosen = edited.join(entries, "block", "left").where(F.col("entry").isNull() | (F.col("entry") == F.col("_entry")))
    return chosen.drop("state", "entry", "open", "_entry", "block", "symbol")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Each distinct message in order, with its ``fault``, its ``edits`` and the messages that now stand in its ``place``.

    ``repaired`` is an array of role and text: what is put in before the
    message, the message itself unless it goes, and what the conversation
    lacks after its last one. Exploding it gives the repaired conversations.
    An empty table gives no rows.
    """
    plan = plan_repairs(message_faults(messages))
    keys = ["conv_id", "turn_key", "role", "digest"]
    texts = messages.select(*_keys(), F.coalesce("text", F.lit("")).alias("text")).groupBy(*keys).agg(F.first("text").alias("text"))
    texts = texts.select(*[F.col(c).alias(f"_{c}") for c in keys], "text")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    joined = plan.join(texts, [*same, F.col("new_role").isNotNull()], "left")

    def put_in(roles: str) -> Column:
        return F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))

    role = F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role"))
    own = F.filter(F.array(F.struct(role.alias("role"), F.col("text").alias("text"))), lambda m: m["role"].isNotNull())
    turn = F.when(F.col("turn_key") > -(2**63), F.col("turn_key")).alias("turn")
    repaired = F.concat(put_in("before"), own, put_in("after")).alias("repaired")
    return joined.select("conv_id", "place", turn, "role", "copies", "fault", "edits", repaired)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEGAL = {"su", "ua", "au"}


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a stream in order; texts pass through the digest and are not kept."""
    names = ["conv_id", "turn", "initial", "copies", "fault", "edits", "lines"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
    out = []
    for conv_id, messages in groupby(rows, key=itemgetter(0)):
        count = dict.fromkeys(COUNTS, 0)
        audit, digest, any_line = [], sha256(), False
        turn_before = initial_before = None
        for _, turn, initial, copies, fault, edits, lines in messages:
            if turn is not None:
                if turn_before is not None and turn != turn_before:
                    count["gaps"] += turn - turn_before - 1
                turn_before = turn
            if fault == "blank":
                count["blank"] += copies
            else:
                count["duplicate"] += copies - 1
                if fault:
                    count[fault] += 1
            if initial_before is not None and initial_before + initial not in LEGAL:
                count["illegal"] += 1
            count["illegal"] += copies - 1
            initial_before = initial
            stays = "K" in edits or "R" in edits
            count["cost"] += DELETE * edits.count("D") + INSERT * edits.count("I") + REROLE * edits.count("R")
            count["cost"] += TRUNCATED * (stays and fault == "truncated")
            audit.append(edits)
            if lines is not None:
                digest.update(("\n" * any_line + lines).encode())
                any_line = True
        out.append({"conv_id": conv_id, **count, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
        if len(out) == 4096:
            yield pa.RecordBatch.from_pylist(out, _REPORT_SCHEMA)
            out = []
    yield pa.RecordBatch.from_pylist(out, _REPORT_SCHEMA)


_REPORT_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_report(repairs: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of each conversation named in ``conversations.conv_id``.

    ``repairs`` is the result of ``repair_conversations``. ``gaps`` counts the
    turns missing between the first and the last, ``illegal`` the neighbours
    whose roles do not follow each other, ``audit`` joins the edits, and the
    digest is SHA-256 of the repaired ``role:text`` lines. A conversation
    without messages has zeros, an empty audit and the digest of nothing.
    """
    lines = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    joined = F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("lines")
    initial = F.substring("role", 1, 1).alias("initial")
    ordered = (
        repairs.select("conv_id", "place", "turn", initial, "copies", "fault", "edits", joined)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
    )
    reports = ordered.mapInArrow(_reports, REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    all_ids = ids.join(reports, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    nothing = {**dict.fromkeys(COUNTS, F.lit(0)), "audit": F.lit(""), "repaired_sha256": F.lit(sha256().hexdigest())}
    return all_ids.select(F.col("_id").alias("conv_id"), *[F.coalesce(c, v).alias(c) for c, v in nothing.items()])
