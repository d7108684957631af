"""Conversation repair against an exhaustive search on small made-up conversations with odd rows."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import md5, sha256

import pytest

from starloom.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, copies string"
GOAL = re.compile("(s?(ua)+)?")


def _conversations() -> list[tuple]:
    """Made-up chat turns: most are short, two are long, roles and texts are often wrong on purpose."""
    pick = random.Random(11)
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(pick.choice([1, 2, 3, 4, 5, 6, 40 if conv_id in (7, 8) else 3])):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = pick.choice([f"Message {turn}.", f"Really {turn}? ", "Yes!", "cut off", "", " \n", None, "é…"])
            place = pick.choice([turn, turn, turn, 2 * turn + 1, None])
            rows += [(conv_id, place, role, text, "extra")] * pick.choice([1, 1, 1, 1, 2, 3])
    return rows


def _state(roles: str) -> str | None:
    """The roles so far as far as the rest depends on them; None if nothing legal can follow."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return None
    return roles if roles in ("", "s") else roles[-1]


def _search(messages: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least cost, then least audit, over all edits with at most three messages put in at one place."""

    @cache
    def best(k: int, state: str, put_in: int):
        options = []
        if k == len(messages) and state in ("", "a"):
            options.append((0, "", ()))
        moves = []
        if put_in < 3:
            moves += [(2, "I", r, f"{r}:", k) for r in ("user", "assistant")]
        if k < len(messages):
            role, text, fault = messages[k]
            moves.append((3, "D", "", None, k + 1))
            if fault not in ("blank", "duplicate"):
                worse = fault == "truncated"
                moves.append((worse, "K", role or "?", f"{role}:{text}", k + 1))
                moves += [(2 + worse, "R", r, f"{r}:{text}", k + 1) for r in ("user", "assistant")]
        for cost, letter, role, line, then in moves:
            before = {"u": "u", "a": "ua"}.get(state, state)
            after = _state(before + role[:1])
            if after is not None:
                rest = best(then, after, put_in + 1 if letter == "I" else 0)
                if rest:
                    options.append((cost + rest[0], letter + rest[1], (() if line is None else (line,)) + rest[2]))
        return min(options, default=None)

    return best(0, "", 0)


def _expected(rows: list[tuple]) -> dict:
    out = {}
    for conv_id in {r[0] for r in rows}:
        own = [(t, r or "", x or "") for c, t, r, x, _ in rows if c == conv_id]
        own.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], md5(m[2].encode()).hexdigest()))
        seen, messages = set(), []
        for _, role, text in own:
            kept = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated"
            seen.add((role, text))
            messages.append((role, text, fault))
        cost, audit, lines = _search(tuple(messages))
        turns = {t for t, *_ in own if t is not None}
        faults = [f for *_, f in messages]
        initials = [r[:1] for r, *_ in messages]
        out[conv_id] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, sha256("\n".join(lines).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("block_rows", [conversation_repair.BLOCK_ROWS, 5])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    rows = _conversations()
    messages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(999,)], "conv_id long")
    repairs = conversation_repair.repair_conversations(messages)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(repairs, ids).collect()}
    want = _expected(rows) | {999: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())}
    assert got == want


def test_repaired_roles_alternate(spark):
    rows = spark.createDataFrame(_conversations(), SCHEMA)
    found = conversation_repair.repair_conversations(rows).orderBy("place").collect()
    for conv_id in {r.conv_id for r in found}:
        roles = "".join(m.role[0] for r in found if r.conv_id == conv_id for m in r.repaired)
        assert GOAL.fullmatch(roles), (conv_id, roles)


def test_runs_of_equal_messages_use_matrix_powers():
    costs = conversation_repair.AT_END
    for n in range(1, 40):
        costs = conversation_repair._ahead(conversation_repair._row("u"), costs)
        at_once = conversation_repair.AT_END
        for matrix in conversation_repair._powers("u", n):
            at_once = conversation_repair._ahead(matrix, at_once)
        assert at_once == costs


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    repairs = conversation_repair.repair_conversations(nothing)
    assert repairs.count() == 0
    assert conversation_repair.repair_report(repairs, nothing).count() == 0
