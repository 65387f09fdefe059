"""Conversation repair against a search that tries every edit. The turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from platewise.llm import conversation_repair
from platewise.llm.conversation_repair import block_audits, cheapest_audit, join_audits, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place long, audit string"
SEEN = re.compile(r"[^\x20\x09-\x0D]")


def _cheapest(rows, truncated, gone):
    """Least (cost, audit, output roles) by relaxing (rows used, output state) until nothing changes."""
    best, todo = {(0, ""): (0, "", [])}, [(0, "")]
    while todo:
        i, last = todo.pop()
        cost, audit, out = best[i, last]
        follow = "assistant" if last == "u" else "user"
        moves = [(2, "I", follow, i)]
        if i < len(rows):
            moves.append((3, "D", None, i + 1))
            if not gone[i]:
                moves.append((2 + truncated[i], "R", follow, i + 1))
                if rows[i][:1] == follow[0] or (rows[i][:1] == "s" and last == ""):
                    moves.append((truncated[i], "K", rows[i], i + 1))
        for price, letter, role, at in moves:
            key, found = (at, role[0] if role else last), (cost + price, audit + letter, out + [(role, i if letter != "I" else None)] * (letter != "D"))
            if key not in best or found[:2] < best[key][:2]:
                best[key] = found
                todo.append(key)
    return min(best[len(rows), s] for s in ("", "a") if (len(rows), s) in best)


def _plain(rows):
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        letters = SEEN.findall(text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [t for known, t, _, _ in rows if known]
    roles = [r for _, _, r, _ in rows]
    cost, audit, out = _cheapest(roles, [f == "truncated" for f in faults], [f in ("blank", "duplicate") for f in faults])
    text = "\n".join(f"{role}:{rows[i][3] if i is not None else ''}" for role, i in out)
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


def _rows():
    random.seed(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é 🙂.", "a\nb.\n"]
    rows = [(c if c else None, random.choice([None, *range(9)]), random.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]),
             random.choice(texts), 3, "clash") for c in range(60) for _ in range(c % 11)]
    return rows + rows[:7] + [(99, t, ("user", "assistant")[t % 2], f"Turn {t}.", None, None) for t in range(40)]


@pytest.mark.parametrize("block", [256, 3])
def test_repair_equals_a_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = _rows()
    groups = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        groups[conv_id].append((turn, role, text))
    ids = spark.createDataFrame([(i,) for i in [*groups, 1000]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    assert got.pop(1000) == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert got == {i: _plain(g) for i, g in groups.items()}


def test_repaired_turns_follow_the_pattern(spark):
    turns, audits = repair(spark.createDataFrame(_rows(), SCHEMA))
    found = defaultdict(list)
    for r in turns.collect():
        found[r.conv_id].append((r.place, r.role[0]))
    for r in audits.collect():
        places, initials = zip(*sorted(found[r.conv_id])) if found[r.conv_id] else ((), ())
        assert places == tuple(range(len(places))) and re.fullmatch("(s?(ua)+)?", "".join(initials))
        assert len(places) == len(r.audit) - r.audit.count("D")


def test_an_empty_table_gives_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).count() == 0 and repair(empty)[0].count() == 0


def test_blocks_join_to_the_cheapest_whole():
    random.seed(2)
    for _ in range(500):
        rows = "".join(random.choice("suaxSUAXd") for _ in range(random.randint(1, 12)))
        blocks = [rows[i : i + 4] for i in range(0, len(rows), 4)]
        parts = [block_audits(b, k == 0, k == len(blocks) - 1) for k, b in enumerate(blocks)]
        assert join_audits(parts) == cheapest_audit(rows, 0, (0, 3))
