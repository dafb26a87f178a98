"""Repair of conversations against a search of all edits. All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from hazecast.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, letter string, audit string"


def plain_repair(word):
    """Every sequence of edits up to five insertions, cheapest first, until one gives a sound conversation."""
    tries = []
    for inserted in range(5):
        for edits in set(product("KRDI", repeat=len(word) + inserted)):
            if edits.count("I") != inserted:
                continue
            cost, roles, left = 0, [], list(word)
            for edit in edits:
                role, fault = (None, None) if edit == "I" else divmod(C.LETTERS.index(left.pop(0)), 4)
                if edit in "KR" and fault in (C.BLANK, C.DUPLICATE):
                    break
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (edit in "KR" and fault == C.TRUNCATED)
                roles += [] if edit == "D" else [C.ROLES[role]] if edit == "K" else ["ua"]
            else:
                tries.append((cost, "".join(edits), roles))
    return next(x[:2] for x in sorted(tries) if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in product(*x[2])))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_repair_equals_a_search_of_all_edits(length):
    every = ["".join(x) for x in product(C.LETTERS, repeat=length)]
    for word in every if length < 2 else random.Random(length).sample(every, 60 if length < 3 else 25):
        assert C.cheapest_repair(word) == plain_repair(word), word


def test_few_nodes_serve_all_conversations():
    draw = random.Random(7)
    for _ in range(3000):
        C.cheapest_repair("".join(draw.choices(C.LETTERS, k=draw.randrange(40))))
    assert C._node.cache_info().currsize < 600
    assert len(C.cheapest_repair("ei" * 200_000)[1]) == 400_000


def plain_report(rows):
    """Letters, gaps and repaired lines of one conversation whose turn numbers differ."""
    seen, word = set(), ""
    for _, role, text in rows:
        ends = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = C.BLANK if not ends else C.DUPLICATE if (role, text) in seen else C.SOUND if ends[-1] in ".!?" else C.TRUNCATED
        seen.add((role, text))
        word += C.LETTERS[4 * (("sua".find(role[0]) if role else -1) % 4) + fault]
    cost, audit = C.cheapest_repair(word)
    lines, left = [], list(rows)
    for edit in audit:
        row = None if edit == "I" else left.pop(0)
        if edit != "D":
            due = "assistant" if lines and lines[-1].startswith("user") else "user"
            lines.append(f"{row[1] if edit == 'K' else due}:{row[2] if row else ''}")
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_equals_a_plain_version(spark):
    draw, rows = random.Random(5), []
    texts = ["Fine.", "Cut off", "", " \t\n", None, "Done! \n", "Été?", "x" * 4000 + "."]
    for conversation in [*range(40), None]:
        for turn in draw.sample([None, *range(12)], draw.randrange(1, 9)):
            rows.append((conversation, turn, draw.choice(["system", "user", "assistant", "user", "assistant", None, "tool", ""]), draw.choice(texts), "l", "a"))
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    more = spark.createDataFrame([(99,), (99,), (1,)], "conv_id long")
    found = {x.conv_id: x for x in C.repair_report(table, more).collect()}
    assert set(found) == {*(x[0] for x in rows), 99}
    for conversation in {x[0] for x in rows}:
        own = sorted((x[1:4] for x in rows if x[0] == conversation), key=lambda x: (x[0] is not None, x[0]))
        got = found[conversation]
        assert (got.cost, got.audit, got.repaired_sha256) == plain_report(own), own
        turns = [x[0] for x in own if x[0] is not None]
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert got.blank == sum(not (x[2] or "").strip() for x in own)
        initials = [(x[1] or "-")[0] for x in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_are_in_order(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 3, "user", "Why?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = C.repair_audits(table)
    assert [(x.gaps, x.duplicate, x.cost, x.audit) for x in audits.collect()] == [(1, 1, 7, "RKDKI")]
    assert [tuple(x)[1:] for x in C.repaired_turns(table, audits).collect()] == [
        (0, "R", "user", "Hello."), (1, "K", "assistant", "Yes."), (2, "K", "user", "Why?"), (3, "I", "assistant", "")]
    assert C.repair_report(table.limit(0)).collect() == []
