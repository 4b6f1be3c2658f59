"""All conversations are made up for the tests."""

import heapq
import itertools
import random
import re
from hashlib import sha256

from seatwise.llm.conversation_repair import (audit_conversations, cheapest_audits, conversation_digests,
                                              repair_conversations)

SOUND = re.compile("(s?(ua)+)?")


def search(signature: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them in the order of cost, then alphabet."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, read, roles = heapq.heappop(queue)
        if read == len(signature) and SOUND.fullmatch(roles):
            return cost, edits
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", read, roles + role))
        if read < len(signature):
            turn = signature[read]
            heapq.heappush(queue, (cost + 4, edits + "D", read + 1, roles))
            if turn != "d":
                extra = 3 * turn.isupper()
                heapq.heappush(queue, (cost + extra, edits + "K", read + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", read + 1, roles + role))


def test_audits_equal_a_full_search():
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaxSUAd", repeat=n)]
    signatures += ["".join(random.Random(i).choices("suaxUAd", k=6)) for i in range(60)]
    backwards = sorted(s[::-1] for s in signatures)
    for found, signature in zip(cheapest_audits(iter(backwards)), backwards, strict=True):
        assert found == search(signature[::-1]), signature[::-1]


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation, worked out turn by turn."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, signature, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        signature += "d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    roles = [role[:1] for _, _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    known = [t for is_known, t, _, _ in turns if is_known]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    cost, edits = search(signature)
    lines, rest = [], iter(turns)
    for edit in edits:
        expected = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit == "I":
            lines.append(expected + ":")
            continue
        _, _, role, text = next(rest)
        if edit != "D":
            lines.append(f"{expected if edit == 'R' else role}:{text}")
    return gaps, *faults.values(), illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest() if lines else None


def test_tables_equal_turn_by_turn_repair(spark):
    rng, rows = random.Random(7), []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No?", "Well", "", " \n", None, "é! ", "Long. " * 200]), "other"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = audit_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair_conversations(turns, audits)).collect()}
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id))
             for r in audits.collect()}
    for conv in range(150):
        assert found[conv] == plain_repair([r[1:4] for r in rows if r[0] == conv]), conv


def test_long_and_repeated_conversations(spark):
    """One conversation of 20,000 turns, and 3,000 conversations that read the same."""
    rows = [(0, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(20_000)]
    rows += [(c, t, ("user", "assistant")[t], "Same.") for c in range(1, 3001) for t in range(2)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = {r.conv_id: (r.cost, r.audit) for r in audit_conversations(turns).collect()}
    assert audits[0] == (0, "K" * 20_000) and len(audits) == 3001
    assert {v for k, v in audits.items() if k} == {(0, "KK")}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = audit_conversations(turns)
    assert audits.count() == 0 and repair_conversations(turns, audits).count() == 0
