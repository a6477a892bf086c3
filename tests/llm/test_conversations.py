"""Conversation repair against all possible repairs of small made-up conversations."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest

from tickframe.llm.conversations import repair_conversations, transcript_digests

SPACES = " \t\n\v\f\r"


def in_order(rows):
    """Turns sorted by turn (NULL first), role and digest; NULLs read as empty."""
    known = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(known, key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).hexdigest()))


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        plain = text.strip(SPACES)
        found.append("blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """(cost, audit, lines) by trying every edit at every turn."""

    @cache
    def best(i, state, inserts):
        options = [(0, "", ())] if i == len(rows) and state in "-a" else []
        turn = "assistant" if state == "u" else "user"
        if inserts < 3:
            cost, audit, lines = best(i, turn[0], inserts + 1)
            options.append((cost + 2, "I" + audit, (turn + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, state, 0)
            options.append((cost + 3, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                if role[:1] == turn[0] or role[:1] == "s" and state == "-":
                    cost, audit, lines = best(i + 1, role[0], 0)
                    options.append((cost + cut, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, turn[0], 0)
                options.append((cost + cut + 2, "R" + audit, (f"{turn}:{text}", *lines)))
        return min(options) if options else (10**9, "", ())

    return best(0, "-", 0)


@pytest.mark.parametrize("piece_rows", [3, 1 << 16])
def test_repairs_equal_trying_everything(spark, piece_rows):
    rng = random.Random(6)
    rows = []
    for conv_id in [*range(150), None]:
        for turn in range(rng.randrange(1, 12)):
            row = (conv_id, rng.choice([turn, turn, turn, turn + 3, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(["Yes.", "No! ", "cut", " ", None, f"Text {turn}?"]))
            rows += [row] * rng.choice([1, 1, 1, 2, 4])
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    report, repaired = repair_conversations(table, piece_rows)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert len(found) == 151
    for conv_id, own in found.items():
        ordered = in_order([r[1:] for r in rows if r[0] == conv_id])
        faults = faults_of(ordered)
        cost, audit, lines = cheapest(ordered, faults)
        counts = Counter(faults)
        turns = {turn for turn, _, _ in ordered if turn is not None}
        initials = [role[:1] for _, role, _ in ordered]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        assert tuple(own)[1:] == (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit)
        assert digests.get(conv_id, sha256().hexdigest()) == sha256("\n".join(lines).encode()).hexdigest()


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.count() == repaired.count() == transcript_digests(repaired).count() == 0
