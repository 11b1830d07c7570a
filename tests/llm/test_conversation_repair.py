"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from billwise.llm.conversation_repair import EndingTree, find_faults, plan_repairs, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def brute_force(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits of (role, text, fault) turns by trying them in order of cost, then of letters."""
    queue = [(0, "", 0, ())]
    best = None
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        if best is not None and cost > best[0]:
            break
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if at == len(turns) and SOUND.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, list(kept))
        if audit.endswith("III") or not any(SOUND.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*kept, (other, text))))
    return best


def expected(rows: list[tuple]) -> tuple:
    """The report on one conversation of (turn, role, text) rows, worked out turn by turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, kept = brute_force(turns)
    pairs = [a[:1] + b[:1] for (a, _, _), (b, _, _) in zip(turns, turns[1:])]
    faults = [fault for _, _, fault in turns]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def test_report_equals_trying_all_edits(spark):
    rng = random.Random(4)
    # Made-up turns: blanks, unfinished sentences, repeats, unknown roles and NULLs on purpose.
    texts = ["Yes.", "No!", "Why?", "and then", " \t\n", None, "", "é. ", " "]
    roles = ["user", "assistant", "system", "tool", None, "", "User"]
    conversations = {c: [(rng.choice([None, 0, 1, 2, 3, 7, -2]), rng.choice(roles[:2] if c % 2 else roles), rng.choice(texts))
                         for _ in range(rng.randint(1, 5))] for c in range(120)}
    conversations[None] = [(1, "user", "Lost."), (1, "user", "Lost."), (1, "user", "Lost.")]
    conversations[500] = [(0, "system", "Be kind.")]
    rows = [(c, *t, "kept out") for c, turns in conversations.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    got = {r[0]: tuple(r)[1:] for r in repair_report(table).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}
    assert repair_report(table.limit(0)).count() == 0


def test_repaired_turns_are_in_order(spark):
    turns = [("a", 3, "assistant", "Fine."), ("a", 1, "system", "Hi."), ("a", 9, "assistant", "Bye."), ("b", 1, "user", "Why?")]
    faults = find_faults(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string"))
    repaired = repaired_turns(faults, plan_repairs(faults)).collect()
    assert sorted(map(tuple, repaired)) == [
        ("a", 0, "system", "Hi."), ("a", 1, "user", "Fine."), ("a", 2, "assistant", "Bye."),
        ("b", 0, "user", "Why?"), ("b", 1, "assistant", "")]


def test_shared_endings_do_not_change_an_audit():
    rng = random.Random(2)
    signatures = sorted({"".join(rng.choices("suaoSUAOx", k=rng.randint(0, 9))) for _ in range(3000)})
    tree = EndingTree()
    assert [tree.audit(s) for s in signatures] == [EndingTree().audit(s) for s in signatures]


def test_one_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    row = repair_report(turns).first()
    assert (row["cost"], row["illegal"], row["audit"]) == (0, 0, "K" * 60_000)
