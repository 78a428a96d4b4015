"""Conversation repair against a search over all edits; the turns are made up and damaged on purpose."""

import hashlib
import heapq
import random
import re

from paxdemand.llm import repair
from paxdemand.llm.repair import repair_plans, repaired_turns


def brute_plan(rows):
    """Cheapest edits of (role, text) rows by trying all, cheapest and alphabetically first ones first."""
    faults, seen = [], set()
    for row in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", row[1])
        faults.append("blank" if not marks else "duplicate" if row in seen else "" if marks[-1] in ".!?" else "truncated")
        seen.add(row)
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] or "?" for r, _ in out)
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", at, (*out, (role, ""))))
            if at < len(rows) and faults[at] in ("", "truncated"):
                heapq.heappush(heap, (cost + 2 + bool(faults[at]), edits + "R", at + 1, (*out, (role, rows[at][1]))))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                heapq.heappush(heap, (cost + bool(faults[at]), edits + "K", at + 1, (*out, rows[at])))
    first = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def conversations():
    draw = random.Random(11)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No! ", "and then", "é?\n", " \t", "", None, "a\nb."]
    rows = [(c, t, draw.choices(roles, (8, 8, 2, 1, 1, 1))[0], draw.choice(texts)) for c in range(150) for t in range(draw.randrange(1, 9))]
    rows += [(200, None, "user", "Hi."), (200, None, "user", "Hi."), (200, -5, "assistant", "Oh."), (200, -5, "assistant", "Ah."), (None, 1, "user", "Eh.")]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, {"a": 1}) for r in rows], "conv_id long, turn int, role string, text string, audit int, repeated map<string,int>")


def test_plans_match_a_search_over_all_edits(spark):
    rows, want = conversations(), {}
    for conv in {r[0] for r in rows}:
        own = [(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        want[conv] = brute_plan([r[2:] for r in sorted(own, key=lambda r: (*r[:2], r[2].encode(), r[3].encode()))])
    turns = table(spark, rows)
    plans = repair_plans(turns)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == want
    left = {}
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(left.get(c, [])).encode()).hexdigest() == w[-1] for c, w in want.items())
    assert repair_plans(turns.limit(0)).isEmpty()


def test_back_pointers_on_disk_give_the_same_edits(monkeypatch):
    monkeypatch.setattr(repair, "_HELD", 4)
    talk = repair.Conversation()
    for i in range(120000):  # system, user, user, again and again
        talk.add("user" if i % 3 else "system", f"{i}.", False)
    assert talk.report()[-2] == "KKIK" + "RKIK" * 39998 + "RKR"


def test_giant_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        turns = spark.range(30001).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
        row = repair_plans(turns).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert row.cost == 2 and row.audit == "K" * 30001 + "I"
