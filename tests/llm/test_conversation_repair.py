"""Conversation repair against trying every sequence of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pricebook.llm import conversation_repair
from pricebook.llm.conversation_repair import cheapest, conversation_digests, moves, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, audit string"
BLANK = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.rstrip(BLANK)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows, inserts=1):
    """The cheapest and then first repair, by trying all edits with up to ``inserts`` new turns between two rows."""
    best = None
    found = faults(rows)
    options = []
    for (_, role, text), fault in zip(rows, found):
        extra = 5 if fault == "truncated" else 0
        edits = [("D", 2, None)]
        if fault in (None, "truncated"):
            edits += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(edits)
        options.append([("", 0, None), *[("I", 5, (r, "")) for r in ("user", "assistant")]][: 1 + 2 * inserts])
    for edits in itertools.product(*options):
        turns = [t for _, _, t in edits if t]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
            repair = sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), turns
            best = min(best or repair, repair, key=lambda r: r[:2])
    return best


def plain_report(rows):
    """What the report says about one conversation, and the digest of its repair."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    found = faults(rows)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, kept = plain_repair(rows, inserts=0)
    text = "\n".join(f"{r}:{x}" for r, x in kept)
    counts = [found.count(k) for k in ("blank", "duplicate", "truncated")]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up(rng, conversations=60):
    texts = ["Hello there.", "Why?", "and then", "Yes!  \n", "", " \t", None, "No. "]
    rows = []
    for conv_id in range(conversations):
        roles = rng.choices(["user", "assistant", "user", "assistant", "system", "tool", "", None], k=rng.randrange(1, 7))
        rows += [(conv_id, rng.choice([k, k, 3, None]), role, rng.choice(texts), 1, "clash") for k, role in enumerate(roles)]
    rng.shuffle(rows)
    return rows


def reported(spark, rows):
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    return {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}


def expected(rows):
    found = {}
    for conv_id, turn, role, text, *_ in rows:
        found.setdefault(conv_id, []).append((turn, role, text))
    return {conv_id: plain_report(turns) for conv_id, turns in found.items()}


def test_reports_match_all_possible_edits(spark):
    rows = made_up(random.Random(1)) + [(None, 1, "user", "Hi.", 1, ""), (None, 2, "assistant", "Ho.", 1, "")]
    assert reported(spark, rows) == expected(rows)


def test_long_conversations_are_repaired_in_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", 2)
    rows = made_up(random.Random(2))
    assert reported(spark, rows) == expected(rows)


def test_new_turns_can_be_the_cheapest_edit(monkeypatch):
    """With other prices, inserting wins; the weights then still pick the first letters of equal cost."""
    rows = [(0, "user", "A."), (1, "user", "B."), (2, "assistant", "C."), (3, "system", "D.")]
    assert cheapest([moves("uuas")]) == plain_repair(rows)[:2]
    monkeypatch.setattr(conversation_repair, "DELETE", 20)
    monkeypatch.setattr(conversation_repair, "REROLE", 9)
    moves.cache_clear()
    whole = cheapest([moves("uua")])
    assert whole == (5, "KIKK")
    assert cheapest([moves("u"), moves("u"), moves("a")]) == whole
    moves.cache_clear()


def test_split_does_not_change_the_choice():
    rng = random.Random(3)
    for _ in range(300):
        turns = "".join(rng.choices("suaoSUAOx", k=rng.randrange(2, 12)))
        cut = rng.randrange(1, len(turns))
        assert cheapest([moves(turns[:cut]), moves(turns[cut:])]) == cheapest([moves(turns)])


def test_many_copies_of_one_turn(spark):
    rows = [(1, 0, "user", "Same.", 1, "")] * 700 + [(1, 1, "assistant", "Other.", 1, "")]
    (found,) = reported(spark, rows).values()
    assert found[:7] == (0, 0, 699, 0, 699, 1398, "K" + "D" * 699 + "K")


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
