"""Repair the turn structure of chat conversations with as few and as cheap edits as possible.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Every way to repair one is a path through a graph whose steps keep,
re-role, delete or insert a turn. A path's weight is one whole number: its high digits are
the cost, its low digits the letters of its edits in order, with zeros at the end. So the
smallest weight is the cheapest repair and, of equally cheap ones, the first by its letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricebook.operators.answers import materialize

#: Turns, and characters of text, that one segment of a conversation has at most (a longer text stands alone).
SEGMENT_TURNS, SEGMENT_TEXT = 256, 1 << 20
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
#: Edit letters as digits of ``BITS`` bits, in the order of the letters.
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
BITS = 3
#: What has come so far: nothing, a system turn, a user turn last, an assistant turn last.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after a turn with this role initial, for the states that allow it.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK = " \t\n\x0b\x0c\r"
#: Stands for a turn that has to go.
DOOMED = "x"

FAULTS = ("blank", "duplicate", "truncated", "illegal")
SEGMENT = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", *FAULTS, "turns", "first_turn", "last_turn")]
    + [
        ("initials", pa.string()),
        ("moves", pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
        ("rows", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", pa.int64())]))),
    ]
)
PLAN = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "gaps", *FAULTS, "cost")]
    + [
        ("audit", pa.string()),
        ("steps", pa.list_(pa.struct([("part", pa.int64()), ("enter", pa.int32()), ("place", pa.int64()), ("audit", pa.string())]))),
    ]
)
TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def digits(audit: str) -> int:
    value = 0
    for letter in audit:
        value = value << BITS | DIGIT[letter]
    return value


class Weights:
    """Path weights with room for ``letters`` edits."""

    def __init__(self, letters: int):
        self.width = BITS * letters
        self.unit = 1 << self.width
        self.low = self.unit - 1

    def before(self, cost: int, letters: int, count: int, rest: int) -> int:
        """The weight of ``count`` edits (as digits) followed by a path of weight ``rest``."""
        low = rest & self.low
        return rest - low + cost * self.unit + (letters << self.width - BITS * count) + (low >> BITS * count)

    def read(self, weight: int) -> tuple[int, str]:
        """Cost and edit letters."""
        low = weight & self.low
        text = f"{low:0{self.width // BITS}o}".rstrip("0") if low else ""
        return weight >> self.width, text.translate({ord(str(d)): letter for letter, d in DIGIT.items()})


def inserted(weights: Weights, after: list[int | None]) -> list[int | None]:
    """Allow up to two new turns before going on; more only repeat a state."""
    best = after
    for _ in range(2):
        best = [
            min((w for w in (after[q], *(weights.before(INSERT, DIGIT["I"], 1, best[n]) for c, n in NEXT[q].items() if c != "s" and best[n] is not None)) if w is not None), default=None)
            for q in STATES
        ]
    return best


@lru_cache(maxsize=1 << 14)
def moves(turns: str) -> tuple[tuple[int, int, int, str], ...]:
    """The cheapest edits (enter, leave, cost, letters) that lead from each state to each other over some turns.

    A turn is given by its role initial, in upper case if its text is unfinished, or by
    ``DOOMED``. The states are gone through from the last turn to the first.
    """
    weights, found = Weights(3 * len(turns) + 2), []
    for leave in STATES:
        best = inserted(weights, [0 if q == leave else None for q in STATES])
        for turn in reversed(turns):
            extra = UNFINISHED if turn.isupper() else 0
            here: list[int | None] = []
            for q in STATES:
                steps = [(DELETE, "D", q)]
                if turn != DOOMED:
                    steps += [(KEEP + extra, "K", n) for c, n in NEXT[q].items() if c == turn.lower()]
                    steps += [(REROLE + extra, "R", n) for c, n in NEXT[q].items() if c != "s"]
                here.append(min((weights.before(cost, DIGIT[letter], 1, best[n]) for cost, letter, n in steps if best[n] is not None), default=None))
            best = inserted(weights, here)
        found += [(q, leave, *weights.read(w)) for q, w in enumerate(best) if w is not None]
    return tuple(found)


def joined(one: Iterable[tuple], other: Iterable[tuple]) -> list[tuple[int, int, int, str]]:
    """The cheapest edits over two neighbouring stretches of turns."""
    one, other = list(one), list(other)
    weights = Weights(max(len(m[3]) for m in one) + max(len(m[3]) for m in other))
    rest = [(q, leave, weights.before(cost, digits(audit), len(audit), 0)) for q, leave, cost, audit in other]
    best: dict[tuple[int, int], int] = {}
    for enter, middle, cost, audit in one:
        letters = digits(audit)
        for q, leave, weight in rest:
            if q == middle:
                weight = weights.before(cost, letters, len(audit), weight)
                best[enter, leave] = min(weight, best.get((enter, leave), weight))
    return [(*ends, *weights.read(w)) for ends, w in best.items()]


def cheapest(stretches: list[Iterable[tuple]]) -> tuple[int, str]:
    """Cost and edit letters of the best repair of a whole conversation."""
    while len(stretches) > 1:
        pairs = [joined(a, b) for a, b in zip(stretches[::2], stretches[1::2])]
        stretches = pairs + stretches[len(pairs) * 2 :]
    return min((cost, audit) for enter, leave, cost, audit in stretches[0] if enter == START and leave in ENDS)


def follow(state: int, letter: str, role: str) -> int:
    """The state after one edit."""
    if letter == "D":
        return state
    return NEXT[state][role[:1]] if letter == "K" else ASSISTANT if state == USER else USER


def segments(rows: DataFrame) -> DataFrame:
    """Cut conversations into stretches of neighbouring turns, each with its cheapest edits from state to state.

    Rows are dealt out by ranges of (conv_id, turn), so a conversation of any length is
    worked on by many tasks. Equal rows of a turn are one row with a number of copies.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = rows.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", F.sha2("text", 256))
    first = rows.groupBy(F.col("conv_id").alias("id"), F.col("role").alias("by"), F.col("said").alias("what")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("role") == F.col("by")) & (F.col("said") == F.col("what"))
    rows = rows.join(first.where("n > 1"), same, "left").withColumn("again", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)))
    # A short piece of text orders equal turns alike and keeps the bounds of the ranges small.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        turns = size = 0
        for batch in batches:
            for some in (batch.slice(k, SEGMENT_TURNS) for k in range(0, batch.num_rows, SEGMENT_TURNS)):
                done = []
                for row in some.to_pylist():
                    if held and (row["conv_id"] != held[0]["conv_id"] or turns >= SEGMENT_TURNS or size + len(row["text"]) > SEGMENT_TEXT):
                        done.append(segment(held))
                        held, turns, size = [], 0, 0
                    held.append(row)
                    turns, size = turns + row["copies"], size + len(row["text"])
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema=SEGMENT)
        if held:
            yield pa.RecordBatch.from_pylist([segment(held)], schema=SEGMENT)

    found = rows.select("conv_id", "turn", "role", "text", "copies", "again").mapInArrow(run, from_arrow_schema(SEGMENT))
    return found.withColumn("part", F.monotonically_increasing_id())


def segment(rows: list[dict]) -> dict:
    """Faults of neighbouring turns, and their cheapest edits."""
    found = dict.fromkeys(FAULTS, 0)
    kinds, initials = [], []
    for row in rows:
        text, copies = row["text"].rstrip(BLANK), row["copies"]
        initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "o"
        needless = "duplicate" if text else "blank"
        found[needless] += copies - 1
        unfinished = False
        if row["again"] or not text:
            found[needless] += 1
        elif text[-1] not in ".!?":
            found["truncated"] += 1
            unfinished = True
        kinds.append(DOOMED if row["again"] or not text else initial.upper() if unfinished else initial)
        kinds.append(DOOMED * (copies - 1))
        initials.append(initial * copies)
    initials = "".join(initials)
    turns = sorted({row["turn"] for row in rows if row["turn"] is not None})
    return found | {
        "conv_id": rows[0]["conv_id"],
        "illegal": misplaced(initials),
        "turns": len(turns),
        "first_turn": turns[0] if turns else None,
        "last_turn": turns[-1] if turns else None,
        "initials": initials,
        "moves": [dict(zip(("enter", "leave", "cost", "audit"), m)) for m in moves("".join(kinds))],
        "rows": [{k: row[k] for k in ("role", "text", "copies")} for row in rows],
    }


def misplaced(initials: str) -> int:
    """Neighbouring turns whose roles cannot follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))


def conversation_plan(conv_id: int | None, found: list[dict]) -> dict:
    """The repair of one conversation from its segments in order."""
    cost, audit = cheapest([[tuple(m.values()) for m in s["moves"]] for s in found])
    dated = [s for s in found if s["turns"]]
    turns = sum(s["turns"] for s in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in pairwise(dated))
    plan = {k: sum(s[k] for s in found) for k in FAULTS}
    plan["illegal"] += sum(misplaced(a["initials"][-1] + b["initials"][0]) for a, b in pairwise(found))
    steps, at, state, place = [], 0, START, 0
    for s in found:
        start, row = at, 0
        enter = state
        while at < len(audit) and (row < len(s["initials"]) or audit[at] == "I"):
            state = follow(state, audit[at], s["initials"][row : row + 1])
            row += audit[at] != "I"
            at += 1
        steps.append({"part": s["part"], "enter": enter, "place": place, "audit": audit[start:at]})
        place += at - start - audit.count("D", start, at)
    gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0
    return plan | {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": audit, "steps": steps}


def mended(rows: list[dict], enter: int, audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that a segment has after its edits."""
    turns = ((row["role"], row["text"]) for row in rows for _ in range(row["copies"]))
    state = enter
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        state = follow(state, letter, role[:1])
        if letter != "D":
            yield role if letter == "K" else ROLES[state], text


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation in (conv_id, turn, role, text).

    Turns are taken in the order of ``turn`` (nulls first, then by role and text). The first
    fault of each row counts: ``blank`` without a visible character, ``duplicate`` if role
    and text came earlier in the conversation, ``truncated`` if the text does not end with
    a full stop, an exclamation or a question mark. Edits are Keep (free), Rerole to user
    or assistant (1), Delete (2, required for blank and duplicate rows) and Insert of an
    empty user or assistant turn (5). A truncated row that stays costs 5 more.

    Returns a report and the repaired turns. The report has a row for each conversation:
    conv_id, gaps (turn numbers missing between the first and the last), the number of
    rows with each fault, illegal (neighbours whose roles cannot follow each other), cost,
    and audit, the initials of the edits in order. The turns are conv_id, place (from 0),
    role and text. Null roles and texts count as one space. Rows without a conv_id are one
    conversation. Other columns are not read.
    """
    found = materialize(segments(rows), "conversation-segments")

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [conversation_plan(r["conv_id"], r["found"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(plans, schema=PLAN)

    light = F.struct("part", *FAULTS, "turns", "first_turn", "last_turn", "initials", "moves")
    plans = found.groupBy("conv_id").agg(F.sort_array(F.collect_list(light)).alias("found")).mapInArrow(plan, from_arrow_schema(PLAN))
    plans = materialize(plans, "conversation-plans")

    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, 64) for k in range(0, batch.num_rows, 64)):
                turns = [
                    {"conv_id": s["conv_id"], "place": s["place"] + k, "role": role, "text": text}
                    for s in some.to_pylist()
                    for k, (role, text) in enumerate(mended(s["rows"], s["enter"], s["audit"]))
                ]
                yield pa.RecordBatch.from_pylist(turns, schema=TURN)

    steps = plans.select(F.explode("steps").alias("step")).select("step.*")
    turns = found.select("conv_id", "part", "rows").join(steps, "part").mapInArrow(mend, from_arrow_schema(TURN))
    return plans.drop("steps"), turns


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return conv_id and sha256 (in hexadecimal) of the lines ``role:text`` of each conversation.

    The lines of a conversation are hashed as they stream by in order, so its length does
    not matter for memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id = digest = None
        for batch in batches:
            done = []
            for row in (r for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
                if digest is None or row["conv_id"] != conv_id:
                    if digest is not None:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = row["conv_id"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, "conv_id bigint, sha256 string")
