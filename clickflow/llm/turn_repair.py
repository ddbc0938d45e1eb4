"""Repair conversations whose turns were lost, emptied, cut, repeated or given to the wrong speaker.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant; it may also have no turns.
The cheapest edits that lead there are found by Wagner-Fischer alignment of
the turns with the pattern at each length that can still win.  The best cost so
far limits these lengths, and how far an alignment may stray from the diagonal
(Ukkonen's band).  Equal costs are settled by the edits' letters in order:

====  ======  ==========================================================
edit  cost    meaning
====  ======  ==========================================================
K     0       keep the turn
R     2       give it to the user or the assistant
D     3       delete it; blank and repeated turns must go
I     2       insert an empty turn of the user or the assistant
====  ======  ==========================================================

A truncated turn that stays costs 1 more.

The alignment sees one letter per turn, so a long conversation is small.  It is
cut into blocks of turns, aligned for every state in which a block can begin;
time grows in proportion to the turns.  Texts are only touched to apply the
edits, in chunks of ``SPAN`` turn numbers.

Defined results: a null role or text counts as one space; turns go by number,
nulls first, then by role and a hash of the text; a conversation without an id
is one conversation; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import SPACE

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turn numbers per chunk of texts, and turns per block of an alignment.
SPAN, BLOCK = 512, 64
#: Letters of a turn by its role: sound, truncated, and to be deleted.
ROLES = "sua"
SOUND, CUT, GONE = "suao", "SUAO", "1230"
FAR = 1 << 30

#: What a conversation has so far: nothing, a system turn, or a last turn of the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)


def pattern(state: int, length: int, system: bool) -> str:
    """The next ``length`` roles after ``state``; with ``system`` the first one is the system's."""
    if system:
        return "s" + pattern(SYSTEM, length - 1, False)
    return ("au" if state == USER else "ua") * (length // 2) + ("au" if state == USER else "ua")[: length % 2]


def band(ahead: int, limit: int) -> tuple[int, int]:
    """First and last diagonal (place in the pattern minus turn) that a path of at most this cost can touch.

    The path ends on diagonal ``ahead``; going up takes insertions, going down deletions.
    """
    return min(0, ahead, -((limit - INSERT * ahead) // (DELETE + INSERT))), max(0, ahead, (limit + DELETE * ahead) // (DELETE + INSERT))


class Alignment:
    """Costs of turning a block of turns into each of some patterns, as far as they are at most ``limit``."""

    def __init__(self, turns: str, patterns: list[str], limit: int):
        self.turns, self.patterns = turns, patterns
        n, longest = len(turns), max(map(len, patterns))
        bands = [band(len(p) - n, limit) for p in patterns]
        self.low = min(low for low, _ in bands)
        width = max(high for _, high in bands) - self.low + 1
        # what a role costs a turn, with room on either side of the pattern
        roles = np.zeros((len(patterns), width + n + longest + 1), np.uint8)
        for row, p in zip(roles, patterns, strict=True):
            row[-self.low : -self.low + len(p)] = np.frombuffer(p.encode(), np.uint8)
        anyone = np.where((roles == ord("u")) | (roles == ord("a")), REROLE, FAR)
        steps = {letter: np.where(roles == ord(letter), 0, anyone) for letter in SOUND}
        lengths = np.array([[len(p)] for p in patterns])
        systems = [k for k, p in enumerate(patterns) if p[:1] == "s"]
        ramp = INSERT * np.arange(width)
        self.costs = np.full((n + 1, len(patterns), width + 2), FAR)
        for i in range(n, -1, -1):
            if i == n:
                best = np.where(np.arange(width) + self.low + n == lengths, 0, FAR)
            else:
                best, turn = self.costs[i + 1, :, :-2] + DELETE, turns[i]
                if turn not in GONE:
                    best = np.minimum(best, self.costs[i + 1, :, 1:-1] + steps[turn.lower()][:, i : i + width] + TRUNCATED * (turn in CUT))
            # inserting moves along the pattern within a row
            self.costs[i, :, 1:-1] = np.minimum.accumulate((best + ramp)[:, ::-1], axis=1)[:, ::-1] - ramp
            first = -self.low - i
            if systems and first >= 0:  # no insertion stands for a system turn
                self.costs[i, systems, first + 1] = best[systems, first]

    def at(self, k: int, i: int, j: int) -> int:
        """Cost of turning the turns from ``i`` into pattern ``k`` from ``j``."""
        column = j - i - self.low + 1
        return int(self.costs[i, k, column]) if 0 <= column < self.costs.shape[2] else FAR

    def edits(self, k: int) -> str:
        """The first edits in letter order among the cheapest, by backtracing."""
        roles, letters, i, j = self.patterns[k], [], 0, 0
        while i < len(self.turns) or j < len(roles):
            here = self.at(k, i, j)
            if i < len(self.turns) and self.at(k, i + 1, j) + DELETE == here:
                letters.append("D")
                i += 1
            elif j < len(roles) and roles[j] != "s" and self.at(k, i, j + 1) + INSERT == here:
                letters.append("I")
                j += 1
            else:
                letters.append("K" if roles[j] == self.turns[i].lower() else "R")
                i, j = i + 1, j + 1
        return "".join(letters)


@lru_cache(maxsize=50_000)
def block_edits(turns: str, state: int) -> dict[int, tuple[int, str, str]]:
    """Cheapest cost, edits and resulting roles of a block that begins in ``state``, by the state it ends in."""
    n = len(turns)
    best = {state: (DELETE * n, "D" * n, "")}

    def compare(patterns: list[str], limit: int) -> set[int]:
        """Take over what is cheaper than the best so far; return the states reached within ``limit``."""
        found, reached = Alignment(turns, patterns, limit), set()
        for k, roles in enumerate(patterns):
            cost, end = found.at(k, 0, 0), {"s": SYSTEM, "u": USER, "a": ASSISTANT}[roles[-1]]
            if cost <= limit:
                reached.add(end)
                if cost <= best.get(end, (FAR,))[0]:
                    best[end] = min(best.get(end, (FAR, "", "")), (cost, found.edits(k), roles))
        return reached

    limit, reached = 4, set()
    while not {USER, ASSISTANT} <= reached:
        limit *= 2
        lengths = range(max(1, n - limit // DELETE), n + limit // INSERT + 1)
        patterns = [pattern(state, k, False) for k in lengths]
        if state == START and "s" in turns.lower():
            patterns += [pattern(state, k, True) for k in lengths if k > 1]
        reached = compare(patterns, limit)
    if state == START and "s" in turns.lower():
        compare(["s"], DELETE * n)
    return best


def cheapest(turns: str) -> tuple[int, str, str]:
    """Cost, edits and resulting roles of a whole conversation, given as one letter per turn."""
    reached = {START: (0, [], [])}
    for at in range(0, len(turns), BLOCK):
        then: dict[int, tuple[int, list, list]] = {}
        for state, (cost, edits, roles) in reached.items():
            for end, (more, letters, given) in block_edits(turns[at : at + BLOCK], state).items():
                found, other = (cost + more, [*edits, letters], [*roles, given]), then.get(end)
                if not other or found[0] < other[0] or (found[0] == other[0] and "".join(found[1]) < "".join(other[1])):
                    then[end] = found
        reached = then
    return min((cost, "".join(edits), "".join(roles)) for state, (cost, edits, roles) in reached.items() if state in FINAL)


def by_chunk(edits: str, roles: str, sizes: list[int]) -> list[dict]:
    """The edits of each chunk: letters, the role that each one leaves, and the place of its turn in the chunk.

    Turns inserted between two chunks go to the later one.
    """
    parts: list[tuple[list, list, list]] = [([], [], []) for _ in sizes]
    given, chunk, place = iter(roles), 0, 0
    for edit in edits:
        while place == sizes[chunk] and chunk + 1 < len(sizes):
            chunk, place = chunk + 1, 0
        for values, value in zip(parts[chunk], (edit, "-" if edit == "D" else next(given), place), strict=True):
            values.append(value)
        place += edit != "I"
    return [{"edits": "".join(e), "roles": "".join(r), "places": p} for e, r, p in parts]


def illegal_neighbours(turns: str) -> int:
    """Neighbours that no sound conversation has."""
    plain = turns.translate(str.maketrans(CUT + GONE, SOUND * 2))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(plain, plain[1:], strict=False))


REPAIR = "illegal long, cost long, audit string, parts array<struct<edits string, roles string, places array<int>>>"


def edits_of(letters: pd.Series) -> pd.DataFrame:
    """The repair of conversations given as the letters of their turns by chunk."""

    def repair(chunks: np.ndarray) -> tuple:
        turns = "".join(chunks)
        cost, edits, roles = cheapest(turns)
        return illegal_neighbours(turns), cost, edits, by_chunk(edits, roles, [len(c) for c in chunks])

    return pd.DataFrame([repair(chunks) for chunks in letters], columns=["illegal", "cost", "audit", "parts"])


def in_chunks(turns: DataFrame) -> DataFrame:
    """``conv_id, chunk, turn, role, text, draw`` without nulls in roles and texts."""
    # turns without a number come before all others
    chunk = F.coalesce(F.floor(F.col("turn").cast("long") / SPAN), F.lit(-(1 << 62)))
    rows = turns.select("conv_id", chunk.alias("chunk"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumn("draw", F.xxhash64("text"))


def audited(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    parts``.  Each turn counts with its first fault: blank, duplicate (role and
    text seen earlier) or truncated (without a closing mark).  ``gaps`` are turn
    numbers missing between the first and the last, ``illegal`` neighbours that
    no sound conversation has.  ``parts`` has the edits by chunk, for :func:`repaired`.
    """
    visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    rows = in_chunks(turns).select(
        "conv_id", "chunk", "turn", "role", "draw",
        F.octet_length("text").alias("size"),
        F.right(visible, F.lit(1)).alias("last"),
        F.when((F.col("role") != "") & (role > 0), role).otherwise(len(ROLES) + 1).alias("speaker"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "draw", "size").orderBy("turn"))
    fault = F.when(F.col("last") == "", "blank").when(copy > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("copy", copy).withColumn("fault", fault)
    letters = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT).otherwise(GONE)
    letter = F.substring(letters, F.col("speaker"), F.lit(1)).alias("letter")
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    chunks = rows.groupBy("conv_id", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "draw", "copy", letter))).alias("rows"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        *[n.alias(name) for name, n in counts.items()],
    )
    chunks = chunks.withColumn("distinct", F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))))
    whole = chunks.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("distinct"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in counts],
        F.sort_array(F.collect_list(F.struct("chunk", F.array_join("rows.letter", "").alias("letters")))).alias("chunks"),
    )
    found = whole.withColumn("repair", F.pandas_udf(edits_of, REPAIR)("chunks.letters"))
    parts = F.arrays_zip(F.col("chunks.chunk").alias("chunk"), F.col("repair.parts").alias("part"))
    return found.select("conv_id", "gaps", *counts, "repair.illegal", "repair.cost", "repair.audit", parts.alias("parts"))


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, chunk, turns``: the turns that the edits of :func:`audited` leave, in order.

    Each turn has its ``edit``, ``role`` and ``text``.  Chunks follow each
    other by number.
    """
    texts = in_chunks(turns).groupBy(F.col("conv_id").alias("id"), F.col("chunk").alias("at"))
    texts = texts.agg(F.sort_array(F.collect_list(F.struct("turn", "role", "draw", "text"))).alias("rows"))
    edits = audits.select("conv_id", F.inline("parts")).select("conv_id", "chunk", "part.*")
    names = F.create_map(*[F.lit(x) for x in ("s", "system", "u", "user", "a", "assistant")])

    def turn(step: Column) -> Column:
        own = F.get(F.col("rows"), step.place)
        return F.struct(
            step.edit.alias("edit"),
            F.when(step.edit == "K", own.role).otherwise(names[step.role]).alias("role"),
            F.when(step.edit == "I", "").otherwise(own.text).alias("text"),
        )

    steps = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("role"), F.col("places").alias("place"))
    kept = F.transform(F.filter(steps, lambda s: s.edit.isin("K", "R", "I")), turn)
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("chunk"))
    return edits.join(texts, same).select("conv_id", "chunk", kept.alias("turns"))
