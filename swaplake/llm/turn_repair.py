"""Repair of conversations whose turns are missing, doubled, empty or mislabelled.

A usable conversation is empty, or has turns of user and assistant in turn, with one
system turn before them at most. ``repair_turns`` finds the cheapest edits that make it
so: keep a turn, give it the other role, delete it, or insert an empty one. On equal
cost, the edits whose initials come first in ASCII order win.

The search is a shortest path, solved from the end: each turn has a vector with the
cost to finish from each state of the grammar. A long conversation is cut into chunks
that are solved at the same time. A chunk does not know the vector at its end, so it
starts from a guess. Only differences between the costs matter, and after a few turns
they rarely depend on the end any more. Fix-up passes therefore rerun only chunks whose
end vector turned out to differ by more than a constant, until none does. Then each
chunk is traced forwards, from the state in which the one before it stops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from swaplake.llm.linking import sent_if_small, whole_groups
from swaplake.llm.staging import staged

#: Turns that are solved as one chunk; a power of two.
CHUNK_TURNS = 1 << 16
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_BLANKS = " \t\n\x0b\x0c\r"

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEEDED = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
_INFINITE = 1 << 40
_GUESS = [0, 0, 0, 0]

Vector = list[int]


def _with_inserts(costs: Vector) -> Vector:
    """The costs if empty turns may come first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEEDED[q]]) for q, c in enumerate(costs)]
    return costs


_END = _with_inserts([0, _INFINITE, _INFINITE, 0])


def _solve(letters: list[str], faults: list[str], end: Vector) -> list[Vector]:
    """The cost vector before each turn, and the one at the end."""
    vectors = [end]
    for letter, fault in zip(reversed(letters), reversed(faults), strict=True):
        after = vectors[-1]
        costs = [DELETE + c for c in after]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            for q in range(4):
                costs[q] = min(costs[q], extra + REROLE + after[_NEEDED[q]])
                if letter in _AFTER[q]:
                    costs[q] = min(costs[q], extra + after[_AFTER[q][letter]])
        vectors.append(_with_inserts(costs))
    return vectors[::-1]


def _trace(letters: list[str], faults: list[str], vectors: list[Vector], state: int,
           is_last: bool) -> tuple[list[tuple[str, int, int, int]], int]:
    """The first of the cheapest edits from ``state``, as (edit, turn, state after it,
    cost), and the state after the last turn. Inserts at the end of a chunk are left
    to the next one."""
    i, edits = 0, []
    while i < len(letters) or (is_last and vectors[i][state]):
        cost, steps = vectors[i][state], [("Insert", i, _NEEDED[state], INSERT)]
        if i < len(letters):
            steps.insert(0, ("Delete", i + 1, state, DELETE))
            if faults[i] not in ("blank", "duplicate"):
                extra = TRUNCATED if faults[i] == "truncated" else 0
                if letters[i] in _AFTER[state]:
                    steps.append(("Keep", i + 1, _AFTER[state][letters[i]], extra))
                steps.append(("Rerole", i + 1, _NEEDED[state], extra + REROLE))
        edit, after, state, price = next(s for s in steps if cost == s[3] + vectors[s[1]][s[2]])
        edits.append((edit, i, state, price))
        i = after
    return edits, state


def ordered_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Stored turns in order, with their first ``fault`` and the ``letter`` of their role.

    Turns of a conversation come by ``turn``, nulls first; those of equal number by role and
    text. Faults: 'blank' (no visible character), 'duplicate' (role and text seen
    earlier), 'truncated' (does not end in ``.``, ``!`` or ``?``), else ''. ``place``
    numbers all turns in order and ``chunk`` names the stretch a turn lies in.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("_row"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "_row"]
    placed = staged(rows.orderBy(*order).drop("_row").withColumn("place", F.monotonically_increasing_id()),
                    "ordered-turns")
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    firsts = placed.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place"))
    end = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(end == "", F.lit("blank")).when(F.col("_first").isNull(), F.lit("duplicate"))
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), F.lit("truncated")).otherwise(F.lit("")))
    marked = placed.join(firsts.select("place", F.lit(True).alias("_first")), "place", "left")
    return staged(marked.select(
        "conv_id", F.expr(f"place div {chunk_turns}").alias("chunk"), "place", "turn", "role", "text",
        F.substring("role", 1, 1).alias("letter"), fault.alias("fault")), "marked-turns")


def _stretches(turns: DataFrame) -> DataFrame:
    """One row per conversation and chunk: counts of faults and of illegal neighbours."""
    legal = lambda before, after: F.concat(before, after).isin("su", "ua", "au")
    before = F.lag("letter").over(Window.partitionBy("conv_id", "chunk").orderBy("place"))
    letter = F.col("letter")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    stretches = turns.withColumn("_before", before).groupBy("conv_id", "chunk").agg(
        *counts, F.count_if(~legal(F.col("_before"), letter)).alias("_inside"),
        F.min_by("letter", "place").alias("_first"), F.max_by("letter", "place").alias("_last"))
    chunks = Window.partitionBy("conv_id").orderBy("chunk")
    seam = ~legal(F.lag("_last").over(chunks), F.col("_first"))
    return stretches.select("conv_id", "chunk", "blank", "duplicate", "truncated",
                            (F.col("_inside") + F.coalesce(seam, F.lit(False)).cast("int")).alias("illegal"),
                            F.lead("chunk").over(chunks).alias("next"), F.lag("chunk").over(chunks).alias("last"))


def count_faults(turns: DataFrame) -> DataFrame:
    """Per conversation of ``ordered_turns``: ``gaps`` in its turn numbers, faulty turns by
    kind, and ``illegal`` neighbours, whose roles may not follow each other."""
    numbers = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    sums = _stretches(turns).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    return numbers.join(sums, "conv_id")


def _by_chunk(turns: DataFrame, solve: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``solve`` on each conversation's part of each chunk, in order."""
    keys = ["conv_id", "chunk"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in filter(len, whole_groups(batches, keys)):
            yield pd.concat([solve(part) for _, part in rows.groupby(keys, sort=False)], ignore_index=True)

    return turns.repartition(*keys).sortWithinPartitions(*keys, "place").mapInPandas(run, schema)


def _end_of(part: pd.DataFrame) -> Vector:
    end = part["end"].iloc[0]
    return _END if end is None else [int(c) for c in end]


def _chunk_ends(turns: DataFrame, conv_type: str) -> DataFrame | None:
    """(conv_id, chunk, end, state) of all chunks of cut conversations: the cost vector after the
    chunk, null for the last one, and the state before it. None if no conversation is cut."""
    cut = staged(_stretches(turns).where("next IS NOT NULL OR last IS NOT NULL").select(
        "conv_id", "chunk", "next"), "cut-conversations")
    if cut.isEmpty():
        return None
    narrow = staged(turns.join(sent_if_small(cut.select("conv_id", "chunk")), ["conv_id", "chunk"], "left_semi")
                    .select("conv_id", "chunk", "place", "letter", "fault"), "cut-turns")
    key = f"conv_id {conv_type}, chunk long"

    def start(part: pd.DataFrame) -> pd.DataFrame:
        vector = _solve(part["letter"].tolist(), part["fault"].tolist(), _end_of(part))[0]
        return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "chunk": part["chunk"].iloc[:1],
                             "start": [[c - min(vector) for c in vector]]})

    guess = F.when(F.col("next").isNotNull(), F.array(*map(F.lit, _GUESS)).cast("array<long>"))
    ends = rerun = staged(cut.select("conv_id", "chunk", guess.alias("end")), "chunk-ends")
    starts = None
    while not rerun.isEmpty():
        solved = _by_chunk(narrow.join(sent_if_small(rerun), ["conv_id", "chunk"]), start,
                           f"{key}, start array<long>")
        if starts is not None:
            solved = starts.join(rerun, ["conv_id", "chunk"], "left_anti").unionByName(solved)
        starts = staged(solved, "chunk-starts")
        later = F.lead("start").over(Window.partitionBy("conv_id").orderBy("chunk"))
        found = staged(starts.select("conv_id", "chunk", later.alias("end")), "chunk-ends")
        before = ends.withColumnRenamed("end", "_end")
        rerun = staged(found.join(before, ["conv_id", "chunk"]).where("NOT end <=> _end").drop("_end"), "rerun")
        ends = found

    def exits(part: pd.DataFrame) -> pd.DataFrame:
        letters, faults, end = part["letter"].tolist(), part["fault"].tolist(), part["end"].iloc[0]
        vectors = _solve(letters, faults, _end_of(part))
        out = [_trace(letters, faults, vectors, q, end is None)[1] for q in range(4)]
        return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "chunk": part["chunk"].iloc[:1], "exits": [out]})

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, 0
        for batch in batches:
            states = []
            for owner, out in zip(batch["conv_id"], batch["exits"], strict=True):
                state = state if owner == conv else 0
                states.append(state)
                conv, state = owner, int(out[state])
            yield batch[["conv_id", "chunk"]].assign(state=states)

    passed = _by_chunk(narrow.join(sent_if_small(ends), ["conv_id", "chunk"]), exits, f"{key}, exits array<long>")
    entered = passed.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInPandas(
        enter, f"{key}, state long")
    return staged(ends.join(entered, ["conv_id", "chunk"]), "chunk-entries")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of each conversation of ``ordered_turns``, in the order of (chunk, step).

    ``edit`` is Keep, Rerole, Delete or Insert and ``cost`` its price; ``role`` and ``text`` are those
    of the turn after the edit. The repaired conversation is all of them but the deleted turns.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    known = _chunk_ends(turns, conv_type)
    if known is None:
        placed = turns.withColumns({"end": F.lit(None).cast("array<long>"), "state": F.lit(0).cast("long")})
    else:
        placed = turns.join(sent_if_small(known), ["conv_id", "chunk"], "left").withColumn(
            "state", F.coalesce("state", F.lit(0)))

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        letters, faults, end = part["letter"].tolist(), part["fault"].tolist(), part["end"].iloc[0]
        edits, _ = _trace(letters, faults, _solve(letters, faults, _end_of(part)), int(part["state"].iloc[0]),
                          end is None)
        roles, texts = part["role"].tolist(), part["text"].tolist()
        rows = [(step, edit, cost, _ROLES[state] if edit in ("Insert", "Rerole") else roles[i],
                 "" if edit == "Insert" else texts[i]) for step, (edit, i, state, cost) in enumerate(edits)]
        out = pd.DataFrame(rows, columns=["step", "edit", "cost", "role", "text"])
        return out.assign(conv_id=part["conv_id"].iloc[0], chunk=part["chunk"].iloc[0])

    return _by_chunk(placed.select("conv_id", "chunk", "place", "letter", "fault", "role", "text", "end", "state"),
                     solve, f"conv_id {conv_type}, chunk long, step long, edit string, cost long, role string, "
                            "text string")


def digest_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair_turns``: ``cost``, the edits' initials as ``audit``, and
    the SHA-256 of the repaired ``role:text`` lines. The text of one conversation is
    hashed in order by one task, which holds no more of it than a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = digest = None
        audit, cost, n = [], 0, 0
        result = lambda: pd.DataFrame({"conv_id": [conv], "cost": [cost], "audit": ["".join(audit)],
                                       "repaired_sha256": [digest.hexdigest()]})
        for batch in batches:
            for owner, edit, price, role, text in zip(*[batch[c] for c in (
                    "conv_id", "edit", "cost", "role", "text")], strict=True):
                if digest is None or owner != conv:
                    if digest is not None:
                        yield result()
                    conv, digest, audit, cost, n = owner, hashlib.sha256(), [], 0, 0
                audit.append(edit[0])
                cost += price
                if edit != "Delete":
                    digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
                    n += 1
        if digest is not None:
            yield result()

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "step").mapInPandas(
        run, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def clean_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with a space in place of a null role or text; a null conversation is left out."""
    filled: dict[str, Column] = {c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}
    return turns.where("conv_id IS NOT NULL").withColumns(filled).select("conv_id", "turn", "role", "text")


def audit_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation in ``turns`` (conv_id,
    turn, role, text; others are ignored). An empty table gives no rows."""
    ordered = ordered_turns(clean_turns(turns), chunk_turns)
    return count_faults(ordered).join(digest_repairs(repair_turns(ordered)), "conv_id")
