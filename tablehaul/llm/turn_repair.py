"""Cheapest repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant. Each conversation becomes a signature of one letter for
each turn: its role and its first fault. Signatures share their endings, so
all different ones are sorted from the end, and an automaton is built in which
an ending is one node, however many conversations have it. For each node and
each state of the grammar the least cost to go and the edit to begin with are computed
once; a node needs only the node after it. Following the edits from a
conversation's own node gives its repair.

Edits cost nothing to keep a turn, ``REROLE`` to give it another role,
``DELETE`` to drop it (blank turns and repeats must go) and ``INSERT`` to add
an empty turn; a cut-off turn that stays adds ``CUT_OFF``. Among equally cheap
repairs the one whose edits come first in the alphabet is taken.

A conversation is never gathered: its turns arrive sorted, and what a task
holds of it is one letter for each turn. Repeats are found by a
window over equal turns, so a very long conversation is spread for that.

Nulls and odd input: a null role or text counts as one blank, a null turn
comes first, a null conversation is one of its own. Turns of the same number
are ordered by role and a digest of the text. A repeated row is a repeated turn. Roles other than
system, user and assistant must be changed or dropped. Texts of any length are taken whole.
An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehaul.sinks.storage import cut_lineage

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
FAULTS = ("sound", "blank", "duplicate", "truncated")
ROLES = "sua"  # initials of the roles that a turn may keep; others share a fourth place
ROLE_OF = {"u": "user", "a": "assistant"}
#: States of the grammar: the start, after the system turn, after a user, after an assistant; which role leads where.
LEADS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
MAY_END = (True, False, False, True)
LEGAL_PAIRS = {"su", "ua", "au"}
UNREACHED = (1 << 60, "")
#: Per grammar state: the least cost to the end and the first edit of the cheapest way there.
Node = tuple[tuple[int, str], ...]


def letter(role: Column, fault: Column) -> Column:
    """One letter for a turn: A to P, four faults for each role."""
    place = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.substring(role, 1, 1)), F.lit(0)), F.lit(4)) - 1
    return F.char(F.lit(65) + F.when(F.length(role) > 0, place).otherwise(3) * 4 + fault)


def _read(turn: str) -> tuple[str, str]:
    number = ord(turn) - 65
    return (ROLES + "?")[number // 4], FAULTS[number % 4]


def _with_inserts(best: list[tuple[int, str]]) -> Node:
    """Let each state also begin with an empty turn of the role that must come next."""
    for _ in range(3):  # no cheapest repair inserts more turns in a row
        for state, roles in enumerate(LEADS):
            best[state] = min(best[state], (INSERT + best[roles["u" if "u" in roles else "a"]][0], "I"))
    return tuple(best)


def after_last() -> Node:
    """The node of the empty ending."""
    return _with_inserts([(0, "") if end else UNREACHED for end in MAY_END])


def before(turn: str, rest: Node) -> Node:
    """The node of an ending that is one turn longer than that of ``rest``."""
    role, fault = _read(turn)
    best = []
    for state, roles in enumerate(LEADS):
        ways = [(DELETE + rest[state][0], "D")]
        if fault not in ("blank", "duplicate"):
            stays = CUT_OFF if fault == "truncated" else 0
            if role in roles:
                ways.append((stays + rest[roles[role]][0], "K"))
            ways += [(stays + REROLE + rest[to][0], "R") for new, to in roles.items() if new in ROLE_OF]
        best.append(min(ways))
    return _with_inserts(best)


def steps(edits: str, initials: Iterator[str]) -> Iterator[tuple[str, str | None]]:
    """Each edit with the initial of the role that its turn then has, or None if it has none.

    ``initials`` gives the turns' own, and is read once for each edit but inserts.
    """
    state = 0
    for edit in edits:
        own = None if edit == "I" else next(initials)
        if edit == "D":
            yield edit, None
            continue
        role = own if edit == "K" else "u" if "u" in LEADS[state] else "a"
        state = LEADS[state][role]
        yield edit, role


def _follow(path: list[Node], turns: str) -> str:
    """The edits from the last node of ``path``, the one of all ``turns``, to the end."""
    edits, state, k = [], 0, len(path) - 1
    while path[k][state][1]:
        edit = path[k][state][1]
        edits.append(edit)
        if edit != "D":
            role = _read(turns[len(turns) - k])[0] if edit == "K" else "u" if "u" in LEADS[state] else "a"
            state = LEADS[state][role]
        k -= edit != "I"
    return "".join(edits)


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of the different values of the column ``signature``.

    Sorted from the end, neighbours share most of their ending, so the nodes of
    one signature are kept until the next has taken over those it shares.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last = [after_last()], ""
        for batch in batches:
            rows = []
            for backwards in batch.column(0).to_pylist():
                shared = next((k for k, (a, b) in enumerate(zip(last, backwards, strict=False)) if a != b), min(len(last), len(backwards)))
                del path[shared + 1 :]
                for turn in backwards[shared:]:
                    path.append(before(turn, path[-1]))
                last = backwards
                rows.append((backwards[::-1], path[-1][0][0], _follow(path, backwards[::-1])))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            types = (pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["signature", "cost", "audit"])

    backwards = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    ordered = backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
    return ordered.mapInArrow(solve, "signature string, cost long, audit string")


def _conversations(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Sorted rows, conversation by conversation, each as an iterator to be used up before the next."""
    each = (row for batch in rows for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(each, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)


def _signatures(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, signature, gaps) of every conversation in either frame."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    faults = turns.select("conv_id", "turn", "role", "digest", F.when(blank, 1).when(cut, 3).otherwise(0).alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marked = faults.withColumn("fault", F.when((F.col("fault") != 1) & seen, 2).otherwise(F.col("fault")))
    lettered = marked.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", letter(F.col("role"), F.col("fault")).alias("letter"))
    heads = ids.selectExpr("conv_id", "0", "cast(null as long)", "cast(null as string)", "cast(null as binary)", "cast(null as string)")
    sorted_rows = lettered.union(heads).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *order)

    def spell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
            letters, first, last, distinct = [], None, None, 0
            for _, turn, found in turns:
                letters.append(found or "")
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            return conv_id, "".join(letters), last - first + 1 - distinct if distinct else 0

        found = (one(conv_id, turns) for conv_id, turns in _conversations(rows))
        return _in_batches(found, ["conv_id", "signature", "gaps"], [pa.int64(), pa.string(), pa.int64()])

    return sorted_rows.select("conv_id", "turn", "letter").mapInArrow(spell, "conv_id long, signature string, gaps long")


def count_faults(signature: Column) -> dict[str, Column]:
    """Turns with each fault, and neighbours whose roles may not follow one another."""
    of_fault = {name: "".join(chr(65 + 4 * r + k) for r in range(4)) for k, name in enumerate(FAULTS)}
    counts = {name: F.length(signature) - F.length(F.translate(signature, of_fault[name], "")) for name in FAULTS[1:]}
    roles = F.translate(signature, "".join(chr(65 + k) for k in range(16)), "".join(r * 4 for r in ROLES + "?"))
    legal = sum((F.regexp_count(roles, F.lit(f"{a}(?={b})")) for a, b in sorted(LEGAL_PAIRS)), F.lit(0))
    return {k: v.cast("long") for k, v in (counts | {"illegal": F.greatest(F.length(signature) - 1, F.lit(0)) - legal}).items()}


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a SHA-256 digest of the repaired ``role:text`` lines.

    ``turns`` has conv_id, turn, role and text. ``ids`` may name, in a column
    conv_id, conversations to report even if no turn of them is left.
    """
    blank = F.lit(" ")
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    ).withColumn("digest", F.unhex(F.md5("text")))
    ids = (turns if ids is None else ids).select(F.col("conv_id").cast("long")).distinct()
    signatures = cut_lineage(_signatures(turns, ids))
    solved = signatures.join(cheapest_repairs(signatures), "signature")
    counted = solved.select("conv_id", "gaps", *(c.alias(n) for n, c in count_faults(F.col("signature")).items()), "cost", "audit")
    facts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    heads = counted.selectExpr(
        "conv_id", "0 as kind", "cast(null as long) as turn", "audit as role", "'' as text", "cast(null as binary) as digest", f"array({', '.join(facts)}) as facts"
    )
    rows = heads.union(turns.selectExpr("conv_id", "1", "turn", "role", "text", "digest", "cast(null as array<long>)"))
    order = ["conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest"]

    def rewrite(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
            _, audit, _, found = next(turns)
            digest, line, current = hashlib.sha256(), b"", []

            def initials() -> Iterator[str]:
                for turn in turns:
                    current[:] = turn[1:3]
                    yield turn[1][:1]

            for edit, role in steps(audit, initials()):
                if role is not None:
                    kept = current if edit == "K" else (ROLE_OF[role], "" if edit == "I" else current[1])
                    digest.update(line + f"{kept[0]}:{kept[1]}".encode())
                    line = b"\n"
            return conv_id, *found, audit, digest.hexdigest()

        found = (one(conv_id, turns) for conv_id, turns in _conversations(rows))
        return _in_batches(found, ["conv_id", *facts, "audit", "repaired_sha256"], [pa.int64()] * 7 + [pa.string()] * 2)

    in_order = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "facts")
    schema = ", ".join(["conv_id long", *(f"{f} long" for f in facts), "audit string, repaired_sha256 string"])
    return in_order.mapInArrow(rewrite, schema)
