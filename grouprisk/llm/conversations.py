"""Repairs the turns of conversations with the fewest changes.

A sound conversation is ``(system)? (user assistant)+``, or empty. Its turns are aligned to that
pattern by edit distance: for each length that can still be cheapest, a Wagner-Fischer table is
filled inside the band that the best cost so far leaves open, and the cheapest alignments are
compared by their edits. Long conversations are aligned a block at a time; what a block may leave
behind (nothing, a system turn, a user's question, an answer) is all that the next one depends on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.session import provide_library

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANK_TURN, REPEATED_TURN, TRUNCATED_TURN = 1, 2, 3
_BLOCK = 16
_ROLES = {"u": "user", "a": "assistant"}
_WHITE_SPACE = " \t\n\v\f\r"
#: Initials of roles that may follow each other.
_SOUND = {"su", "ua", "au"}


def _use(turn: str, role: str) -> float:
    """The cost of a turn in the place of ``role``: kept, or with its role changed."""
    if turn == "-" or role == "s" != turn.lower():
        return float("inf")
    return (0 if turn.lower() == role else REROLE) + (TRUNCATED if turn.isupper() else 0)


def _aligned(turns: str, roles: str, limit: float) -> tuple[float, str] | None:
    """The cheapest edits from ``turns`` to ``roles``, the first in order of ties; None above
    ``limit``. Cells from which more insertions or deletions are needed than that are left out."""
    n, m, never = len(turns), len(roles), float("inf")
    cost = [[never] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if INSERT * (abs(i - j) + abs(n - i - m + j)) > limit:
                continue
            cost[i][j] = 0 if (i, j) == (n, m) else min(
                DELETE + cost[i + 1][j] if i < n else never,
                INSERT + cost[i][j + 1] if j < m and roles[j] != "s" else never,
                _use(turns[i], roles[j]) + cost[i + 1][j + 1] if i < n and j < m else never)
    if cost[0][0] > limit:
        return None
    i = j = 0
    edits = []
    while (i, j) != (n, m):
        if i < n and cost[i][j] == DELETE + cost[i + 1][j]:
            edits.append("D")
            i += 1
        elif j < m and roles[j] != "s" and cost[i][j] == INSERT + cost[i][j + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(edits)


@lru_cache(100_000)
def _block_edits(turns: str, before: str) -> dict[str, tuple[float, str]]:
    """The cheapest (cost, edits) of a block for each role that it can end with, after ``before``."""
    best: dict[str, tuple[float, str]] = {}
    n = len(turns)
    for start in ("", "s") if not before else ("",):
        following = "au" if before == "u" else "ua"
        for m in sorted(range(2 * n + 4), key=lambda m: abs(m - n)):
            if m < len(start):
                continue
            roles = start + (following * (m // 2 + 1))[:m - len(start)]
            end = roles[-1:] or before
            limit = best[end][0] if end in best else DELETE * n + INSERT * m
            if max(INSERT * (m - n), DELETE * (n - m)) <= limit and (found := _aligned(turns, roles, limit)):
                best[end] = min(found, best.get(end, found))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) that make the pattern of turns sound, of equal ones the first in ASCII order.

    A turn is written as the initial of its role (``x`` for other roles), in upper case if its
    text is truncated, or as ``-`` if it must be deleted. Edits are Keep, Rerole, Delete, Insert.
    """
    ends: dict[str, tuple[float, str]] = {"": (0, "")}
    # At least one block, so that a conversation without turns has an end, too.
    for at in range(0, len(turns), _BLOCK):
        reached: dict[str, tuple[float, str]] = {}
        for before, (cost, edits) in ends.items():
            for end, (more, own) in _block_edits(turns[at:at + _BLOCK], before).items():
                found = (cost + more, edits + own)
                reached[end] = min(found, reached.get(end, found))
        ends = reached
    cost, edits = min(ends[end] for end in ("", "a") if end in ends)
    return int(cost), edits


class _Text:
    """The digest of the repaired conversation; its texts pass through one at a time."""

    def __init__(self, edits: str):
        self._edits, self._digest, self._last, self._empty = iter(edits), hashlib.sha256(), "", True

    def _add(self, role: str, text: str) -> None:
        self._digest.update(f"{'' if self._empty else '\n'}{role}:{text}".encode())
        self._last, self._empty = role[:1], False

    def turn(self, role: str, text: str) -> None:
        for edit in self._edits:
            if edit == "K":
                self._add(role, text)
            elif edit != "D":
                self._add(_ROLES["a" if self._last == "u" else "u"], text if edit == "R" else "")
            if edit != "I":
                return

    def close(self) -> str:
        self.turn("", "")
        return self._digest.hexdigest()


def _repaired(rows: Iterator[tuple]) -> dict:
    """The result of one conversation, whose rows come twice: first patterns, then texts."""
    numbers, faults, illegal, pattern, last, text = [None, None, 0], [0] * 4, 0, [], None, None
    for _, step, turn, role, fault, words in rows:
        if step == 1:
            faults[fault] += 1
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            initial = role[:1]
            illegal += last is not None and last + initial not in _SOUND
            last = initial
            known = initial if initial and initial in "sua" else "x"
            pattern.append("-" if fault in (BLANK_TURN, REPEATED_TURN) else known.upper() if fault else known)
        elif step == 2:
            if text is None:
                cost, edits = cheapest_edits("".join(pattern))
                text = _Text(edits)
            text.turn(role, words)
    if text is None:
        cost, edits, text = 0, "", _Text("")
    first, final, distinct = numbers
    return {"gaps": final - first + 1 - distinct if distinct else 0, "blank": faults[BLANK_TURN],
            "duplicate": faults[REPEATED_TURN], "truncated": faults[TRUNCATED_TURN], "illegal": illegal,
            "cost": cost, "audit": edits, "repaired_sha256": text.close()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
    results = ({"id": key} | _repaired(turns) for key, turns in groupby(rows, itemgetter(0)))
    for some in batched(results, 5_000):
        yield pa.RecordBatch.from_pylist(some, _RESULT)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Turns are taken by number, null ones first, then by role and text. The first fault of a turn
    counts: ``blank`` (no text but white space), ``duplicate`` (same role and text as an earlier
    one), ``truncated`` (does not end with a full stop, exclamation or question mark). ``gaps``
    counts missing numbers, ``illegal`` neighbours whose roles may not follow each other. ``audit``
    has the initials of the edits (Keep, Rerole, Delete, Insert), ``cost`` their sum, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    ``conversations`` may name (in ``id_col``) conversations that must appear even if they have no
    turns; those get zeros and an empty audit. Null roles and texts count as empty, and turns
    with a null id as one conversation. Ids and turn numbers are integers. One task repairs a
    conversation, holding a few bytes for each turn; texts only pass through.
    """
    provide_library(turns.sparkSession)
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.lit(True).alias("real"))
    if conversations is not None:
        named = conversations.select(F.col(id_col).cast("long").alias("id"), F.lit(False).alias("real"))
        rows = rows.unionByName(named.distinct(), allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy("real", F.col("turn").asc_nulls_first(), "role", "text")
    copies = Window.partitionBy("id", "role", "text").orderBy("place")
    end = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = (F.when(end == "", BLANK_TURN).when(F.row_number().over(copies) > 1, REPEATED_TURN)
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), TRUNCATED_TURN).otherwise(0))
    # Each turn passes twice: the edits must be known before the first text is. The windows have
    # already brought the turns of a conversation together.
    step = F.explode(F.when(F.col("real"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0)))).alias("step")
    rows = (rows.withColumn("place", F.row_number().over(order)).withColumn("fault", fault)
            .select("id", step, "place", "turn", "role", "fault", "text")
            .sortWithinPartitions("id", "step", "place")
            .select("id", "step", "turn", "role", "fault", F.when(F.col("step") == 2, F.col("text"))))
    schema = f"id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"
    return rows.mapInArrow(_repair, schema).withColumnRenamed("id", id_col)
