"""Repairs the turns of conversations so that user and assistant alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns are aligned to strings of that form, one for each feasible length,
by edit distance; the cheapest alignment says what to do with every turn.  A found cost bounds
the cells of the next table and the lengths that can still be better.

Conversations stream through their task in order.  They are aligned in parts of a few turns,
with the cheapest repair kept for each way in which a part can end, so a conversation of any
length costs time in proportion to its turns, and its texts leave memory as soon as all those
repairs agree on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits. Keeping a turn is free, unless its text is cut off.
DELETE, INSERT, RENAME, CUT_OFF = 2, 5, 1, 5
#: Turns that are aligned at once.
PART = 12
#: Where a conversation stands: nothing said, system has spoken, user has asked, assistant has answered.
START, OPENED, ASKED, ANSWERED = range(4)
COMPLETE = (START, ANSWERED)
_ENDS = {"s": OPENED, "u": ASKED, "a": ANSWERED}
_ROLES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 30
_BATCH_ROWS, _BATCH_CHARS = 5000, 16_000_000

#: No character that could be read, and a last such character that ends no sentence.
BLANK = r"\A[\x20\x09-\x0D]*\z"
CUT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest alignment of ``turns`` to ``target`` that costs at most ``limit``.

    A turn is the initial of its role, in upper case if its text is cut off, or ``x`` if it
    must go.  Edits are ``D`` delete, ``I`` insert, ``K`` keep and ``R`` rename; of equally
    cheap ones, those that sort first.  Only the band of cells is filled in which an
    alignment within the limit can lie.
    """
    n, m = len(turns), len(target)
    surplus = n - m
    least = DELETE * surplus if surplus > 0 else -INSERT * surplus
    if least > limit:
        return None
    slack = (limit - least) // (DELETE + INSERT)
    low, high = min(0, surplus) - slack, max(0, surplus) + slack

    def match(i: int, j: int) -> int:
        turn, role = turns[i], target[j]
        if turn == "x" or role == "s" and turn not in "sS":
            return _NEVER
        return (CUT_OFF if turn.isupper() else 0) + (0 if turn.lower() == role else RENAME)

    costs = [[_NEVER] * (m + 2) for _ in range(n + 2)]  # from row i and column j to the end
    for i in range(n, -1, -1):
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            if i == n and j == m:
                costs[i][j] = 0
                continue
            best = costs[i + 1][j] + DELETE if i < n else _NEVER
            if j < m and target[j] != "s":
                best = min(best, costs[i][j + 1] + INSERT)
            if i < n and j < m:
                best = min(best, costs[i + 1][j + 1] + match(i, j))
            costs[i][j] = min(best, _NEVER)
    if costs[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        cost = costs[i][j]
        if i < n and costs[i + 1][j] + DELETE == cost:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and costs[i][j + 1] + INSERT == cost:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(edits)


def _targets(begin: int, longest: int) -> Iterator[str]:
    """Every string of at most ``longest`` roles that may follow, of each length."""
    turn = "au" if begin == ASKED else "ua"
    for length in range(longest + 1):
        alternating = (turn * (length // 2 + 1))[:length]
        yield alternating
        if begin == START and length:
            yield "s" + alternating[:-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, begin: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a part that begins at ``begin``, for each way in which it can end.

    The ``last`` part of a conversation must end it completely.
    """
    n = len(turns)
    # All turns deleted and two inserted is always possible, which bounds the insertions.
    targets = sorted(_targets(begin, n + (DELETE * n + 2 * INSERT) // INSERT), key=lambda t: abs(n - len(t)))
    best: dict[int, tuple[int, str]] = {}
    for target in targets:
        end = _ENDS[target[-1]] if target else begin
        if last and end not in COMPLETE:
            continue
        bound = DELETE * n + INSERT * len(target)
        found = align(turns, target, min(bound, best[end][0]) if end in best else bound)
        if found and (end not in best or found < best[end]):
            best[end] = found
    return best


class _Repair:
    """One conversation while its turns pass by."""

    def __init__(self) -> None:
        self.paths = {START: (0, "")}  # edits not yet carried out, by where they lead
        self.held: list[tuple] = []  # turns not yet carried out
        self.waiting = ""  # codes of turns not yet aligned
        self.next_role = "u"

    def add(self, code: str, turn: tuple) -> Iterator[tuple]:
        """Take a turn, and give back those whose repair is settled."""
        if len(self.waiting) == PART:
            yield from self._advance(last=False)
        self.waiting += code
        self.held.append(turn)

    def finish(self) -> Iterator[tuple]:
        yield from self._advance(last=True)

    def _advance(self, last: bool) -> Iterator[tuple]:
        paths: dict[int, tuple[int, str]] = {}
        for begin, (cost, edits) in self.paths.items():
            for end, (more, then) in cheapest_edits(self.waiting, begin, last).items():
                found = cost + more, edits + then
                if end not in paths or found < paths[end]:
                    paths[end] = found
        self.waiting = ""
        settled = min(paths.values())[1] if last else commonprefix([edits for _, edits in paths.values()])
        self.paths = {end: (cost, edits[len(settled) :]) for end, (cost, edits) in paths.items()}
        at = 0
        for edit in settled:
            role = _ROLES[self.next_role]
            if edit == "I":
                yield None, None, None, edit, role, ""
            else:
                number, fault, was, text = self.held[at]
                at += 1
                if edit == "K":
                    role = was
                yield number, fault, was, edit, *((None, None) if edit == "D" else (role, text))
            if edit in "IR" or edit == "K" and role[0] != "s":
                self.next_role = "a" if self.next_role == "u" else "u"
        del self.held[:at]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` with what the repair does to it, and the turns it inserts.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty.
    Turns are taken in order of ``turn``, nulls first, then of role and text.  Returns
    ``conv_id``; ``turn``, ``fault`` and ``old_role`` (null for inserted turns); ``edit`` (see
    ``align``); and the repaired ``role`` and ``text`` (null for deleted turns).  ``fault`` is
    ``blank``, ``duplicate`` (role and text were there before), ``truncated`` or null.  Blank
    and duplicate turns are always deleted.

    A conversation's rows follow each other in order in one partition.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("text").rlike(BLANK), "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(F.col("text").rlike(CUT), "truncated")
    )
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, turn bigint, fault string, old_role string, edit string, role string, text string"
    names = ["conv_id", "turn", "fault", "old_role", "edit", "role", "text"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        out: list[tuple] = []
        chars = 0
        current, repair = None, None

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
            for conversation, number, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if repair is None or conversation != current:
                    if repair:
                        out.extend((current, *t) for t in repair.finish())
                    current, repair = conversation, _Repair()
                code = role[:1] if role[:1] in ("s", "u", "a") else "o"
                code = "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
                out.extend((current, *t) for t in repair.add(code, (number, fault, role, text)))
                chars += len(text)
                if out and (len(out) > _BATCH_ROWS or chars > _BATCH_CHARS):
                    yield batch_of(out)
                    out, chars = [], 0
        if repair:
            out.extend((current, *t) for t in repair.finish())
        if out:
            yield batch_of(out)

    return rows.mapInArrow(repaired, schema)


class _Report:
    """Counts and digests of one conversation while its repaired turns pass by."""

    COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    PRICES = {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}

    def __init__(self) -> None:
        self.counts = dict.fromkeys(self.COUNTS, 0)
        self.edits: list[str] = []
        self.digest, self.separator = hashlib.sha256(), b""
        self.before: str | None = None
        self.latest: int | None = None

    def add(self, number: int | None, fault: str | None, was: str | None, edit: str, line: bytes | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += self.PRICES[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if line is not None:
            self.digest.update(self.separator + line)
            self.separator = b"\n"
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + was[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = was[:1]
        if number is not None and number != self.latest:
            self.counts["gaps"] += 0 if self.latest is None else number - self.latest - 1
            self.latest = number

    def row(self) -> tuple:
        return *self.counts.values(), "".join(self.edits), self.digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned, in the order it left them.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` (neighbours that may not
    follow each other); the ``cost`` and the ``audit`` of all edits; and ``repaired_sha256``
    over the lines ``role:text``.  Texts are digested as they pass and never held together.
    """
    names = ["conv_id", *_Report.COUNTS, "audit", "repaired_sha256"]
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in _Report.COUNTS)}, audit string, repaired_sha256 string"
    line = F.concat("role", F.lit(":"), "text").cast("binary")

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report, types = None, None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * len(_Report.COUNTS), pa.string(), pa.string()]
            done: list[tuple] = []
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conversation != current:
                    if report:
                        done.append((current, *report.row()))
                    current, report = conversation, _Report()
                report.add(*turn)
            if done:
                yield batch_of(done)
        if report:
            yield batch_of([(current, *report.row())])

    return repaired.select("conv_id", "turn", "fault", "old_role", "edit", line.alias("line")).mapInArrow(reported, schema)
