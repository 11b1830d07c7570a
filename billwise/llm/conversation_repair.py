"""Find faults in the order and texts of chat turns, and repair every conversation at the least cost.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in alternation, the assistant's last.  Turns that are blank or
repeat an earlier one (same role and text) must go; a turn whose text does not end a
sentence may stay at a small price.  The edits, by their letters in an audit:

* ``K`` keep a turn (0), ``R`` give it the role that fits (2), ``D`` delete it (3),
* ``I`` insert a turn without text in the role that fits (2).

The best edits of a turn depend only on what follows it and on the role before it.
So every conversation is written as a signature, one letter a turn for role and
fault, and signatures share the nodes of one automaton wherever their endings are
equal: the cheapest way to finish is worked out once per node and preceding role,
however many conversations end that way.  Signatures are visited in the order of
their reversed text, which walks the automaton depth first, so that a task holds a
single path of it, whatever the number of conversations.

Turns stream through in order; a conversation of any length needs one byte a turn
and the memory of one batch.

Edge cases: a NULL text or role counts as empty; turns are ordered by number, NULL
first, then by role and text; repeated rows are turns of their own; rows without a
conversation id form one conversation; only roles that begin with s, u or a can be
kept; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir, ship_package

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = "suao"  # initials of system, user, assistant and any other role
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"  # signature letters, by role and fault
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

# What came before: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING = (USER, USER, ASSISTANT, USER)  # the turn that may always follow
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
END = (0, 2 * INSERT, INSERT, 0)  # cost to finish once no turn is left


def find_faults(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Every different turn (conv, turn, role, text) with its number of ``copies`` and their signature letters."""
    conv = F.col("conv")
    rows = (turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    told = F.sha2("text", 256)
    repeated = (rows.groupBy(conv.alias("_conv"), F.col("role").alias("_role"), told.alias("_told"))
                .agg(F.min(F.struct("turn")).alias("_first"), F.count(F.lit(1)).alias("_turns")).where("_turns > 1"))
    same = conv.eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (told == F.col("_told"))

    said = F.rtrim("text", F.lit(WHITESPACE))
    kind = F.greatest(F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1)), F.lit(0))
    place = F.when((kind == 0) | (F.col("role") == ""), 4).otherwise(kind)

    def letter(letters: str) -> Column:
        return F.substring(F.lit(letters), place, F.lit(1))

    seen_before = F.col("_first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("_first"))
    first = (F.when(seen_before, letter(DUPLICATE))
             .when(F.right(said, F.lit(1)).isin(".", "!", "?"), letter(SOUND)).otherwise(letter(TRUNCATED)))
    marks = F.when(said == "", F.repeat(letter(BLANK), F.col("copies"))).otherwise(
        F.concat(first, F.repeat(letter(DUPLICATE), F.col("copies") - 1)))
    return rows.join(repeated, same, "left").select("conv", "turn", "role", "text", "copies", marks.alias("marks"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition(F.col("conv")).sortWithinPartitions("conv", *first, "turn", "role", "text")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature of each conversation, and how many numbers are missing between its first and last turn."""
    started, current, letters = False, None, io.StringIO()
    low = high = None
    numbers = 0

    def row() -> tuple:
        return current, 0 if low is None else high - low + 1 - numbers, letters.getvalue()

    for batch in batches:
        out = []
        for conv, turn, marks in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "marks"))):
            if not started or conv != current:
                if started:
                    out.append(row())
                started, current, letters, low, high, numbers = True, conv, io.StringIO(), None, None, 0
            letters.write(marks)
            if turn is not None and turn != high:
                low, high, numbers = turn if low is None else low, turn, numbers + 1
        yield _batch(out, batch.schema.field("conv").type)
    if started:
        yield _batch([row()], batch.schema.field("conv").type)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, (key, pa.int64(), pa.string()))],
                                      names=["conv", "gaps", "signature"])


@lru_cache(maxsize=None)
def best_edits(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Cost to finish from a turn, and the first edit on the way, for each thing that may come before it.

    ``after`` is the cost to finish from the next turn.  Equally cheap edits go by their letter; every letter
    leads to one place only, so this also decides between whole audits.
    """
    price = UNFINISHED if letter.isupper() else 0

    def options(before: int) -> dict[str, int]:
        found = {"D": DELETE + after[before]}
        if letter != "x":
            found["R"] = REROLE + price + after[FITTING[before]]
            if (before, letter.lower()) in FOLLOWS:
                found["K"] = price + after[FOLLOWS[before, letter.lower()]]
        return found

    plain = [min(options(before).values()) for before in range(4)]
    costs = []
    for before in range(4):
        then = FITTING[before]
        costs.append(min(plain[before], INSERT + plain[then], 2 * INSERT + plain[FITTING[then]]))
    first = [min(e for e, c in (options(b) | {"I": INSERT + costs[FITTING[b]]}).items() if c == costs[b]) for b in range(4)]
    return tuple(costs), "".join(first)


class EndingTree:
    """The path of automaton nodes for one signature at a time; what it shares with the last one stays."""

    def __init__(self) -> None:
        self._read = ""
        self._nodes: list[tuple[int, tuple[int, ...], str]] = [(0, END, "")]  # cost so far, further cost, first edits

    def audit(self, backwards: str) -> tuple[int, str]:
        """Least cost and edits for a signature given from its last letter to its first."""
        shared = next((i for i, (a, b) in enumerate(zip(self._read, backwards)) if a != b), min(len(self._read), len(backwards)))
        del self._nodes[shared + 1:]
        for letter in backwards[shared:]:
            total, after, _ = self._nodes[-1]
            costs, first = best_edits(letter, after)
            least = min(costs)  # costs are kept relative, so few different ones occur
            self._nodes.append((total + least, tuple(c - least for c in costs), first))
        self._read = backwards
        edits, before, at = [], START, len(backwards)
        while at:
            edit = self._nodes[at][2][before]
            edits.append(edit)
            if edit == "K":
                before = FOLLOWS[before, backwards[at - 1].lower()]
            elif edit != "D":
                before = FITTING[before]
            at -= edit != "I"
        edits.append("I" * (END[before] // INSERT))
        total, costs, _ = self._nodes[-1]
        return total + costs[START], "".join(edits)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: conv, gaps, blank, duplicate, truncated, illegal (pairs of roles), cost and audit.

    Takes the rows of :func:`find_faults`.
    """
    spark = faults.sparkSession
    ship_package(spark)
    key = faults.schema["conv"].dataType.simpleString()
    signed = _in_order(faults).select("conv", "turn", "marks").mapInArrow(
        _signatures, f"conv {key}, gaps long, signature string")
    doomed = F.translate("signature", BLANK + DUPLICATE, "x" * 8)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_ending = (signed.withColumn("backwards", F.reverse(doomed)).repartitionByRange(tasks, "backwards", "conv")
                 .sortWithinPartitions("backwards"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = EndingTree()
        for batch in batches:
            made = [tree.audit(backwards) for backwards in batch["backwards"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["gaps"], batch["signature"], pa.array([m[0] for m in made], pa.int64()),
                 pa.array([m[1] for m in made], pa.string())], names=["conv", "gaps", "signature", "cost", "audit"])

    planned = by_ending.mapInArrow(repair, f"conv {key}, gaps long, signature string, cost long, audit string")
    roles = F.translate("signature", TRUNCATED + BLANK + DUPLICATE, ROLES * 3)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))

    def count(letters: str) -> Column:
        return F.regexp_count("signature", F.lit(f"[{letters}]")).cast("long")

    return planned.select("conv", "gaps", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"),
                          count(TRUNCATED).alias("truncated"),
                          (F.length("signature") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv, position, role, text) that the planned edits leave, in order within each partition."""
    key = faults.schema["conv"].dataType
    rows = faults.select("conv", "turn", "role", "text", "copies", F.lit(None).cast("string").alias("audit"))
    edits = plans.select("conv", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "copies")),
                         "audit")
    both = _in_order(rows.unionByName(edits).withColumn("is_turn", F.col("audit").isNull()), "is_turn")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, position, before = "", 0, 0, 0, START
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text, copies, edits in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text", "copies", "audit"))):
                if edits is not None:
                    audit, at, last, position, before = edits, 0, len(edits.rstrip("I")), 0, START
                    continue
                while copies or last <= at < len(audit):  # turns inserted at the end go with the last row
                    edit, at = audit[at], at + 1
                    copies -= edit != "I"
                    if edit == "D":
                        continue
                    before = FOLLOWS[before, role[0]] if edit == "K" else FITTING[before]
                    out.append((conv, position, role if edit == "K" else ROLE_OF[before], "" if edit == "I" else text))
                    position += 1
            columns = list(zip(*out)) or [[]] * 4
            kinds = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             names=["conv", "position", "role", "text"])

    return both.mapInArrow(apply, f"conv {key.simpleString()}, position long, role string, text string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; takes :func:`repaired_turns` as they come."""
    key = turns.schema["conv"].dataType

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, sha = False, None, hashlib.sha256()
        kind = None
        for batch in batches:
            kind, out = batch.schema.field("conv").type, []
            for conv, position, role, text in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if position == 0:
                    if started:
                        out.append((current, sha.hexdigest()))
                    started, current, sha = True, conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], kind), pa.array([r[1] for r in out], pa.string())],
                                             names=["conv", "repaired_sha256"])
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([sha.hexdigest()])],
                                             names=["conv", "repaired_sha256"])

    return turns.mapInArrow(digest, f"conv {key.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired turns, one row per conversation."""
    checkpoint_dir(turns.sparkSession)
    faults = find_faults(turns, conversation=conversation, turn=turn, role=role, text=text).checkpoint()
    plans = plan_repairs(faults).checkpoint()
    digests = digest_turns(repaired_turns(faults, plans)).withColumnRenamed("conv", "_conv")
    return (plans.join(digests, F.col("conv").eqNullSafe(F.col("_conv")), "left")
            .select(F.col("conv").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
