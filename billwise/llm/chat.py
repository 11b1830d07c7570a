"""Format chat turns as training tokens with a loss mask.

Every segment of a turn (role line, text, line end) is encoded on its own and
the reserved ids of the turn marks are spliced in between, so no text can ever
produce a mark.  Where a text spells a mark or any other ``<|...|>`` control
string, it is escaped reversibly as well, so the formatted string stays
unambiguous.  The mask comes from prefix sums over segment borders and covers
exactly the text of the trained role.

A conversation may have any number of turns, so results stay one row per turn;
concatenated in order they are the conversation.

Edge cases: a NULL text or role counts as empty; turns with equal numbers are ordered
by role and text, NULL numbers first; repeated rows are turns of their own; rows
without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billwise.llm.tokens import Vocabulary
from billwise.session import ship_package

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_FORMATTED = pa.struct([("ids", pa.binary()), ("mask", pa.binary())])


def escape(text: str) -> str:
    """No ``<|`` is left: a backslash goes in after ``<`` and any backslashes there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def splice(segments: list[list[int]], trained: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The segments' ids in a row, and a mask that covers segment ``trained``."""
    ends = np.cumsum([len(s) for s in segments])
    steps = np.zeros(ends[-1] + 1, np.int8)
    if trained is not None:
        steps[ends[trained] - len(segments[trained])] += 1
        steps[ends[trained]] -= 1
    return np.concatenate([np.array(s, "<u4") for s in segments]), np.cumsum(steps[:-1]).astype(np.uint8)


def format_turns(turns: DataFrame, vocabulary: Vocabulary, *, trained_role: str = "assistant",
                 role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with columns ``ids`` (little-endian 32-bit token ids) and ``mask`` (a byte of 0 or 1 per token).

    The turn marks take the two ids after the vocabulary's.
    """
    spark = turns.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(vocabulary.definition)
    start, end = vocabulary.size, vocabulary.size + 1

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition.value)
        line_end = tokenizer.encode("\n", add_special_tokens=False).ids
        for roles, texts in batches:
            names = [r or "" for r in roles.to_pylist()]
            bodies = tokenizer.encode_batch([escape(t or "") for t in texts.to_pylist()], add_special_tokens=False)
            heads = {n: tokenizer.encode(escape_role(n) + "\n", add_special_tokens=False).ids for n in set(names)}
            rows = []
            for name, body in zip(names, bodies):
                ids, mask = splice([[start], heads[name], body.ids, [end], line_end], 2 if name == trained_role else None)
                rows.append({"ids": ids.tobytes(), "mask": mask.tobytes()})
            yield pa.array(rows, _FORMATTED)

    encode.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    made = F.arrow_udf(encode, "ids binary, mask binary")(F.col(role), F.col(text))
    return turns.withColumn("_made", made).withColumns({"ids": F.col("_made.ids"), "mask": F.col("_made.mask")}).drop("_made")


class Reader:
    """Reads token ids back into text, turn by turn."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = [*vocabulary.pieces(), TURN_START.encode(), TURN_END.encode()]

    def text(self, ids: np.ndarray) -> str:
        return b"".join(map(self._pieces.__getitem__, ids.tolist())).decode("utf-8")

    def turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        if not (formatted.startswith(TURN_START) and formatted.endswith(TURN_END + "\n")):
            raise ValueError("not a formatted turn")
        role, _, text = formatted[len(TURN_START):-len(TURN_END) - 1].partition("\n")
        return unescape_role(role), unescape(text)


def digest_conversations(turns: DataFrame, vocabulary: Vocabulary, *, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Digests of every conversation as read back from its formatted turns.

    Turns stream through in order, so a conversation of any length needs the memory of one batch.
    """
    ship_package(turns.sparkSession)
    definition = turns.sparkSession.sparkContext.broadcast(vocabulary.definition)
    ordered = (turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                            F.col(text).alias("text"), "ids", "mask")
               .repartition(F.col("conv")).sortWithinPartitions("conv", "turn", "role", "text").select("conv", "ids", "mask"))
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(Vocabulary(definition.value))
        current: object = read  # no conversation yet
        whole: Callable = hashlib.sha256
        count = loss = chars = 0
        turns_sha, loss_sha = whole(), whole()

        def row() -> tuple:
            return current, count, turns_sha.hexdigest(), loss, loss_sha.hexdigest(), chars

        for batch in batches:
            out = []
            for conv, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv", "ids", "mask"))):
                if current is read or conv != current:
                    if current is not read:
                        out.append(row())
                    current, count, loss, chars, turns_sha, loss_sha = conv, 0, 0, 0, whole(), whole()
                tokens, trained = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8).astype(bool)
                formatted = reader.text(tokens)
                name, body = reader.turn(formatted)
                learnt = unescape(reader.text(tokens[trained]))
                turns_sha.update(f"{name}\n{body}\n".encode())
                loss_sha.update(learnt.encode())
                count, loss, chars = count + 1, loss + len(learnt), chars + len(formatted)
            yield _columns(out, batch.schema.field("conv").type)
        if current is not read:
            yield _columns([row()], batch.schema.field("conv").type)

    def _columns(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          names=[conversation, *names])

    key = turns.schema[conversation].dataType.simpleString()
    return ordered.mapInArrow(read, f"`{conversation}` {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
