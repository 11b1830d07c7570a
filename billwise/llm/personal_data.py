"""Find personal data by fixed forms and by the contexts such data stands in.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that
are always reported.  They and long hexadecimal secrets are the seeds of a bootstrap:
the words before a seed are a lexical pattern, and tokens with digits that follow
the same pattern are further instances.  Patterns and instances form a graph that is
scored in rounds: a pattern is as good as its instances, an instance as good as its
best pattern.  Instances of patterns that end up with a high score are reported as well, and
serve as seeds for further patterns, until no new pattern gets a high score.

Edge cases: a NULL text counts as empty; spans are in characters, the end exclusive; a
pattern needs several different seeds or instances found before, so one document cannot establish it by
repeating itself; repeated rows are each reported and count once in the graph.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir, ship_package

KINDS = ["email", "ip", "card", "phone"]  # in the order of spans that start together
SECRET, DISCOVERED = "secret", "identifier"
ROUNDS = 3
# Different seeds or known instances a pattern needs, and the score from which its instances are reported.
MIN_SEEDS, MIN_SCORE = 3, 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so longer runs need not be tried again inside.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])[0-9a-f]{32,}(?![0-9A-Za-z])")
_TOKEN = re.compile(r"(?<![\w@.+-])(?=[A-Za-z_.-]*[0-9])[\w.+-]{5,}", re.ASCII)
_CONTEXT = re.compile(r"[^\W\d_]+|[^\w\s]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @: the longest run before it that no earlier address took."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything that has one of the fixed forms."""
    found = [("email", *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def contexts(text: str, starts: list[int]) -> dict[int, str]:
    """The lexical pattern before every position: the last three words and signs, without digits."""
    out, last, words = {}, deque(maxlen=3), _CONTEXT.finditer(text)
    word = next(words, None)
    for start in sorted(set(starts)):
        while word and word.end() <= start:
            last.append(word[0])
            word = next(words, None)
        cut = [text[word.start():start]] if word and word.start() < start else []
        out[start] = " ".join([*last, *cut][-3:]).lower()
    return out


def identity(instance: str) -> str:
    """An identifier, or its digest where that is shorter."""
    return instance if len(instance) <= 64 else hashlib.sha256(instance.encode()).hexdigest()


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
_MENTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("pattern", pa.string()),
                      ("instance", pa.string())])
_SCAN = pa.struct([("base", pa.list_(_SPAN)), ("mentions", pa.list_(_MENTION))])
_SCAN_DDL = ("base array<struct<start:long,end:long,kind:string>>, "
             "mentions array<struct<start:long,end:long,kind:string,pattern:string,instance:string>>")


def scan(text: str) -> dict:
    """Fixed forms, and every mention of a possible identifier with its context; ``kind`` marks the seeds."""
    base = fixed_forms(text)
    seeds = base + [(SECRET, *m.span()) for m in _SECRET.finditer(text)]
    mentions = [(a, b, kind) for kind, a, b in seeds]
    ends = sorted((a, b) for _, a, b in seeds)
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(ends) and ends[at][1] <= m.start():
            at += 1
        if not (at < len(ends) and ends[at][0] < m.end()):
            mentions.append((*m.span(), None))
    before = contexts(text, [a for a, _, _ in mentions]) if mentions else {}
    return {"base": [{"start": a, "end": b, "kind": k} for k, a, b in base],
            "mentions": [{"start": a, "end": b, "kind": k, "pattern": before[a], "instance": identity(text[a:b])}
                         for a, b, k in mentions]}


def _scored(edges: DataFrame, rounds: int) -> DataFrame:
    """(pattern, score) after some rounds, from edges (pattern, instance, worth)."""
    rated = edges
    for left in reversed(range(rounds)):
        patterns = rated.groupBy("pattern").agg((F.sum("worth") / (F.count("*") + 1)).alias("score")).checkpoint()
        if left:
            best = edges.join(patterns, "pattern").groupBy("instance").agg(F.max(F.greatest("worth", "score")).alias("worth"))
            rated = edges.drop("worth").join(best, "instance")
    return patterns


def good_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, score) of all good patterns, from mentions (pattern, instance, kind).

    Instances of good patterns count like seeds for the patterns that are left, until no more turn out good.
    """
    edges = (mentions.where("pattern != ''").groupBy("pattern", F.xxhash64("instance").alias("instance"))
             .agg(F.max(F.col("kind").isNotNull()).alias("seed")).checkpoint())
    known = edges.where("seed").select("instance", F.lit(1.0).alias("worth")).distinct().checkpoint()
    good = edges.select("pattern", F.lit(0.0).alias("score")).limit(0)
    while True:
        enough = (edges.join(known, "instance").groupBy("pattern").count().where(F.col("count") >= MIN_SEEDS)
                  .join(good, "pattern", "left_anti").select("pattern"))
        likely = (edges.join(enough, "pattern", "left_semi").join(known, "instance", "left")
                  .select("pattern", "instance", F.coalesce("worth", F.lit(0.0)).alias("worth")).checkpoint())
        new = _scored(likely, rounds).where(F.col("score") >= MIN_SCORE)
        if new.isEmpty():
            return good
        good = good.unionByName(new).checkpoint()
        found = likely.join(new, "pattern").select("instance", F.col("score").alias("worth"))
        known = known.unionByName(found).groupBy("instance").agg(F.max("worth").alias("worth")).checkpoint()


def find_personal_data(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row with ``base`` (spans of fixed form) and ``spans`` (all spans).

    Spans are structs of start, end and kind, in the order they start.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t or "") for t in texts.to_pylist()], _SCAN)

    scan_texts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    own = keep if keep is not None else [c for c in docs.columns if c != text]
    scanned = (docs.select(*[F.col(c).alias(f"_keep_{c}") for c in own],
                           F.arrow_udf(scan_texts, _SCAN_DDL).asNondeterministic()(F.col(text)).alias("_scan"))
               .select("*", F.monotonically_increasing_id().alias("_row")).checkpoint())
    mentions = scanned.select("_row", F.explode("_scan.mentions").alias("m")).select("_row", "m.*")
    good = good_patterns(mentions).select("pattern")
    secrets = mentions.where(F.col("kind") == SECRET)
    followed = mentions.where("kind IS NULL").join(good, "pattern", "left_semi").withColumn("kind", F.lit(DISCOVERED))
    more = (secrets.select("_row", "start", "end", "kind").unionByName(followed.select("_row", "start", "end", "kind"))
            .groupBy("_row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("_more")))
    spans = F.concat(F.col("_scan.base"), F.coalesce("_more", F.array().cast("array<struct<start:long,end:long,kind:string>>")))
    return scanned.join(more, "_row", "left").select(
        *[F.col(f"_keep_{c}").alias(c) for c in own], F.col("_scan.base").alias("base"), in_order(spans).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed, then by end."""
    listed = F.array(*[F.lit(k) for k in [*KINDS, SECRET, DISCOVERED]])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(listed, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def masked(text: Column, spans: Column) -> Column:
    """``mask`` as a column; NULL spans leave the text as it is."""

    def mask_texts(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not s else mask(t, s) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    mask_texts.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.arrow_udf(mask_texts, "string")(text, spans)
