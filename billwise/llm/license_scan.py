"""Detect license statements with ordered signature rules, in column expressions only.

Texts are lower-cased and reduced to words with single spaces.  A keyword
prefilter picks the few documents that can match at all; only there are the
signature rules tried, each behind its own keyword.  Where detections overlap,
an interval that lies inside another one is dropped, and of equal intervals the
one with the higher priority stays.

Base phrases are counted at every place they stand and are always kept.

Edge cases: a NULL text counts as empty and has no words; word numbers are 0-based;
documents are judged row by row, so repeated rows repeat their result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licenses: label, keyword that must occur, regex over normalised words.
NAMES = [
    ("mit", " mit ", "mit"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("gpl-2", "general public", "(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", "(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?2 1"),
    ("lgpl-3", "lesser general", "(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?3(?: 0)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("mpl-2", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mpl", "mpl(?: version| v)? ?2(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: version| v)? ?1(?: 0)?"),
    ("isc", " isc ", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost software(?: license)?(?: version)?(?: 1(?: 0)?)?"),
    ("artistic-2", "artistic", "(?:perl )?artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "by nc nd", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "by nc sa", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "by nc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "by nd", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "by sa", "cc by sa(?: [1-4] 0)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] 0)?"),
    ("odbl", "open database", "open database license"),
    ("proprietary", "proprietary", "proprietary"),
]

# How the notices of the GNU licenses give the version: "... as published by the Free Software Foundation, either version 3".
_PUBLISHED = "(?: [al]?gpl)? as published by the free software foundation(?: inc)?(?: either)? (?:version|v) ?"
for _label, _keyword, _name, _version in [
        ("gpl-1", "general public", "", "1"), ("gpl-2", "general public", "", "2"), ("gpl-3", "general public", "", "3"),
        ("lgpl-2", "library general", "library ", "2"), ("lgpl-2", "lesser general", "lesser ", "2"),
        ("lgpl-2.1", "lesser general", "lesser ", "2 1"), ("lgpl-3", "lesser general", "lesser ", "3"),
        ("agpl-3", "affero", "affero ", "3")]:
    _full = f"(?:gnu )?{_name}general public licen[cs]e"
    NAMES += [(_label, _keyword, f"{_full}{_PUBLISHED}{_version}(?: 0)?(?: of the licen[cs]e)?(?! [0-9])"),
              (_label, _keyword, f"{_full} [al]?gpl(?: version| v)? ?v?{_version}(?: 0)?(?! [0-9])"),
              (_label, _keyword, f"version {_version}(?: 0)? of the {_full}")]

# Creative Commons licenses by their long names; the terms after "attribution" make the label.
_NC, _ND, _SA = " non ?commercial", " no ?deriv(?:ative|s|atives)?(?: works)?", " share ?alike"
NAMES += [(label, "creative commons", f"creative commons attribution{terms}(?: version)?(?: [1-4] [05])?"
                                      "(?: international| unported| generic)?(?: public)?")
          for label, terms in [("cc-by", ""), ("cc-by-nc", _NC), ("cc-by-nd", _ND), ("cc-by-sa", _SA),
                               ("cc-by-nc-nd", f"(?:{_NC}{_ND}|{_ND}{_NC})"), ("cc-by-nc-sa", f"(?:{_NC}{_SA}|{_SA}{_NC})")]]

# Names without a version, for statements that give none.
FAMILIES = [
    ("gpl", "general public", "(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public licen[cs]e(?: gpl)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e(?: lgpl)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e(?: agpl)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("mpl", " mpl ", "mpl"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("cddl", "cddl", "cddl"),
    ("artistic", "artistic", "(?:perl )?artistic(?: licen[cs]e)?"),
    ("cc", "creative commons", "creative commons"),
]

# Texts of licenses, which often stand without a title: label, keyword, regex, weight of the evidence.
# Of two that match the same words, the later one counts.
_BSD = ("redistributions? and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met")
_ENDORSE = "(?: [^ ]+){1,150}? (?:neither the names?|used to endorse or promote)"
BODIES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                              "and associated documentation files", 0.95),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy "
                                  "of the software and accompanying documentation covered by this license", 0.95),
    ("bsd-2", "redistribution", _BSD, 0.9),
    ("bsd-3", "redistribution", _BSD + _ENDORSE, 0.95),
    ("bsd-4", "all advertising materials", f"{_BSD}(?: [^ ]+){{1,100}}? all advertising materials{_ENDORSE}", 0.95),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
                              "without fee is hereby granted", 0.95),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such", 0.9),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain", 0.95),
    ("gpl-2", "general public", "gnu general public license version 2 june 1991", 0.95),
    ("gpl-3", "general public", "gnu general public license version 3 29 june 2007", 0.95),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license version 2 1 february 1999", 0.95),
    ("lgpl-3", "lesser general", "gnu lesser general public license version 3 29 june 2007", 0.95),
    ("agpl-3", "affero", "gnu affero general public license version 3 19 november 2007", 0.95),
]

# Ways of stating a license around its name {0}: regex, priority (higher wins), weight of the evidence.
STATEMENTS = [
    ("spdx license identifier {0}", 9, 1.0),
    ("(?:re)?licen[cs]ed under (?:the terms of )?(?:an? |the )?{0}(?: licen[cs]e)?(?: version [0-9](?: [0-9])?)?", 8, 0.95),
    ("(?:released|distributed|published|available|provided) under (?:the terms of )?(?:an? |the )?{0}(?: licen[cs]e)?", 7, 0.9),
    ("under the terms of (?:the |an? )?{0}(?: licen[cs]e)?", 6, 0.85),
    ("subject to the terms of (?:the |an? )?{0}(?: licen[cs]e)?", 6, 0.85),
    ("permission is granted under (?:the )?{0}(?: licen[cs]e)?", 6, 0.85),
    ("subject to (?:an? |the )?{0} licen[cs]e", 5, 0.8),
    ("licen[cs]e(?: is| type)? {0}", 4, 0.7),
    ("{0} licen[cs]ed?", 3, 0.6),
]
BASE_WEIGHT = 0.9

# Words of which every statement and every license text has at least one.
GATES = ["licens", "licenc", "released under", "distributed under", "published under", "available under",
         "provided under", "under the terms of", "permission is granted under",
         "hereby granted", "redistribution", "altered source versions", "unencumbered software", "subject to the terms of"]


@dataclass(frozen=True)
class Rule:
    """One signature: a regex over normalised words, tried only where ``keyword`` occurs."""

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float


def signature_rules() -> list[Rule]:
    """Every license name in every way of stating it, and the license texts, most telling first.

    A name with its version or terms goes before a name without, which must not be followed by a number.
    """
    rules = [Rule(label, keyword, f"(?<= ){form.format(name)}(?= ){after}", priority + specific, weight)
             for names, specific, after in ((NAMES, 10, ""), (FAMILIES, 0, "(?! (?:version |v ?)?[0-9])"))
             for form, priority, weight in STATEMENTS for label, keyword, name in names]
    rules += [Rule(label, keyword, f"(?<= ){body}(?= )", 20 + i, weight) for i, (label, keyword, body, weight) in enumerate(BODIES)]
    return sorted(rules, key=lambda r: (-r.priority, r.label))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def normalised(text: Column) -> Column:
    """Lower-cased words with one space before, between and after them; no words: one space."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's regex matches: structs of first word, end word (exclusive), label, priority, weight."""
    gaps = F.split(words, rule["pattern"], -1)
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    place = "array<struct<first:int,end:int,label:string,priority:int,weight:double>>"
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(place).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["at"] + _spaces(x["gap"])
        end = first + _spaces(x["match"])
        hit = F.struct(first.alias("first"), (end + 1).alias("end"), rule["label"].alias("label"),
                       rule["priority"].alias("priority"), rule["weight"].alias("weight"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(hit)).alias("out"))

    return F.aggregate(steps, start, step, lambda acc: acc["out"])


def _rule_array(rules: list[Rule]) -> Column:
    return F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                              F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"),
                              F.lit(r.weight).alias("weight")) for r in rules])


def _apply(words: Column, rules: list[Rule]) -> Column:
    """All places of all rules whose keyword occurs."""
    live = F.filter(_rule_array(rules), lambda r: F.contains(words, r["keyword"]))
    return F.flatten(F.transform(live, lambda r: _places(words, r)))


def unsuppressed(places: Column) -> Column:
    """Places outside every other place's interval; of equal intervals, the highest priority."""
    order = F.array_sort(F.transform(places, lambda p: F.struct(
        p["first"].alias("first"), (-p["end"]).alias("before"), (-p["priority"]).alias("rank"),
        p["label"].alias("label"), p["weight"].alias("weight"))))
    kept = "array<struct<label:string,weight:double>>"
    start = F.struct(F.lit(-1).alias("reach"), F.array().cast(kept).alias("out"))

    def step(acc: Column, p: Column) -> Column:
        hit = F.array(F.struct(p["label"].alias("label"), p["weight"].alias("weight")))
        inside = -p["before"] <= acc["reach"]
        return F.struct(F.greatest(acc["reach"], -p["before"]).alias("reach"),
                        F.when(inside, acc["out"]).otherwise(F.array_union(acc["out"], hit)).alias("out"))

    return F.aggregate(order, start, step, lambda acc: acc["out"])


def scan_licenses(docs: DataFrame, *, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct column of license findings.

    n_words; base (places of base phrases: first, end, label, ...); base_labels and labels
    (distinct, sorted); score, the weight of the best evidence, 0 without any.
    """
    words = F.col("_words")
    base_rules = [Rule(label, f" {phrase} ", f"(?<= ){phrase}(?= )", 10, BASE_WEIGHT)
                  for phrase, label in BASE_PHRASES.items()]
    gate = F.lit(False)
    for word in GATES:
        gate = gate | F.contains(words, F.lit(word))
    kept = "array<struct<label:string,weight:double>>"
    out = (docs.withColumn("_words", normalised(F.col(text)))
           .withColumn("_base", _apply(words, base_rules))
           .withColumn("_signed", F.when(gate, unsuppressed(_apply(words, signature_rules())))
                       .otherwise(F.array().cast(kept))))
    base_labels = F.array_sort(F.array_distinct(F.transform("_base", lambda p: p["label"])))
    signed = F.transform("_signed", lambda p: p["label"])
    weights = F.concat(F.transform("_signed", lambda p: p["weight"]), F.transform("_base", lambda p: p["weight"]))
    return out.withColumn(into, F.struct(
        F.when(words == " ", 0).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
        F.col("_base").alias("base"), base_labels.alias("base_labels"),
        F.array_sort(F.array_union(base_labels, signed)).alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"))).drop("_words", "_base", "_signed")
