"""Finds people who are registered under several reader ids.

Readers are compared only where they share a contact: an e-mail address or a
phone number. Records with a common contact and equal names, in either order,
are one person. Other names that share a contact may be one person misspelt or
a family, so they are compared in pairs. How much each kind of agreement tells
(Fellegi and Sunter's match weights) is fitted to the pairs themselves by
expectation-maximisation, without labelled examples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circula.operators.components import connected_components
from circula.session import shared_dir

# A contact with more names than this belongs to an institution or is a
# placeholder. It still joins equal names, but others are not compared.
MAX_NAMES = 20
# Least probability of a match.
MATCH = 0.9

# How often matches and others agree on a field, before any pair is seen, for
# levels 0 (differ), 1 (alike, or unknown for `other`) and 2 (equal). The first
# guess counts as much as `PRIOR_PAIRS` pairs of either kind. How first names of
# one person agree stays as guessed: it tells which group of pairs are matches.
FIRST_GUESS = {
    "first": ((0.01, 0.04, 0.95), (0.88, 0.10, 0.02)),
    "last": ((0.02, 0.90, 0.08), (0.30, 0.35, 0.35)),
    "other": ((0.05, 0.75, 0.20), (0.45, 0.53, 0.02)),
}
PRIOR_PAIRS = 100
ROUNDS = 30


def _name(c: str) -> Column:
    """Letters and digits in lower case; decomposed letters equal composed ones."""
    return F.translate(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+", ""), "ёй", "еи")


def _phone(c: str) -> Column:
    """The first nine digits of the national number, without prefix or extension."""
    digits = F.regexp_replace(F.regexp_extract(F.coalesce(c, F.lit("")), r"^[^\p{L}]*", 0), "[^0-9]", "")
    national = F.regexp_replace(digits, "^[78]", "")
    return F.when(F.length(national) >= 9, F.left(national, F.lit(9)))


def _contacts(readers: DataFrame) -> DataFrame:
    """One row per reader and contact."""
    email = F.nullif(F.lower(F.regexp_replace("email", r"\s+", "")), F.lit(""))
    rows = readers.select("reader_id", _name("first_name").alias("first"), _name("last_name").alias("last"), email.alias("email"), _phone("phone").alias("phone")).distinct()
    both = F.array_compact(F.array(F.concat(F.lit("e:"), "email"), F.concat(F.lit("p:"), "phone")))
    names = F.concat_ws(" ", F.least("first", "last"), F.greatest("first", "last"))
    return rows.where("first != '' or last != ''").withColumn("names", names).withColumn("contact", F.explode(both))


def _level(equal: Column, alike: Column) -> Column:
    return F.when(equal, 2).when(alike, 1).otherwise(0)


def _pairs(contacts: DataFrame) -> DataFrame:
    """Pairs of different names behind a contact, with their levels of agreement."""
    people = contacts.groupBy("contact", "names").agg(F.min(F.struct("reader_id", "first", "last", "email", "phone")).alias("r"))
    crowded = people.groupBy("contact").agg(F.count("*").alias("n")).where(F.col("n").between(2, MAX_NAMES))
    shared = people.join(crowded.select("contact"), "contact").checkpoint()
    a, b = (shared.select("contact", F.col("r").alias(side)) for side in "ab")
    pairs = a.join(b, "contact").where("a.reader_id < b.reader_id")
    same = lambda c: F.col(f"a.{c}") == F.col(f"b.{c}")
    differ = (F.col("a.email") != F.col("b.email")) | (F.col("a.phone") != F.col("b.phone"))
    return pairs.select(
        F.col("a.reader_id").alias("a"), F.col("b.reader_id").alias("b"),
        _level(same("first"), F.left("a.first", F.lit(1)) == F.left("b.first", F.lit(1))).alias("first"),
        _level(same("last"), F.levenshtein("a.last", "b.last") <= 2).alias("last"),
        _level(F.coalesce(same("email") & same("phone"), F.lit(False)), ~F.coalesce(differ, F.lit(False))).alias("other")).distinct()


def match_probabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of a match for each pattern of levels, from how often the patterns occur."""
    fields = list(FIRST_GUESS)
    rates = {f: [list(side) for side in FIRST_GUESS[f]] for f in fields}
    share, chance = 0.5, {}
    patterns = [(i, j, k) for i in range(3) for j in range(3) for k in range(3)]
    for _ in range(ROUNDS):
        for p in patterns:
            match, other = (math.prod(rates[f][side][level] for f, level in zip(fields, p)) for side in (0, 1))
            chance[p] = share * match / (share * match + (1 - share) * other)
        matches = [sum(n * chance[p] for p, n in counts.items()), sum(n * (1 - chance[p]) for p, n in counts.items())]
        share = (matches[0] + PRIOR_PAIRS) / (sum(matches) + 2 * PRIOR_PAIRS)
        for i, f in enumerate(fields):
            for side in (1,) if f == "first" else (0, 1):
                for level in range(3):
                    seen = sum(n * (chance[p] if side == 0 else 1 - chance[p]) for p, n in counts.items() if p[i] == level)
                    rates[f][side][level] = (seen + PRIOR_PAIRS * FIRST_GUESS[f][side][level]) / (matches[side] + PRIOR_PAIRS)
    return chance


def link_readers(readers: DataFrame) -> DataFrame:
    """`(reader_id, person_id)` for every reader; `person_id` is the person's smallest reader_id.

    Readers without a contact or a name stay on their own.
    """
    shared_dir(readers.sparkSession)
    contacts = _contacts(readers).checkpoint()
    equal = contacts.groupBy("contact", "names").agg(F.min("reader_id").alias("a"))
    equal = contacts.join(equal.checkpoint(), ["contact", "names"]).where("reader_id != a").select("a", F.col("reader_id").alias("b"))
    pairs = _pairs(contacts).checkpoint()
    levels = list(FIRST_GUESS)
    counts = {tuple(r)[:3]: r.n for r in pairs.groupBy(*levels).agg(F.count("*").alias("n")).collect()}  # 27 patterns at most
    certain = [F.lit(".".join(map(str, p))) for p, chance in match_probabilities(counts).items() if chance >= MATCH]
    matched = pairs.where(F.concat_ws(".", *levels).isin(certain)).select("a", "b")
    people = connected_components(equal.unionByName(matched))
    ids = readers.select("reader_id").distinct()
    return ids.join(people, ids.reader_id == people.node, "left").select("reader_id", F.coalesce("root", "reader_id").alias("person_id"))
