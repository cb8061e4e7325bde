"""Keyword screening and rule tagging of documents.

Matching is case-sensitive substring search without word boundaries, as the
monitoring lists are written. All terms of all lists that a job needs are put into
one Aho-Corasick automaton, which finds them in a single pass over each text, so the
time hardly depends on how many terms there are. A rule with several terms is looked
up by one of them. Only the text column goes to Python.

Lists and rules can have any length. They are read to the driver and sent to every
task; those of more than ``PASS_CHARS`` characters are matched in several passes with
their results checkpointed between, which bounds the memory of a task.

Blank keywords are ignored and NULL text matches nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.session import cut_lineage, ship_package

#: Characters of the terms matched in one pass. An automaton takes up to 40 bytes for each.
PASS_CHARS = 4_000_000

Terms = tuple[str, ...]


def ordered_terms(words: DataFrame, order: str = "pos", col: str = "entry") -> list[str]:
    """Entries of a word list in ``order``, blank entries dropped."""
    rows = words.filter(F.trim(F.col(col)) != "").select(order, col).collect()
    return [r[1] for r in sorted(rows, key=lambda r: r[0])]


def _literal(values: list, kind: str) -> Column:
    """``values`` as one constant array."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _pick(places: Column, values: Sequence[str]) -> Column:
    """The ``values`` at ``places``."""
    table = _literal(list(values), "string")
    return F.transform(places, lambda p: F.get(table, p))


class TermFinder:
    """Finds which of many groups of terms have all their terms in a text."""

    def __init__(self, groups: Sequence[Terms], first: int = 0):
        self.automaton, self.filed, self.always = ahocorasick.Automaton(), [], []
        numbers: dict[str, int] = {}
        for place, terms in enumerate(groups, first):
            wanted = {numbers.setdefault(t, len(numbers)): t for t in terms if t}
            self.filed += [[] for _ in range(len(numbers) - len(self.filed))]
            if not wanted:  # every text has the empty term
                self.always.append(place)
                continue
            # the longest term is likely the rarest
            head = max(wanted, key=lambda n: len(wanted[n]))
            self.filed[head].append((place, frozenset(wanted) - {head}))
        for term, number in numbers.items():
            self.automaton.add_word(term, number)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[int]:
        """The places of the groups found, ascending."""
        if text is None:
            return []
        found = {number for _, number in self.automaton.iter(text)} if len(self.automaton) else set()
        return sorted(self.always + [place for number in found for place, others in self.filed[number] if others <= found])


def _passes(groups: list[Terms]) -> list[tuple[int, list[Terms]]]:
    """Consecutive groups of at most ``PASS_CHARS`` characters, each with the place of its first group."""
    out, chars = [(0, [])], 0
    for place, terms in enumerate(groups):
        size = sum(map(len, terms))
        if chars + size > PASS_CHARS and out[-1][1]:
            out.append((place, []))
            chars = 0
        out[-1][1].append(terms)
        chars += size
    return out


def _search(text: Column, groups: list[Terms], first: int) -> Column:
    """The places of the groups found in ``text``, where the first group has place ``first``."""
    def places(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = TermFinder(groups, first)
        for batch in texts:
            yield pd.Series([finder.find(t) for t in batch], dtype=object)

    # a deterministic function would run once more for every filter on its result
    return F.pandas_udf(places, "array<int>").asNondeterministic()(text)


def match_terms(df: DataFrame, text: str, lists: dict[str, Sequence[Terms]]) -> DataFrame:
    """Add a column for each of ``lists``: the places, from 0, of its groups whose terms are all in ``text``."""
    ship_package()
    passes = _passes([terms for groups in lists.values() for terms in groups])
    for number, (first, groups) in enumerate(passes):
        df = df.withColumn(f"_places{number}", _search(F.col(text), groups, first))
        df = cut_lineage(df) if len(passes) > 1 else df
    found = F.concat(*(f"_places{n}" for n in range(len(passes))))
    start, columns = 0, {}
    for name, groups in lists.items():
        columns[name] = _within(found, start, start + len(groups))
        start += len(groups)
    return df.withColumns(columns).drop(*(f"_places{n}" for n in range(len(passes))))


def _within(places: Column, start: int, end: int) -> Column:
    return F.transform(F.filter(places, lambda p: (p >= start) & (p < end)), lambda p: p - start)


def with_hits(df: DataFrame, text: str, **lists: Sequence[str]) -> DataFrame:
    """Add a column for each word list: its words contained in ``text``, in list order (NULL text gives [])."""
    kept = {name: [w for w in words if w is not None and w.strip() != ""] for name, words in lists.items()}
    found = match_terms(df, text, {name: [(w,) for w in words] for name, words in kept.items()})
    return found.withColumns({name: _pick(F.col(name), words) for name, words in kept.items()})


def keep_keywords(df: DataFrame, text: str, words: Sequence[str]) -> DataFrame:
    return with_hits(df, text, _hits=words).filter(F.size("_hits") > 0).drop("_hits")


def drop_keywords(df: DataFrame, text: str, words: Sequence[str]) -> DataFrame:
    return with_hits(df, text, _hits=words).filter(F.size("_hits") == 0).drop("_hits")


# ---------------------------------------------------------------- outline rules

@dataclass(frozen=True)
class Rule:
    rule_id: str
    terms: tuple[str, ...]


def outline_rule_table(lines: DataFrame, col: str = "entry") -> DataFrame:
    """Keyword rules from ``id->term`` outline lines.

    An id with no ``-`` is a standalone rule; an id with one ``-`` is a parent;
    an id with two or more is a child of the id without its last part and
    gives the pair rule [parent term, child term]. Orphan children, lines
    without ``->`` and empty ids or terms are dropped.
    """
    parsed = (lines.filter(F.col(col).contains("->"))
                   .select(F.trim(F.substring_index(F.col(col), "->", 1)).alias("id"),
                           F.trim(F.expr(f"substr({col}, instr({col}, '->') + 2)")).alias("term"))
                   .filter((F.col("id") != "") & (F.col("term") != ""))
                   .dropDuplicates(["id", "term"]))
    dashes = F.size(F.split(F.col("id"), "-")) - 1
    standalone = (parsed.filter(dashes == 0)
                        .select(F.col("id").alias("rule_id"), F.lit("standalone").alias("kind"),
                                F.array(F.col("term")).alias("terms")))
    children = (parsed.filter(dashes >= 2)
                      .withColumn("parent_id", F.regexp_replace("id", "-[^-]*$", "")))
    parents = parsed.select(F.col("id").alias("parent_id"), F.col("term").alias("parent_term"))
    pairs = (children.join(parents, "parent_id")
                     .select(F.col("id").alias("rule_id"), F.lit("pair").alias("kind"),
                             F.array("parent_term", "term").alias("terms")))
    return standalone.unionByName(pairs)


def collect_rules(rule_table: DataFrame) -> list[Rule]:
    """All rules by id."""
    rows = rule_table.select("rule_id", "terms").collect()
    return sorted((Rule(r["rule_id"], tuple(r["terms"])) for r in rows), key=lambda r: r.rule_id)


def rule_ids(places: Column, rules: Sequence[Rule]) -> Column:
    """Sorted distinct ids of the rules at ``places``."""
    return F.array_sort(F.array_distinct(_pick(places, [r.rule_id for r in rules])))


def rule_hit_counts(df: DataFrame, text: str, rules: Sequence[Rule]) -> DataFrame:
    """Documents matched by each rule, zero counts included."""
    table = df.sparkSession.createDataFrame([(i, r.rule_id, list(r.terms)) for i, r in enumerate(rules)],
                                            "place int, rule_id string, terms array<string>")
    found = match_terms(df.select(text), text, {"places": [r.terms for r in rules]})
    counts = found.select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    return table.join(counts, "place", "left").select("rule_id", "terms", F.coalesce("n", F.lit(0)).alias("n"))


# ---------------------------------------------------------------- conjunctive tag rules

@dataclass(frozen=True)
class TagRule:
    rule_id: int
    parts: tuple[str, ...]
    code: str


def collect_tag_rules(rules: DataFrame) -> list[TagRule]:
    """Rules ``a&&b&&c`` with their codes, empty rules (after trimming) dropped, by id."""
    rows = rules.select("rule_id", "rule", "code").collect()
    out = [TagRule(r["rule_id"], tuple(r["rule"].split("&&")), r["code"])
           for r in rows if r["rule"] is not None and r["rule"].strip() != ""]
    return sorted(out, key=lambda r: r.rule_id)


#: What makes a regular expression more than the text that it stands for.
SPECIAL = re.compile(r"[\\^$.|?*+()\[\]{}]")


def classify_by_rules(df: DataFrame, text: str, code: str, rules: Sequence[TagRule]) -> DataFrame:
    """Add ``matched_rules``, ``codes``, the new ``code`` and ``changed``.

    A rule's first part is a literal substring, later ones are regular expressions found
    anywhere. Those without special characters are literals too and are searched with them;
    the others are tried only where all literals of their rule are found.

    ``code`` is the code of the matching rule with the highest id; rows with no
    match keep their stored code. ``codes`` lists distinct codes in order of
    their first matching rule.
    """
    patterns = [[p for p in r.parts[1:] if SPECIAL.search(p)] for r in rules]
    terms = [(r.parts[0], *(p for p in r.parts[1:] if not SPECIAL.search(p))) for r in rules]
    table = _literal([{"id": r.rule_id, "code": r.code, "patterns": p} for r, p in zip(rules, patterns, strict=True)],
                     "struct<id:int,code:string,patterns:array<string>>")
    found = F.transform("_places", lambda p: F.get(table, p))
    matched = F.filter(found, lambda r: F.forall(r["patterns"], lambda p: F.rlike(F.col(text), p))) if any(patterns) else found
    return (match_terms(df, text, {"_places": terms})
            .withColumn("_matched", matched)
            .withColumns({"matched_rules": F.col("_matched.id"), "_codes": F.array_compact(F.col("_matched.code")),
                          "_stored": F.col(code)})
            .withColumn("codes", F.array_distinct("_codes"))
            .withColumn(code, F.when(F.size("_codes") > 0, F.element_at("_codes", -1)).otherwise(F.col("_stored")))
            .withColumn("changed", ~F.col(code).eqNullSafe(F.col("_stored")))
            .drop("_places", "_matched", "_codes", "_stored"))
