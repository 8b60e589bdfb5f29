"""Wildcard rules of the metrics reporter as Spark predicates.

A rule ``S:N1,N2`` selects samples whose scope matches glob ``S`` and whose name
matches any ``Ni``; a rule without ``:`` is a scope glob that takes any name.
``*`` matches any run of characters (dots included); matches cover the whole
string and are case-sensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_like(glob: str) -> str:
    """Translate a ``*`` glob into a LIKE pattern with ``\\`` as escape."""
    escaped = glob.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def glob_match(column: Column, glob: str) -> Column:
    """Whole-string, case-sensitive match of ``column`` against one glob."""
    if "*" not in glob:
        return column == F.lit(glob)
    return column.like(glob_to_like(glob))


def parse_rule(rule: str) -> tuple[str, list[str]]:
    """Split a rule into its scope glob and its name globs (none: any name)."""
    scope, sep, names = rule.partition(":")
    return scope, (names.split(",") if sep else [])


def rule_predicate(rule: str, scope: Column, name: Column) -> Column:
    """True where a sample's scope and name match the rule."""
    scope_glob, name_globs = parse_rule(rule)
    predicate = glob_match(scope, scope_glob)
    if name_globs:
        predicate = predicate & reduce(lambda a, b: a | b, [glob_match(name, g) for g in name_globs])
    return predicate


def any_rule(rules: list[str], scope: Column, name: Column) -> Column:
    """True where some rule of ``rules`` matches (False for no rules)."""
    if not rules:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [rule_predicate(r, scope, name) for r in rules])
