"""Allow and block lists of hosts and paths, looked up in a trie.

A rule names a host and the start of a path.  It fits that host, all its subdomains and all paths
that start so.  Of the rules that fit a URL, the one with the longest host decides, then the one with
the longest path, so an allowed section of a blocked site needs no exception list.

The trie has a level for each host label, from the last to the first, and below them one for
each path segment.  A lookup takes as many steps as the URL has labels and segments, however
long the list is.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000  # every task holds the trie, at most some 500 MB; a longer list is refused
ENDS = "."  # where a node keeps its rules: no label and no segment is called so

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "struct<rule:string, verdict:string>"
VERDICT_ARROW = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class Trie:
    """Rules (host, path, verdict) by host label, then by path segment."""

    def __init__(self, rules: Iterable[tuple[str | None, str | None, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            host, path = (host or "").translate(str.maketrans(UPPER, LOWER)), path or ""
            node = self.root
            *segments, rest = path.split("/")
            for step in [*(reversed(host.split(".")) if host else ()), *(f"{s}/" for s in segments)]:
                node = node.setdefault(step, {})
            ends = node.setdefault(ENDS, {})
            if ends.get(rest, (None, ALLOW))[1] != BLOCK:
                ends[rest] = (host + path, verdict)

    @staticmethod
    def _by_path(node: dict | None, path: str) -> tuple[str, str] | None:
        """The longest rule below a host's node that the path starts with."""
        found, at = None, 0
        while node:
            slash = path.find("/", at)
            if ends := node.get(ENDS):
                stop = len(path) if slash < 0 else slash
                found = next((ends[path[at:end]] for end in range(stop, at - 1, -1) if path[at:end] in ends), found)
            if slash < 0:
                break
            node, at = node.get(path[at : slash + 1]), slash + 1
        return found

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding rule's name and verdict, or None if no rule fits."""
        node, found = self.root, self._by_path(self.root, path)
        for label in reversed(host.split(".")):
            if not (node := node.get(label)):
                break
            found = self._by_path(node, path) or found
        return found


def broadcast_rules(rules: DataFrame) -> Broadcast:
    """The trie of a table of rules (host, path, verdict), ready for all tasks.

    A null or empty host stands for all hosts, a null path for all paths.  If a host and path are both allowed and
    blocked, they are blocked.  A list of more than MAX_RULES rules is an error, and so is any verdict but ``allow`` and ``block``.
    """
    found = rules.select("host", "path", "verdict").limit(MAX_RULES + 1).collect()
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules: every task would have to hold them")
    if odd := {r.verdict for r in found} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(map(str, odd))}")
    return rules.sparkSession.sparkContext.broadcast(Trie(found))


def host_and_path(url: Column) -> Column:
    """A struct of a URL's ``host`` in lower case and its ``path``; both are empty for null and where no ``://`` stands."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.struct(host.alias("host"), F.regexp_extract(url, parts, 2).alias("path"))


def url_verdict(host: Column, path: Column, rules: Broadcast, otherwise: str = ALLOW) -> Column:
    """A struct for each host and path: the deciding ``rule`` (host and path joined, or null) and the ``verdict``.

    Where no rule fits, ``otherwise`` is the verdict.  Ports belong to the host, as they stand in the URL.
    """

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        none = (None, otherwise)
        found = [rules.value.longest(h or "", p or "") or none for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.array([{"rule": rule, "verdict": verdict} for rule, verdict in found], VERDICT_ARROW)

    return F.arrow_udf(judge, VERDICT)(host, path)
