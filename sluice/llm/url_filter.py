"""Allow and block lists for urls, as a trie over reversed host labels and path segments.

Hosts are read from the top-level domain down, so a rule for a domain is an ancestor of
the rules for its subdomains, and the deepest rule that a url reaches decides.  The last
segment of a rule's path is a prefix: ``/en/1`` fits ``/en/12``.

A list that is too long for a trie in every task is joined to the nodes that each url would
pass in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.llm.text import lower_ascii

#: Rules up to which the trie is sent to every executor: some 100 MB.  Longer lists are joined.
MAX_RULES = 500_000


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """Children by label or segment, and the rules whose last, partial segment starts here."""

    children: dict[str, Node] = field(default_factory=dict)
    endings: dict[str, UrlRule] = field(default_factory=dict)
    paths: Node | None = None


def build_trie(rules: list[UrlRule]) -> Node:
    """The trie of ``rules``.  Of two rules for the same host and path the block rule stays."""
    root = Node()
    for rule in sorted(rules, key=lambda r: r.verdict == "block"):
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *folders, last = rule.path.split("/")
        for folder in folders:
            node = node.children.setdefault(folder, Node())
        node.endings[last] = rule
    return root


def longest_path(node: Node, path: str) -> UrlRule | None:
    """The rule with the longest path that ``path`` starts with."""
    best = None
    for segment in path.split("/"):
        if node.endings:
            starts = (segment[:i] for i in range(len(segment), -1, -1))
            best = next((node.endings[s] for s in starts if s in node.endings), best)
        node = node.children.get(segment)
        if node is None:
            break
    return best


def match(root: Node, host: str, path: str) -> UrlRule | None:
    """The rule with the longest host that fits, and for this host with the longest path."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths:
            best = longest_path(node.paths, path) or best
    return best


def host_of(url: Column) -> Column:
    """What is between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_by_join(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``(host, path, found)``: the deciding ``(rule, verdict)`` of each distinct host and path that any rule fits.

    Urls and rules meet by host, or a domain above it, and by the folders of the path.
    """
    schema = "verdict string, rule_host string, rule_path string"
    listed = urls.sparkSession.createDataFrame([(r.verdict, r.host, r.path) for r in rules], schema)
    segments = F.split("rule_path", "/", -1)
    listed = listed.withColumns({"domain": F.col("rule_host"), "folders": F.slice(segments, F.lit(1), F.size(segments) - 1)})
    labels, segments = F.split("host", r"\.", -1), F.split("path", "/", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(0), F.size(segments) - 1), lambda n: F.slice(segments, F.lit(1), n))
    nodes = urls.select("host", "path").distinct().select("host", "path", F.explode(domains).alias("domain"), folders.alias("all"))
    length = F.struct(F.char_length("rule_host"), F.char_length("rule_path"), F.col("verdict") == "block")
    found = F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    return (
        nodes.select("host", "path", "domain", F.explode("all").alias("folders")).join(listed, ["domain", "folders"])
        .where(F.startswith("path", "rule_path")).groupBy("host", "path").agg(F.max_by(found, length).alias("found"))
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """``(doc, host, path, rule, verdict)`` for each row of ``pages`` by its ``url``.

    ``rule`` is the deciding rule's host and path, or null; then the verdict is
    ``default``.  A null url, or one without ``://``, has an empty host and path and fits
    no rule.  Repeated rows are judged alike.
    """
    url = F.col("url")
    parsed = pages.select(F.struct("*").alias("doc"), host_of(url).alias("host"), path_of(url).alias("path"))
    if len(rules) > MAX_RULES:
        verdict = F.coalesce("found.verdict", F.lit(default)).alias("verdict")
        return parsed.join(matched_by_join(parsed, rules), ["host", "path"], "left").select("doc", "host", "path", "found.rule", verdict)
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf(StructType([StructField("rule", StringType()), StructField("verdict", StringType())]))
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [match(trie.value, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        rule = pa.array([r and r.host + r.path for r in found], pa.string())
        return pa.StructArray.from_arrays([rule, pa.array([r.verdict if r else default for r in found], pa.string())], names=["rule", "verdict"])

    return parsed.withColumn("j", judged("host", "path")).select("doc", "host", "path", "j.rule", "j.verdict")
