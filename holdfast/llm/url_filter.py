"""Allow or block URLs by longest match against host and path rules."""

import string
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from holdfast.llm.corpus import apply_sharded_index, unique_column_name

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
# About 250,000 rules per trie.
SHARD_BYTES = 32 << 20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches are compared field by field. 'block' sorts after 'allow', so it wins ties.
_MATCH_TYPE = "struct<length: int, labels: int, verdict: string, rule: string>"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "labels": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)

Match = tuple[int, int, str, str]


class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels followed by path segments.

    Nodes are integer ids and edges are stored in a flat dict, so a trie of any depth pickles compactly. Segment
    edges end in a slash to distinguish them from host labels. The text after a path's last slash may be a
    partial segment, so it is stored with the rule and matched as a prefix.
    """

    def __init__(self, rules: Iterable[Sequence[str]]):
        self._edges: dict[tuple[int, str], int] = {}
        self._endings: dict[int, dict[str, Match]] = {}
        self._longest_ending = 0
        for host, path, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"The rule {host}{path} must {ALLOW} or {BLOCK}, not {verdict!r}."
                )
            node, labels, (*segments, last_segment) = (
                0,
                _reversed_labels(host),
                path.split("/"),
            )
            for edge in (*labels, *(f"{segment}/" for segment in segments)):
                node = self._edges.setdefault((node, edge), len(self._edges) + 1)
            node_rules = self._endings.setdefault(node, {})
            match = (len(host + path), len(labels), verdict, host + path)
            node_rules[last_segment] = max(match, node_rules.get(last_segment, match))
            self._longest_ending = max(self._longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> Match | None:
        node = 0
        labels = iter(_reversed_labels(host))
        segments = path.split("/")
        matches = []
        while node is not None:
            matches.extend(self._along_path(node, segments))
            node = self._edges.get((node, next(labels, None)))
        return max(matches, default=None)

    def _along_path(self, node: int | None, segments: Sequence[str]) -> Iterator[Match]:
        for segment in segments:
            if node_rules := self._endings.get(node):
                prefixes = (
                    segment[:length]
                    for length in range(min(len(segment), self._longest_ending) + 1)
                )
                yield from (
                    node_rules[prefix] for prefix in prefixes if prefix in node_rules
                )
            if (node := self._edges.get((node, f"{segment}/"))) is None:
                return


def _reversed_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the best matching ``rule`` and its ``verdict``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows, up to a ``?`` or ``#``. Rules follow ``RULES_SCHEMA``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest rule wins; ties go to the rule with more host
    labels, then to the one that blocks. If none matches, the rule is null and the verdict is ``default_verdict``.

    A null URL, or one without ``://``, has an empty host and path. A rule's null host or path is treated as empty
    and matches everything; rules with a null verdict are ignored. Rows are evaluated independently and without a
    shuffle, so duplicates are preserved and empty input gives empty output. Existing columns with the four output
    names are overwritten.
    """
    url = expr("make_valid_utf8(coalesce(string(url), ''))")
    match_col = unique_column_name(pages, "match")
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    parsed = pages.withColumns(
        {"host": host, "path": path, match_col: lit(None).cast(_MATCH_TYPE)}
    )

    def match_shard(df: DataFrame, trie: Broadcast) -> DataFrame:
        @arrow_udf(_MATCH_TYPE)
        def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()),
                _ARROW_MATCH_TYPE,
            )

        return df.withColumn(
            match_col, greatest(match_col, longest_match("host", "path"))
        )

    normalized_rules = (
        rules.filter("verdict IS NOT NULL")
        .fillna("")
        .select(_ascii_lower(col("host")), "path", "verdict")
    )
    matched = apply_sharded_index(
        parsed, normalized_rules, shard_bytes, RuleTrie, match_shard
    )
    verdict = coalesce(matched[match_col].verdict, lit(default_verdict))
    return matched.withColumns(
        {"rule": matched[match_col].rule, "verdict": verdict}
    ).drop(match_col)
