"""URL allowlist and blocklist matching with a broadcast trie.

The trie is keyed by reversed host labels, then path segments. A rule such as `example.org/en/1`
matches that host and its subdomains when the URL path starts with `/en/1`. The match with the
longest host takes precedence, then the one with the longest path; a rule on both lists is blocked.
No shuffle is needed, and lookup cost depends on the number of labels and segments in the URL, not
on the number of rules.

Edge cases: a null URL, or one without `://`, has an empty host and path and gets the default
verdict. The host is everything between `://` and the path, including any port or user name. Rows
are classified independently, so null ids and duplicates have no effect. Empty input returns an
empty result. Existing `host`, `path`, `rule` and `verdict` columns are overwritten.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_extract, translate

from pricetrail.llm.text import sanitize_utf8
from pricetrail.llm.workers import ship_package

ALLOW, BLOCK = "allow", "block"

# Limit the total rule length (about half a million rules) because the trie is broadcast.
MAX_RULE_CHARACTERS = 10_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_DECISION_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class Decision(NamedTuple):
    """A verdict and the rule that matched, if any."""

    rule: str | None
    verdict: str


@dataclass(slots=True)
class _Node:
    """Trie node. `endings` holds the rules that end in the next segment, keyed by its prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[str, Decision] = field(default_factory=dict)
    ending_lengths: tuple[int, ...] = ()

    def along(self, keys: Iterable[str]) -> Iterator["_Node"]:
        """Yield the descendants reached by following `keys`, stopping at the first missing key."""
        node = self
        for key in keys:
            if (node := node.children.get(key)) is None:
                return
            yield node


class UrlTrie:
    """Trie of allow and block rules, each a host and optional path: `org`, `example.org/es/`."""

    # Sentinel key linking a host node to its path subtree. Host labels never contain a slash.
    _PATHS = "/"

    def __init__(self, allow: Iterable[str] = (), block: Iterable[str] = ()):
        decisions = [Decision(rule, ALLOW) for rule in allow]
        decisions += [Decision(rule, BLOCK) for rule in block]
        if sum(len(decision.rule) for decision in decisions) > MAX_RULE_CHARACTERS:
            raise ValueError(f"the rules exceed {MAX_RULE_CHARACTERS} characters")
        self._root = _Node()
        for decision in decisions:
            self._insert(decision)

    def match(self, host: str, path: str) -> Decision | None:
        """Return the decision of the longest matching rule, or None. `host` must be lowercase."""
        segments = path.split("/")
        for host_node in reversed(list(self._root.along(reversed(host.split("."))))):
            candidates = zip(host_node.along([self._PATHS, *segments]), segments)
            for node, segment in reversed(list(candidates)):
                for length in node.ending_lengths:
                    if decision := node.endings.get(segment[:length]):
                        return decision
        return None

    def _insert(self, decision: Decision) -> None:
        host, slash, path = decision.rule.partition("/")
        if not host:
            raise ValueError(f"rule {decision.rule!r} names no host")
        *parent_segments, last_segment = (slash + path).split("/")
        labels = host.translate(_LOWER_CASE).split(".")
        node = self._root
        for key in [*reversed(labels), self._PATHS, *parent_segments]:
            node = node.children.setdefault(key, _Node())
        node.endings[last_segment] = decision
        node.ending_lengths = tuple(
            sorted({*node.ending_lengths, len(last_segment)}, reverse=True)
        )


def classify_urls(pages: DataFrame, rules: UrlTrie, default: str = ALLOW) -> DataFrame:
    """Add the `host`, `path`, matching `rule` (or null) and `verdict` for each `url`."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    ship_package(pages.sparkSession)
    rules_bc = pages.sparkSession.sparkContext.broadcast(rules)

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(rules_bc.value.match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [decision or (None, default) for decision in matches], _DECISION_TYPE
        )

    url = sanitize_utf8("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    classified = parsed.withColumn("rule", match_rules("host", "path"))
    return classified.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )
