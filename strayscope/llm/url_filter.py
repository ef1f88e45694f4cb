"""URL allowlist and blocklist filtering using a trie over reversed host labels and path segments.

A rule matches its host and all subdomains, for paths that start with the rule's path. Matching uses
whole labels and segments: ``/wiki`` matches ``/wiki`` and ``/wiki/a`` but not ``/wikis``, and ``/wiki/``
matches only paths with that exact prefix. The longest match takes precedence: first by host, then by path.
"""

import re
from collections.abc import Iterable
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from strayscope.llm.columns import unique_column_name, text_column
from strayscope.llm.tasks import share
from strayscope.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::[0-9]*)?\z"
_PATH_TOKEN = re.compile("/|[^/]+")

# Schema of a rule match. Fields are ordered by precedence, so the greater of two structs is the better match.
_MATCH = pa.struct(
    {
        "n_labels": pa.int32(),
        "n_steps": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
Match = tuple[int, int, str, str]


class RuleTrie:
    """Trie of URL rules keyed by reversed host labels, followed by path tokens (slashes and segments)."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[int, Match] = {}
        for host, path, verdict in rules:
            labels = host.split(".")
            path_tokens = _PATH_TOKEN.findall(path)
            node = 0
            for token in [*reversed(labels), *path_tokens]:
                node = self._children.setdefault((node, token), len(self._children) + 1)
            match = (len(labels), len(path_tokens), verdict, host + path)
            self._rules[node] = max(match, self._rules.get(node, match))

    def longest_match(self, host: str, path: str) -> Match | None:
        for host_node in reversed(self._walk(0, reversed(host.split(".")))):
            path_tokens = (token_match[0] for token_match in _PATH_TOKEN.finditer(path))
            for node in reversed(self._walk(host_node, path_tokens)):
                if node in self._rules:
                    return self._rules[node]
        return None

    def _walk(self, node: int, tokens: Iterable[str]) -> list[int]:
        """Return the nodes visited, starting with ``node`` and stopping at the first unmatched token."""
        nodes = [node]
        for token in tokens:
            if (node := self._children.get((node, token))) is None:
                break
            nodes.append(node)
        return nodes


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
    trie_bytes: int = 8 << 20,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule with a null or empty
    path covers its whole host. If two rules have the same host and path, block takes precedence. The host
    is parsed after the first ``://`` and ASCII-lowercased. A null URL, or one without ``://``, has an empty
    host and path. If no rule matches, the rule is null and the verdict is ``default``. Rows, including
    duplicates, are evaluated independently without a shuffle.

    If ``bare_hosts`` is set, the user info, port and trailing dot are stripped from each host, since any
    of them would prevent its rules from matching.

    Each broadcast trie holds at most about ``trie_bytes`` of rule text. Larger rule sets are applied in
    multiple passes, with the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, got {default!r}")
    rules = rules.select(
        _lower_ascii(text_column("host")).alias("host"),
        text_column("path").alias("path"),
        "verdict",
    )
    is_valid = f"host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('{ALLOW}', '{BLOCK}')"
    totals_df = rules.selectExpr(
        "sum(octet_length(host || path))", f"count_if(({is_valid}) IS NOT TRUE)"
    )
    n_bytes, n_invalid = totals_df.first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host, a path that starts with a slash, or a verdict"
        )

    host, path = (
        regexp_extract(text_column(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
    match_col = unique_column_name(pages, "_match")
    result_df = pages.withColumns(
        {"host": _lower_ascii(host), "path": path, match_col: lit(None)}
    )
    n_passes = ceil((n_bytes or 1) / trie_bytes)
    for pass_idx in range(n_passes):
        pass_rules_df = rules.where(
            pmod(xxhash64("host", "path"), n_passes) == pass_idx
        ).distinct()
        result_df = materialize(result_df) if pass_idx else result_df
        result_df = result_df.withColumn(
            match_col, greatest(match_col, _longest_match(pass_rules_df))
        )
    output_cols = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return result_df.withColumns(output_cols).drop(match_col)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _longest_match(rules: DataFrame) -> Column:
    trie_broadcast = share(rules.sparkSession, RuleTrie(rules.collect()))

    @arrow_udf(from_arrow_type(_MATCH))
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(
                trie_broadcast.value.longest_match, hosts.to_pylist(), paths.to_pylist()
            ),
            _MATCH,
        )

    return match_urls("host", "path")
