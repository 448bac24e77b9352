"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule.

A *token* is a run of ASCII letters and digits. Each rule is indexed by one of the tokens that a
matching URL must contain: the one found in the fewest input URLs. A URL's tokens are used to look
up a few candidate rules, and only those regexes are evaluated. The pages are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from riskloom.llm.workers import map_texts
from riskloom.operators.lookup import lookup_join
from riskloom.session import MAX_BROADCAST_BYTES, get_setting
from riskloom.sources.literals import create_local_df
from riskloom.sources.sizes import MeasuredTable

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = re.compile("[A-Za-z0-9]+")
_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"
_ANY_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\Z)"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A ``regex`` over a URL's host, path and query, with the ``tokens`` every match must contain.

    When several rules match, the highest ``priority`` takes precedence, then the longest ``name``,
    then allow over block.
    """

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    priority: int


def site_rule(verdict: str, host: str, path: str = "") -> Rule:
    """Build a rule that matches the ``path`` prefix on ``host`` and all its subdomains.

    Site rules take precedence over pattern rules.
    """
    name = host.lower() + path
    regex = _ANY_SUBDOMAIN + re.escape(name) + ("" if path else r"(?=[/?]|\Z)")
    return Rule(
        name, verdict, regex, _whole_tokens(f"{name}*" if path else name), priority=2
    )


def pattern_rule(line: str) -> Rule:
    """Parse a case-insensitive rule in Adblock-style filter list syntax.

    ``*`` matches any text and ``^`` matches a separator or the end. A leading ``||`` anchors the
    pattern at a host label, and a trailing ``|`` anchors it at the end. Rules block by default; a
    leading ``@@`` marks an exception, which takes precedence over blocking patterns.
    """
    pattern = line.removeprefix("@@")
    is_exception = pattern != line
    anchor, pattern = (
        (_ANY_SUBDOMAIN, pattern[2:]) if pattern[:2] == "||" else ("^", f"*{pattern}")
    )
    pattern = pattern[:-1] if pattern.endswith("|") else f"{pattern}*"
    segments = [
        _SEPARATOR.join(map(re.escape, segment.split("^")))
        for segment in pattern.split("*")
    ]
    segments[-1] += r"\Z" if segments[-1] else ""
    # The earliest match of each segment is always optimal, so atomic groups can skip backtracking.
    regex = (
        anchor + segments[0] + "".join(f"(?>.*?{segment})" for segment in segments[1:])
    )
    verdict = ALLOW if is_exception else BLOCK
    return Rule(
        line,
        verdict,
        f"(?ais){regex}",
        _whole_tokens(pattern),
        priority=int(is_exception),
    )


class RuleIndex:
    """An inverted index of rules by rarest token. Rules with no tokens are always candidates."""

    def __init__(self, rules: Sequence[Rule], frequencies: Mapping[str, int]):
        self.rules = sorted(
            rules, key=lambda rule: (-rule.priority, -len(rule.name), rule.verdict)
        )
        self._filed: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            rarest_token = min(
                rule.tokens,
                key=lambda token: (
                    frequencies.get(token, 0),
                    len(self._filed.get(token, ())),
                ),
                default="",
            )
            self._filed[rarest_token].append(rule_id)

    def candidates(self, address: str) -> list[Rule]:
        """Return the rules that may match ``address``, in order of precedence."""
        tokens = {"", *map(str.lower, _TOKEN_PATTERN.findall(address))}
        rule_ids = sorted(
            rule_id for token in tokens for rule_id in self._filed.get(token, ())
        )
        return [self.rules[rule_id] for rule_id in rule_ids]

    def deciding(self, address: str) -> Rule | None:
        candidates = self.candidates(address)
        return next(
            (rule for rule in candidates if _compile_regex(rule.regex).match(address)),
            None,
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, highest-precedence matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    URLs may be any length, and each row is classified independently, including duplicates.
    Existing columns with the four output names are overwritten, and empty input returns no rows.
    The rules must fit within the broadcast size limit.
    """
    spark = pages.sparkSession
    n_bytes = sum(len(rule.name) + len(rule.regex) for rule in rules)
    if n_bytes > get_setting(spark, MAX_BROADCAST_BYTES):
        raise ValueError(f"The rules are larger than {MAX_BROADCAST_BYTES} allows")
    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    host = translate(host, _ASCII_UPPER, _ASCII_UPPER.lower())
    address = concat(host, path, query)
    frequencies = _token_frequencies(pages.select(address.alias("address")), rules)
    index_broadcast = spark.sparkContext.broadcast(RuleIndex(rules, frequencies))

    def classify_batch(addresses: list[str]) -> pa.Array:
        matches = map(index_broadcast.value.deciding, addresses)
        decisions = [
            (rule.name, rule.verdict) if rule else (None, default) for rule in matches
        ]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    decision = map_texts(spark, address, classify_batch, "rule string, verdict string")
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )


def _token_frequencies(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count the addresses that contain each token used by the rules."""
    rule_tokens = [
        (token, True) for token in {token for rule in rules for token in rule.tokens}
    ]
    lookup_df = create_local_df(
        addresses.sparkSession, rule_tokens, "token string, wanted boolean"
    )
    tokens = array_distinct(
        regexp_extract_all("address", lit(_TOKEN_PATTERN.pattern), 0)
    )
    counts = (
        addresses.select(explode(tokens)).groupBy(lower("col").alias("token")).count()
    )
    rule_token_counts = lookup_join(counts, MeasuredTable(lookup_df), ["token"]).filter(
        "wanted"
    )
    return dict(rule_token_counts.select("token", "count").collect())


def _whole_tokens(pattern: str) -> tuple[str, ...]:
    """Return the pattern's lowercased tokens, excluding those adjacent to a wildcard."""
    return tuple(
        token.lower()
        for token in re.findall("[A-Za-z0-9*]+", pattern)
        if "*" not in token
    )


@lru_cache(maxsize=100_000)
def _compile_regex(regex: str) -> re.Pattern:
    return re.compile(regex)
