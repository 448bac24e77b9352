"""Brute-force reference implementations of the operators. They share no code with the library."""

from __future__ import annotations

import re
import string
import struct
import zlib
from collections import defaultdict
from collections.abc import Mapping

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def components(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, by all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    adjacency = defaultdict(list)
    for node, left in shingle_sets.items():
        for other_node, right in shingle_sets.items():
            if left and len(left) <= len(right) <= 100 * len(left) / threshold_pct:
                n_common = len(left & right)
                if 100 * n_common >= threshold_pct * (
                    len(left) + len(right) - n_common
                ):
                    adjacency[node].append(other_node)
                    adjacency[other_node].append(node)
    component_ids: dict[int, int] = {}
    for start in sorted(texts):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            str(digit * (1 + i % 2)) for i, digit in enumerate(get_digits(match)[::-1])
        )
        return (
            12 <= len(get_digits(match)) <= 19
            and sum(map(int, "".join(luhn_terms))) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def host_and_path(url: str | None) -> tuple[str, str]:
    host_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_path.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def longest_matching_site(url: str | None, sites: list[tuple[str, str]]) -> str | None:
    host, path = host_and_path(url)
    matches = [
        domain + prefix
        for domain, prefix in sites
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, key=len, default=None)


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
