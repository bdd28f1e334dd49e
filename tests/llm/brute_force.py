"""Brute-force reference implementations of the LLM data operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    )


def windows(tokens: Sequence, length: int) -> list[Sequence]:
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def find_repeated_positions(texts: list[Sequence], length: int) -> list[set[int]]:
    counts = Counter(window for text in texts for window in windows(text, length))
    return [
        {
            position
            for start, window in enumerate(windows(text, length))
            if counts[window] > 1
            for position in range(start, start + length)
        }
        for text in texts
    ]


def spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(members) for _, members in runs)
    ]


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(windows(tokens, min(shingle_size, len(tokens))) if tokens else ())


def find_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * len(sets[a] | sets[b])
    }


def find_phrase_matches(
    text: Sequence[str], phrase: Sequence[str], slop: int
) -> list[tuple[int, int]]:
    matches = []
    for start in (position for position, term in enumerate(text) if term == phrase[0]):
        remaining_terms = list(phrase)
        for end, term in enumerate(text[start : start + len(phrase) + slop], start + 1):
            if term == remaining_terms[0]:
                remaining_terms.pop(0)
            if not remaining_terms:
                matches.append((start, end))
                break
    return matches


def compute_base_statistics(text: str | None) -> tuple[int, ...]:
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(words(text)),
        sum(map(len, words(text))),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([words(text)], 5)[0]),
    )


def find_known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])
