"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.corpus import Doc


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Nodes are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def shingle_set(text: str | None, shingle_size: int = 5) -> frozenset:
    words = words_of(ascii_lower(text))
    return frozenset(windows(words, min(shingle_size, len(words))) if words else ())


def find_similar_pairs(
    sets: Sequence[frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every index pair at or above ``threshold_percent``."""
    similarities = {}
    for (left, a), (right, b) in combinations(enumerate(sets), 2):
        if 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b), 1):
            overlap = len(a & b)
            if 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
                similarities[left, right] = overlap / (len(a) + len(b) - overlap)
    return similarities


def remove_duplicate_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[str]]:
    tokenized = list(map(words_of, texts))
    counts = Counter(
        window for words in tokenized for window in windows(words, window_size)
    )
    deduplicated = []
    for words in tokenized:
        starts = [
            start
            for start, window in enumerate(windows(words, window_size))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return deduplicated


def remove_duplicate_lines(docs: Sequence[Doc], window_size: int = 3) -> list[tuple]:
    """Return (id, deduplicated text, original line count, removed line count) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        lines, removed = text.split("\n") if text else [], set()
        for start, window in enumerate(windows(lines, window_size)):
            if window in seen and words_of("".join(window)):
                removed.update(range(start, start + window_size))
            seen.add(window)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, text and deduplicated, len(lines), len(removed)))
    return results


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_benchmark_matches(
    texts: Sequence[str | None], items: Sequence[Doc], size: int = 13
) -> list[tuple[set, list]]:
    """Return the matched word positions and the sorted ids of the matching benchmark items for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_normalized(text):
            for ngram in windows(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = tokenize_normalized(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append((matched_positions, sorted(map(str, matched_ids - {None}))))
    return results


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


_BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
