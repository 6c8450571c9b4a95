"""Candidate span generation and feature extraction for the PII classifier."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")
CONTEXT_CHARACTERS = 40

# Prefilter: every candidate contains a match for this pattern, so texts without one can be skipped.
TRIGGER_PATTERN = r"[0-9@]|[\[({] ?(?i:at|dot) ?[\])}]| (?i:dot) | (?i:at) [A-Za-z0-9-]+\.[A-Za-z0-9-]"

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("mail", "contact", "write to", "reach", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login from"),
    "card": ("card", "visa", "credit", "paid with", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "national id",
        "insurance number",
    ),
    "iban": ("iban", "account", "bank", "transfer to", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "credential"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "part",
    "version",
    "build",
    "commit",
    "checksum",
    "sha",
    "md5",
    "tracking",
    "total",
    "price",
    "date",
    "page",
    "population",
    "ref",
    "item",
)


class Candidate(NamedTuple):
    """A span in code points, end exclusive. ``base`` spans passed rule-based validation and are always redacted."""

    kind: str
    start: int
    end: int
    base: bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    normalized = re.sub("[^0-9A-Za-z]", "", value)
    return (
        int(
            "0"
            + "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


class _CandidateMatcher:
    """Find the leftmost non-overlapping matches of a pattern.

    If the pattern starts with a run of ``leading_class`` characters, it is not retried inside that run. This yields
    the same matches in linear time.
    """

    def __init__(
        self,
        kind: str,
        pattern: str,
        rule: Callable[[str], bool] | None = None,
        leading_class: str = "",
    ):
        self.kind, self.rule = kind, rule
        self.pattern = re.compile(pattern, re.ASCII)
        self.guarded = (
            re.compile(f"(?<!{leading_class}){pattern}", re.ASCII)
            if leading_class
            else self.pattern
        )

    def propose(self, text: str, start: int, end: int) -> Iterator[Candidate]:
        while match := self.pattern.match(text, start, end) or self.guarded.search(
            text, start, end
        ):
            yield Candidate(
                self.kind, *match.span(), self.rule is not None and self.rule(match[0])
            )
            start = match.end()


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]{1,63}"
_OBFUSCATED_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?i:at) | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?i:dot) |\.)"
_MATCHERS = (
    _CandidateMatcher(
        "email", rf"{_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, _LOCAL
    ),
    _CandidateMatcher("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip, "[0-9]"),
    _CandidateMatcher("card", "[0-9](?:[ -]?[0-9])++", _is_card),
    _CandidateMatcher(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
    _CandidateMatcher(
        "email",
        rf"{_LOCAL}{{1,64}}+{_OBFUSCATED_AT}{_LABEL}(?:{_OBFUSCATED_DOT}{_LABEL}){{1,4}}",
        None,
        _LOCAL,
    ),
    _CandidateMatcher(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    _CandidateMatcher("card", r"(?<!\w)[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?!\w)"),
    _CandidateMatcher(
        "phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?!\w)",
    ),
    _CandidateMatcher(
        "national_id", r"(?<!\w)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)"
    ),
    _CandidateMatcher(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    _CandidateMatcher("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}+"),
)
_TRIGGER_REGEX = re.compile(TRIGGER_PATTERN)
_MIN_CANDIDATE_LENGTH = 7


def _triggered_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while trigger := _TRIGGER_REGEX.search(text, end):
        end = text.find("\n", trigger.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, trigger.start()) + 1, end


def propose(text: str) -> list[Candidate]:
    """Return all base spans, plus candidates that meet the minimum length and are not inside one. Spans may overlap."""
    candidates = {
        candidate
        for line_span in _triggered_lines(text)
        for matcher in _MATCHERS
        for candidate in matcher.propose(text, *line_span)
        if candidate.base or candidate.end - candidate.start >= _MIN_CANDIDATE_LENGTH
    }
    selected, base_end = [], 0
    for candidate in sorted(
        candidates, key=lambda span: (span.start, not span.base, span)
    ):
        if candidate.base or candidate.end > base_end:
            selected.append(candidate)
        base_end = max(base_end, candidate.end * candidate.base)
    return selected


def _compile_keyword_regex(keywords: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<![^\W_])(?:e-?)?(?:{'|'.join(keywords)})s?(?![^\W\d_])")


_CONTEXT_KEYWORD_REGEXES = {
    kind: _compile_keyword_regex(keywords)
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_REGEX = _compile_keyword_regex(NON_PII_KEYWORDS)
# In order: date, North American phone number, common top-level domain, vendor API key prefix.
_FORMAT_REGEXES = tuple(
    map(
        re.compile,
        (
            r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d)",
            r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
            r"\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
            r"^(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-|AIza)",
        ),
    )
)


def _distance_to_last_keyword(keyword_regex: re.Pattern, left_context: str) -> int:
    return min(
        (
            len(left_context) - match.end()
            for match in keyword_regex.finditer(left_context)
        ),
        default=CONTEXT_CHARACTERS,
    )


def describe(text: str, candidate: Candidate) -> list[float]:
    """Extract numeric features from the format and surrounding context of a non-base span."""
    kind, start, end, _ = candidate
    value = text[start:end]
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start].lower()
    right_context = text[end : end + CONTEXT_CHARACTERS]
    digits = _extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9A-Za-z]+", value)]
    return [
        *(kind == name for name in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(character in "0123456789abcdefABCDEF" for character in value)
        / sum(group_lengths),
        -sum(count * math.log2(count / len(value)) for count in Counter(value).values())
        / len(value),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "::", "_", "(", "[", "@", "dot")
        ),
        *(regex.search(value) is not None for regex in _FORMAT_REGEXES),
        value.lstrip("(").startswith("0"),
        kind == "card" and passes_luhn(digits),
        kind == "iban" and iban_remainder(value) == 1,
        _distance_to_last_keyword(_CONTEXT_KEYWORD_REGEXES[kind], left_context),
        _distance_to_last_keyword(_NON_PII_KEYWORD_REGEX, left_context),
        _CONTEXT_KEYWORD_REGEXES[kind].search(right_context.lower()) is not None,
        left_context.rstrip(" \"'").endswith(("=", ":")),
        re.search(r"\d\W{0,2}$", left_context) is not None,
        re.match(r"\W{0,2}\d", right_context) is not None,
    ]
