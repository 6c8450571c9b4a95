"""Distant supervision for the PII model: synthetic values of each kind, plus hard negatives.

Corpora rarely come with annotated spans, so labelled examples are generated by inserting these values into corpus text.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

from hitloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    passes_luhn,
)

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_lowercase,
}
# Templates that are PII in any context; ! is a Luhn check digit and $$ is a pair of IBAN check digits.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "?????? [at] ?????? [dot] com",
        "????.?????(at)?????.org",
        "?????## at ???????? dot net",
        "???? at ???? dot ????? dot edu",
        "??????? @ ??????.de",
        "?????[at]???????.fr",
    ),
    "ip": (
        "2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~",
        "2a0~:~~~~:~~::~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2001:~~~::~",
    ),
    "card": ("4###.####.####.###!", "5###/####/####/###!"),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "(0###) ######",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE$$ #### #### #### #### ##",
        "FR$$#######################",
        "GB$$ ^^^^ #### #### #### ##",
    ),
    "secret": (
        "AKIA" + "^" * 15 + "#",
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 39,
        "xoxb-##########-" + "*" * 24,
    ),
}
# Templates that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#### #### #### ####", "################", "####-####-####-####"),
    "phone": ("%#########", "%## ### ###", "%##-####", "%## ### ####", "0##########"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "#" + "*" * 23, "#" + "*" * 42),
}
# Hard negatives: dates, times, amounts, ISBNs, versions, identifiers and ordinary phrases.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#/0#/20##",
    "19##-20##",
    "1#:3#:4#",
    "%# ### ###",
    "%#.###.###",
    "%###.##",
    "%#.######",
    "%######",
    "%###########",
    "## ## ## ##",
    "978-#-####-####-#",
    "1#.#.%###.###",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "?????_???????_20##_??????",
    "??????-???-????????-##-????",
    "XK## #### #### #### ####",
    "???? at ??????.???? #",
    "????? at 1#.3#",
)
_KEYWORD_VALUE_FORMATS = (
    " {}",
    ": {}",
    " is {}",
    ' = "{}"',
    "={}",
    " number {}",
    " ({})",
    ": '{}'",
)


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
        for character in template
    )
    if "!" in value:
        digits = "".join(filter(str.isdigit, value))
        return value.replace(
            "!",
            next(
                check_digit
                for check_digit in string.digits
                if passes_luhn(digits + check_digit)
            ),
        )
    return (
        value.replace("$$", f"{98 - iban_remainder(value.replace('$$', '00')):02}")
        if "$$" in value
        else value
    )


def _draw(rng: Random) -> tuple[str | None, str, Sequence[str]]:
    """Sample a PII kind (None for a negative example), a template, and the keywords that may precede the value."""
    random_value = rng.random()
    if random_value < 0.25:
        return (
            None,
            rng.choice(_NON_PII_TEMPLATES),
            rng.choice([(), (), NON_PII_KEYWORDS]),
        )
    templates = _UNAMBIGUOUS_TEMPLATES if random_value < 0.55 else _AMBIGUOUS_TEMPLATES
    kind = rng.choice(list(templates))
    template = rng.choice(templates[kind])
    if templates is _UNAMBIGUOUS_TEMPLATES:
        return kind, template, rng.choice([(), CONTEXT_KEYWORDS[kind]])
    return (
        (kind, template, CONTEXT_KEYWORDS[kind])
        if random_value < 0.75
        else (None, template, rng.choice([(), NON_PII_KEYWORDS]))
    )


def generate_labelled_examples(
    contexts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, set[tuple[str, int, int]]]]:
    """Yield ``count`` contexts, each with one synthetic value inserted, and their (kind, start, end) PII spans."""
    rng = Random(seed)
    for context in islice(cycle(contexts or [""]), count):
        kind, template, keywords = _draw(rng)
        value, words = _fill_template(template, rng), context.split(" ")
        insert_index = rng.randint(0, len(words))
        phrase = (
            rng.choice(keywords) + rng.choice(_KEYWORD_VALUE_FORMATS).format(value)
            if keywords
            else value
        )
        prefix = "".join(f"{word} " for word in words[:insert_index])
        start = len(prefix) + phrase.index(value)
        text = (
            prefix
            + phrase
            + rng.choice((" ", " ", ". ", ", ", "\n"))
            + " ".join(words[insert_index:])
        )
        yield text, {(kind, start, start + len(value))} if kind else set()
