"""Generate labelled training examples by injecting synthetic PII into unlabelled corpus text.

All names, numbers and keys are randomly generated and are not taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from starhouse.llm.pii_graph import CUE_WORDS, Cue
from starhouse.llm.pii_patterns import Span

# (prefix, mention, kind). A kind of None marks a negative example that is not PII.
Phrase = tuple[str, str, str | None]


def generate_synthetic_examples(
    base_texts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with labelled spans. Source words with digits or '@' may be PII and are dropped."""
    random = Random(seed)
    for i in range(num_examples):
        base_text = base_texts[i % len(base_texts)] if base_texts else ""
        words = [word for word in base_text.split() if not re.search("[0-9@]", word)]
        phrases: list[Phrase] = [(word, "", None) for word in words]
        for generate_phrases in random.choices(
            (
                _generate_name_phrases,
                _generate_secret_phrases,
                _generate_account_phrases,
                _generate_contact_phrases,
                _generate_hard_negatives,
            ),
            k=3,
        ):
            for prefix, mention, kind in generate_phrases(random):
                connective = random.choice(("and ", "and ", "so. ", "so, "))
                phrases.insert(
                    random.randint(0, len(phrases)),
                    (connective + prefix, mention, kind),
                )
        text, spans = "", []
        for prefix, mention, kind in phrases:
            text += prefix + mention
            if kind:
                spans.append(Span(kind, len(text) - len(mention), len(text)))
            text += random.choice((". ", ", ", " and ")) if mention else " "
        yield text, spans


def _generate_name_phrases(random: Random) -> Iterator[Phrase]:
    names = [_random_word(random) for _ in range(random.choice((1, 2, 2, 3)))]
    title_prefix = _random_cue(random, Cue.TITLE) + random.choice((". ", " "))
    naming_prefix = _random_cue(random, Cue.NAMING) + random.choice(
        (" ", ": ", " is ", ",\n")
    )
    full_name = " ".join(names)
    yield random.choice((title_prefix, naming_prefix)), random.choice(
        (full_name, full_name, full_name, full_name.upper())
    ), "name"
    variants = (full_name, names[0], names[-1], names[-1].upper(), names[-1].lower())
    for _ in range(random.randint(0, 3)):
        yield "", random.choice(variants), "name"
    if random.random() < 0.25:
        yield _random_cue(random, Cue.TITLE) + ". ", _random_word(
            random
        ).lower(), "name"


def _generate_secret_phrases(random: Random) -> Iterator[Phrase]:
    secret = _random_hex_code(random, random.choice((8, 12, 24, 40)))
    cue = random.choice((Cue.SECRET, Cue.PASSWORD))
    separators = (' = "', ": ", "=", " ", " is ")
    if random.random() < 0.4:
        # Only an assignment distinguishes an all-letter secret from the next word of a sentence.
        secret = random.choice((str, str.lower, str.lower))(
            _random_word(random) + _random_word(random)
        )
        separators = (' = "', ": ", "=") if cue == Cue.PASSWORD else (' = "',)
    yield _random_cue(random, cue) + random.choice(separators), secret, "secret"
    yield from [("", secret, "secret")] * random.randint(0, 2)


def _generate_account_phrases(random: Random) -> Iterator[Phrase]:
    parts = [
        _random_digits(random, random.randint(3, 5))
        for _ in range(random.randint(3, 5))
    ]
    parts[0] = random.choice(("", "", "", "XX")) + parts[0]
    cue_prefix = _random_cue(random, Cue.ACCOUNT) + random.choice(
        (" ", ": ", " number ", " no. ")
    )
    for prefix in (cue_prefix, *[""] * random.randint(0, 2)):
        yield prefix, random.choice(("", "-", "/")).join(parts), "identifier"


def _generate_contact_phrases(random: Random) -> Iterator[Phrase]:
    """Yield contact details that the patterns match, plus other formats of the phone number."""
    area = _random_digits(random, 3)
    exchange = _random_digits(random, 3)
    line = _random_digits(random, 4)
    yield "", f"+1 ({area}) {exchange}-{line}", "identifier"
    for _ in range(random.randint(0, 2)):
        yield "", random.choice(
            (f"{exchange}-{line}", f"{area}.{exchange}.{line}")
        ), "identifier"
    local_part = random.choice(
        (
            _random_word(random),
            _random_hex_code(random, 5),
            _random_hex_code(random, 16),
        )
    )
    ip_address = ".".join(str(random.randrange(256)) for _ in range(4))
    yield "", random.choice((f"{local_part}@example.com", ip_address)), "identifier"


def _generate_hard_negatives(random: Random) -> Iterator[Phrase]:
    """Yield non-PII checksums, ordinary words and small numbers, some after a cue or repeated."""
    negatives = (
        ("", _random_hex_code(random, 32)),
        (_random_cue(random, Cue.NAMING) + ". ", _random_word(random)),
        (
            _random_cue(random, Cue.SECRET) + random.choice((" ", ". ", ": ")),
            _random_word(random),
        ),
        (
            _random_cue(random, Cue.PASSWORD) + random.choice((" ", ". ")),
            _random_word(random),
        ),
        (
            _random_cue(random, Cue.ACCOUNT) + random.choice((" ", ". ", ": ")),
            _random_word(random),
        ),
        (
            _random_cue(random, random.choice((Cue.SECRET, Cue.ACCOUNT))) + " ",
            _random_word(random).upper(),
        ),
        (
            _random_cue(random, random.choice(list(CUE_WORDS))) + " ",
            _random_digits(random, 2),
        ),
        (_random_hex_code(random, 32) + " ", _random_word(random)),
        (
            f"{_random_hex_code(random, 6)}@example.com ",
            random.choice((str, str.upper))(_random_word(random)),
        ),
        (f"{_random_hex_code(random, 6)}@example.com ", _random_digits(random, 10)),
    )
    for prefix, word in random.sample(negatives, 4):
        yield prefix, word, None
        yield from [("", word, None)] * random.randint(0, 3)
    for cue in CUE_WORDS:
        pii_separator = {Cue.TITLE: ". ", Cue.PASSWORD: ": "}.get(cue)
        separators = [
            sep for sep in (" ", " is ", ", ", ". ", ": ") if sep != pii_separator
        ]
        yield _random_cue(random, cue) + random.choice(separators), _random_word(
            random
        ).lower(), None


def _random_cue(random: Random, cue: Cue) -> str:
    return random.choice((str, str.capitalize))(random.choice(CUE_WORDS[cue].split()))


def _random_word(random: Random) -> str:
    return "".join(
        random.choices(string.ascii_lowercase, k=random.randint(4, 9))
    ).capitalize()


def _random_digits(random: Random, length: int) -> str:
    return "".join(random.choices(string.digits, k=length))


def _random_hex_code(random: Random, length: int) -> str:
    return (
        "a"
        + "".join(random.choices(string.hexdigits, k=length - 3))
        + _random_digits(random, 2)
    )
