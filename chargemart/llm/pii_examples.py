"""Synthetic training examples for corpora without labelled PII.

Random names, secrets and accounts are injected into corpus texts, once with a cue and optionally
a few more times without one. The corpus text and added hard negatives serve as negative examples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import chain, repeat

from chargemart.llm.pii_patterns import Span
from chargemart.llm.pii_tokens import CUES

Example = tuple[str, list[Span]]

# Templates for each PII kind: (cue group, value prefix, value suffix).
_CUE_TEMPLATES = {
    "name": [
        ("title", ". ", ""),
        ("title", " ", ""),
        ("greeting", " ", ","),
        ("closing", ",\n", "\n"),
        ("closing", ", ", ""),
        ("naming", ": ", "\n"),
        ("naming", " is ", ""),
        ("introducing", " ", ""),
    ],
    "secret": [
        ("secret", ": ", ""),
        ("secret", "=", ""),
        ("secret", ' = "', '"'),
        ("secret", " is ", ""),
    ],
    "account": [
        ("account", ": ", ""),
        ("account", ' = "', '"'),
        ("account", " is ", ""),
    ],
}
# Cues that are not followed by PII.
_HARD_NEGATIVES = [
    "Dear Customer,",
    "Dear Sir or Madam,",
    "Hello World",
    "Hi All,",
    "Hi Team,",
    "Contact Us",
    "Contact Support",
    "it is no secret. The",
    "they forgot the password. It",
    "that is its name. We",
    "the name of The",
    "open an account in March",
    "each user has 3",
    "with kind regards. This",
]
# Non-PII prose, in case the corpus has too few texts.
_FILLER_SENTENCES = [
    "The meeting was moved to Monday.",
    "It rained in Paris for 3 days in April 2020.",
    "We read Chapter 12 of the Annual Report, and I liked it.",
    "Note: this is a draft.\nThe next one follows soon.",
    "Yesterday the train to New York was late.",
    "Der Zug nach Berlin hat heute Verspätung.",
    "Please send the file before noon.",
]
_SENTENCE_OPENERS = [
    "Yesterday",
    "Then",
    "Later",
    "When",
    "But",
    "And",
    "Ask",
    "Today",
    "If",
    "Thanks",
]
_NON_VALUE_PHRASES = [
    "required",
    "not set",
    "the same",
    "wrong",
    "too short",
    "still valid",
]
_CUE_PATTERN = re.compile(rf"\b(?:{'|'.join(chain(*CUES.values()))})\b", re.IGNORECASE)


def generate_examples(texts: Sequence[str], count: int, seed: int) -> list[Example]:
    """Generate ``count`` examples by injecting synthetic PII into ``texts``.

    Texts that already contain a cue are skipped because they may include unlabelled PII.
    """
    rng = random.Random(seed)
    base_texts = chain(
        (text for text in texts if not _CUE_PATTERN.search(text)), repeat("")
    )
    fragment_lists = (
        [*next(base_texts).split(" "), *rng.sample(_FILLER_SENTENCES, 3)]
        for _ in range(count)
    )
    return [
        _generate_example(fragments, [0, 1, 1, 2, 4, 8], rng)
        for fragments in fragment_lists
    ]


def generate_cue_examples(count: int, seed: int) -> list[Example]:
    """Generate short examples of only cued values and hard negatives, with no repeated values.

    Repeated mentions reinforce each other even when the cue is weak, so they provide little
    training signal for the cue's weight.
    """
    rng = random.Random(f"introductions {seed}")
    return [_generate_example([], [0], rng) for _ in range(count)]


def _generate_example(
    fragments: list[str], repeat_counts: list[int], rng: random.Random
) -> Example:
    """Insert synthetic PII and hard negatives among ``fragments`` and return the text and spans.

    Each phrase is a ``(prefix, value, suffix, kind)`` tuple.
    """
    phrases = [(fragment, "", "", None) for fragment in fragments]
    negatives = [
        *rng.sample(_HARD_NEGATIVES, 2),
        _generate_unrelated_cue(rng),
        _generate_prose_cue(rng),
    ]
    insertions = [
        (negative, "", rng.choice([" and", " and", ". And"]), None)
        for negative in negatives
    ]
    for kind in rng.choices(list(_CUE_TEMPLATES), [3, 1, 1], k=rng.randint(0, 4)):
        group, prefix, suffix = rng.choice(_CUE_TEMPLATES[kind])
        cue = rng.choice(CUES[group])
        value = _generate_value(kind, rng)
        if (
            (group == "naming" or prefix == ". ")
            and " " not in value
            and rng.random() < 0.5
        ):
            value = value.lower()
        # Any kind of word can follow a value that ends with a delimiter.
        delimited_suffix = f"{suffix or '.'}{rng.choice(['', '', '!', ';', '!!'])} {_random_capitalized_word(rng)}"
        left_context = rng.choice([cue, cue.title(), cue.upper()]) + prefix
        right_context = (
            f"{rng.choice([suffix, delimited_suffix])} {_random_lowercase_word(rng)}"
        )
        insertions.append((left_context, value, right_context, kind))
        for _ in range(rng.choice(repeat_counts)):
            variant = rng.choice(
                [value, value.upper(), value.lower(), *value.split(" ")]
            )
            left_context = rng.choice(
                ["", "", "", ". ", ".\n", f". {rng.choice(_SENTENCE_OPENERS)} "]
            )
            right_context = rng.choice(
                [f" {_random_lowercase_word(rng)}", ",", ".", "'s"]
            )
            insertions.append((left_context, variant, right_context, kind))
    for insertion in insertions:
        phrases.insert(rng.randint(0, len(phrases)), insertion)
    text, spans = "", []
    for prefix, value, suffix, kind in phrases:
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix} "
    return text, spans


def _generate_unrelated_cue(rng: random.Random) -> str:
    """Generate a hard negative in which a cue precedes an unrelated capitalized word."""
    cue = rng.choice(
        [*CUES["naming"], *CUES["secret"], *CUES["account"], *CUES["greeting"]]
    )
    separator = rng.choice(
        [". ", ".\n", " of ", " for the ", " was lost. ", " again. "]
    )
    return cue + separator + _random_capitalized_word(rng)


def _generate_prose_cue(rng: random.Random) -> str:
    """Generate a hard negative in which a cue precedes lowercase non-PII words."""
    if rng.random() < 0.4:
        cue = rng.choice([*CUES["naming"], *CUES["secret"], *CUES["account"]])
        return f"{cue} is {rng.choice(_NON_VALUE_PHRASES)}"
    cue = rng.choice([*chain(*CUES.values())])
    return (
        cue
        + rng.choice([" ", " ", " ", ", ", "-", "'s "])
        + _generate_value("name", rng).lower()
    )


def _random_lowercase_word(rng: random.Random) -> str:
    return rng.choice(["and", "is", "for", _generate_value("name", rng).lower()])


def _random_capitalized_word(rng: random.Random) -> str:
    word = rng.choice(
        [rng.choice(_SENTENCE_OPENERS), _generate_value("name", rng), "A"]
    )
    return rng.choice([word, word, word.upper()])


def _generate_value(kind: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_word() -> str:
        return random_string(string.ascii_lowercase, 3, 9)

    if kind == "name":
        first = random_word().title()
        middle = random_word().title()
        last = random_word().title()
        full_name = f"{first} {last}"
        candidates = [
            last,
            last,
            full_name,
            full_name,
            full_name,
            f"{first}-{middle} {last}",
        ]
        candidates += [
            f"{first} {middle} {last}",
            f"{middle}-{last}",
            f"{first} O'{last}",
        ]
    elif kind == "secret":
        alphanumeric = random_string(string.ascii_letters + string.digits, 8, 40)
        hexadecimal = random_string("0123456789abcdef", 16, 64)
        candidates = [
            hexadecimal,
            hexadecimal.upper(),
            alphanumeric,
            random_word() + random_string(string.digits, 0, 3),
        ]
        parts = [random_word() for _ in range(rng.randint(1, 3))]
        candidates += [
            random_word(),
            rng.choice("--./").join([*parts, rng.choice([random_word(), *candidates])]),
        ]
    else:
        digit_groups = "-".join(random_string(string.digits, 2, 4) for _ in range(3))
        candidates = [
            random_word() + random_string(string.digits, 0, 3),
            random_string(string.digits, 6, 12),
            digit_groups,
        ]
        candidates += [random_word(), random_word() + rng.choice("-.") + random_word()]
    return rng.choice(candidates)
