"""Synthetic training examples for the PII tagger, for use when no labelled data is available.

Synthetic mentions are inserted into corpus lines. Many come in pairs: one identified by a cue or
pattern and another without context, which can only be resolved through a skip edge. Hard negatives
with the same formats train the tagger to ignore other numbers and capitalised words.
"""

import random
import re
import string
from collections.abc import Sequence

from hourmill.llm.pii_patterns import Span, luhn_sum

Example = tuple[bytes, list[Span]]

# Context words that precede a person's name, a phone number or a credential.
TITLES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Dear",
    "Name:",
    "Herr",
    "Frau",
    "Mme",
    "Sra.",
)
PHONE_CUES = ("call", "Call", "tel.", "Tel:", "phone", "Phone:", "fax", "mobile:")
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "Password", "TOKEN")

# Each group of mentions is inserted into the same example. <kind>...</> marks a PII span.
_POSITIVE_TEMPLATES = (
    ("{title} <name>{first} {last}</>", "<name>{last}</>"),
    ("{title} <name>{last}</>", "<name>{last}</>", "<name>{last}</>"),
    ("{title} <name>{first} {last}</>",),
    ("{title} <name>{last}</>",),
    ("<email>{mailbox}@{site}.com</>", "<name>{first} {last}</>"),
    ("<email>{mailbox}@mail{digit}.{site}.org</>", "<name>{last}</>"),
    ("<email>{site}.{byte}@{mailbox}.net</>",),
    ("<email>{mailbox} [at] {site} [dot] com</>",),
    ("<email>{mailbox}(at){site}.org</>",),
    ("<phone>+{digit} ({area}) {local}</>", "<phone>{local}</>"),
    ("{phone_cue} <phone>{area}-{local}</>", "<phone>{area} {local}</>"),
    ("{phone_cue} <phone>0{area} {number}</>",),
    ("<card>{spaced_card}</>", "<card>{card_ending}</>"),
    ("<card>{card}</>",),
    ("<ip>10.{byte}.{digit}.1{day}</>", "<ip>10-{byte}-{digit}-1{day}</>"),
    ("{secret_cue}=<secret>{hex}</>", "<secret>{hex}</>"),
    ('{secret_cue} = "<secret>{hex}</>"',),
    ("{secret_cue}: <secret>{first}{byte}</>",),
    ("<secret>{access_key}</>",),
    ("{title} <name>{last}</>", "<name>{upper_last}</>"),
    ("{title} <name>{last}</>", "<name>{lower_last}</>"),
    ("{title} <name>{upper_last}</>",),
    ("<email>{mailbox}@{site}.org</>", "<name>{lower_last}</>", "{site}"),
    ("<email>{mailbox}@{site}.org</>", "<name>{upper_last}</>"),
    ("{secret_cue}=<secret>{letters}</>", "<secret>{letters}</>"),
    ("{secret_cue}: <secret>{letters}</>",),
    ('{secret_cue} = "<secret>{letters}</>"',),
)

# One group of hard negatives is inserted alongside each positive group.
_NEGATIVE_TEMPLATES = (
    ("{first} {last}", "{first} {last}"),
    ("{last}", "{last}", "{first}"),
    ("{first} {last}",),
    ("the {first} {last}",),
    ("{first}", "{last}"),
    ("{last} {last} {last} {last} {last} {last}",),
    ("version {digit}.{byte}", "Version {digit}.0.", "{byte}", "{digit}."),
    ("20{day}-0{digit}-{day}", "20{day}", "${byte}.{day}"),
    ("{local}", "{number}", "{number}", "{area}"),
    ("{number}{number}{area}{area}", "9{day}.{byte}.{area}.{digit}"),
    ("{hex}", "{first}{digit}"),
    ("{upper_last}", "{upper_last}", "{last}"),
    ("{secret_cue} {site}", "{site}"),
)
_ENTITY_TAG_PATTERN = re.compile(r"<(\w+)>(.*?)</>")


def generate_synthetic_examples(
    lines: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate deterministic texts with byte spans, padding short lines with random words."""
    rng, examples = random.Random(seed), []
    for index in range(n_examples):
        segments = [
            [word] for word in re.findall(r"\S+\s+", _sample_context(lines, rng))
        ]
        segments += [[f"{_random_word(rng)} "] for _ in range(24 - len(segments))]
        for templates in (
            _POSITIVE_TEMPLATES[index % len(_POSITIVE_TEMPLATES)],
            rng.choice(_NEGATIVE_TEMPLATES),
        ):
            values = _sample_template_values(rng)
            positions = rng.sample(range(len(segments) + 1), len(templates))
            for position, template in sorted(zip(positions, templates), reverse=True):
                punctuation = rng.choice([" ", " ", " ", ". ", ", ", ".\n"])
                segments.insert(
                    position,
                    _ENTITY_TAG_PATTERN.split(template.format(**values) + punctuation),
                )
        examples.append(_assemble_example(segments))
    return examples


def _assemble_example(segments: list[list[str]]) -> Example:
    """Concatenate segments, each a prefix followed by zero or more (kind, mention, suffix) triples."""
    text, spans = bytearray(), []
    for prefix, *tagged in segments:
        text += prefix.encode()
        for kind, mention, suffix in zip(tagged[0::3], tagged[1::3], tagged[2::3]):
            spans.append(Span(kind, len(text), len(text) + len(mention.encode())))
            text += (mention + suffix).encode()
    return bytes(text), spans


def _sample_context(lines: Sequence[str], rng: random.Random) -> str:
    """Sample two lines, often repeating the shorter one to simulate headers and footers."""
    short, long = sorted(rng.choices(lines or [""], k=2), key=len)
    return f"{short}\n{long}\n" + f"{short}\n" * rng.choice([0, 0, 1, 3])


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))


def _sample_template_values(rng: random.Random) -> dict[str, object]:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    first = _random_word(rng)
    last = _random_word(rng)
    card = random_string(string.digits, 15)
    card += str(-luhn_sum([*map(int, card), 0]) % 10)
    return {
        "title": rng.choice(TITLES),
        "phone_cue": rng.choice(PHONE_CUES),
        "secret_cue": rng.choice(SECRET_CUES),
        "first": first.title(),
        "last": last.title(),
        "upper_last": last.upper(),
        "lower_last": last,
        "letters": first + last,
        "mailbox": f"{first}.{last}",
        "site": _random_word(rng),
        "digit": rng.randint(1, 9),
        "day": rng.randint(10, 28),
        "byte": rng.randint(0, 255),
        "area": rng.randint(200, 999),
        "local": f"{random_string(string.digits, 3)}-{random_string(string.digits, 4)}",
        "number": random_string(string.digits, rng.randint(5, 8)),
        "card": card,
        "spaced_card": " ".join(re.findall("....", card)),
        "card_ending": card[-4:],
        "hex": random_string("0123456789abcdef", rng.choice([12, 18, 24, 32, 40])),
        "access_key": random_string(string.ascii_uppercase + string.digits, 20),
    }
