"""Synthetic training sentences for the built-in personal data model.

All values are randomly generated. Teams with their own labelled text should train on that as well.
"""

from collections.abc import Iterator
from random import Random

from martlet.llm.spans import Span
from martlet.llm.templates import fill_template

TEMPLATE_PARTS = {
    "word": [
        "{lower:2-9}",
        "{lower:2-9}",
        "{lower:2-9}",
        "{Word}",
        "{common}",
        "{common}",
    ],
    "Word": ["{upper:1}{lower:2-8}"],
    "common": [
        "the",
        "of",
        "and",
        "to",
        "in",
        "is",
        "at",
        "on",
        "by",
        "for",
        "de",
        "la",
        "der",
    ],
    "mark": ["", "", "", "", "", "", "", ",", ".", ".", ";", "!", "!!", "***", " |"],
    "user": ["{lower:3-9}", "{lower:3-8}.{lower:3-8}", "{lower:3-8}{digit:1-4}"],
    "domain": ["com", "org", "net", "de", "fr", "es", "io", "edu"],
    "octet": [str(number) for number in range(256)],
    "day": [f"{number:02}" for number in range(1, 29)],
    "month": [f"{number:02}" for number in range(1, 13)],
    "year": ["19{digit:2}", "20{digit:2}"],
    "date": ["{year}-{month}-{day}", "{day}.{month}.{year}", "{month}/{day}/{year}"],
    "road": ["Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive", "Boulevard"],
    "quad": ["{digit:4}"],
}

TITLES = ["Mr.", "Mrs.", "Ms.", "Miss", "Dr.", "Prof.", "Herr", "Frau", "Mme", "Sra."]

# Maps each entity kind to (prefixes that may precede a value, value templates).
ENTITY_TEMPLATES = {
    "email": (
        ["", "", "write to", "email:", "contact"],
        [
            "{user}@{lower:3-9}.{domain}",
            "{user}.{digit:1-3}@{lower:3-6}{digit:0-1}.{lower:3-9}.{domain}",
            "{user}+{lower:3-6}@{lower:3-6}-{lower:3-6}.{domain}",
            "{user} [at] {lower:3-9} [dot] {domain}",
            "{user} [AT] {lower:3-9} [DOT] {domain}",
            "{user} (at) {lower:3-9} (dot) {domain}",
            "{user}[at]{lower:3-9}.{domain}",
            "{user} at {lower:3-9} dot {domain}",
            "{user} @ {lower:3-9}.{domain}",
        ],
    ),
    "ip": (
        ["", "", "from", "host", "IP"],
        [
            "{octet}.{octet}.{octet}.{octet}",
            "{octet}.{octet}.{octet}.{octet}",
            "2001:{hex:3-4}:{hex:4}:{hex:1-4}:{hex:4}:{hex:4}:{hex:3-4}:{hex:4}",
            "fe80::{hex:3-4}:{hex:4}:{hex:4}:{hex:4}",
        ],
    ),
    "card": (
        ["", "", "card", "Visa", "card number"],
        [
            "{digit:16}",
            "{quad} {quad} {quad} {quad}",
            "{quad}-{quad}-{quad}-{quad}",
            "{quad}.{quad}.{quad}.{quad}",
            "{quad} {digit:6} {digit:5}",
        ],
    ),
    "phone": (
        ["", "", "call", "phone:", "Tel.", "fax", "mobile"],
        [
            "+1 ({digit:3}) {digit:3}-{quad}",
            "+{digit:2} {digit:2-3} {digit:3-4} {quad}",
            "+{digit:11-13}",
            "({digit:3}) {digit:3}-{quad}",
            "{digit:3}-{digit:3}-{quad}",
            "{digit:3}.{digit:3}.{quad}",
            "0{digit:2} {quad} {quad}",
            "0{digit:2-4}/{digit:6-7}",
            "0{digit:1} {digit:2} {digit:2} {digit:2} {digit:2}",
        ],
    ),
    "ssn": (["", "SSN", "social security number"], ["{digit:3}-{digit:2}-{quad}"]),
    "iban": (
        ["", "IBAN", "account"],
        [
            "{upper:2}{digit:2} {quad} {quad} {quad} {quad} {digit:2}",
            "{upper:2}{digit:2} {quad} {quad} {quad} {quad} {quad}",
            "{upper:2}{digit:2} {upper:4} {quad} {quad} {quad} {digit:2}",
            "{upper:2}{digit:20-22}",
        ],
    ),
    "birth_date": (
        ["born", "born on", "DOB:", "date of birth", "geboren am", "né le"],
        ["{date}"],
    ),
    "address": (
        ["", "lives at", "address:"],
        [
            "{digit:1-4} {Word} {road}",
            "{digit:1-4} {Word} {Word} {road}",
            "{digit:1-3} rue {Word}",
        ],
    ),
    "person": (
        [*TITLES, "my name is", "Name:"],
        ["{Word}", "{Word} {Word}", "{Word} {Word}", "{Word} {upper:1}. {Word}"],
    ),
}

# Hard negatives: text that only resembles personal data.
NEGATIVE_TEMPLATES = [
    "{digit:1-4}",
    "{digit:5-13}",
    "{digit:1-3} {digit:1-3} {digit:1-3}",
    "in {year}",
    "{year}-{year}",
    "{date}",
    "on {date}",
    "published {date}",
    "at {digit:2}:{digit:2}:{digit:2}",
    "{digit:1-2}.{digit:1-2}",
    "Version {digit:1}.{digit:1-2}.{digit:1-2}",
    "{upper:2}-{upper:2} {digit:1}.{digit:1}",
    "{digit:1}.{digit:1}.{digit:4-5}.{digit:3-4}",
    "9{digit:2}.{digit:2-3}.{digit:3}.{digit:1-3}",
    "${digit:1-3},{digit:3}.{digit:2}",
    "{digit:1-3},{digit:3},{digit:3}",
    "+{digit:1-3}",
    "+{digit:1-2} {digit:2-4}",
    "{digit:1-2}%",
    "pages {digit:2-3}-{digit:3}",
    "{digit:1-3} {Word} {Word}",
    "ISBN 978-{digit:1}-{digit:2-3}-{digit:5-6}-{digit:1}",
    "order {digit:14-19}",
    "invoice {digit:16}",
    "tracking number {digit:16}",
    "{digit:20-24}",
    '{lower:3-8} = "{hex:32-40}"',
    "{HEX:32-40}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{upper:1-4}{base32:2-16}",
    "@{lower:4-9}",
    "the dot {lower:3-8}",
    "name is {lower:3-8}",
    "name {lower:2-8}",
    "miss {lower:2-8}",
]
NEGATIVE_FRACTION = 0.4


def generate_synthetic_sentences(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences of random words around one or two values, with their personal data spans."""
    rng = Random(seed)
    formats = [
        (kind, value)
        for kind, (_, values) in ENTITY_TEMPLATES.items()
        for value in values
    ]
    weights = [len(ENTITY_TEMPLATES[kind][1]) ** -0.5 for kind, _ in formats]

    def generate_filler() -> str:
        return fill_template("{word}{mark} " * rng.randint(0, 4), rng, TEMPLATE_PARTS)

    for _ in range(count):
        text, spans = generate_filler(), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            if rng.random() < NEGATIVE_FRACTION:
                text += fill_template(
                    rng.choice(NEGATIVE_TEMPLATES), rng, TEMPLATE_PARTS
                )
            else:
                kind, template = rng.choices(formats, weights)[0]
                text += f"{rng.choice(ENTITY_TEMPLATES[kind][0])} ".lstrip()
                value = fill_template(template, rng, TEMPLATE_PARTS)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value
            text += fill_template("{mark} ", rng, TEMPLATE_PARTS) + generate_filler()
        yield text.rstrip(), spans
