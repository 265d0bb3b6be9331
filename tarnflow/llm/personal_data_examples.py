"""A small, fully synthetic dataset for training the PII tagger when no labelled data is available."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm.spans import Span

# Template placeholders: 0 is a digit, X an uppercase letter, x a word, Xx a capitalised word and MONTH a month name.
VALUE_TEMPLATES = {
    "person": ["Xx", "Xx Xx", "Xx Xx", "Xx X. Xx", "Xx Xx-Xx", "X'Xx", "XxXx"],
    "address": [
        "00 Xx Street",
        "000 Xx Avenue",
        "0 Xx Road",
        "0000 Xx Xx Lane",
        "00 Xx St",
        "000 Xx Boulevard",
    ],
    "birth_date": [
        "00/00/0000",
        "0000-00-00",
        "00.00.0000",
        *["00 MONTH 0000", "MONTH 0, 0000"] * 3,
    ],
    "national_id": ["000-00-0000", "XX000000X"],
    "local_phone": ["(000) 000-0000", "000-000-0000", "000.000.0000", "0000 000 0000"],
    "written_email": [
        "x [at] x [dot] com",
        "x.x [at] x [dot] org",
        "x(at)x.com",
        "x[at]x[dot]net",
    ],
}
CONTEXT_TEMPLATES = {
    "person": [
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "my name is {}",
        "Name: {}",
        "signed by {}",
    ],
    "address": ["lives at {}", "Address: {}", "ship to {}", "{}"],
    "birth_date": [
        "born on {}",
        "born {}",
        "DOB: {}",
        "date of birth {}",
        "date of birth is {}",
    ],
    "national_id": ["SSN: {}", "passport number {}", "{}"],
    "local_phone": ["call {}", "Tel: {}", "phone {}", "{}"],
    "written_email": ["write to {}", "{}"],
}
# Oversample names and birth dates, since only context distinguishes them from ordinary words and dates.
_KINDS = [*VALUE_TEMPLATES, *["person"] * 3, *["birth_date"] * 2]
# Templates and phrases that resemble PII but are not.
HARD_NEGATIVES = """0.0.; version 0.0.0; in 0000; 00%; $00.00; on 00/00/0000; 0000-00-00; 00 MONTH 0000; x0x00x000; page 00;
0000000000000000; 00.000.00.000; x.00@x0.x.x; x=0x00x; XXXX0XX00; x###; x&&&; |; 000 x; 0000 x; 00 Xx; https://x.x/x;
Xx Xx; Xx Xx Xx; Xx Xx Xx Xx Xx Xx Xx Xx Xx Xx Xx Xx; XX XX XX XX; Xx. Xx. Xx; x. Xx Xx.; x. X. Xx; X. Xx; Xx, Xx 0.0.;
is Xx Xx; is XX! XX!; by Xx Xx; at Xx; at Xx Xx Xx; to Xx Xx; on Xx; of Xx; born in Xx; the name of; a call to;
the street; Dear Xx Xx; A Look At The Xx Of Xx""".replace(
    "\n", " "
).split(
    "; "
)
_MONTHS = "January February March April May June July August September October November December".split()
_COMMON_WORDS = "the of and to a in is that it for as with was on be by at this are from or my number".split()
_PLACEHOLDER = re.compile(r"MONTH|Xx|X|(?<![a-z])x(?![a-z])|0")


def generate_labelled_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` labelled with PII `spans`, alternating negative and positive examples."""
    rng = Random(seed)
    rows = [_generate_example(rng, with_data=i % 2 > 0) for i in range(count)]
    return spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )


def _generate_example(rng: Random, with_data: bool) -> tuple[str, list[Span]]:
    left_context = _generate_filler(rng)
    right_context = _generate_filler(rng)
    punctuation = rng.choice(["", "", ".", ","])
    if not with_data:
        date_template = f"x on {rng.choice(VALUE_TEMPLATES['birth_date'])}"
        negative = rng.choice(
            [
                _fill_template(
                    rng, rng.choice([*HARD_NEGATIVES, *[date_template] * 8])
                ),
                _generate_noise(rng),
            ]
        )
        return f"{left_context} {negative}{punctuation} {right_context}".strip(), []
    kind = rng.choice(_KINDS)
    prefix = f"{left_context} {rng.choice(CONTEXT_TEMPLATES[kind]).removesuffix('{}')}".lstrip()
    value = _fill_template(rng, rng.choice(VALUE_TEMPLATES[kind]))
    if not punctuation and kind == "person":
        right_context = f"{rng.choice([rng.choice(_COMMON_WORDS), _fill_template(rng, 'x')])} {right_context}"
    return f"{prefix}{value}{punctuation} {right_context}".rstrip(), [
        Span(kind, len(prefix), len(prefix) + len(value))
    ]


def _generate_filler(rng: Random) -> str:
    templates = [
        "x",
        "x",
        "x",
        "x,",
        "x.",
        "Xx",
        "Xx.",
        "Xx,",
        rng.choice(HARD_NEGATIVES),
        *rng.sample(_COMMON_WORDS, 4),
    ]
    return _fill_template(rng, " ".join(rng.choices(templates, k=rng.randrange(6))))


def _generate_noise(rng: Random) -> str:
    """Generate words with rare shapes so the tagger learns not to flag out-of-vocabulary tokens."""
    fragments = ["x", "Xx", "XX", "0", *string.punctuation]
    words = [
        "".join(rng.choices(fragments, k=rng.randint(2, 5)))
        for _ in range(rng.randint(1, 6))
    ]
    return _fill_template(rng, " ".join(words))


def _fill_template(rng: Random, template: str) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bdfghklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    generators = {
        "MONTH": lambda: rng.choice(_MONTHS),
        "Xx": lambda: generate_word().capitalize(),
        "X": lambda: generate_word()[0].upper(),
        "x": generate_word,
        "0": lambda: str(rng.randrange(10)),
    }
    return _PLACEHOLDER.sub(lambda match: generators[match[0]](), template)
