"""Synthetic training data for the PII tagger, for use when no annotated text is available.

Synthetic values of every PII kind are inserted into corpus excerpts along with hard negatives
(similar-looking non-PII values), so the tagger learns the formats in the context of in-domain text.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from tallyforge.llm.pii_patterns import SPANS_TYPE
from tallyforge.llm.summaries import bounded_sample
from tallyforge.llm.texts import clean_text

NUM_EXAMPLES = 6000

# Template placeholders: 9 = digit, O = octet (0-255), X = hex digit, A = letter or digit,
# W = word, T = domain suffix, R = run of one repeated character.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W99@W.T",
        "W_W@W-W.T",
        "W+W@W.W.T",
        "W.99@W9.W.T",
        "W.9999@W.W.T",
        "W[at]W.T",
        "W.W(at)W.T",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O.9.O.99", "99.O.99.9", "O[.]O[.]O[.]O"),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+9-999-999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "999999",
    "9.9",
    "9.9.",
    "v9.99.9",
    "$999.99",
    "9,999",
    "99%",
    "+99",
    "(9999)",
    "9999-99-99",
    "9999-9999",
    "99.99.9999",
    "99:99:99",
    "@W",
    "W.T",
    "W.W.W",
    "W.W.W.W",
    "W_W",
    "W_W_99.W",
    "W(W)",
    "R",
    "RR",
    "https://W.W.T/W/999",
    "W-W",
    "W9",
    "WWW",
    "XXXXXXXX",
    "A" * 20,
    "W=" + "X" * 20,
    "A" * 36,
    'W = "' + "X" * 48 + '"',
)

_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_EXCERPT_CHARACTERS = 90


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def generate_word() -> str:
        if words and rng.random() < 0.5:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(256)),
        "X": lambda: f"{rng.randrange(16):x}",
        "A": lambda: rng.choice(string.ascii_lowercase + string.digits),
        "R": lambda: rng.choice("x.-=_\N{CJK UNIFIED IDEOGRAPH-5B57}")
        * rng.randint(3, 60),
        "W": generate_word,
        "T": lambda: rng.choice(_DOMAIN_SUFFIXES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def generate_synthetic_example(excerpt: str, rng: random.Random) -> dict:
    """Insert synthetic PII and hard negatives between words; return the text and its PII spans."""
    words = re.findall(r"[^\W\d_]{2,14}", excerpt)
    parts = [(None, "", word, "") for word in excerpt.split(" ") if word]
    for _ in range(rng.randint(1, 5)):
        kind = rng.choice([*PII_TEMPLATES, None, None, None, None])
        value = _fill_template(
            rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
            words,
            rng,
        )
        prefix = rng.choice('<"=:') if rng.random() < 0.1 else ""
        suffix = rng.choice('.,,;:!?)>"*#$%&|') * rng.choice((0, 0, 0, 0, 1, 1, 2, 3))
        parts.insert(rng.randint(0, len(parts)), (kind, prefix, value, suffix))
    text, spans = "", []
    for kind, prefix, value, suffix in parts:
        text += prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + suffix + ("\n" if rng.random() < 0.05 else " ")
    return {"text": text[:-1], "spans": spans}


def generate_synthetic_examples(
    docs: DataFrame, text: str = "text", num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ``spans`` from at most that many excerpts.

    Words containing a digit or an @ are removed from the excerpts, since they may be real PII that
    would go unlabelled. An empty corpus produces examples without surrounding text.
    """
    full_text = clean_text(text)
    max_start = greatest(length(full_text) - _EXCERPT_CHARACTERS, lit(0))
    start = pmod(F.hash(full_text), max_start + 1) + 1
    excerpt = substring(full_text, start, _EXCERPT_CHARACTERS).alias("text")
    sample = bounded_sample(docs.select(excerpt), num_examples)
    excerpts = [re.sub(r"\S*[0-9@]\S*", "", row.text) for row in sample.collect()] or [
        ""
    ]
    rng = random.Random(seed)
    examples = [
        generate_synthetic_example(excerpts[n % len(excerpts)], rng)
        for n in range(num_examples)
    ]
    schema = f"text string, spans {SPANS_TYPE}"
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(examples), schema)
