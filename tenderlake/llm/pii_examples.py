"""Synthetic training examples for the PII model, for corpora without annotations.

Synthetic PII and hard negatives (non-PII look-alikes) are inserted into snippets of the corpus, so
the model learns to distinguish them in the same contexts it will see at inference time.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import Columns, flat_map_texts, to_list, sanitize_text
from tenderlake.llm.pii_patterns import extract_digits, iban_remainder, passes_luhn
from tenderlake.llm.pii_segments import ANCHOR_PATTERN, GIVEN_NAMES, NAME_CUES
from tenderlake.llm.sampling import bounded_sample
from tenderlake.llm.spans import SPANS_SCHEMA, Span

# In a template, "#" is a digit, "^" an uppercase letter, and {name} an `_ExampleGenerator` field.
_CARD_TEMPLATES = (
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "37## ###### #####",
)
_DATE_TEMPLATES = (
    "19##-0#-1#",
    "1#/0#/19##",
    "2#.0#.19##",
    "{month} {day}, 19##",
    "{day} {month} 19##",
)
_PHONE_TEMPLATES = (
    *(
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1-###-###-####",
    ),
    *("+44 ## #### ####", "+49 ## #######", "+33 # ## ## ## ##", "+34 ### ### ###"),
    *("+###########", "0# ## ## ## ##", "0## #### ####", "1-###-###-####"),
)
_EMAIL_TEMPLATES = (
    *(
        "{user}@{word}.{domain}",
        "{user}@{word}#.{word}.{domain}",
        "{user}@{word}-{word}.{domain}",
    ),
    *("{user} [at] {word} [dot] {domain}", "{user}(at){word}.{domain}"),
    *("{user}[at]{word}.{domain}", "{user} (at) {word} (dot) {domain}"),
)
_IP_TEMPLATES = (
    "{byte}.{byte}.{byte}.{byte}",
    "2001:db8:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
)
_ADDRESS_TEMPLATES = (
    "{house} {name} {street}",
    "{house} {name} {name} {street}",
    "{house} rue {name}",
)
_IBAN_TEMPLATES = (
    "DE00 #### #### #### #### ##",
    "GB00 ^^^^ #### #### #### ##",
    "ES00" + "#" * 20,
)
_NAME_TEMPLATES = ("{given} {name}", "{given} ^. {name}", "{given} {name}-{name}")
_SERIAL_TEMPLATES = ("#" * 16, "#" * 13, "#" * 10, "#" * 6, "^^####")
_INVALID_IP_TEMPLATES = ("{byte}.{byte}.9##.{byte}", "3##.{byte}.{byte}.#")

# Entries are (kind, preceding cues, value templates). A kind of None marks hard negatives.
ENTITY_TEMPLATES = (
    ("email", ("", "", "email", "contact:", "write to"), _EMAIL_TEMPLATES),
    ("ip", ("", "", "IP", "from", "host:"), _IP_TEMPLATES),
    ("card", ("", "", "card", "card number:"), _CARD_TEMPLATES),
    ("phone", ("", "", "call", "tel:", "Phone:", "call me at"), _PHONE_TEMPLATES),
    ("phone", ("",), _PHONE_TEMPLATES),
    ("name", ("", "", "by", "with"), _NAME_TEMPLATES),
    ("name", NAME_CUES, ("{name}", "{name} {name}", "{given} {name}")),
    ("address", ("", "lives at", "Address:", "at"), _ADDRESS_TEMPLATES),
    (
        "birth_date",
        ("born", "born on", "DOB:", "date of birth:", "geboren am", "né le"),
        _DATE_TEMPLATES,
    ),
    (
        "national_id",
        ("", "SSN", "SSN:", "number is"),
        ("###-##-####", "###.###.###-##"),
    ),
    ("iban", ("", "IBAN", "IBAN:", "account"), _IBAN_TEMPLATES),
    (None, ("", "", "order", "serial:"), (*_CARD_TEMPLATES, *_SERIAL_TEMPLATES)),
    (None, ("", "on", "due on", "updated:", "since", "am", "le"), _DATE_TEMPLATES),
    (
        None,
        ("", "Version", "version", "release"),
        ("#", "#.#", "#.#.#", "v#.##", "#.#.####.###"),
    ),
    (
        None,
        ("", "about", "in", "at"),
        ("19##", "{house}", "#,###", "$##.##", "##%", "1#:##"),
    ),
    (
        None,
        ("", "pages", "ISBN"),
        ("##-##", "###-###", "19##-20##", "978-#-###-#####-#"),
    ),
    (
        None,
        ("", "the", "in"),
        ("{house} {name}", "{house} {name} {name}", "{name} {house}"),
    ),
    (None, ("", "build"), (*_INVALID_IP_TEMPLATES, "@{word}", "{word}#")),
)

_SYLLABLES = (
    "al an ber ca do el fer gar in jo ki lo ma ne or pe ri son ta ul vi win".split()
)
_FIELD_VALUES = {
    "given": GIVEN_NAMES,
    "domain": "com org net edu de fr es io".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Terrace".split(),
    "month": """
        January February March April May June July August September October November December
    """.split(),
}
_CONTEXT_WORDS = 5


def generate_annotated_examples(
    docs: DataFrame,
    *,
    examples: int = 4000,
    max_documents: int = 200,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Generate approximately `examples` (text, spans) rows for `fit_pii_model`.

    Context words come from a sample of at most `max_documents` documents. Synthetic words are used
    when the corpus is empty or a text has too few words.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    empty_doc = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("text")
    )
    sample = materialize_as_table(
        bounded_sample(texts, max_documents, seed).union(empty_doc)
    )
    examples_per_text = -(-examples // sample.count())

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        generators = [_ExampleGenerator(text, seed) for text in to_list(batch["text"])]
        rows = [
            generator.example()
            for generator in generators
            for _ in range(examples_per_text)
        ]
        return {
            "text": [text for text, _ in rows],
            "spans": [spans for _, spans in rows],
        }

    return materialize_as_table(
        flat_map_texts(sample, generate_batch, f"text string, {SPANS_SCHEMA}")
    )


class _ExampleGenerator:
    """Generates examples using the words of one document as context."""

    def __init__(self, text: str, seed: int):
        self._random = random.Random(f"{seed} {text}")
        self._words = [word for word in text.split() if not re.search("[0-9@]", word)]

    def example(self) -> tuple[str, list[Span]]:
        """Return a short text with one or two synthetic values, and the spans of any PII."""
        choice = self._random.choice
        text, spans = self._neighbours(), []
        for _ in range(choice((1, 1, 2))):
            kind, cues, templates = choice(ENTITY_TEMPLATES)
            value = self._value(kind, choice(templates))
            text = f"{text} {choice(cues)}".strip()
            text += " " if text else ""
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + choice((" ", " ", " ", ", ", ". ", ".\n", "\n"))
                + self._neighbours()
            )
        return text, spans

    def __getitem__(self, field: str) -> str:
        """Generate a random value for a template field."""
        choice = self._random.choice
        randrange = self._random.randrange
        if field in _FIELD_VALUES:
            return choice(_FIELD_VALUES[field])
        if field == "user":
            return self._filled(
                choice(("{word}", "{word}.{word}", "{word}.##", "{word}_{word}#"))
            )
        word = "".join(self._random.choices(_SYLLABLES, k=randrange(2, 5)))
        return {
            "word": word,
            "name": word.title(),
            "day": str(randrange(1, 29)),
            "byte": str(randrange(256)),
            "hex": f"{randrange(65536):x}",
            "house": str(randrange(1, 10 ** randrange(1, 5))),
        }[field]

    def _filled(self, template: str) -> str:
        alphabets = {"#": string.digits, "^": string.ascii_uppercase}
        format_string = re.sub(
            "[#^]", lambda match: self._random.choice(alphabets[match[0]]), template
        )
        return format_string.format_map(self)

    def _value(self, kind: str | None, template: str) -> str:
        """Generate a value whose check digits are valid for PII and invalid for hard negatives."""
        value = self._filled(template)
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        if kind in ("card", None) and len(extract_digits(value)) >= 13:
            while passes_luhn(extract_digits(value)) != (kind == "card"):
                value = self._filled(template)
        return value

    def _neighbours(self) -> str:
        count = self._random.randrange(_CONTEXT_WORDS + 1)
        start = self._random.randrange(len(self._words) + 1)
        words = self._words[start : start + count]
        if len(words) < count or re.search(ANCHOR_PATTERN, " ".join(words)):
            words = [self["word"] for _ in range(count)]
        return " ".join(word[:30] for word in words)
