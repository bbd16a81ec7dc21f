"""Synthetic training examples for a corpus without PII annotations.

Synthetic entities and hard negatives, such as dates and prices, are inserted among words sampled from the corpus. The
model thus learns the formats listed here in the languages and punctuation of the corpus. All values are random.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelens.llm.pii_patterns import Span, extract_digits, luhn_sum
from gradelens.llm.plans import bottom_k_by_hash, store
from gradelens.llm.span_features import ANCHOR_PATTERN, STREET_TYPES, TITLES
from gradelens.plans.lineage import create_local_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template syntax: # is a digit, <name> a value from PLACEHOLDER_CHOICES, <name*n> n such values, <word>/<Word> a corpus word.
PLACEHOLDER_CHOICES = {
    "hex": "0123456789abcdef",
    "any": string.ascii_letters + string.digits * 2,
    "upper": string.ascii_uppercase + string.digits,
    "octet": [str(number) for number in range(256)],
    "number": [str(number) for number in (*range(1, 40), *range(40, 3000, 97))],
    "tld": ("com", "org", "net", "edu", "gov"),
    "domain": ("com", "org", "net", "io", "de", "fr", "es", "co.uk"),
    "country": ("DE", "FR", "ES", "GB", "NL", "IT"),
    "title": TITLES,
    "street": STREET_TYPES,
    "glue": "._-+",
    "assign": (" = ", "=", ": ", ' = "', '="', '": "', " = '"),
}
# Maps each PII kind to its value templates and the context prefixes that often precede it.
ENTITY_TEMPLATES = {
    "email": (
        (
            "<word>@<word>.<domain>",
            "<word><glue><word>@<word>.<domain>",
            "<Word>.<Word>@<word>-<word>.<domain>",
            "<word>##@<word>.<word>.<domain>",
            "<word><glue><number>@<word>#.<word>.<domain>",
            "<word> [at] <word> [dot] <tld>",
            "<word>.<word>(at)<word>.<domain>",
            "<word> at <word> dot <tld>",
        ),
        ("", "", "", "mail: ", "contact ", "write to ", "mailto:"),
    ),
    "ip": (
        ("<octet>.<octet>.<octet>.<octet>",) * 3 + (":".join(["<hex*4>"] * 8),),
        ("", "", "", "from ", "host ", "ip="),
    ),
    "card": (
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
        ("", "", "card ", "visa: ", "paid with "),
    ),
    "phone": (
        (
            "+# (###) ###-####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### ### ####",
        ),
        ("", "", "", "tel. ", "call ", "phone: ", "fax "),
    ),
    "account": (
        (
            "################",
            "#### #### #### ####",
            "<country>## #### #### #### #### ##",
            "<country>" + "#" * 20,
        ),
        ("", "", "account ", "IBAN: ", "konto "),
    ),
    "national_id": (("###-##-####",), ("", "SSN ", "social security: ")),
    "secret": (
        (
            "<hex*32>",
            "<hex*40>",
            "<hex*64>",
            "<any*23>#",
            "<any*39>#",
            "<upper*19>#",
            "sk-<any*31>#",
        ),
        (
            "token<assign>",
            "api_key<assign>",
            "secret<assign>",
            "password<assign>",
            "Bearer ",
        ),
    ),
    "name": (
        (
            "<title>. <Word>",
            "<title> <Word>",
            "<title>. <Word> <Word>",
            "<title> <Word> <Word>",
        ),
        ("", "dear "),
    ),
    "address": (
        (
            "<number> <Word> <street>",
            "<number> <Word> <Word> <street>",
            "<number> rue <Word>",
            "Calle <Word> <number>",
        ),
        ("", "lives at ", "address: "),
    ),
}
# Numbers and symbols that resemble PII but do not identify anyone.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "<number>",
        "<number> <word>",
        "<number> <Word>",
        "19##",
        "20##-20##",
        "(20##)",
        "[#]",
        "#)",
        "##th",
        "######",
    ),
    *(
        "20##-##-##",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "20##-##-## ##:##:##",
        "pp. ###-###",
        "# # # # #",
        "## ## ##",
    ),
    *(
        "$#,###.##",
        "#,###,###,###",
        "# ### ###",
        "##.#%",
        "#.######",
        "0.################",
        "###x###",
        "#.# kg",
    ),
    *(
        "version #.#",
        "Version #.#.#",
        "v#.##.#",
        "##.#.#####.####",
        "<Word>-#.#",
        "Copyright (c) 20##",
        "UTF-#",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "commit <hex*40>",
        "sha256: <hex*64>",
        "md5 <hex*32>",
        "<hex*7>",
        "<hex*40>",
    ),
    *(
        "<word>#",
        "@<word>",
        "<number> @ $#.##",
        "the dot com <word>",
        "<title> <word>",
        "<word> = <number>",
    ),
)

_CONTEXT_CHARACTERS = 400
_TRAILING_PUNCTUATION = ("",) * 12 + (
    ".",
    ".",
    ",",
    ",",
    ";",
    ":",
    ")",
    '"',
    " |",
    "...",
    "?",
    "!!",
    "**",
    "%%",
    "##",
    "$$",
    "&&",
)
_PLACEHOLDER = re.compile(r"#|<(\w+)(?:\*(\d+))?>")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate about `n_examples` rows of EXAMPLE_SCHEMA, with context words from passages of at most that many documents.

    If `docs` is empty, a few default words are used as context.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    start = (
        F.pmod(
            doc_hash, F.greatest(F.length("text") - _CONTEXT_CHARACTERS, F.lit(1))
        ).cast("int")
        + 1
    )
    passages_df = docs.select(
        doc_hash.alias("ticket"),
        F.substring("text", start, _CONTEXT_CHARACTERS).alias("passage"),
    )
    fallback_df = create_local_df(
        docs.sparkSession, [{"ticket": seed}], "ticket bigint, passage string"
    )
    sample_df = store(
        bottom_k_by_hash(
            passages_df, F.col("ticket"), n_examples - 1, docs.count()
        ).unionByName(fallback_df)
    )
    n_per_passage = math.ceil(n_examples / sample_df.count())
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = (
                (Random(row["ticket"]), _extract_safe_words(row["passage"]))
                for row in batch.to_pylist()
            )
            examples = [
                example(*source) for source in sources for _ in range(n_per_passage)
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return sample_df.mapInArrow(generate_batches, EXAMPLE_SCHEMA)


def example(rng: Random, words: Sequence[str]) -> dict:
    """Generate one labelled line containing one or two entities or hard negatives."""

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(5)])

    text, spans = sample_context(), []
    for _ in range(rng.choice((1, 1, 2))):
        if rng.random() < 0.35:
            text += _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng, words)
        else:
            [kind] = rng.choices(
                list(ENTITY_TEMPLATES),
                [len(templates) + 1 for templates, _ in ENTITY_TEMPLATES.values()],
            )
            value, prefix = (
                _fill_template(rng.choice(options), rng, words)
                for options in ENTITY_TEMPLATES[kind]
            )
            text += prefix + _with_check_digit(kind, value, rng)
            spans.append(Span(kind, len(text) - len(value), len(text))._asdict())
        text += f"{rng.choice(_TRAILING_PUNCTUATION)} {sample_context()}"
    return {"text": text.rstrip(), "spans": spans}


def _extract_safe_words(passage: str | None) -> list[str]:
    """Return the words that cannot be part of real PII, which would otherwise appear unlabelled in the examples."""
    return [
        word for word in (passage or "").split() if not ANCHOR_PATTERN.search(word)
    ] or ["some", "plain", "Words."]


def _fill_template(template: str, rng: Random, words: Sequence[str]) -> str:
    def fill_placeholder(placeholder: re.Match[str]) -> str:
        name, count = placeholder.groups()
        if name in ("word", "Word"):
            word = "".join(filter(str.isalpha, rng.choice(words))).ljust(2, "x")
            return word.capitalize() if name == "Word" else word.lower()
        return "".join(
            rng.choices(
                PLACEHOLDER_CHOICES[name] if name else string.digits, k=int(count or 1)
            )
        )

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _with_check_digit(kind: str, value: str, rng: Random) -> str:
    """Set the last digit so that card numbers pass the Luhn check and account numbers, which can share a format, fail it."""
    if kind not in ("card", "account"):
        return value
    checksum_offset = rng.randrange(1, 10) if kind == "account" else 0
    return f"{value[:-1]}{(checksum_offset - luhn_sum(extract_digits(value[:-1]) + '0')) % 10}"
