"""Normalization of personal names and derivation of random seeds from them."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import as_column

# Base and modulus of the polynomial hash that turns a name into a seed.
SEED_BASE = 31
SEED_MODULUS = 2**31 - 1


def tokenize_name(name: Column | str) -> Column:
    """Strip accents from a name, convert it to upper case and return its A-Z tokens."""
    text = as_column(name)
    unaccented = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.translate(text, *_build_accent_table())
    )
    return F.regexp_extract_all(F.upper(unaccented), F.lit("[A-Z]+"), 0)


def with_normalized_name(df: DataFrame, name: Column | str) -> DataFrame:
    """Add `normalized_name` and `n_words`.

    The first half of the words (the family names) is moved to the end, then all are joined without spaces.
    """
    words = F.col("_words")
    n_words = F.array_size("_words")
    rotated = F.slice(F.concat(words, words), F.shiftright(n_words, 1) + 1, n_words)
    tokenized_df = df.withColumn("_words", tokenize_name(name))
    return tokenized_df.withColumns(
        {"normalized_name": F.array_join(rotated, ""), "n_words": n_words}
    ).drop("_words")


def seed_from_name(normalized_name: Column | str) -> Column:
    """Hash a normalized name to a seed, or return null if it is empty. Hash collisions are possible."""
    text = as_column(normalized_name)
    seed = F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("bigint"),
        lambda acc, char: (acc * SEED_BASE + F.ascii(char)) % SEED_MODULUS,
    )
    return F.when(text != "", seed)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the `translate` arguments that strip accents, since Spark has no Unicode decomposition.

    Each accented Latin letter maps to its base letter. Combining marks come last and have no
    replacement, so `translate` deletes them.
    """
    base_letters, combining_marks = {}, []
    for char in map(chr, range(sys.maxunicode + 1)):
        category = unicodedata.category(char)
        if category == "Mn":
            combining_marks.append(char)
        elif category in ("Lu", "Ll"):
            base = unicodedata.normalize("NFD", char)[0]
            if base != char and base.upper().isascii():
                base_letters[char] = base
    return "".join([*base_letters, *combining_marks]), "".join(base_letters.values())
