"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm.tokenizing import TokenizerConfig
from tests.support.frames import create_df

DocumentRows = Sequence[tuple[int | None, str | None]]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "found",
    "salt",
    "node",
    "size",
    "ticket",
    "before",
    "lines",
    "label",
    "odd.name",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows() -> DocumentRows:
    """Return rows covering null, empty and very long texts, special characters, and null or duplicate ids and rows."""
    shared_line = "A line that several documents have"
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "word"),
        (5, "WORD\n"),
        (
            6,
            "É é İ ß 北京 😀 a\xa0b c\u2003d e\u0301 \x00 \x1c \x85 <|endoftext|> ~ it's 42~",
        ),
        (7, f"{shared_line}\n{shared_line}\n{generate_text(7, 60)}"),
        (7, f"{shared_line}\n{shared_line}\n{generate_text(7, 60)}"),
        (8, f"  {shared_line.upper()}\r\nshort\n\nshort"),
        (8, generate_text(8, 70)),
        (None, f"{shared_line}\n{generate_text(9, 55)}"),
        (None, None),
        (-(2**63), generate_text(10, 30_000)),
        (2**63 - 1, "a b c " * 40),
    ]


def documents(spark: SparkSession, rows: DocumentRows) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", rows)


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def get_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_table(name: str) -> list[dict]:
    return pq.read_table(f"{get_sample_dir()}/{name}.parquet").to_pylist()


def read_sample_documents() -> DocumentRows:
    return [(row["doc_id"], row["text"]) for row in read_sample_table("documents")]


def reference_token_ids(
    rows: DocumentRows, tokenizer_config: TokenizerConfig
) -> list[list[int]]:
    encodings = tokenizer_config.load().encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [[*encoding.ids, tokenizer_config.end_id] for encoding in encodings]
