"""Identifying the rows of a document table, and adding results to them without disturbing their other columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gradelens.llm.plans import bottom_k_by_hash, store


def document_key() -> Column:
    """Tells rows apart by id and text. It is never null, and sorts by id with null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Put every input column into one struct, `row`, so that no name can clash with the working `columns`."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(wrapped: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """The columns inside `row`, followed by `results`. A result takes the place of a column of the same name."""
    own = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    return wrapped.select(
        *(own | {name: value.alias(name) for name, value in results.items()}).values()
    )


def row_hash(docs: DataFrame) -> Column:
    """A 64-bit hash of all columns of `docs`, of whatever type, once they are wrapped."""
    values = [F.col("row")[name] for name in docs.columns]
    return F.xxhash64(
        *(value.cast("string") for value in values),
        *(value.isNull() for value in values),
    )


def analyze_text_column(analyse: Callable[[bytes], tuple], schema: str) -> Column:
    """A struct of the fields that `analyse` finds in the UTF-8 bytes of `text`, computed in Arrow batches.

    On bytes, `split`, `strip` and `lower` know only ASCII white space and A-Z, which is how words are defined here.
    """
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    @F.arrow_udf(struct)
    def analyse_batch(texts: pa.Array) -> pa.Array:
        return pa.array([analyse(text.as_py() or b"") for text in texts], arrow_struct)

    return analyse_batch(F.col("text").cast("binary"))


def with_text_analysis(
    docs: DataFrame, analyse: Callable[[bytes], tuple], schema: str
) -> DataFrame:
    """Add the fields of `analysis_of_text` as columns. Only the text is sent to Python, and nothing is shuffled."""
    analysed = pack_row(docs, found=analyze_text_column(analyse, schema))
    return unpack_row(
        analysed,
        {
            name: F.col("found")[name]
            for name in analysed.schema["found"].dataType.names
        },
    )


def in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of `doc_id`, as text, leaves the remainder `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """The `text` and 0/1 `label` of at most `max_examples` documents, chosen by a hash of their id.

    Null ids and labels other than 0 and 1 are ignored, and so is an id whose labels disagree. An id that several
    rows share gives one example.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    ranges = known.groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label"), F.max(label).alias("highest")
    )
    agreed = ranges.where("label = highest").drop("highest")
    chosen = bottom_k_by_hash(
        agreed, F.xxhash64("doc_id"), max_examples, agreed.count()
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return store(examples.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
