"""Skew-resistant deduplication for data in which a single row may have a very large number of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates. Supports streaming DataFrames.

    In batch queries Spark partially deduplicates before the shuffle, but in streaming queries it sends every duplicate
    to the one task that holds the key's state. Streams are therefore deduplicated within each Arrow batch first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
