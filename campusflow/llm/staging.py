"""Functions over batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_texts(df: DataFrame, key: str, text: str, schema: str,
              function: Callable[[list[bytes]], dict[str, object]]) -> DataFrame:
    """Apply ``function`` to batches of whole texts (UTF-8 bytes, null as empty).

    ``function`` returns the columns of ``schema`` by name, one value per text;
    the key column is put before them.
    """
    key_type = df.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(",")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            texts = [value or b"" for value in batch.column(1).to_pylist()]
            columns = function(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(columns[name]) for name in names]], [key, *names])

    chosen = df.select(df[key].alias(key), df[text].cast("binary").alias("_text"))
    return chosen.mapInArrow(apply, f"`{key}` {key_type}, {schema}")
