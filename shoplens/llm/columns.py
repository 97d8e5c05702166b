"""Attach columns that a vectorised kernel computes from a text column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import bounded


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called so (case is ignored)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotated(docs: DataFrame, out: str, fields: T.StructType, kernel: Callable, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``out``; ``kernel`` turns a binary text array into the field arrays.

    All columns of ``docs`` pass through unchanged. ``out`` must not be one of them (see ``free_name``).
    """
    raw = free_name(docs, "raw_text")
    names = [*docs.columns, out]

    def work(batches):
        for batch in bounded(batches, raw):
            made = pa.StructArray.from_arrays([pa.array(a) for a in kernel(batch.column(raw))], fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names)

    schema = T.StructType([*docs.schema.fields, T.StructField(out, fields)])
    return docs.withColumn(raw, F.col(text).cast("binary")).mapInArrow(work, schema)
