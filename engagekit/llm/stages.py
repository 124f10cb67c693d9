"""Stored steps and checked blocks for jobs over large texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import materialize

# Settings while a step is stored.  A batch for a Python task ends at a number of bytes:
# rows of some megabytes each would otherwise add up to hundreds of them in every task,
# outside the heap and once more in Python.
STORING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

# Text bytes that a Python task works on at a time.  A longer text is a block
# of its own.
BLOCK_BYTES = 2 << 20

# Writer options for rows of some megabytes each.  Parquet readers decode thousands
# of rows at a time, but never more than a row group, and writers count the bytes of
# a row group only every 100 rows unless told otherwise.
LARGE_ROWS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1",
              "parquet.page.size.row.check.max": "1"}


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, with the writer's ``options``, and read it back.

    Its shuffle files are dropped once the table is written: later steps read
    the table, so neither they nor a lost executor need them again.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STORING}
    try:
        for key, value in STORING.items():
            conf.set(key, value)
        return materialize(df, label, **options)
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def sampled_texts(texts: DataFrame, share: Column | float) -> DataFrame:
    """About ``share`` of the distinct rows of ``texts``, drawn by a hash of ``text``.

    Copies are drawn together and count once, so that a text with very many
    copies can't fill the sample.
    """
    return texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < share).distinct()


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES,
                block_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``block_bytes`` of text and at most ``block_rows`` rows."""
    for batch in batches:
        column = batch.column(text)
        if not len(column):
            continue
        lengths = column.fill_null("").cast(pa.large_string())
        ends = memoryview(lengths.buffers()[1]).cast("q")[lengths.offset:
                                                          lengths.offset + len(column) + 1]
        start = 0
        for row in range(1, len(column) + 1):
            if row == len(column) or row - start == block_rows or ends[row + 1] - ends[start] > block_bytes:
                yield batch.slice(start, row - start)
                start = row
