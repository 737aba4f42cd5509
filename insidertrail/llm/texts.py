"""Shared steps of the text operators: Arrow passes over documents, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insidertrail.plans.workspace import fresh_dir

#: Text bytes handed to a function at once; one longer text comes alone.
BLOCK_BYTES = 4 << 20

#: One byte per byte: A-Z become a-z, and all other ASCII that is no digit or letter a space.
ALNUM_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared run folder and read back with its schema.

    The files survive lost executors and cut the lineage of what follows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of `texts` that hold about `limit` bytes each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size + 1
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(
    docs: DataFrame,
    result: str,
    function: Callable[[list[str | None]], Iterable[pa.Array]],
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Run `function` over every whole text of `docs`, without a shuffle.

    `function` takes a list of texts and returns one Arrow array per field of
    `result`, a list of names and types.  The outcome has the columns of `result` and a struct column
    `row` with the carried columns of `docs` (all by default), so no name of
    `docs` can clash with a result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row"),
        F.col(f"`{text}`").cast("string").alias("text"),
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(result)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column(1)):
                part = batch.slice(start, end - start)
                arrays = function(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=names)

    return rows.mapInArrow(run, schema)
