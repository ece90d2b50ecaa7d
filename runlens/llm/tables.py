"""Shared plumbing of the text operators: reading tables, stored intermediate results and
functions applied to batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import new_work_dir, shared_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a larger intermediate result as Parquet in the shared folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
              columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Apply ``rows`` to each partition's tuples of ``columns`` and return its tuples as rows.

    Texts arrive as UTF-8 bytes, in Arrow batches, and are handed on one at a time; results
    leave in batches of bounded size.
    """
    types = {f.name: f.dataType.typeName() for f in docs.schema}
    picked = docs.select(*[F.col(c).cast("binary").alias(c) if types[c] == "string" else F.col(c) for c in columns])
    arrow = _arrow_schema(docs.sparkSession, schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in source:
                step = 512  # few texts are Python objects at a time
                for at in range(0, batch.num_rows, step):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, step).columns))

        out: list[tuple] = []
        for row in rows(each()):
            out.append(row)
            if len(out) == 8192:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    return picked.mapInArrow(batches, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def row_id(docs: DataFrame) -> Column:
    """A number for each row that stays the same whenever the table is read again.

    Rows of Parquet files are known by their file and place in it; other tables are numbered in
    the order of their partitions.
    """
    try:
        docs.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
