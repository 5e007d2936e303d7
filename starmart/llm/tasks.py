"""Running this package's Python functions inside Spark tasks, over Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starmart.sources.files import HadoopFileSystem
from starmart.sources.scratch import scratch_path

# So many rows of a batch exist as Python objects at a time.
_ROW_BATCH_SIZE = 256

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all present and future executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).resolve().parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_path(spark, package.name)}.zip"
    HadoopFileSystem(spark).write_bytes(path, content.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)


def sanitize_text(text: Column | str) -> Column:
    """A text as Python can take it: null becomes empty, and broken UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Just `doc_id` and a readable `text`, so that no other column can clash with a working one."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def iter_row_batches(batch: pa.RecordBatch) -> Iterator[Iterable[tuple]]:
    """A batch's rows as tuples of Python values, a few at a time."""
    for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
        yield zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, _ROW_BATCH_SIZE).columns
            )
        )


def parse_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], columns: str
) -> DataFrame:
    """Replace each row by the tuples that `function` makes of its values, without a shuffle."""

    def one_by_one(some: Iterable[tuple]) -> Iterator[tuple]:
        return (result for values in some for result in function(*values))

    one_by_one.__name__ = function.__name__
    return map_row_batches(rows, one_by_one, columns)


def map_row_batches(
    rows: DataFrame,
    function: Callable[[Iterable[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Like `map_rows`, for a function that takes a few consecutive rows at a time."""
    ship_library(rows.sparkSession)
    schema = parse_arrow_schema(columns)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in iter_row_batches(batch):
                if results := list(function(some)):
                    yield to_record_batch(results, schema)

    mapped.__name__ = function.__name__
    return rows.mapInArrow(mapped, columns)


def map_text_batches(
    spark: SparkSession,
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    kind: str,
) -> Column:
    """The column of type `kind` that `function` computes from arrays of readable texts."""
    ship_library(spark)

    def mapped(texts: pa.Array) -> pa.Array:
        return function(texts)

    mapped.__name__ = function.__name__
    return F.arrow_udf(mapped, DataType.fromDDL(kind))(sanitize_text(text))


def map_text(
    spark: SparkSession,
    text: Column | str,
    function: Callable[[str], object],
    kind: str,
) -> Column:
    """Like `map_texts`, for a function of one text."""
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def one_by_one(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    one_by_one.__name__ = function.__name__
    return map_text_batches(spark, text, one_by_one, kind)


def flatten_list_column(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values end to end, and the length of each list."""
    column = lists.combine_chunks()
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().to_numpy(),
    )


def build_list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of `flattened`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
