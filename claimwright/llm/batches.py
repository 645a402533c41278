"""Apply Python functions to size-bounded Arrow batches, and collect bounded samples for model fitting."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.llm.columns import named

# Takes one Arrow array per input column and returns the output rows for each input row.
SliceFunction = Callable[..., Iterable[Iterable[tuple]]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_SLICE_BYTES = 1 << 21
_OUTPUT_BATCH_ROWS = 4096
_SAMPLE_HASH_RANGE = 1 << 62


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > _MAX_SLICE_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def map_slices(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the columns of each slice (at most 2 MB, or one row); it yields lists of output columns.

    If the session has no Arrow batch byte limit, this sets it to the slice size for the rest of the session,
    because an executor holds several copies of each batch in off-heap memory.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(_MAX_SLICE_BYTES))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                for columns in func(*batch_slice.columns):
                    arrays = [
                        (
                            values
                            if isinstance(values, pa.Array)
                            else pa.array(values, field.type)
                        )
                        for values, field in zip(columns, arrow_schema, strict=True)
                    ]
                    yield pa.record_batch(arrays, names=arrow_schema.names)
        # The Python worker is reused across tasks and would otherwise retain all the memory it allocated.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.toDF(*[f"c{index}" for index in range(len(df.columns))]).mapInArrow(
        process_batches, schema
    )


def flat_map(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: SliceFunction,
    ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over ``inputs``, prefixing each output row with the ``keep`` columns of its input row.

    A column in ``ddl`` replaces a passthrough column of the same name.
    """
    output_schema = StructType.fromDDL(ddl)
    passthrough_columns = [
        named(name) for name in keep if name.lower() not in output_schema.names
    ]
    num_passthrough = len(passthrough_columns)

    def process_slice(*columns: pa.Array) -> Iterator[list]:
        indexed_rows = (
            (i, *row)
            for i, outputs in enumerate(func(*columns[num_passthrough:]))
            for row in outputs
        )
        for chunk in batched(indexed_rows, _OUTPUT_BATCH_ROWS):
            source_indices, *values = zip(*chunk)
            yield [
                *(
                    column.take(pa.array(source_indices))
                    for column in columns[:num_passthrough]
                ),
                *values,
            ]

    input_df = df.select(*passthrough_columns, *inputs)
    return map_slices(
        input_df,
        process_slice,
        StructType([*input_df.schema.fields[:num_passthrough], *output_schema]),
    )


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Spark strings may contain invalid UTF-8, which decodes as U+FFFD."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        return [
            None if raw is None else raw.decode(errors="replace")
            for raw in column.view("binary").to_pylist()
        ]


def per_row(func: Callable[..., Iterable[tuple]]) -> SliceFunction:
    """Wrap a function of one row's Python values for use with ``flat_map``."""
    return lambda *columns: map(func, *map(python_values, columns))


def collect_sample(
    df: DataFrame,
    content_column: str,
    limit: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> pa.Table:
    """Collect up to ``limit`` rows, sampled, deduplicated and ordered by the hash of ``content_column``.

    Sampling is independent of partitioning. ``transform`` runs on the sampled rows on the executors and must preserve
    the ``draw`` column. If deduplication and ``transform`` leave under half of ``limit``, a larger fraction is sampled.
    """
    fraction = min(1.0, limit / max(df.count(), 1))
    hashed_df = df.withColumn(
        "draw", F.pmod(F.xxhash64(content_column), F.lit(_SAMPLE_HASH_RANGE))
    )
    while True:
        sampled_df = hashed_df.where(
            F.col("draw") < int(fraction * _SAMPLE_HASH_RANGE)
        ).dropDuplicates(["draw"])
        sample = (
            transform(sampled_df)
            .orderBy("draw")
            .limit(limit)
            .toArrow()
            .drop_columns("draw")
        )
        if fraction == 1 or 2 * sample.num_rows >= limit:
            return sample
        fraction = min(1.0, fraction * limit / max(sample.num_rows, 0.5))
