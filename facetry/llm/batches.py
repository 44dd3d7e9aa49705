"""Apply vectorised Python functions to a column in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facetry.llm.arrays import batch_slices
from facetry.llm.columns import with_fields

# Intermediate arrays can use up to 100 times as much memory as the input text.
MAX_BATCH_BYTES = 1 << 20


def split_into_batches(
    arrays: Iterable[pa.Array], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split text or list arrays at row boundaries, targeting ``limit`` bytes or elements each."""
    for values in arrays:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for batch_slice in batch_slices(
            length_fn(values).fill_null(0).to_numpy() + 1, limit
        ):
            yield values[batch_slice]


def annotate(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    fields: str,
    limit: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in the DDL string ``fields`` by applying ``batch_fn`` to ``source``.

    ``batch_fn`` takes a batch and returns one array per field. Only ``source`` is sent to the
    Python worker, and there is no shuffle.
    """
    schema = StructType.fromDDL(fields)
    names = schema.names

    @F.arrow_udf(schema)
    def annotate_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_into_batches(arrays, limit):
            yield pa.StructArray.from_arrays(batch_fn(batch), names)

    return with_fields(df, annotate_udf(source), names)
