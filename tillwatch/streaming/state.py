"""Per-key stateful processing for rules that a streaming aggregation cannot express."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Number of rows a task buffers before aggregating them.
PRE_AGGREGATE_ROWS = 500_000

StateUpdateFn = Callable[[tuple | None, Iterator[tuple]], tuple[tuple, list[tuple]]]


def pre_aggregate(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Aggregate columns per key with ``sum`` or ``max`` within each micro-batch, without keeping state.

    Replaces a streaming aggregation, which Spark does not allow before another stateful operator. Each task aggregates
    map-side before the shuffle, so a hot key costs one row per task.
    """
    projected_df = df.select(*keys, *aggregations)

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(batches)
            .group_by(keys, use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        return totals.rename_columns([*keys, *aggregations]).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= PRE_AGGREGATE_ROWS:
                yield from aggregate_batches(buffer)
                buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    schema = projected_df.schema.toNullable()
    return (
        projected_df.mapInArrow(aggregate_partition, schema)
        .repartition(*keys)
        .mapInArrow(aggregate_partition, schema)
    )


def apply_with_state(
    df: DataFrame,
    keys: Sequence[str],
    update_fn: StateUpdateFn,
    state_ddl: str,
    output_ddl: str,
) -> DataFrame:
    """Call ``update_fn`` for each key in a micro-batch, passing its current state and its rows' non-key columns.

    ``update_fn`` must return the new state and the rows to emit, excluding the key columns.
    """
    value_columns = [name for name in df.columns if name not in keys]
    output_schema = StructType.fromDDL(output_ddl)
    output_columns = pd.Index(output_schema.names)

    def update_group(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        records = (
            row
            for batch in batches
            for row in zip(*(batch[name].tolist() for name in value_columns))
        )
        new_state, output_rows = update_fn(state.getOption, records)
        state.update(new_state)
        yield pd.DataFrame(
            [(*key, *row) for row in output_rows], columns=output_columns, dtype=object
        )

    return df.groupBy(*keys).applyInPandasWithState(
        update_group, output_schema, state_ddl, "update", GroupStateTimeout.NoTimeout
    )
