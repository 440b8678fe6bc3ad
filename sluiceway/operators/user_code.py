"""Run user-defined Python code on Spark as SQL functions, per batch, or per group.

Rows are passed as Arrow data, so nullable 64-bit integers do not lose precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from sluiceway.functions.times import TIMESTAMP_FORMAT_OPTIONS
from sluiceway.operators.sizing import get_broadcast_threshold, fits_broadcast
from sluiceway.operators.skew import HotKeys
from sluiceway.operators.windows import SlicedWindow, join_per_slice
from sluiceway.session import cut_and_measure, make_unique_name

GROUP_COLUMN = "_group"

# Output of a user function: maps each column name to its values.
Columns = Mapping[str, Any]

# Per-key state preserved between calls: maps each field name to its value.
State = Mapping[str, Any]


@dataclass(frozen=True)
class SliceStateCombiner:
    """State functions for processing the slices of a hot key in parallel.

    ``summarise`` reduces consecutive rows to a small state. ``extend`` merges the states of two
    adjacent row ranges, taking the earlier state as its first argument.
    """

    summarise: Callable[[pa.RecordBatch], Any]
    extend: Callable[[Any, Any], Any]


@dataclass(frozen=True)
class CogroupSplitter:
    """Aggregations for splitting a cogroup's hot keys into salt buckets.

    Each bucket receives a subset of the right rows and a single row that summarises all left rows
    using the ``condense`` aggregates. The ``merge`` aggregates combine the partial results.
    """

    condense: Mapping[str, Column]
    merge: Mapping[str, Column]


@dataclass
class _OpenGroup:
    label: str
    key: pa.StructScalar
    state: State | None


def register_scalar(
    spark: SparkSession, name: str, function: Callable[..., pa.Array], return_type: str
) -> None:
    """Register a scalar SQL UDF that maps Arrow arrays to an array of the same length."""

    def scalar_udf(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    spark.udf.register(name, F.arrow_udf(scalar_udf, return_type))


def register_aggregate(
    spark: SparkSession, name: str, function: Callable[..., Any], return_type: str
) -> None:
    """Register an aggregate SQL UDF that reduces a group's Arrow arrays to a single value.

    There is no partial aggregation and each group is loaded in full, so pre-aggregate large groups.
    """

    def aggregate_udf(*columns: pa.Array) -> Any:
        return function(*columns)

    spark.udf.register(name, F.arrow_udf(aggregate_udf, return_type))


def register_table_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., Iterable[tuple]],
    input_schema: str,
    output_schema: str,
) -> None:
    """Register a SQL table function that yields rows for each input row, for use with ``LATERAL``.

    A batched UDF returns one array per row, which Spark then explodes. This avoids a Python UDTF,
    which would return a separate batch for every input row.
    """
    return_type = ArrayType(DataType.fromDDL(output_schema))
    arrow_type = to_arrow_type(return_type)
    udf_name = make_unique_name(name)

    def array_udf(*columns: pa.Array) -> pa.Array:
        inputs = zip(*(column.to_pylist() for column in columns))
        return pa.array([list(function(*values)) for values in inputs], arrow_type)

    spark.udf.register(udf_name, F.arrow_udf(array_udf, return_type))
    arguments = ", ".join(DataType.fromDDL(input_schema).names)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({input_schema}) RETURNS TABLE ({output_schema}) "
        f"RETURN SELECT * FROM inline({udf_name}({arguments}))"
    )


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch. Batch size and order are not guaranteed."""
    output_schema = _as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(function(batch), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch, Any], Columns],
    schema: str,
    handover: SliceStateCombiner | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``function(rows, prior_state)`` to the rows of each key, sorted by ``order``.

    If ``handover`` is given, hot keys are processed in slices and ``prior_state`` summarises all
    preceding rows of the group. It is None for the first slice and for an unsplit group.
    """
    window = handover and SlicedWindow(sample_from or df, keys, order)
    if not (window and window.has_hot_keys):
        return _apply_to_sorted_groups(
            df, keys, order, lambda rows: function(rows, None), schema
        )

    partition_cols = window.partition_by
    sliced_df = window.with_slices(df)
    state_schema = sliced_df.select(
        *partition_cols, F.lit(b"").alias("_state")
    ).schema.toNullable()

    def summarise_slice(rows: pa.RecordBatch) -> Columns:
        return {
            **rows[:1].to_pydict(),
            "_state": [cloudpickle.dumps(handover.summarise(rows))],
        }

    def compute_prior_states(slices: pa.RecordBatch) -> Columns:
        slice_states = map(cloudpickle.loads, slices["_state"].to_pylist()[:-1])
        prior_states = [None, *accumulate(slice_states, handover.extend)]
        return {
            **slices.to_pydict(),
            "_state": [cloudpickle.dumps(state) for state in prior_states],
        }

    def process_slice(rows: pa.RecordBatch) -> Columns:
        state = rows["_state"][0].as_py()
        return function(rows, state and cloudpickle.loads(state))

    hot_df = sliced_df.where(window.in_hot_slice())
    summaries_df = _apply_to_sorted_groups(
        hot_df, partition_cols, order, summarise_slice, state_schema
    )
    states_df, metrics = cut_and_measure(
        _apply_to_sorted_groups(
            summaries_df, keys, [window.slice], compute_prior_states, state_schema
        ),
        bytes=F.zeroifnull(F.sum(F.octet_length("_state"))),
    )
    can_broadcast = fits_broadcast(states_df) and metrics[
        "bytes"
    ] <= get_broadcast_threshold(df.sparkSession)
    with_states_df = join_per_slice(
        sliced_df, states_df, partition_cols, broadcast=can_broadcast
    )
    return _apply_to_sorted_groups(
        with_states_df, partition_cols, order, process_slice, schema
    )


def resume_groups(
    df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update_fn: Callable[[pa.RecordBatch, State | None], tuple[Columns, State]],
    schema: str,
) -> DataFrame:
    """Apply ``update_fn(rows, state)`` to each key's sorted rows, resuming from its saved state.

    ``states_df`` contains ``keys`` and a ``state`` struct; missing keys start from None.
    ``update_fn`` returns its output and the next state. Large groups are processed one batch at a
    time, so they need not fit in memory. Each result row contains either an ``output``, or a
    ``key`` and its final ``state``.
    """
    key = F.struct(*keys).alias("key")
    keyed_df = df.select(key, F.struct("*").alias("row"))
    active_states_df = states_df.select(key, "state").join(
        keyed_df.select("key").distinct(), "key", "left_semi"
    )
    result_type = StructType(
        [StructField("output", DataType.fromDDL(schema)), *active_states_df.schema]
    )
    output_schema = _as_arrow_schema(schema)
    result_schema = _as_arrow_schema(result_type.toNullable())

    def build_result_batch(**arrays: pa.Array) -> pa.RecordBatch:
        num_rows = max(map(len, arrays.values()))
        columns = [
            arrays.get(field.name, pa.nulls(num_rows)).cast(field.type)
            for field in result_schema
        ]
        return pa.record_batch(columns, schema=result_schema)

    def build_state_batch(groups: list[_OpenGroup]) -> pa.RecordBatch:
        states = pa.array(
            [group.state for group in groups], result_schema.field("state").type
        )
        return build_result_batch(
            key=pa.array([group.key for group in groups]), state=states
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: list[_OpenGroup] = []
        for batch in batches:
            runs = pc.run_end_encode(batch[GROUP_COLUMN])
            outputs = []
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for label, (start, end) in zip(runs.values.to_pylist(), bounds):
                if not groups or groups[-1].label != label:
                    saved_state = batch["state"][start].as_py()
                    groups.append(_OpenGroup(label, batch["key"][start], saved_state))
                if len(row_structs := batch["row"][start:end].drop_null()):
                    new_rows = pa.RecordBatch.from_struct_array(row_structs)
                    columns, groups[-1].state = update_fn(new_rows, groups[-1].state)
                    outputs.append(columns)
            yield build_result_batch(
                output=_concat_results(outputs, output_schema).to_struct_array()
            )
            # The last group may continue in the next batch.
            if completed_groups := groups[:-1]:
                yield build_state_batch(completed_groups)
            groups = groups[-1:]
        if groups:
            yield build_state_batch(groups)

    combined_df = keyed_df.unionByName(active_states_df, allowMissingColumns=True)
    state_first_order = [
        F.col("row").isNotNull(),
        *[F.col("row")[name] for name in order],
    ]
    return _partition_and_sort_groups(
        combined_df, ["key"], state_first_order
    ).mapInArrow(process_partition, result_type.toNullable())


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
    pieces: CogroupSplitter | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``function`` to the left and right rows of each key. Either side may be empty."""
    sample_from = sample_from or left_df.select(*keys).union(right_df.select(*keys))
    hot_keys = pieces and HotKeys.find(sample_from, keys)
    partition_cols = list(keys)
    if hot_keys:
        partition_cols.append("_piece")
        aggregated_df = (
            left_df.where(hot_keys.is_hot())
            .groupBy(*keys)
            .agg(*_alias_columns(pieces.condense))
        )
        left_df = hot_keys.replicate(
            left_df.where(~hot_keys.is_hot()).unionByName(aggregated_df), "_piece"
        )
        right_df = hot_keys.scatter(right_df, "_piece")

    def process_cogroup(rows: pa.RecordBatch) -> Columns:
        n_left = rows["_right"].null_count
        sides = rows["_left"][:n_left], rows["_right"][n_left:]
        return function(*map(pa.RecordBatch.from_struct_array, sides))

    combined_df = left_df.select(
        *partition_cols, F.struct("*").alias("_left")
    ).unionByName(
        right_df.select(*partition_cols, F.struct("*").alias("_right")),
        allowMissingColumns=True,
    )
    results_df = _apply_to_sorted_groups(
        combined_df, partition_cols, [F.col("_left").isNull()], process_cogroup, schema
    )
    return (
        results_df.groupBy(*keys).agg(*_alias_columns(pieces.merge))
        if hot_keys
        else results_df
    )


def _apply_to_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    function: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Like ``applyInArrow``, but sorts each group and batches small groups into one transfer."""
    output_schema = _as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            end_offsets = pc.run_end_encode(batch[GROUP_COLUMN]).run_ends.to_pylist()
            rows = batch.drop_columns(GROUP_COLUMN)
            groups = (rows[start:end] for start, end in pairwise([0, *end_offsets]))
            yield _concat_results(list(map(function, groups)), output_schema)

    return _partition_and_sort_groups(df, keys, order).mapInArrow(
        process_partition, schema
    )


def _partition_and_sort_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.withColumn(
        GROUP_COLUMN, F.to_json(F.struct(*keys), TIMESTAMP_FORMAT_OPTIONS)
    )


def _concat_results(results: Sequence[Columns], schema: pa.Schema) -> pa.RecordBatch:
    """Combine results into one batch, concatenating arrays directly and converting lists in bulk."""

    def concat_column(field: pa.Field) -> pa.Array:
        chunks = [result[field.name] for result in results]
        if all(isinstance(chunk, (list, tuple)) for chunk in chunks):
            return pa.array(list(chain.from_iterable(chunks)), field.type)
        return pa.concat_arrays([pa.array(chunk, field.type) for chunk in chunks])

    return pa.record_batch(list(map(concat_column, schema)), schema=schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream on group boundaries, buffering the last group until it is complete."""
    buffer = []
    for batch in batches:
        last_group_start = pc.index(
            batch[GROUP_COLUMN], batch[GROUP_COLUMN][-1]
        ).as_py()
        if last_group_start or (
            buffer and buffer[-1][GROUP_COLUMN][-1] != batch[GROUP_COLUMN][0]
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _as_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
