"""Per-key streaming state, updated by user-defined rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluiceway.operators.skew import HotKeys


@dataclass(frozen=True)
class AggregateRule:
    """Updates each state field with an aggregate over the key's rows.

    Prefer this rule. Spark aggregates each micro-batch map-side and merges the partial results
    into the stored state, so a hot key costs no more than any other.
    """

    fields: Mapping[str, Column]

    def apply(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        return stream.groupBy(*keys).agg(
            *[agg_expr.alias(name) for name, agg_expr in self.fields.items()]
        )


@dataclass(frozen=True)
class PythonRule:
    """Updates the state with ``update(state, rows)``, for logic that aggregates cannot express.

    The state is a tuple matching ``schema``, initially None. A key's rows arrive in unordered
    chunks and are all processed by a single task.
    """

    update: Callable[[tuple | None, pd.DataFrame], tuple]
    schema: str

    def apply(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        update = self.update
        state_schema = DataType.fromDDL(self.schema)
        output_schema = StructType([*stream.select(*keys).schema, *state_schema])

        def update_group_state(
            key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
        ) -> Iterator[pd.DataFrame]:
            state = previous_state = group_state.getOption
            for chunk in chunks:
                state = update(state, chunk)
            if state != previous_state:
                group_state.update(state)
                yield pd.DataFrame([(*key, *state)], columns=output_schema.names)

        return stream.groupBy(*keys).applyInPandasWithState(
            update_group_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )


def track_state(
    stream: DataFrame, keys: Sequence[str], rule: AggregateRule | PythonRule
) -> DataFrame:
    """Return a stream of the states changed by each micro-batch, for an update-mode sink."""
    return rule.apply(stream, keys)


def deduplicate_stream(
    stream: DataFrame, id_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Keep only the first row for each ID, no matter how late a duplicate arrives.

    IDs in ``hot_keys`` are salted and deduplicated per salt first, to avoid overloading one task.
    """
    if hot_keys:
        salted_df = hot_keys.scatter(stream.where(hot_keys.is_hot()), "_piece")
        partially_deduped_df = salted_df.dropDuplicates([id_col, "_piece"]).drop(
            "_piece"
        )
        stream = stream.where(~hot_keys.is_hot()).union(partially_deduped_df)
    return stream.dropDuplicates([id_col])
