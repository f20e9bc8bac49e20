"""Track the latest row per key in Spark's state store, so that each micro-batch looks up only its own keys."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Up to 2 ** _KEY_BUCKET_BITS consecutive keys share a state row, which reduces Python calls when IDs are dense.
_KEY_BUCKET_BITS = 8


def get_previous_row_per_key(stream_df: DataFrame) -> DataFrame:
    """For each key in a micro-batch, return its latest row from earlier batches, if any.

    The first column is an integer key. Rows are ordered by the remaining columns, which must be numeric and
    non-null. Map-side aggregation ensures that each task shuffles only a few rows for a hot key.
    """
    key_col, *order_cols = columns = stream_df.columns

    def keep_latest_per_key(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values(order_cols).drop_duplicates(key_col, keep="last")
            for pdf in pdfs
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = {row[0]: row for row in zip(*state.getOption or ())}
        updates = {}
        for pdf in pdfs:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                updates[row[0]] = max(
                    row, updates.get(row[0]) or stored.get(row[0], row)
                )
        state.update(tuple(map(list, zip(*(stored | updates).values()))))
        if previous_rows := [stored[key] for key in updates if key in stored]:
            yield pd.DataFrame(previous_rows, columns=columns)

    state_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in stream_df.dtypes
    )
    return (
        stream_df.mapInPandas(keep_latest_per_key, stream_df.schema)
        .withColumn("_neighbours", shiftright(key_col, _KEY_BUCKET_BITS))
        .groupBy("_neighbours")
        .applyInPandasWithState(
            update_state,
            stream_df.schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
