"""As-of join of each row to the nearest preceding or following event."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators import windows
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before `time_col`.

    `event_order` names the event time column and an integer tiebreaker column. The `forward`
    direction matches the first event at or after the row's time instead. Rows and events are
    unioned and ordered by time within each key, so no row is ever paired with multiple events.
    """
    event_time_col, event_id_col = event_order
    is_backward = direction == "backward"
    payload_cols = [name for name in events.columns if name not in keys]
    left_df = df.select(
        "*",
        F.col(time_col).alias("_time"),
        F.lit(is_backward).alias("_goes_last"),
        F.xxhash64(*df.columns).alias("_tie"),
    )
    right_df = events.select(
        *keys,
        F.col(event_time_col).alias("_time"),
        F.lit(not is_backward).alias("_goes_last"),
        F.col(event_id_col).alias("_tie"),
        F.struct(*payload_cols).alias("_event"),
    )
    fill = windows.fill_down if is_backward else windows.fill_up
    return (
        Windows(keys, ["_time", "_goes_last", "_tie"], {"_nearest": fill("_event")})
        .apply(left_df.unionByName(right_df, allowMissingColumns=True), hot_keys)
        .filter(F.col("_event").isNull())
        .select(*df.columns, "_nearest.*")
    )
