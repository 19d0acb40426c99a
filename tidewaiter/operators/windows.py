"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in one task. Here, that applies only to non-skewed groups.
Hot groups are range-partitioned into slices. Each slice is windowed once, independently, and then
adjusted by a carry value computed from the first and last rows of the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewaiter.operators.skew import HotKeys
from tidewaiter.sinks.scratch import checkpoint


@dataclass(frozen=True)
class Slices:
    """Columns of a per-slice summary: the slice's `size` and its `first` and `last` rows.

    `first` and `last` are structs of the current fold's `input` and `result`. `forward` and
    `backward` are windows over a group's slices in ascending and descending order.
    """

    size: Column
    first: Column
    last: Column
    forward: WindowSpec
    backward: WindowSpec

    @property
    def rows_before(self) -> Column:
        return F.zeroifnull(F.sum(self.size).over(_cumulative_frame(self.forward, -1)))


@dataclass(frozen=True)
class Fold:
    """A window function over column `name` that can be computed slice by slice.

    `within` evaluates it over a window of rows, and `carry` computes the contribution of the other
    slices. `merge` combines a row's `within` result with its slice's `carry`, which may be null.
    """

    name: str | None
    within: Callable[[WindowSpec], Column]
    carry: Callable[[Slices], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def row_number() -> Fold:
    return Fold(None, _place, lambda slices: slices.rows_before, _add_carry)


def running_sum(name: str) -> Fold:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return Fold(
        name,
        lambda window: F.sum(name).over(_cumulative_frame(window, 0)),
        lambda slices: F.sum(slices.last["result"]).over(
            _cumulative_frame(slices.forward, -1)
        ),
        _add_carry,
    )


def total(name: str) -> Fold:
    """Compute the sum over the whole group."""
    return _group_aggregate_fold(F.sum, name)


def smallest(name: str) -> Fold:
    """Compute the minimum over the whole group."""
    return _group_aggregate_fold(F.min, name)


def collect_distinct(name: str) -> Fold:
    """Collect the distinct elements of an array column over the whole group."""
    return _group_aggregate_fold(
        F.collect_set, name, lambda arrays: F.array_distinct(F.flatten(arrays))
    )


def lag(name: str) -> Fold:
    """Get the previous row's value of a non-null column, or null on the first row."""
    return Fold(
        name,
        lambda window: F.lag(name).over(window),
        lambda slices: F.lag(slices.last["input"]).over(slices.forward),
    )


def following(name: str) -> Fold:
    """Get the next row's value (lead) of a non-null column, or null on the last row."""
    return Fold(
        name,
        lambda window: F.lead(name).over(window),
        lambda slices: F.lead(slices.first["input"]).over(slices.forward),
    )


def fill_down(name: str) -> Fold:
    """Forward-fill with the nearest non-null value at or before the current row."""
    return Fold(
        name,
        lambda window: _last_non_null(F.col(name), window, 0),
        lambda slices: _last_non_null(slices.last["result"], slices.forward, -1),
    )


def fill_up(name: str) -> Fold:
    """Backward-fill with the nearest non-null value at or after the current row."""
    return Fold(
        name,
        lambda window: _next_non_null(F.col(name), window),
        lambda slices: _last_non_null(slices.first["result"], slices.backward, -1),
    )


def run_start(name: str) -> Fold:
    """Get the first row number of each run of consecutive equal values in a non-null column."""

    def within(window: WindowSpec) -> Column:
        is_run_start = ~F.col(name).eqNullSafe(F.lag(name).over(window))
        return _last_non_null(F.when(is_run_start, _place(window)), window, 0)

    def carry(slices: Slices) -> Column:
        return _run_carry(slices, F.lit(1), slices.first, slices.last, slices.forward)

    return Fold(name, within, carry, _merge_run)


def run_end(name: str) -> Fold:
    """Get the last row number of each run of consecutive equal values in a non-null column."""

    def within(window: WindowSpec) -> Column:
        is_run_end = ~F.col(name).eqNullSafe(F.lead(name).over(window))
        return _next_non_null(F.when(is_run_end, _place(window)), window)

    def carry(slices: Slices) -> Column:
        return _run_carry(
            slices, slices.size, slices.last, slices.first, slices.backward
        )

    return Fold(name, within, carry, _merge_run)


class Windows:
    """Window columns computed over rows partitioned by `keys` and sorted by `order_by`.

    Each step maps column names to folds or plain columns, and may reference earlier steps. For hot
    groups, every step with folds costs a shuffle, so combine folds into one step where possible.
    Keys must not be null. Rows that tie on `order_by` stay in the same slice.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        *steps: Mapping[str, Fold | Column]
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.steps = steps

    def apply(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add the columns. Pass `hot_keys`, for the keys or a key prefix, to skip counting `df`."""
        hot_keys = hot_keys or HotKeys.find(df, self.keys)
        return hot_keys.route(
            df,
            self.apply_whole,
            lambda hot_df: self.apply_sliced(hot_df, hot_keys.slices),
        )

    def apply_whole(self, df: DataFrame) -> DataFrame:
        """Add the columns using a standard window. Every group must fit in one task."""
        window = Window.partitionBy(self.keys).orderBy(self.order)
        for step in self.steps:
            columns = {
                name: fold.within(window) for name, fold in _get_folds(step).items()
            }
            df = df.withColumns({**step, **columns})
        return df

    def apply_sliced(self, df: DataFrame, num_slices: int) -> DataFrame:
        """Add the columns after range-partitioning `df` into `num_slices` roughly equal slices."""
        partitioned_df = df.repartitionByRange(num_slices, *self.keys, *self.order)
        df = partitioned_df.withColumn("_slice", F.spark_partition_id())
        for step in self.steps:
            df = (
                self._fold_slices(df, step)
                if _get_folds(step)
                else df.withColumns(dict(step))
            )
        return df.drop("_slice")

    def _fold_slices(
        self, df: DataFrame, step: Mapping[str, Fold | Column]
    ) -> DataFrame:
        folds = _get_folds(step)
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(self.order)
        within = F.struct(
            *(fold.within(slice_window).alias(name) for name, fold in folds.items())
        )
        is_last = F.lead("_slice").over(slice_window).isNull()
        # Range bounds are sampled, so checkpoint to give both sides of the join the same slices.
        df = checkpoint(
            df.withColumns(
                {"_within": within, "_place": _place(slice_window), "_is_last": is_last}
            )
        )
        merged = {
            name: fold.merge(F.col("_within")[name], F.col("_carry")[name])
            for name, fold in folds.items()
        }
        return (
            df.join(
                F.broadcast(self._carries(df, folds)), [*self.keys, "_slice"], "left"
            )
            .withColumns({**step, **merged})
            .drop("_within", "_place", "_is_last", "_carry")
        )

    def _carries(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Compute carry values for groups that span slices, giving at most two rows per slice."""
        group_window = Window.partitionBy(self.keys)
        ordered_windows = group_window.orderBy("_slice"), group_window.orderBy(
            F.desc("_slice")
        )
        state_cols, carry_cols = [], []
        for name, fold in folds.items():
            input_cols = [F.col(fold.name).alias("input")] if fold.name else []
            state_cols.append(
                F.struct(F.col("_within")[name].alias("result"), *input_cols).alias(
                    name
                )
            )
            boundary_rows = F.col("_first")[name], F.col("_last")[name]
            carry_cols.append(
                fold.carry(
                    Slices(F.col("_size"), *boundary_rows, *ordered_windows)
                ).alias(name)
            )
        return (
            df.filter("_place = 1 OR _is_last")
            .groupBy(*self.keys, "_slice")
            .agg(
                F.max("_place").alias("_size"),
                F.min_by(F.struct(*state_cols), "_place").alias("_first"),
                F.max_by(F.struct(*state_cols), "_place").alias("_last"),
            )
            .withColumns(
                {
                    "_carry": F.struct(*carry_cols),
                    "_pieces": F.count("*").over(group_window),
                }
            )
            .filter(F.col("_pieces") > 1)
            .select(*self.keys, "_slice", "_carry")
        )


def _get_folds(step: Mapping[str, Fold | Column]) -> dict[str, Fold]:
    return {name: value for name, value in step.items() if isinstance(value, Fold)}


def _group_aggregate_fold(
    aggregate: Callable[[Column | str], Column],
    name: str,
    finalize: Callable[[Column], Column] = lambda result: result,
) -> Fold:
    return Fold(
        name,
        lambda window: finalize(aggregate(name).over(_unbounded_frame(window))),
        lambda slices: finalize(
            aggregate(slices.last["result"]).over(_unbounded_frame(slices.forward))
        ),
        lambda within, carry: F.coalesce(carry, within),
    )


def _run_carry(
    slices: Slices,
    boundary_pos: Column,
    leading_row: Column,
    trailing_row: Column,
    window: WindowSpec,
) -> Column:
    """Find the group-level endpoint of the run containing a slice's `leading_row`.

    `boundary_pos` is that row's number within the slice. The run may extend into slices that come
    earlier in `window`, entering each at its `trailing_row`.
    """
    offset = slices.rows_before
    run_continues = leading_row["input"].eqNullSafe(
        F.lag(trailing_row["input"]).over(window)
    )
    boundary_end = F.when(~run_continues, offset + boundary_pos)
    trailing_run_end = F.when(
        trailing_row["result"] != boundary_pos, offset + trailing_row["result"]
    ).otherwise(boundary_end)
    end = F.coalesce(boundary_end, _last_non_null(trailing_run_end, window, -1))
    return F.struct(
        offset.alias("offset"), boundary_pos.alias("border"), end.alias("end")
    )


def _merge_run(within: Column, carry: Column) -> Column:
    return F.when(within == carry["border"], carry["end"]).otherwise(
        _add_carry(within, carry["offset"])
    )


def _place(window: WindowSpec) -> Column:
    return F.row_number().over(window).cast("long")


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_non_null(value: Column, window: WindowSpec, offset: int) -> Column:
    return F.last(value, ignorenulls=True).over(_cumulative_frame(window, offset))


def _next_non_null(value: Column, window: WindowSpec) -> Column:
    # Use `lead` with ignoreNulls, since `first` would rescan the remaining rows for every row.
    next_value = F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True))
    return F.coalesce(value, next_value.over(window))


def _add_carry(within: Column, carry: Column) -> Column:
    return within + F.coalesce(carry, F.lit(0))
