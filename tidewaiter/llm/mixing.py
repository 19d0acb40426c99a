"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source whose target is 2.4 times its size contributes two copies of every document, plus a sample
without replacement for the remaining 0.4. For that sample, each document is ranked by the odds of
a uniform random number divided by the odds of its inclusion probability. Targets are word counts,
so the sample is sized in words too: it is the prefix of the ranking whose word count is closest to
the remainder.

The sampling design has one row per source, and its targets are computed in a single task. Applying
it does not shuffle the texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.llm.columns import words
from tidewaiter.llm.rows import slice_count, with_random_keys, with_exclusive_prefix_sum
from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

# Clamp probabilities this far from 0 and 1 to keep their log-odds finite.
MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. `sources` has one row per source with its size, target and sampling rule."""

    rows: DataFrame
    sizes: DataFrame
    sources: DataFrame
    length_power: float

    def allocation(self) -> DataFrame:
        """Return the allocation for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies`.
        """
        selected_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            "stratum.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once per allocated copy."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(self.rows).select("doc", repeats).select("doc.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = (F.col("size") > 0) & (
            _pareto_rank(self.length_power) <= F.col("last_rank")
        )
        copies = F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
        return lookup(df, self.sources, ["stratum"]).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    length_power: float = 0.5,
    seed: int = 0,
) -> Mixture:
    """Build a sampling plan for `docs` (`doc_id`, `text`, `source`) from a `weight` per `source`.

    The budget, `share` times the total word count, is split across sources by weight. Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. Each
    source's selected word count is within half its longest document of the target. Inclusion
    probabilities scale with word count raised to `length_power`: 0 is uniform and 1 is proportional
    to size. Results are deterministic.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and empty texts have size 0 and get only their source's `whole_copies`. Rows with null or
    duplicate ids are sampled independently. All rows tied at the cutoff rank are included. A
    document is excluded if it would overshoot the target by exactly the current shortfall. Texts
    are not truncated. Empty input produces no rows. `documents` passes other columns through,
    regardless of their names.
    """
    size = F.size(words("doc.text")).cast("long").alias("size")
    rows = with_random_keys(docs, f"mix {seed}").select(
        "*", _stratum("doc.source"), size
    )
    sizes = checkpoint(rows.select("doc.doc_id", "stratum", "size", "draw"))
    lengths = sizes.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    targets = _compute_targets(lengths, weights, share, max_copies)
    design = checkpoint(
        targets.join(
            _compute_probability_scales(lengths, targets, length_power),
            "stratum",
            "left",
        )
    )
    sources = design.join(
        _compute_cutoff_ranks(sizes, design, length_power), "stratum", "left"
    )
    return Mixture(rows, sizes, checkpoint(sources), length_power)


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to `period` round-robin to the sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source").distinct().withColumn("weight", source_idx % period + 1)
    )


def _stratum(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("source")).alias("stratum")


def _compute_targets(
    lengths: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, split into `whole_copies` and a word `remainder`."""
    source_weights = weights.groupBy(_stratum("source")).agg(
        F.sum("weight").alias("weight")
    )
    size = F.col("source_size")
    target = F.col("target")
    sources = (
        lengths.groupBy("stratum")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "stratum", "left")
        .withColumn("budget", F.sum(size).over(Window.partitionBy()) * float(share))
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = size * max_copies
    copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return (
        _with_water_filling_level(sources, [], weight, cap, F.col("budget"))
        .select("stratum", size, F.least(cap, F.col("level") * weight).alias("target"))
        .withColumns(
            {"whole_copies": copies.cast("int"), "remainder": target - copies * size}
        )
    )


def _compute_probability_scales(
    lengths: DataFrame, targets: DataFrame, length_power: float
) -> DataFrame:
    """Compute each source's `chance_scale` so its expected sampled words equal its remainder.

    The window has one row per distinct length, not per document.
    """
    weight = F.col("words") * F.pow("size", F.lit(length_power))
    with_remainder = lengths.join(targets, "stratum")
    return (
        _with_water_filling_level(
            with_remainder, ["stratum"], weight, F.col("words"), F.col("remainder")
        )
        .groupBy("stratum")
        .agg(F.max("level").alias("chance_scale"))
    )


def _with_water_filling_level(
    df: DataFrame, keys: list[str], weight: Column, cap: Column, total: Column
) -> DataFrame:
    """Add the `level` at which min(cap, level * weight) sums to `total` within each group.

    Rows reach their caps in order of cap / weight. Assuming that only the rows before a given row
    are capped gives a lower bound on the level, and the largest of these bounds is exact.
    """
    group = Window.partitionBy(*keys)
    uncapped = group.orderBy(F.try_divide(cap, weight).desc_nulls_first())
    effective_cap = F.when(weight > 0, cap).otherwise(0)
    capped_sum = F.sum(effective_cap).over(group) - F.sum(effective_cap).over(uncapped)
    bounds = df.withColumn(
        "level", F.try_divide(total - capped_sum, F.sum(weight).over(uncapped))
    )
    return bounds.withColumn(
        "level", F.coalesce(F.max("level").over(group), F.lit(0.0))
    )


def _pareto_rank(length_power: float) -> Column:
    """Return the log-odds of a row's uniform draw minus those of its inclusion probability."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    prob = F.col("chance_scale") * F.pow("size", F.lit(length_power))
    prob = F.least(F.greatest(prob, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY))
    return F.log(uniform / (1 - uniform)) - F.log(prob / (1 - prob))


def _compute_cutoff_ranks(
    sizes: DataFrame, design: DataFrame, length_power: float
) -> DataFrame:
    """Compute the cutoff rank for each source with a non-empty sample."""
    ranked = lookup(
        sizes.filter("size > 0"), design.filter("remainder > 0"), ["stratum"], "inner"
    )
    ranked = ranked.select(
        "stratum", "size", "remainder", _pareto_rank(length_power).alias("rank")
    )
    # The rank density is at most 1/4, regardless of the inclusion probabilities.
    slice_id = F.floor(F.col("rank") * slice_count(sizes) / 4)
    return (
        with_exclusive_prefix_sum(
            ranked, F.col("size"), ["stratum"], ["rank"], slice_id
        )
        .filter(F.col("before") + F.col("size") / 2 < F.col("remainder"))
        .groupBy("stratum")
        .agg(F.max("rank").alias("last_rank"))
    )
