"""Compare the generic operators to brute-force results, with and without hot-key splitting."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tidewaiter.operators import joins, windows
from tidewaiter.operators.asof import asof_join
from tidewaiter.operators.clipping import clip_outliers
from tidewaiter.operators.components import connected_components
from tidewaiter.operators.medians import compute_medians
from tidewaiter.operators.similarity import find_similar_sets, edit_distance_join
from tidewaiter.operators.skew import HOT_ROWS_SETTING, HotKeys
from tidewaiter.operators.windows import Windows


def test_only_keys_above_threshold_are_hot(spark, setting):
    setting(HOT_ROWS_SETTING, 3)
    keys = ["big"] * 9 + ["even"] * 3 + [None] * 5
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    routed = HotKeys.find(df, ["key"]).route(
        df,
        lambda regular_df: regular_df.withColumn("hot", F.lit(0)),
        lambda hot_df: hot_df.withColumn("hot", F.lit(1)),
    )
    assert Counter(sorted_tuples(routed)) == {
        ("big", 1): 9,
        ("even", 0): 3,
        (None, 0): 5,
    }


def test_windows_match_brute_force(spark, either_way):
    rng = random.Random(2)
    groups = {
        key: [
            (n, rng.randint(-5, 9), n if rng.random() < 0.03 else None)
            for n in range(size)
        ]
        for key, size in {"a": 1, "b": 300, "c": 2, "d": 4, "e": 70}.items()
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    rng.shuffle(rows)
    window_columns = Windows(
        ["key"],
        ["n"],
        {"tags": F.array("value")},
        {
            "number": windows.row_number(),
            "so_far": windows.running_sum("value"),
            "total": windows.total("value"),
            "before": windows.lag("value"),
            "after": windows.following("value"),
            "last_mark": windows.fill_down("mark"),
            "next_mark": windows.fill_up("mark"),
            "tags": windows.collect_distinct("tags"),
        },
        {"tags": F.sort_array("tags"), "earlier_sum": windows.lag("so_far")},
    )
    expected = []
    for key, group in groups.items():
        _, values, marks = zip(*group)
        for n, value, mark in group:
            expected.append(
                (
                    *(key, n, value, mark, sorted(set(values))),
                    *(n + 1, sum(values[: n + 1]), sum(values)),
                    *((None, *values)[n], (*values, None)[n + 1]),
                    max((m for m in marks[: n + 1] if m is not None), default=None),
                    min((m for m in marks[n:] if m is not None), default=None),
                    sum(values[:n]) if n else None,
                )
            )
    df = spark.createDataFrame(rows, "key string, n int, value int, mark int")
    assert sorted_tuples(window_columns.apply(df)) == expected


def test_run_boundaries_are_correct_across_slices(spark, either_way):
    rng = random.Random(3)
    run_lengths = {
        "a": [1],
        "b": [150, 1, 1, 90],
        "c": [rng.randint(1, 25) for _ in range(40)],
    }
    expected = []
    for key, lengths in run_lengths.items():
        for run_index, end in enumerate(accumulate(lengths)):
            start = end - lengths[run_index] + 1
            expected += [
                (key, n, run_index % 2, start, end) for n in range(start, end + 1)
            ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, n int, value int"
    )
    boundaries = {"start": windows.run_start("value"), "end": windows.run_end("value")}
    assert sorted_tuples(Windows(["key"], ["n"], boundaries).apply(df)) == expected


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_brute_force(spark, either_way, direction):
    rng = random.Random(3)
    rows = [(n, rng.choice("aab?"), rng.randrange(30)) for n in range(150)]
    events = [(rng.choice("abc"), rng.randrange(5, 25), n) for n in range(40)]

    def find_nearest(key, time):
        if direction == "backward":
            return max(
                (e[1:] for e in events if e[0] == key and e[1] <= time),
                default=(None, None),
            )
        return min(
            (e[1:] for e in events if e[0] == key and e[1] >= time),
            default=(None, None),
        )

    joined = asof_join(
        spark.createDataFrame(rows, "n int, key string, time int"),
        spark.createDataFrame(events * 2, "key string, seen int, id long"),
        ["key"],
        "time",
        ["seen", "id"],
        direction,
    )
    assert sorted_tuples(joined) == [
        (n, key, time, *find_nearest(key, time)) for n, key, time in rows
    ]


def test_medians_are_exact(spark, either_way):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    result = compute_medians(
        spark.createDataFrame(rows, "key int, x int, count long"), ["key"], "x"
    )
    assert sorted_tuples(result) == [
        (key, statistics.median(groups[key]), key) for key in groups
    ]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, either_way):
    rng = random.Random(5)
    normal_values = [round(rng.gauss(3, 0.1), 2) for _ in range(200)]
    groups = {
        "alone": [2.0],
        "equal": [0.1] * 30,
        "one slip": [0.7] * 20 + [0.8],
        "slips of all sizes": [*normal_values, 4.0, 30.0, -9e3],
    }

    def sigma_clip(values, passes=0):
        mean = statistics.mean(values)
        max_deviation = 3 * statistics.stdev(values) if len(values) > 1 else 0
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        if inliers != values:
            return sigma_clip(inliers, passes + 1)
        return len(inliers), passes, pytest.approx(mean)

    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    result = clip_outliers(
        spark.createDataFrame(rows, "key string, x double, count long"), ["key"], 3
    )
    assert sorted_tuples(result) == [
        (key, len(values), *sigma_clip(values)) for key, values in groups.items()
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(6).sample(range(1000), 130)
    chain = nodes[:70]
    star = nodes[70:128]
    pair = nodes[128:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        (-1, -1),
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert sorted_tuples(result) == sorted(
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize("bucket_sets", [1000, 3])
def test_find_similar_sets_returns_all_pairs_regardless_of_bucket_size(
    spark, bucket_sets
):
    rng = random.Random(7)
    sets = [rng.sample("abcdefghijklm", rng.randint(1, 11)) for _ in range(150)]
    sets += [["a"]] * 5 + [["a", "b", "c"]] * 5 + [[]]
    threshold = Fraction(7, 10)
    expected = [
        (a, b, float(jaccard))
        for (a, x), (b, y) in combinations(enumerate(map(set, sets)), 2)
        if (jaccard := Fraction(len(x & y), len(x | y))) >= threshold
    ]
    df = spark.createDataFrame(list(enumerate(sets)), "id int, tokens array<string>")
    assert sorted_tuples(find_similar_sets(df, threshold, bucket_sets)) == expected


def test_edit_distance_join_matches_brute_force(spark):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return levenshtein(a[1:], b[1:])
        return 1 + min(
            levenshtein(a[1:], b), levenshtein(a, b[1:]), levenshtein(a[1:], b[1:])
        )

    rng = random.Random(8)
    texts = sorted(
        {"".join(rng.choices("012", k=rng.randint(1, 6))) for _ in range(90)}
    )
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    pairs = [(a, b, levenshtein(a, b)) for a, b in product(texts, texts)]
    assert sorted_tuples(edit_distance_join(df, df.toDF("b"), 2)) == [
        p for p in pairs if p[2] <= 2
    ]


@pytest.mark.parametrize("most_listed", [100, 2])
def test_filter_by_keys_keeps_matching_rows_via_in_list_or_join(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", most_listed)
    df = spark.range(-5, 5)
    keys_df = spark.createDataFrame(
        [(-3,), (1,), (1,), (4,), (77,), (None,)], "id long"
    )
    assert sorted_tuples(joins.filter_by_keys(df, keys_df, "id")) == [(-3,), (1,), (4,)]
    assert sorted_tuples(joins.filter_by_keys(df, keys_df.filter("false"), "id")) == []
