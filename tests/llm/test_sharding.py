import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.rows import with_random_keys
from tidewaiter.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def reference_fisher_yates(swap_indices: list[int]) -> list[int]:
    order = list(range(len(swap_indices)))
    for i, j in enumerate(swap_indices):
        order[i], order[j] = order[j], order[i]
    return sorted(range(len(swap_indices)), key=order.__getitem__)


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_matches_in_place_reference(spark):
    rng = random.Random(0)
    all_short_cases = [
        list(p) for n in range(1, 6) for p in product(*map(range, range(1, n + 1)))
    ]
    long_cases = [[rng.randint(0, step) for step in range(n)] for n in (64, 1000)]
    longest_chain = [0, *range(128)]
    cases = [
        (swap_indices,)
        for swap_indices in [*all_short_cases, *long_cases, longest_chain]
    ]
    result = spark.createDataFrame(cases, "picks array<int>").withColumn(
        "places", fisher_yates(F.col("picks"))
    )
    for swap_indices, positions in sorted_tuples(result):
        assert positions == reference_fisher_yates(swap_indices)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, setting):
    docs = corpus.documents_from_texts(spark, ["equal texts"] * 2003)

    def get_shuffle_order(df, seed):
        sharded_df = shuffle_into_shards(df, 8, seed=seed, bucket_bytes=10_000)
        return sorted_tuples(sharded_df, "shard", "slot", "doc_id")

    baseline = get_shuffle_order(docs, 0)
    assert_balanced_and_contiguous([row[:2] for row in baseline], 8)
    ids = [doc_id for *_, doc_id in baseline]
    assert sorted(ids) == list(range(2003))
    assert sum(a < b for a, b in zip(ids, ids[1:])) == pytest.approx(1001, abs=50)
    assert get_shuffle_order(docs, 1) != baseline
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert get_shuffle_order(docs.repartition(5), 0) == baseline


def test_texts_are_shuffled_once_and_no_permutation_is_broadcast(spark, sample):
    sharded_df = shuffle_into_shards(
        spark.read.parquet(f"{sample}/documents.parquet"), 8
    )
    plan_above_scan = get_query_plan(sharded_df).partition("FileScan parquet [doc_id")[
        0
    ]
    assert plan_above_scan.count("Exchange") == 1 and "SortMergeJoin" in plan_above_scan


def test_shards_all_edge_case_rows_and_preserves_input_columns(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    result = shuffle_into_shards(
        corpus.with_conflicting_columns(docs, "shard", "slot"), 16
    ).toArrow()
    assert sorted_tuples(result, *docs.columns) == sorted_tuples(docs)
    assert_balanced_and_contiguous(sorted_tuples(result, "shard", "slot"), 16)
    assert all(map(corpus.has_clashing_columns, records(result)))


def test_duplicate_rows_get_evenly_distributed_random_keys(spark):
    keyed_df = with_random_keys(
        corpus.documents(spark, [(7, "again")] * 25_000), "seed"
    )
    sizes = [
        size for _, size in sorted_tuples(keyed_df.groupBy(F.pmod("draw", 10)).count())
    ]
    assert sum(sizes) == 25_000 and max(sizes) < 2_750


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(shuffle_into_shards(corpus.documents(spark, []), 8)) == []


def test_write_shards_writes_all_documents_in_slot_order(spark, tmp_path):
    docs = corpus.documents_from_texts(
        spark, (corpus.prose(seed, 20) for seed in range(100))
    )
    write_shards(shuffle_into_shards(docs, 3, bucket_bytes=2_000), f"{tmp_path}/shards")
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *docs.columns
    ) == sorted_tuples(docs)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}
    for file in files:
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
