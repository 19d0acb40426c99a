"""All chat turns in this module are synthetic test data."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.prefix_trie import build_prefix_trie
from tidewaiter.operators.skew import HOT_ROWS_SETTING

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_nodes(rows: list[tuple], conv_ids: list[int] = ()) -> list[tuple]:
    conversations = defaultdict(tuple, dict.fromkeys(conv_ids, ()))
    sorted_rows = sorted(
        (c, n is not None, n or 0, r or "", t or "") for c, n, r, t in rows
    )
    for conv_id, _, _, role, text in sorted_rows:
        conversations[conv_id] += ((role, text),)
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, member_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(member_ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_node_row(node: tuple, member_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id) for conv_id in member_ids if conversations[conv_id] == node
        )
        parent = members[node[:-1]][0] if node else None
        counts = (
            len(member_ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
        )
        return (
            member_ids[0],
            len(node),
            parent,
            *counts,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_node_row(*item) for item in members.items())


def make_turn_rows(conversations: dict[int, list[str]]) -> list[tuple]:
    return [
        (conv_id, turn, ["user", "assistant"][turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def test_builds_expected_trie_with_word_count_sizes(spark):
    conversations = {
        7: ["Hi you", "Yes"],
        3: ["Hi you", "No"],
        9: ["Hi you"],
        5: ["Hi you", "Yes"],
    }
    trie = build_prefix_trie(
        spark.createDataFrame(make_turn_rows(conversations), SCHEMA),
        spark.createDataFrame([(2,), (3,)], "conv_id long"),
        size=lambda text: F.size(F.split(text, " ")),
    )
    assert sorted_tuples(trie.nodes) == [
        (2, 0, None, 5, 1, 2, 7),
        (3, 1, 2, 4, 2, 2, 7),
        (3, 2, 3, 1, 0, 1, 0),
        (5, 2, 3, 2, 0, 1, 1),
    ]
    ends_df = trie.ends.withColumn("members", F.explode("members"))
    assert sorted_tuples(ends_df) == [
        (2, 0, 2),
        (3, 1, 9),
        (3, 2, 3),
        (5, 2, 5),
        (5, 2, 7),
    ]


@pytest.mark.parametrize("tier_turns, shard_paths", [(32, 25), (2, 90)])
def test_trie_is_independent_of_shard_and_tier_sizes(
    spark, setting, tier_turns, shard_paths
):
    rng = random.Random(tier_turns)
    texts = [[], ["é"] * 70]
    while len(texts) < 400:
        prefix = rng.choice(texts)
        suffix = rng.choices(["a", "bb", "😀😀😀"], k=rng.choice([0, 0, 1, 2, 5]))
        texts.append(prefix[: rng.choice([99, rng.randint(0, len(prefix))])] + suffix)
    texts += [["a", "bb", "a", "a"]] * 200
    conversations = dict(zip(rng.sample(range(-500, 1500), len(texts)), texts))
    rows = make_turn_rows(conversations)
    rng.shuffle(rows)
    if tier_turns == 2:
        setting(HOT_ROWS_SETTING, 30)
    trie = build_prefix_trie(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(zip(conversations), "conv_id long"),
        tier_turns=tier_turns,
        shard_paths=shard_paths,
    )
    assert sorted_tuples(trie.with_end_digests()) == brute_force_nodes(
        rows, list(conversations)
    )


def test_matches_brute_force_on_sample_with_edge_case_rows(spark, sample):
    long_text = corpus.prose(0, 150_000)
    edge_case_rows = [
        (-1, 5, "user", "b"),
        (-1, 5, "user", "a"),
        (-1, 5, "user", "a"),
        (-1, 5, "tool", "z"),
        (-1, None, None, None),
        (-2, 0, "", ""),
        (-2, 1, "tool", "z"),
        (-2, 2, "user", "a"),
        (-3, 0, "a:", "b"),
        (-4, 0, "a", ":b"),
        (2**63 - 1, 0, "user", long_text),
        (-(2**63), 0, "user", long_text),
        (-5, 0, "user", f"{long_text}."),
    ]
    sample_table = pq.read_table(f"{sample}/conversations.parquet")
    rows = edge_case_rows + sorted_tuples(
        sample_table, "conv_id", "turn", "role", "text"
    )
    turns_df = spark.createDataFrame([*rows, (None, 0, "user", "of nobody")], SCHEMA)
    trie = build_prefix_trie(
        corpus.with_conflicting_columns(turns_df, "tier", "n", "tie", "suspect")
    )
    assert sorted_tuples(trie.with_end_digests()) == brute_force_nodes(rows)


def test_empty_input_has_no_root_node(spark):
    assert (
        sorted_tuples(
            build_prefix_trie(spark.createDataFrame([], SCHEMA)).with_end_digests()
        )
        == []
    )
