import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import rows
from tidewaiter.llm.mixing import cyclic_weights, mix_sources
from tidewaiter.llm.sharding import shuffle_into_shards


@pytest.mark.parametrize("broadcast_keys", [1000, 0], ids=["broadcast", "sifted"])
def test_filters_are_exact_despite_bloom_filter_false_positives(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(rows, "SIEVE_BITS", 3)
    df = spark.range(600)
    keys_df = spark.range(0, 900, 3)
    assert 200 < rows.sifted(df, "id", keys_df).filter("suspect").count() < 600
    assert sorted_tuples(rows.semi_join(df, "id", keys_df)) == [
        (n,) for n in range(0, 600, 3)
    ]
    assert sorted_tuples(rows.anti_join(df, "id", keys_df)) == [
        (n,) for n in range(600) if n % 3
    ]
    flagged_df = rows.flagged(df, "id", keys_df.union(keys_df), "listed")
    assert sorted_tuples(flagged_df) == [(n, n % 3 == 0) for n in range(600)]


def test_bloom_filter_false_positive_rate_is_low_with_a_million_keys(spark):
    unmatched_df = rows.sifted(spark.range(-200_000, 0), "id", spark.range(1_000_000))
    assert unmatched_df.filter("suspect").count() < 200_000 / 2_000


def test_supports_duplicate_ids_with_variant_and_map_columns(spark):
    input_rows = [
        (1, "a", "1"),
        (1, "a", "1"),
        (1, "a", '{"b":[2]}'),
        (1, "a", None),
        (2, "b", "3"),
    ]
    variant_col = F.parse_json("source")
    docs = corpus.documents(spark, input_rows).withColumns(
        {
            "note": variant_col,
            "nested": F.array(
                F.struct(F.create_map(F.lit("key"), variant_col).alias("by_key"))
            ),
            "counts": F.create_map("text", "doc_id"),
            "source": F.lit("web"),
        }
    )

    def collect_as_json(df):
        nested_variant = F.col("nested")[0]["by_key"]["key"]
        return sorted_tuples(
            df.select("doc_id", *map(F.to_json, ["note", nested_variant, "counts"]))
        )

    assert collect_as_json(shuffle_into_shards(docs, 2)) == collect_as_json(docs)
    assert collect_as_json(
        mix_sources(docs, cyclic_weights(docs)).documents()
    ) == collect_as_json(docs)
