"""Find related importers by customs ID, address, name or the shops they buy from."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.audit.exposure import undervalued_share
from tidewaiter.functions.text import ascii_lower, ngrams, non_blank, extract_shop_host
from tidewaiter.manifests.lines import deduplicate_lines, value_per_kg
from tidewaiter.operators.components import connected_components
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.similarity import find_similar_sets
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.table import with_tariff

IMPORTER_KEY = ["vat_no"]

# Two VAT numbers are linked when all columns of any one of these keys are non-empty and equal.
LINK_KEYS = (["eori"], ["street", "postcode", "country_code"])

NAME_SIMILARITY_THRESHOLD = Fraction(7, 10)

PROPAGATION_ITERATIONS = 10
CHECKPOINT_INTERVAL = 5


def importer_groups(valid_df: DataFrame) -> DataFrame:
    """Group directly or transitively linked VAT numbers using connected components."""
    lines = valid_df.filter(F.col("vat_no") != "")
    importer_attributes = checkpoint(
        lines.select(
            *IMPORTER_KEY, *(column for key in LINK_KEYS for column in key)
        ).distinct()
    )
    links = importer_attributes.select(
        *IMPORTER_KEY,
        F.explode(F.array(*(F.array(*key) for key in LINK_KEYS))).alias("link"),
    ).filter(~F.array_contains("link", ""))
    # Connect importers that share a link key to a single hub to avoid generating all pairwise edges.
    hubs = links.groupBy("link").agg(F.min("vat_no").alias("hub"))
    components = connected_components(
        lookup(links, hubs, ["link"]).select(*IMPORTER_KEY, "hub")
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    members = (
        importer_attributes.select(IMPORTER_KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "vat_no"), IMPORTER_KEY, "left")
        .select(*IMPORTER_KEY, F.coalesce("root", "vat_no").alias("group_id"))
    )
    group_size = F.coalesce("count", F.lit(0)) + 1
    return lookup(members, non_root_counts, ["group_id"]).select(
        *members.columns, group_size.alias("group_size")
    )


def importer_risk_spread(
    valid_df: DataFrame, tariff: DataFrame, num_iterations: int = PROPAGATION_ITERATIONS
) -> DataFrame:
    """Propagate undervaluation risk between importers that buy from the same shops.

    An importer's own risk is its share of undervalued lines. Each iteration sets a shop's score to
    the mean score of its importers, then sets an importer's score to the average of its own risk
    and the mean score of its shops.
    """
    lines = valid_df.filter(F.col("vat_no") != "").withColumn(
        "value_per_kg", value_per_kg()
    )
    importers = checkpoint(
        with_tariff(deduplicate_lines(lines), tariff, "import_eur_kg")
        .groupBy(IMPORTER_KEY)
        .agg(F.coalesce(undervalued_share(), F.lit(0.0)).alias("own_risk"))
    )
    importer_shop_edges = checkpoint(
        lookup(
            lines.select(*IMPORTER_KEY, extract_shop_host("product_url").alias("shop"))
            .dropna()
            .distinct(),
            importers,
            IMPORTER_KEY,
        )
    )
    scores = importers.select(*IMPORTER_KEY, F.col("own_risk").alias("score"))
    for iteration in range(1, num_iterations + 1):
        by_shop = lookup(importer_shop_edges, scores, IMPORTER_KEY, "inner").groupBy(
            "shop"
        )
        scored_edges = lookup(
            importer_shop_edges,
            by_shop.agg(F.avg("score").alias("score")),
            ["shop"],
            "inner",
        )
        scores = scored_edges.groupBy(IMPORTER_KEY).agg(
            ((F.max("own_risk") + F.avg("score")) / 2).alias("score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
    return (
        importers.join(
            importer_shop_edges.groupBy(IMPORTER_KEY).count(), IMPORTER_KEY, "left"
        )
        .join(scores, IMPORTER_KEY, "left")
        .select(
            *IMPORTER_KEY,
            F.coalesce("count", F.lit(0)).alias("shops"),
            "own_risk",
            F.coalesce("score", "own_risk").alias("spread_risk"),
        )
    )


def similar_consignee_names(
    valid_df: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all pairs of importer names whose character trigram similarity meets `threshold`."""
    names = checkpoint(
        valid_df.select(
            non_blank(ascii_lower(F.trim("consignee"))).alias("id")
        ).distinct()
    )
    pairs = find_similar_sets(
        names.withColumn("tokens", ngrams(F.col("id"), 3)), threshold
    )
    return pairs.toDF("name_a", "name_b", "similarity")
