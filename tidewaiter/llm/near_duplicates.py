"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Sketch every text in one pass. Texts with identical shingle sets collapse into one *node*, so
   any number of exact duplicates adds no further cost.
2. Treat nodes that share a band as candidates. Each band bucket is keyed by its most central node,
   the *pivot*, whose buckets form its *neighbourhood*. Candidate pairs are never materialized.
3. Shuffle only the candidates' texts. Compare their full shingle sets in tiles of bounded size,
   each of which returns only spanning edges (`verification`).
4. Take the connected components of those edges as the duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.candidates import build_neighbourhoods
from tidewaiter.llm.hashing import map_texts
from tidewaiter.llm.minhash import SKETCH_TYPE, CirculantMinHash, shingle_sets
from tidewaiter.llm.rows import semi_join, doc_ref, row_struct, anti_join
from tidewaiter.llm.verification import Verifier
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.picks import get_first_per_key, deduplicate_by_key
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up


@dataclass(frozen=True)
class Duplicates:
    """Duplicate groups in `docs`. `members` maps each `ref` to its representative (`leader`)."""

    docs: DataFrame
    members: DataFrame

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the group's min id) and `kept` per row."""
        doc_id = F.col("ref.doc_id")
        min_doc_id = F.col("leader.doc_id")
        return self.members.select(
            doc_id,
            "n_shingles",
            min_doc_id.alias("component_id"),
            doc_id.eqNullSafe(min_doc_id).alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return exactly one row per group, the one with the smallest id, with all its columns."""
        is_representative = F.bool_or(F.col("ref") == F.col("leader")).alias("leads")
        ref_stats = self.members.groupBy("ref").agg(
            is_representative, F.count("*").alias("rows")
        )
        # Only these refs need deduplicating or dropping; all other rows pass through in place.
        affected = checkpoint(ref_stats.filter("rows > 1 or not leads"))
        rows = self.docs.select(doc_ref(), row_struct())
        deduplicated = deduplicate_by_key(
            semi_join(rows, "ref", affected.filter("leads")), ["ref"]
        )
        return anti_join(rows, "ref", affected).union(deduplicated).select("doc.*")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    band_width: int = 6,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 18,
    seed: int = 0,
) -> Duplicates:
    """Group documents (`doc_id`, `text`) connected by a Jaccard index of at least `similarity`.

    Texts are split on ASCII whitespace, ignoring ASCII case. A text shorter than `shingle_words`
    forms a single shingle. Every match is verified on the full shingle sets in integer arithmetic,
    so pairs exactly at the threshold match. LSH misses such pairs with probability `miss_rate`, and
    more similar pairs far less often. `block_shingles` bounds task memory without affecting recall.

    Null texts and texts without words never match. Long texts are not truncated. Each row is
    compared by its own text, even if its id is duplicated or null. Null ids sort last, so they only
    represent groups whose ids are all null. Empty input produces no rows. `survivors` passes other
    columns through.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must lie in (0, 1] and shingle_words must be positive"
        )
    minhash = CirculantMinHash(similarity, band_width, miss_rate, seed)
    texts = docs.select(doc_ref(), "text")

    def compute_members() -> DataFrame:
        sketches = checkpoint(_compute_sketches(texts, minhash, shingle_words))
        unique_sets = get_first_per_key(
            sketches.filter("n_shingles > 0"), ["fingerprint"], ["ref"]
        )
        nodes = checkpoint(
            unique_sets.withColumn("node", F.monotonically_increasing_id())
        )
        neighbourhoods = checkpoint(build_neighbourhoods(nodes, "bands"))
        candidates = checkpoint(_get_candidate_texts(texts, nodes, neighbourhoods))
        threshold = Fraction(similarity).limit_denominator()
        verifier = Verifier(candidates, shingle_words, threshold, block_shingles)
        roots = verifier.components(neighbourhoods)
        return lookup(
            sketches, _select_representatives(nodes, roots), ["fingerprint"]
        ).select("ref", "n_shingles", F.coalesce("leader", "ref").alias("leader"))

    return Duplicates(docs, checkpoint_and_clean_up(compute_members))


def _compute_sketches(
    texts: DataFrame, minhash: CirculantMinHash, shingle_words: int
) -> DataFrame:
    sketch = map_texts(
        F.col("text"),
        lambda chunk: minhash.sketches(shingle_sets(chunk, shingle_words)),
        SKETCH_TYPE,
    )
    return texts.select("ref", sketch.alias("sketch")).select("ref", "sketch.*")


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    candidates = semi_join(nodes, "node", neighbourhoods).select(
        "node", "ref", "ref.text_hash"
    )
    prefiltered = semi_join(texts.select("*", "ref.text_hash"), "text_hash", candidates)
    matched = lookup(prefiltered.drop("text_hash"), candidates, ["ref"], "inner")
    return deduplicate_by_key(matched.select("node", "text"), ["node"])


def _select_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `fingerprint` to the smallest `ref` in its connected component."""
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", "ref", F.coalesce("root", "node").alias("root")
    )
    representatives = components.groupBy("root").agg(F.min("ref").alias("leader"))
    return lookup(components, representatives, ["root"]).select("fingerprint", "leader")
