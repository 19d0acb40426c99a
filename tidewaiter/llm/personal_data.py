"""Personal data (PII) detection by bootstrapped pattern extraction, in pure Spark SQL.

Addresses and numbers in a known format are the *seeds*. The one or two words before and after them
are lexical *patterns*. Patterns and their adjacent identifiers form a bipartite graph, over which
confidence is propagated iteratively, as in Snowball (Agichtein and Gravano, 2000):

- A pattern's confidence is the fraction of its corpus occurrences that are adjacent to a known
  identifier, weighted by that identifier's confidence. "Reach me at" scores high, and "the" does
  not.
- An identifier's score is the fraction of its occurrences that are adjacent to an accepted pattern,
  weighted by the best such pattern's confidence. A handle that mostly follows "reach me at" scores
  high, and a common date that did so once does not. An identifier that meets the threshold becomes
  known, takes the mean confidence of those patterns, and can then support new patterns.

An identifier's confidence is frozen once it becomes known. This rules out self-reinforcement and
makes confidence decay with distance from a seed, which prevents semantic drift.

Only patterns that could be accepted based on the graph are counted in the corpus: first those
adjacent to seeds and then, if any is accepted, all those reachable through discovered identifiers.
Counts are partially aggregated in each task before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm import spans
from tidewaiter.llm.columns import bind, ngram_hash, explode_ngrams, prefix_scan, words
from tidewaiter.llm.rows import doc_ref, sifted, row_struct
from tidewaiter.llm.spans import Slicer, Rule
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import prevent_inlining
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(octets, lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on very long words or numbers.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+"),
)

# Candidate identifiers have at least five characters, including a digit, `@` or `_`.
CANDIDATE_RULE = Rule(
    "identifier",
    r"(?<![\w@.+/-])(?=[A-Za-z.+/-]*+[0-9@_])[\w@.+/-]{4,}\w",
)
CONTEXT_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Pattern words are taken from this many characters on each side of the identifier.
CONTEXT_CHARS = 80
PATTERN_KEYS = ["side", "ngram"]

# Maps a text column to an array of spans.
SpanFinder = Callable[[Column], Column]


@dataclass(frozen=True)
class PersonalData:
    """Personal data detected in `docs`. `discovered` holds the non-seed spans, keyed by `ref`."""

    docs: DataFrame
    discovered: DataFrame

    def with_spans(self) -> DataFrame:
        """Add a `spans` column sorted by start offset, replacing any existing column of that name.

        Span kinds are `email`, `ip`, `card`, `phone` and, for discovered spans, `identifier`. Spans
        with the same start offset appear in that order.
        """
        annotated = self._located().withColumn("doc", F.col("doc").dropFields("spans"))
        return annotated.select("doc.*", "spans")

    def redacted(
        self, length_column: str | None = None, also: SpanFinder | None = None
    ) -> DataFrame:
        """Replace each span in `text` with a placeholder, keeping all columns.

        `length_column` is set to the new character count for redacted rows. Additional spans found
        by `also` are redacted in the same pass.
        """
        text = spans.redact(F.col("doc.text"), F.col("spans"))
        doc = F.col("doc").withField("text", F.col("text"))
        if length_column:
            length = F.when(F.size("spans") > 0, F.length("text"))
            doc = doc.withField(
                length_column, F.coalesce(length, F.col("doc")[length_column])
            )
        redacted_df = self._located(also).withColumn("text", text)
        return redacted_df.select(doc.alias("doc")).select("doc.*")

    def _located(self, also: SpanFinder | None = None) -> DataFrame:
        joined = lookup(
            self.docs.select(doc_ref(), row_struct()), self.discovered, ["ref"]
        )
        text = F.col("doc.text")
        discovered = spans.or_empty_spans(F.col("spans"))
        extra_spans = [also(text)] if also else []
        all_spans = spans.sort_by_start(
            F.concat(spans.find_all(text, SEED_RULES), discovered, *extra_spans)
        )
        return joined.select("doc", prevent_inlining(all_spans).alias("spans"))


def find_personal_data(
    docs: DataFrame,
    *,
    min_confidence: float = 0.5,
    min_support: int = 3,
    min_score: float = 0.25
) -> PersonalData:
    """Detect personal identifiers by bootstrapping over all rows of `doc_id` and `text`.

    A pattern is accepted if it reaches `min_confidence` and has `min_support` distinct known
    identifiers. An identifier is accepted if it reaches `min_score`; with the defaults, having half
    its occurrences adjacent to accepted patterns is always enough. Thresholds are inclusive, with
    scores rounded to nine decimals. Iteration stops when no new identifier is found. Every
    occurrence of a seed or discovered identifier is reported.

    Null and empty texts have no spans and are left unchanged. Long texts are searched in full. All
    rows are kept, including those with null or duplicate ids, but duplicates add no support. Empty
    input produces no rows. Other columns are passed through.
    """

    def discover_spans() -> DataFrame:
        mentions = checkpoint(_extract_mentions(docs))
        seeds, edges = _build_pattern_graph(mentions, min_support)
        known = _Bootstrap(seeds, min_confidence, min_support, min_score).known(
            docs, edges
        )
        discovered = lookup(
            mentions.filter("not is_seed"), known, ["instance"], "left_semi"
        )
        return discovered.groupBy("ref").agg(F.collect_set("span").alias("spans"))

    return PersonalData(docs, checkpoint_and_clean_up(discover_spans))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract `span`, `instance` and `patterns` for seeds and for candidates that overlap no seed."""
    text, matches = F.col("text"), F.col("found")

    def build_mention(slicer: Slicer, span: Column) -> Column:
        start, end = span["start"], span["end"]
        left_context = slicer(F.greatest(start - CONTEXT_CHARS, F.lit(0)), start)
        patterns = F.concat(
            bind(
                _context_words(left_context),
                lambda tokens: _context_patterns(tokens, "before", [-1], [-2, -1]),
            ),
            bind(
                _context_words(slicer(end, end + CONTEXT_CHARS)),
                lambda tokens: _context_patterns(tokens, "after", [1], [1, 2]),
            ),
        )
        return F.struct(
            span.alias("span"),
            slicer(start, end).alias("instance"),
            (span["kind"] != CANDIDATE_RULE.kind).alias("is_seed"),
            patterns.alias("patterns"),
        )

    mention_spans = bind(
        spans.find_all(text, [*SEED_RULES, CANDIDATE_RULE]),
        _drop_overlapping_candidates,
    )
    mentions = spans.bind_slicer(
        text, lambda slicer: F.transform(matches, lambda s: build_mention(slicer, s))
    )
    return (
        docs.select(doc_ref(), text, prevent_inlining(mention_spans).alias("found"))
        .filter(F.size(matches) > 0)
        .select("ref", F.inline(mentions))
    )


def _drop_overlapping_candidates(found: Column) -> Column:
    """Drop candidate spans that overlap a seed.

    Candidates never overlap each other, so any overlap must be with a seed.
    """

    def filter_spans(prev_max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(found, index + 1)["start"], span["end"])
            is_disjoint = (span["start"] >= prev_max_ends[index]) & (
                span["end"] <= next_start
            )
            return is_disjoint | (span["kind"] != CANDIDATE_RULE.kind)

        return F.filter(found, should_keep)

    return bind(prefix_scan(F.array_prepend(found["end"], 0), F.greatest), filter_spans)


def _context_words(text: Column) -> Column:
    return words(F.lower(text), CONTEXT_WORD_PATTERN)


def _context_patterns(tokens: Column, side: str, *position_lists: list[int]) -> Column:
    """Build a (side, n-gram hash) pattern for each list of positions in `tokens`."""

    def build_pattern(positions: list[int]) -> Column:
        ngram = ngram_hash(
            *(F.xxhash64(F.element_at(tokens, position)) for position in positions)
        )
        pattern = F.struct(F.lit(side).alias("side"), ngram.alias("ngram"))
        return F.when(F.size(tokens) >= len(positions), pattern)

    return F.array_compact(F.array(*map(build_pattern, position_lists)))


def _build_pattern_graph(
    mentions: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the seed instances and the edges of patterns with at least `min_support` instances.

    Each edge holds the co-occurrence count (`together`) of an `instance` and a pattern within one
    context (`setting`, a hash of all patterns around a mention). It also has the instance's total
    `occurrences` and the pattern's `count`, which initially covers only occurrences adjacent to an
    instance.
    """
    contexts = checkpoint(
        mentions.groupBy("instance", "patterns").agg(
            F.count("*").alias("together"), F.bool_or("is_seed").alias("is_seed")
        )
    )
    instances = contexts.groupBy("instance").agg(F.sum("together").alias("occurrences"))
    context_hash = F.xxhash64("patterns").alias("setting")
    edges = contexts.select("instance", context_hash, "together", F.inline("patterns"))
    patterns = (
        edges.groupBy(*PATTERN_KEYS)
        .agg(
            F.count_distinct("instance").alias("support"),
            F.sum("together").alias("count"),
        )
        .filter(F.col("support") >= min_support)
        .drop("support")
    )
    edges = lookup(
        lookup(edges, patterns, PATTERN_KEYS, "inner"), instances, ["instance"]
    )
    seeds = (
        contexts.filter("is_seed")
        .select("instance", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    return checkpoint(seeds), checkpoint(edges)


def _with_corpus_counts(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each edge's `count` to the corpus frequency of its pattern's n-gram."""
    ngrams = sifted(explode_ngrams(docs, _context_words(F.col("text"))), "ngram", edges)
    counts = (
        ngrams.filter("suspect").groupBy("ngram").agg(F.count("*").alias("anywhere"))
    )
    counted = lookup(edges, counts, ["ngram"])
    return checkpoint(
        counted.withColumn("count", F.greatest("count", "anywhere")).drop("anywhere")
    )


@dataclass(frozen=True)
class _Bootstrap:
    seeds: DataFrame
    min_confidence: float
    min_support: int
    min_score: float

    def known(self, docs: DataFrame, edges: DataFrame) -> DataFrame:
        """Return every seed or discovered `instance` with its `confidence`."""
        initial_edges = _with_corpus_counts(docs, self._hopeful(edges, self.seeds))
        if self._accepted(initial_edges, self.seeds).isEmpty():
            return self.seeds
        # Reuse the corpus counts so that common words do not make every identifier look reachable.
        uncounted = lookup(
            edges,
            initial_edges.select(PATTERN_KEYS).distinct(),
            PATTERN_KEYS,
            "left_anti",
        )
        edges = checkpoint(uncounted.unionByName(initial_edges))
        candidate_edges = self._hopeful(edges, self._spread(edges, F.lit(1.0)))
        return self._spread(
            _with_corpus_counts(docs, candidate_edges),
            F.col("weight") / F.col("beside"),
        )

    def _hopeful(self, edges: DataFrame, assumed_known: DataFrame) -> DataFrame:
        """Keep edges whose pattern would be accepted with `assumed_known` at full confidence.

        This pruning is safe: lower confidences and higher counts can only shrink the accepted set.
        """
        return checkpoint(
            lookup(
                edges, self._accepted(edges, assumed_known), PATTERN_KEYS, "left_semi"
            )
        )

    def _spread(self, edges: DataFrame, confidence: Column) -> DataFrame:
        known = self.seeds
        weight = F.sum(F.col("together") * F.col("confidence")).alias("weight")
        while True:
            new_instances = checkpoint(
                lookup(edges, self._accepted(edges, known), PATTERN_KEYS, "inner")
                .groupBy("instance", "occurrences", "setting", "together")
                .agg(F.max("confidence").alias("confidence"))
                .groupBy("instance", "occurrences")
                .agg(weight, F.sum("together").alias("beside"))
                .filter(
                    _meets_threshold(
                        F.col("weight") / F.col("occurrences"), self.min_score
                    )
                )
                .select("instance", confidence.alias("confidence"))
                .join(known, "instance", "left_anti")
            )
            if new_instances.isEmpty():
                return known
            known = checkpoint(known.union(new_instances))

    def _accepted(self, edges: DataFrame, known: DataFrame) -> DataFrame:
        """Return the patterns that meet the confidence and support thresholds.

        Each count is smoothed by adding one, so that confidence decays with every hop.
        """
        contribution = F.col("together") * F.col("confidence") / (F.col("count") + 1)
        return (
            lookup(edges, known, ["instance"], "inner")
            .groupBy(*PATTERN_KEYS)
            .agg(
                F.sum(contribution).alias("confidence"),
                F.count_distinct("instance").alias("support"),
            )
            .filter(_meets_threshold(F.col("confidence"), self.min_confidence))
            .filter(F.col("support") >= self.min_support)
        )


def _meets_threshold(share: Column, threshold: float) -> Column:
    """Check `share >= threshold`, rounding first so that summation order cannot decide a tie."""
    return F.round(share, 9) >= threshold
