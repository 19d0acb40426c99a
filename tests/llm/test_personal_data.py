"""All addresses, numbers and identifiers in this module are synthetic test data."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import personal_data, rows
from tidewaiter.llm.personal_data import find_personal_data
from tidewaiter.sinks.scratch import checkpoint


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in re.findall("[0-9]", text)]


def is_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def seeds(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_df = find_personal_data(
        corpus.documents_from_texts(spark, texts), **options
    ).with_spans()
    return [
        [tuple(s.values()) for s in row["spans"]]
        for row in records(spans_df.orderBy("doc_id"))
    ]


def get_discovered_identifiers(spark, texts, **options) -> list[str]:
    text_spans = zip(texts, scan_spans(spark, texts, **options))
    return [
        text[start:end]
        for text, spans in text_spans
        for kind, start, end in spans
        if kind not in REFERENCE_RULES
    ]


def test_seed_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_b",
        "@",
        "x@example.org",
        ".",
        ".1",
        ".255",
        ".256",
        ".007",
        "10",
        " ",
        "-",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "30569309025904",
        "+",
        "+1 (555) 010",
        "0",
        "😀",
        "\n",
        " é ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(600)]
    expected = list(map(seeds, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    assert [
        [span for span in spans if span[0] in REFERENCE_RULES]
        for spans in scan_spans(spark, texts)
    ] == expected


@pytest.mark.parametrize("broadcast_keys", [1000, 0], ids=["broadcast", "shuffled"])
def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", broadcast_keys)
    handles = [f"@user_{letter}" for letter in "abcdefgh"]
    texts = [f"Reach me at: p{n}@example.org" for n in range(30)]
    texts += [f"reach me at {handle}" for handle in handles]
    texts += [f"{handle} (staff badge)" for handle in [*handles, "B-77812"]]
    texts += ["Someone lost B-77812.", "Order B-99999 has shipped."]
    assert get_discovered_identifiers(spark, texts) == [
        *handles,
        *handles,
        "B-77812",
        "B-77812",
    ]
    assert get_discovered_identifiers(spark, texts, min_confidence=0.7) == [
        *handles,
        *handles,
    ]


def test_single_pattern_match_does_not_flag_common_token(spark):
    texts = [f"reach me at p{n}@example.org" for n in range(5)]
    texts += [
        "you can reach me at 2020-2021 prices",
        "reach me at @some_one",
        "ask @some_one",
    ]
    texts += [
        f"{corpus.prose(n, 5)} 2020-2021 {corpus.prose(-n, 5)}" for n in range(1000)
    ]
    assert get_discovered_identifiers(spark, texts) == ["@some_one"] * 2


def test_thresholds_are_inclusive(spark):
    texts = [f"ping p{n}@example.org" for n in range(3)] + [
        "ping @half_1",
        "ping @third_1",
    ]
    assert (
        get_discovered_identifiers(spark, [*texts, "@half_1", "@third_1", "@third_1"])
        == ["@half_1"] * 2
    )


def reference_bootstrap(texts: list[str]) -> list[set[str]]:
    """Return new identifiers per iteration. Assumes short texts and space-delimited identifiers."""
    ngram_counts = Counter()
    contexts = defaultdict(list)
    for text in texts:
        words = re.findall("[a-z0-9]+", text)
        ngram_counts.update([*zip(words), *zip(words, words[1:])])
        for match in re.finditer(r"\S*[0-9]\S*", text):
            sides = text[: match.start()], text[match.end() :]
            before, after = (re.findall("[a-z0-9]+", side) for side in sides)
            context = {("before", *before[-n:]) for n in (1, 2) if len(before) >= n}
            context |= {("after", *after[:n]) for n in (1, 2) if len(after) >= n}
            contexts[match[0]].append(context)
    known_scores = {instance: 1.0 for instance in contexts if seeds(instance)}
    iterations = []
    while True:
        instances_by_pattern = defaultdict(list)
        for instance in known_scores:
            for pattern in (
                pattern for context in contexts[instance] for pattern in context
            ):
                instances_by_pattern[pattern].append(instance)
        accepted_patterns, new_scores = {}, {}
        for pattern, instances in instances_by_pattern.items():
            confidence = sum(map(known_scores.get, instances)) / (
                ngram_counts[pattern[1:]] + 1
            )
            if round(confidence, 9) >= 0.5 and len(set(instances)) >= 3:
                accepted_patterns[pattern] = confidence
        for instance in contexts.keys() - known_scores.keys():
            matched_patterns = [
                context & accepted_patterns.keys() for context in contexts[instance]
            ]
            best_scores = [
                max(map(accepted_patterns.get, patterns))
                for patterns in matched_patterns
                if patterns
            ]
            if round(sum(best_scores) / len(matched_patterns), 9) >= 0.25:
                new_scores[instance] = sum(best_scores) / len(best_scores)
        if not new_scores:
            return iterations
        known_scores |= new_scores
        iterations.append(set(new_scores))


@pytest.mark.parametrize("seed", [0, 1])
def test_bootstrap_matches_reference_and_aggregates_ngrams_before_shuffle(
    spark, monkeypatch, setting, seed
):
    rng, plans, texts = random.Random(seed), [], []
    phrase_counts = {
        "reach me at {}": [400, 40, 0, 3],
        "{} staff badge": [4, 40, 5, 1],
        "locker of {}": [8, 4, 4, 1],
        "{} at the fair": [5, 15, 5, 60],
    }
    id_formats = [
        ("p{}@example.org", 500),
        ("user_{}", 15),
        ("b-100{}", 6),
        ("2020-2{}", 3),
    ]
    for phrase, counts in phrase_counts.items():
        for (template, cardinality), count in zip(id_formats, counts):
            for _ in range(count):
                prefix, suffix = rng.choices(["so", "the", "me", "staff", "and"], k=2)
                instance = template.format(rng.randrange(cardinality))
                texts.append(
                    f"so and the me staff {prefix} {phrase.format(instance)} {suffix}"
                )

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(personal_data, "checkpoint", checkpoint_spy)
    if seed:
        monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", 0)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    iterations = reference_bootstrap(texts)
    assert len(iterations) > 1 and set(
        get_discovered_identifiers(spark, texts)
    ) == set.union(*iterations)
    count_plans = [
        plan.partition("arrays_zip")[0] for plan in plans if "arrays_zip" in plan
    ]
    first_shuffle_inputs = [
        plan.rpartition(" Exchange ")[2].splitlines()[1] for plan in count_plans
    ]
    assert ["partial_count" in node for node in first_shuffle_inputs] == [True, True]


def test_common_words_and_duplicate_seeds_do_not_create_patterns(spark):
    texts = [f"see the p{n}@example.org" for n in range(10)] + ["see the sea, " * 15]
    texts += [
        "see the A-380 fly",
        "write to ISO-9001",
        *["write to one@example.org"] * 20,
    ]
    assert get_discovered_identifiers(spark, texts) == []


def test_redaction_replaces_spans_and_updates_length_only_for_changed_texts(spark):
    texts = [
        "é a@example.org, 10.0.0.1 😀 +1 555 010 9999.",
        "1.2.3.4@example.org",
        "clean",
        None,
    ]
    docs = corpus.documents_from_texts(spark, texts).withColumn("n_chars", F.lit(-1))
    assert sorted_tuples(
        find_personal_data(docs).redacted("n_chars"), "doc_id", "text", "n_chars"
    ) == [
        (0, "é [EMAIL], [IP] 😀 [PHONE].", 26),
        (1, "[EMAIL]", 7),
        (2, "clean", -1),
        (3, None, -1),
    ]


def test_long_words_numbers_and_lists_are_fully_scanned(spark):
    long_email = "a@b" + ".c" * 100_000
    repeated_ips = "é 10.0.0.1 " * 20_000
    texts = [
        "x" * 500_000 + " @",
        "7" * 500_000,
        "7 " * 250_000,
        long_email,
        repeated_ips,
    ]
    assert scan_spans(spark, texts) == [
        [],
        [],
        [],
        [("email", 0, len(long_email))],
        seeds(repeated_ips),
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS), "spans"
    )
    result = find_personal_data(docs)
    assert sorted_tuples(result.redacted()) == sorted_tuples(docs)
    assert [row["spans"] for row in records(result.with_spans())] == [[]] * len(
        corpus.EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_spans(spark, []) == []
