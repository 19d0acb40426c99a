"""A quality classifier that trains on a bounded sample of labelled texts and scores the full corpus."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.llm.hashing import Words, distinct, map_texts, mix, ngrams
from tidewaiter.llm.nbsvm import NbSvm, Hyperplane
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints

FEATURE_HASH_BITS = 20
NUM_FEATURES = 1 << FEATURE_HASH_BITS
MODEL_SCHEMA = "ratios binary, weights binary, bias double, slope double, offset double"

# Word shapes map uppercase letters, digits and all other letters to one character class each.
LETTER_CLASSES = {
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
}
BYTE_TO_SHAPE = bytes.maketrans(
    b"".join(LETTER_CLASSES.values()),
    b"".join(shape * len(members) for shape, members in LETTER_CLASSES.items()),
)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Check whether a document is in the fixed holdout fold. Returns false for a null id."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False)
    )


@dataclass(frozen=True)
class QualityClassifier:
    """An NBSVM over n-grams of words and of word shapes. The model has a fixed size of 12 MB."""

    model: NbSvm

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        max_examples: int = 10_000,
        max_features: int = 10_000_000,
        cost: float = 1.0,
    ) -> Self:
        """Train on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels_df`.

        Labelled documents are sampled in order of their id hash, up to `max_examples` untruncated
        texts and `max_features` n-grams in total. The model is fitted in a single task, so the
        sample is never collected to the driver.

        Null ids, null labels and ids with conflicting labels are ignored. Duplicate ids yield one
        example, using the text that sorts first. With a single class or no labels, every text is
        scored with the smoothed positive class rate. Other columns are ignored.
        """
        with temporary_checkpoints():
            sample_df = _sample_training_examples(
                docs_df, labels_df, max_examples, max_features
            ).repartition(1)
            model_row = sample_df.mapInArrow(
                partial(_fit_sample, cost), MODEL_SCHEMA
            ).first()
        if model_row is None:
            return cls(NbSvm.fit([], np.zeros(0, bool), NUM_FEATURES, cost))
        ratios = np.frombuffer(model_row.ratios, np.float32)
        weights = np.frombuffer(model_row.weights)
        return cls(
            NbSvm(
                Hyperplane(ratios, weights, model_row.bias),
                model_row.slope,
                model_row.offset,
            )
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a full text is high quality. Null is scored as empty text."""
        model = self.model
        return map_texts(
            text, lambda batch: model.chances(features(batch)), pa.float64()
        )


def features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct hashed feature indices for word 1-2-grams and word shape 1-3-grams.

    A shape encodes the classes of a word's first and last characters, and whether it repeats the
    previous word. Shapes help the model generalize to words and languages that had no labels.
    """
    words = Words.of(texts, fold_case=False)
    char_classes = np.frombuffer(BYTE_TO_SHAPE, np.uint8).astype(np.uint64)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    is_repeat = np.zeros(len(text_indices), np.uint64)
    is_repeat[1:] = (np.diff(words.hashes) == 0) & (np.diff(text_indices) == 0)
    shapes = mix(
        char_classes[words.first_bytes] << 16
        | char_classes[words.last_bytes] << 8
        | is_repeat
    )

    key_offsets = np.arange(len(texts), dtype=np.uint64) << FEATURE_HASH_BITS
    keys = []
    for tokens, widths in [(words.hashes, [1, 2]), (shapes, [1, 2, 3])]:
        for width in widths:
            hashes, counts = ngrams(tokens, words.counts, width)
            keys.append(
                np.repeat(key_offsets, counts) | hashes >> (64 - FEATURE_HASH_BITS)
            )
    keys = distinct(np.concatenate(keys))
    return np.split(
        (keys % NUM_FEATURES).astype(np.int32), np.searchsorted(keys, key_offsets[1:])
    )


def _fit_sample(
    cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield it as a single row. Yield nothing for an empty sample."""
    if not (batch_list := list(batches)):
        return
    sample = pa.Table.from_batches(batch_list)
    feature_indices = [indices.values.to_numpy() for indices in sample["features"]]
    order = np.argsort(sample["draw"].to_numpy())
    is_positive = sample["quality"].to_numpy()[order] == 1
    model = NbSvm.fit(
        [feature_indices[i] for i in order], is_positive, NUM_FEATURES, cost
    )
    row = {
        "ratios": model.separator.ratios.tobytes(),
        "weights": model.separator.weights.astype(np.float64).tobytes(),
        "bias": model.separator.bias,
        "slope": model.slope,
        "offset": model.offset,
    }
    yield pa.RecordBatch.from_pylist([row])


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, max_features: int
) -> DataFrame:
    """Sample rows of `draw`, `quality` and `features`. The row limit bounds all downstream steps."""
    sampled_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    feature_indices = map_texts(F.col("text"), features, pa.list_(pa.int32()))
    examples_df = checkpoint(
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
        .select("draw", "quality", feature_indices.alias("features"))
    )
    sizes_df = examples_df.select("draw", F.size("features").alias("size"))
    cumulative_sizes_df = sizes_df.withColumn(
        "size", F.sum("size").over(Window.orderBy("draw"))
    )
    return examples_df.join(
        F.broadcast(cumulative_sizes_df.filter(F.col("size") <= max_features)),
        "draw",
        "semi",
    )
