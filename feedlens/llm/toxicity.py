"""Toxicity scoring with a classifier chain (Read et al., 2011) of linear models on hashed words.

Categories are predicted in sequence, and each model takes the probabilities of the preceding
categories as extra features. Training uses out-of-fold probabilities, so that label leakage does
not make later models rely on them more than they can on unseen documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    element_at,
    lit,
    lower,
    xxhash64,
)

from feedlens.llm import arrays
from feedlens.llm.logistic import LinearModel, SparseRows, fit_logistic
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    sanitise_utf8,
)
from feedlens.llm.words import Words, split_words, word_alphabet

# Common English keywords used to categorise texts that are already labelled toxic.
CATEGORY_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "fool",
        "imbecile",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": ("pathetic", "worthless", "useless", "disgusting", "repulsive", "vile"),
    "dehumanising": ("scum", "trash", "filth", "vermin", "parasite", "subhuman"),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt"),
}

_FEATURE_HASH_BITS = 20

# Words that share a prefix often have similar meanings, so prefixes are also used as features.
_STEM_LENGTHS = (3, 4, 5, 6)

# A feature saturates at one occurrence plus one more per this many words, so a single occurrence
# in a long text has almost no weight.
_FULL_RATE_WORDS = 80

_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order."""

    models: Mapping[str, LinearModel]

    def probabilities(self, words: SparseRows) -> np.ndarray:
        probs = np.empty((words.row_count, 0))
        for model in self.models.values():
            probs = np.column_stack([probs, model.probabilities(words, probs)])
        return probs


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000
) -> DataFrame:
    """Sample up to `max_rows` rows of `labels` by `doc_id` hash and join each to its `text`.

    `labels` has `doc_id` and one column per category holding 0, 1 or null (unknown). Duplicates
    resolve to the maximum label and the maximum text. Rows whose labels are all null are dropped.
    """
    categories = [name for name in labels.columns if name != "doc_id"]
    labelled = labels.dropna(subset="doc_id").dropna("all", subset=categories)
    deduped = labelled.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in categories)
    )
    sampled = deduped.orderBy(xxhash64("doc_id")).limit(max_rows)
    sampled = broadcast(sampled) if max_rows <= _MAX_BROADCAST_ROWS else sampled
    examples = select_id_and_text(docs).join(sampled, "doc_id")
    return examples.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))


def with_categories(
    examples: DataFrame, category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS
) -> DataFrame:
    """Add a label column per category, set to 1 for `toxic` texts with any of its keywords."""
    text = lower("text")
    is_toxic = col("toxic") == 1
    patterns = {
        name: rf"\b({'|'.join(words)})\b" for name, words in category_words.items()
    }
    return examples.withColumns(
        {
            name: (is_toxic & text.rlike(pattern)).cast("int")
            for name, pattern in patterns.items()
        }
    )


def fit_chain(
    examples: DataFrame, categories: Sequence[str], num_folds: int = 4
) -> ClassifierChain:
    """Fit a classifier chain in `categories` order on the output of `sample_labelled_docs`.

    Features are extracted on the executors, so the texts never reach the driver. A null label
    excludes a row from that category's model, and a null text excludes it from all models. A
    category with no positive examples is never predicted.
    """

    def extract_features(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text"):
            batch_features = _extract_word_features(
                split_words(batch["text"], alphabet)
            )
            offsets = np.searchsorted(batch_features.rows, np.arange(len(batch) + 1))
            yield {
                "doc_id": batch["doc_id"],
                "labels": batch["labels"],
                "columns": arrays.to_binary_array(batch_features.columns, offsets),
                "values": arrays.to_binary_array(batch_features.values, offsets),
            }

    label_array = array(
        *(coalesce(col(name).cast("int"), lit(-1)) for name in categories)
    )
    train = examples.select(
        "doc_id", sanitise_utf8(), label_array.alias("labels")
    ).dropna()
    schema = "doc_id long, labels array<int>, columns binary, values binary"
    features, labels = _to_matrices(
        map_batches(train, extract_features, schema).toArrow().sort_by("doc_id")
    )

    fold_ids = np.arange(features.row_count) % num_folds
    models = {}
    prev_probs = np.empty((features.row_count, 0))
    for name, target in zip(categories, labels.reshape(-1, len(categories)).T):
        positive, negative = target > 0, target == 0
        models[name] = fit_logistic(features, prev_probs, positive, negative)
        if len(models) < len(categories):
            oof_probs = np.empty(features.row_count)
            for held_out in (fold_ids == fold for fold in range(num_folds)):
                model = fit_logistic(
                    features, prev_probs, positive & ~held_out, negative & ~held_out
                )
                oof_probs[held_out] = model.probabilities(features, prev_probs)[
                    held_out
                ]
            prev_probs = np.column_stack([prev_probs, oof_probs])
    return ClassifierChain(models)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, a `toxic` flag and the category probabilities for each row of `docs`.

    `score` is the last category's probability, and `toxic` is true if it exceeds `threshold`. The
    others are named `<category>_score`. Null texts and texts without words score 0 throughout.
    """
    categories = list(chain.models)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"], alphabet)
            probs = (
                chain.probabilities(_extract_word_features(words))
                * (words.counts > 0)[:, None]
            )
            offsets = np.arange(len(batch) + 1) * len(categories)
            yield {
                "doc_id": batch["doc_id"],
                "chances": arrays.to_list_array(probs.ravel(), offsets),
            }

    score = element_at("chances", -1)
    return map_batches(
        select_id_and_text(docs), score_batches, "doc_id long, chances array<double>"
    ).select(
        "doc_id",
        (score > threshold).alias("toxic"),
        score.alias("score"),
        *(
            col("chances")[i].alias(f"{name}_score")
            for i, name in enumerate(categories[:-1])
        ),
    )


def _extract_word_features(words: Words) -> SparseRows:
    """Return each text's hashed word and stem counts, normalised by length and capped at 1."""
    starts = arrays.lengths_to_offsets(words.lengths)[:-1]
    row_bits = arrays.parent_indices(words.counts) << _FEATURE_HASH_BITS
    keys, stems = [
        row_bits | arrays.slots(words.hashes(), _FEATURE_HASH_BITS)
    ], np.uint64(0)
    for length in range(1, max(_STEM_LENGTHS) + 1):
        stems = arrays.mix64(
            stems + words.letters.take(starts + length - 1, mode="clip")
        )
        if length in _STEM_LENGTHS:
            keys.append(
                (row_bits | arrays.slots(stems, _FEATURE_HASH_BITS))[
                    words.lengths > length
                ]
            )
    keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, columns = (
        part.astype(np.int32) for part in np.divmod(keys, 2**_FEATURE_HASH_BITS)
    )
    term_freqs = term_counts / (1 + words.counts[rows] / _FULL_RATE_WORDS)
    values = np.minimum(term_freqs, 1).astype(np.float32)
    return SparseRows(rows, columns, values, len(words.counts), 2**_FEATURE_HASH_BITS)


def _to_matrices(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    columns, offsets = arrays.from_binary_array(
        examples["columns"].combine_chunks(), np.int32
    )
    values, _ = arrays.from_binary_array(
        examples["values"].combine_chunks(), np.float32
    )
    rows = arrays.parent_indices(np.diff(offsets)).astype(np.int32)
    labels = examples["labels"].combine_chunks().flatten().to_numpy()
    return (
        SparseRows(rows, columns, values, len(examples), 2**_FEATURE_HASH_BITS),
        labels,
    )
