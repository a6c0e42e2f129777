"""Word-level language identification for texts that may switch language mid-sentence.

A conditional random field (CRF) scores each word by its affixes, character n-grams and lexicon
membership, and learns the transition weights between languages. Words are lower-cased runs of
letters. Each document has only one label, so mixed-language training sequences are built by
concatenating passages from different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from feedlens.llm import arrays, crf
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    sanitise_utf8,
)
from feedlens.llm.words import Words, split_words, word_alphabet

UNDETERMINED = "und"

_FEATURE_HASH_BITS = 18
_AFFIX_LENGTHS = (2, 3, 4)
_NGRAM_LENGTHS = (1, 3)

# Minimum relative frequency and count for a training word to be included in a language's lexicon.
_LEXICON_MIN_FREQUENCY = 2e-4
_LEXICON_MIN_COUNT = 3

# Training passages have 1 to 16 words, and four passages form one training chain.
_PASSAGE_WORDS = 16
_PASSAGES_PER_CHAIN = 4
_PASSAGE_LETTERS = 1024

# Texts are labelled in chains of this many words, far more than a transition can influence.
_CHAIN_WORDS = 256


@dataclass(frozen=True)
class Lexicon:
    """Frequent words sorted by hash. `marks` encodes the set of languages that list each word."""

    hashes: np.ndarray
    marks: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        in_lexicon = np.append(self.hashes, np.uint64(0))[indices] == hashes
        return np.append(self.marks, np.uint64(0))[indices] * in_lexicon


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Its size depends on the number of languages, not on the corpus size."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its context."""
        hashes = words.hashes()
        encoded = pa.array(hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        scores = _extract_features(words.take(unique_indices), self.lexicon).scores(
            self.weights
        )
        positions = arrays.spans(0, words.counts)
        chain_lengths = np.diff(
            np.flatnonzero(positions % _CHAIN_WORDS == 0), append=len(word_ids)
        )
        emissions = crf.potentials(scores).take(word_ids, axis=0)
        return crf.forward_backward(emissions, chain_lengths, self.transitions)[0]


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 400,
    passages_per_language: int = 4000,
    epochs: int = 2,
) -> LanguageModel:
    """Fit a model on a bounded sample of `text` and `lang`. `doc_id` is only used for sampling.

    For each language, about `docs_per_language` documents are split into short passages, and at
    most `passages_per_language` of those are collected to the driver. Rows with a null text or
    language are skipped. If there is no training data, the model has no languages.
    """
    passages = _sample_passages(labelled_docs, docs_per_language, passages_per_language)
    languages, labels = np.unique(passages["lang"].to_pylist(), return_inverse=True)
    words = split_words(
        passages["passage"].combine_chunks(), word_alphabet(digits=False)
    )
    labels = np.repeat(labels, words.counts)
    lexicon = _build_lexicon(words.hashes(), labels, len(languages))
    chain_lengths = np.diff(words.offsets[:-1:_PASSAGES_PER_CHAIN], append=len(labels))
    shape = 2**_FEATURE_HASH_BITS, len(languages)
    weights, transitions = crf.fit(
        _extract_features(words, lexicon), labels, chain_lengths, shape, epochs
    )
    return LanguageModel(tuple(languages.tolist()), lexicon, weights, transitions)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its `score` and the language `spans` for each row of `docs`.

    The score is the expected fraction of words in the predicted language. A span is a run of
    `n_words` words, starting at `first_word`, whose most likely language is `lang`. Predictions
    depend only on the text, and ties are broken alphabetically. A text that is null or has no
    letters gets `und`, a score of 0 and no spans, as does every text if the model has no languages.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet(digits=False) * bool(model.languages)
        for batch in split_batches(batches, "text", size=2**19):
            words = split_words(batch["text"], alphabet)
            # Append `und` as a zero-probability label, predicted only for texts without words.
            probs = np.pad(model.probabilities(words), [(0, 0), (0, 1)])
            expected_counts = arrays.segment_sums(
                probs.astype(np.float64), words.offsets
            )
            predicted = np.where(
                words.counts > 0, expected_counts.argmax(axis=1), len(model.languages)
            )
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": label_names.take(predicted),
                "score": (
                    expected_counts.max(axis=1) / np.maximum(words.counts, 1)
                ).round(5),
                "spans": _build_language_spans(
                    probs.argmax(axis=1), words, label_names
                ),
            }

    spans_field = "spans array<struct<lang: string, first_word: long, n_words: long>>"
    schema = f"doc_id long, lang_pred string, score double, {spans_field}"
    return map_batches(select_id_and_text(docs), predict_batches, schema)


def _build_language_spans(
    labels: np.ndarray, words: Words, label_names: pa.Array
) -> pa.ListArray:
    doc_indices = arrays.parent_indices(words.counts)
    starts = np.flatnonzero(arrays.is_run_start(doc_indices, labels))
    fields = {
        "lang": label_names.take(labels[starts]),
        "first_word": starts - words.offsets[doc_indices[starts]],
        "n_words": np.diff(starts, append=len(labels)),
    }
    spans = pa.record_batch(fields).to_struct_array()
    return arrays.to_list_array(spans, np.searchsorted(starts, words.offsets))


def _extract_features(words: Words, lexicon: Lexicon) -> crf.Features:
    """Build hashed features for each word: lexicon membership, affixes and character n-grams."""
    offsets = arrays.lengths_to_offsets(words.lengths)
    remaining_letters = np.repeat(offsets[1:], words.lengths) - np.arange(offsets[-1])
    word_features = [lexicon.look_up(words.hashes())]
    letter_features = []
    ngrams = np.zeros(offsets[-1], np.uint64)
    for size in range(1, max(*_AFFIX_LENGTHS, *_NGRAM_LENGTHS) + 1):
        ngrams = arrays.mix64(
            ngrams + np.roll(words.letters, 1 - size) * (remaining_letters >= size)
        )
        if size in _NGRAM_LENGTHS:
            letter_features.append(arrays.slots(ngrams, _FEATURE_HASH_BITS))
        if size in _AFFIX_LENGTHS:
            word_features += [
                ngrams[offsets[:-1]],
                ngrams[np.maximum(offsets[1:] - size, offsets[:-1])],
            ]
    salted_hashes = arrays.mix64(
        np.stack(word_features, axis=1) + np.arange(len(word_features), dtype=np.uint64)
    )

    counts = len(word_features) + len(letter_features) * words.lengths
    slots = np.empty(counts.sum(), np.int32)
    is_word_feature = arrays.spans(0, counts) < len(word_features)
    slots[is_word_feature] = arrays.slots(salted_hashes.ravel(), _FEATURE_HASH_BITS)
    slots[~is_word_feature] = np.stack(letter_features, axis=1).ravel()
    return crf.Features(slots, arrays.lengths_to_offsets(counts))


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, language_count: int
) -> Lexicon:
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)
    signatures = np.zeros(len(vocabulary), np.uint64)
    for lang_id, lang_hash in enumerate(arrays.mix64(np.arange(language_count))):
        counts = np.bincount(word_ids[labels == lang_id], minlength=len(vocabulary))
        signatures[
            counts >= max(_LEXICON_MIN_FREQUENCY * counts.sum(), _LEXICON_MIN_COUNT)
        ] += lang_hash
    return Lexicon(vocabulary[signatures != 0], signatures[signatures != 0])


def _sample_passages(
    labelled_docs: DataFrame, doc_count: int, passage_count: int
) -> pa.Table:
    """Sample `lang` and `passage` rows in a pseudo-random order that depends only on the input."""
    docs = labelled_docs.select(
        "lang", sanitise_utf8(), xxhash64("doc_id").alias("draw")
    )
    docs = docs.filter(col("lang").isNotNull())
    counts = docs.groupBy("lang").count().collect()
    fractions = create_map(
        *(lit(item) for lang, n in counts for item in (lang, doc_count / n))
    )
    uniform_hash = shiftrightunsigned("draw", 11) / 2.0**53
    sampled_docs = docs.filter(
        uniform_hash < fractions.cast("map<string,double>")[col("lang")]
    )

    words = array_remove(split("text", r"\P{L}+"), "")
    starts = sequence(lit(1), greatest(F.size("words"), lit(1)), lit(_PASSAGE_WORDS))
    passage_hash = xxhash64("draw", "start")
    passage = array_join(
        F.slice("words", "start", pmod(passage_hash, _PASSAGE_WORDS) + 1), " "
    )
    passages = (
        sampled_docs.select("lang", "draw", words.alias("words"))
        .withColumn("start", explode(starts))
        .select("lang", passage_hash.alias("draw"), passage.alias("passage"))
        .filter(length("passage").between(1, _PASSAGE_LETTERS))
    )
    # Cap the sample: use `passage_count` buckets per language and keep the lowest hash in each.
    bucket = pmod(xxhash64("draw"), passage_count)
    min_per_bucket = passages.groupBy("lang", bucket).agg(
        F.min(struct("draw", "passage")).alias("won")
    )
    sample = min_per_bucket.select("won.*", "lang").toArrow()
    return sample.sort_by([(name, "ascending") for name in sample.column_names])
