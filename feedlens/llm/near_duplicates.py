"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents whose signatures match on an entire band share a *bucket*. All connections within a
bucket are preserved without enumerating its pairs:

1. Documents with identical weighted shingles are deduplicated.
2. Each bucket member is compared with one pivot, which resolves most near-duplicate groups.
3. Members of buckets that still span multiple clusters are regrouped by their rarest shingles, at
   least one of which similar documents must share (prefix filtering). This separates documents that
   only quote the same passage. Each group is then compared with a growing number of pivots until
   it forms a single cluster or has no candidates left.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedlens.llm import arrays
from feedlens.llm.classes import find_components
from feedlens.llm.prob_minhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    materialise,
)
from feedlens.llm.words import split_words, word_alphabet
from feedlens.operators.ranking import top_per_group
from feedlens.operators.skew import look_up
from feedlens.session import scratch

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
_TOLERANCE = 1e-9

# Factor by which the pivot count grows on each pass over the unresolved groups.
_PIVOT_GROWTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair at the threshold shares a bucket with probability `1 - (1 - threshold**rows)**bands`,
    which is 0.99994 by default. The probability is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6


def cluster_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its cluster's minimum id as `class_id` and a `kept` flag.

    Documents are connected if the probability Jaccard similarity of their weighted shingles meets
    the threshold, and each connected component is a cluster. Words are lower-cased runs of letters
    and digits. The document with the minimum id in each cluster is kept.

    Texts without words match only identical texts, and null is treated as empty. Rows that share
    an id are reduced to one by `deduplicate_by_id`. Rows with a null id are never compared; they
    produce a single kept row with a null `class_id`. Empty input returns no rows.
    """
    texts = (
        select_id_and_text(docs)
        .withColumn("version", xxhash64("text"))
        .fillna("", "text")
    )
    with scratch(keep_last=True):
        return materialise(_cluster_texts(texts, resemblance))


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the row with the minimum `version` (a hash of the text) for each `doc_id`."""
    return top_per_group(rows, ["doc_id"], ["version"], 1, rank_as=None).drop("version")


def _cluster_texts(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    sketches = materialise(deduplicate_by_id(_compute_sketches(texts, resemblance)))
    originals = sketches.groupBy("content").agg(F.min("doc_id").alias("original"))
    is_original = col("doc_id") == col("original")
    docs_with_original = materialise(
        look_up(sketches, originals, ["content"]).select(
            "doc_id", "original", when(is_original, col("buckets")).alias("buckets")
        )
    )
    entries = docs_with_original.select("doc_id", explode("buckets").alias("bucket"))
    clusters = _cluster_unique_docs(entries, texts, resemblance).toDF(
        "original", "class_id"
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "original"))
    return docs_with_original.join(clusters, "original", "left").select(
        "doc_id",
        class_id.alias("class_id"),
        col("doc_id").eqNullSafe(class_id).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute each document's LSH `buckets` and 128-bit weighted shingle digest (`content`)."""
    bands = resemblance.bands
    rows_per_band = resemblance.rows

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        multipliers = arrays.mix64(np.arange(bands * rows_per_band)) | 1
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"], alphabet)
            shingle_sets = weighted_shingles(words, resemblance.shingle_words)
            has_words = words.counts > 0
            registers = (
                compute_signatures(shingle_sets, bands * rows_per_band)[has_words].view(
                    np.uint64
                )
                * multipliers
            )
            buckets = registers.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
            weighted_hashes = arrays.mix64(shingle_sets.elements) + np.rint(
                shingle_sets.weights * 2**24
            ).astype(np.uint64)
            yield {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "buckets": arrays.to_list_array(
                    buckets, arrays.lengths_to_offsets(has_words * bands)
                ),
                "shingles": arrays.segment_sums(
                    arrays.mix64(weighted_hashes), shingle_sets.offsets
                ).view(np.int64),
                "bare_text": batch["text"].take(arrays.masked_indices(has_words)),
            }

    schema = "doc_id long, version long, buckets array<long>, shingles long, bare_text string"
    content_hash = struct("shingles", xxhash64("buckets", "bare_text").alias("rest"))
    sketches = map_batches(texts, sketch_batches, schema)
    return sketches.select(
        "doc_id", "version", "buckets", content_hash.alias("content")
    )


def _cluster_unique_docs(
    entries: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `class_id` for documents connected through the buckets in `entries`."""
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared_buckets = buckets.filter(col("pivot") < col("last")).drop("last")
    members = materialise(look_up(entries, shared_buckets, ["bucket"]))
    candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
    texts = materialise(deduplicate_by_id(texts.join(candidate_ids, "doc_id")))

    members = members.filter(col("doc_id") != col("pivot"))
    edges = materialise(
        _verified(members.select("doc_id", "pivot"), texts, resemblance)
    )
    clusters = find_components(edges).toDF("doc_id", "class_id")
    labelled = _with_class_id(members.select("doc_id", "bucket"), clusters)
    mixed_buckets = (
        labelled.groupBy("bucket").agg(_has_multiple_clusters()).filter("mixed")
    )
    unresolved_ids = materialise(
        look_up(labelled, mixed_buckets, ["bucket"]).select("doc_id").distinct()
    )
    if unresolved_ids.isEmpty():
        return clusters

    members = _index_by_rare_shingles(texts.join(unresolved_ids, "doc_id"), resemblance)
    pivot_count = 1
    while True:
        members = materialise(
            _filter_unresolved(_with_class_id(members, clusters), resemblance)
        )
        (max_group_size,) = members.agg(F.max("size")).first()
        if max_group_size is None:
            return clusters
        pivot_count *= _PIVOT_GROWTH
        pivots = materialise(_select_pivots(members, pivot_count))
        edges = materialise(
            _verified(
                _build_pivot_pairs(pivots, members, resemblance), texts, resemblance
            )
        )
        if not edges.isEmpty():
            clusters = find_components(edges.union(clusters)).toDF("doc_id", "class_id")
        if max_group_size <= pivot_count:
            return clusters
        non_pivots = members.join(pivots, ["shingle", "doc_id"], "left_anti")
        members = non_pivots.drop("class_id", "size")


def _with_class_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    labelled = rows.join(clusters, "doc_id", "left")
    return labelled.withColumn("class_id", coalesce("class_id", "doc_id"))


def _has_multiple_clusters() -> Column:
    return (F.min("class_id") < F.max("class_id")).alias("mixed")


def _index_by_rare_shingles(
    texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Index each document by every `shingle` that could be the rarest shared with a near duplicate.

    The `tail` struct bounds the possible overlap: `count` is the number of shingles from this one
    through the most frequent, and `surplus` is their weight in excess of 1 each. `total` is the
    weight of all the document's shingles.
    """

    def extract_shingles(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"], alphabet)
            shingle_sets = weighted_shingles(words, resemblance.shingle_words)
            doc_ids = batch["doc_id"].take(
                arrays.parent_indices(np.diff(shingle_sets.offsets))
            )
            yield {
                "doc_id": doc_ids,
                "shingle": shingle_sets.elements,
                "weight": shingle_sets.weights,
            }

    shingles = materialise(
        map_batches(texts, extract_shingles, "doc_id long, shingle long, weight double")
    )
    doc_frequencies = (
        shingles.groupBy("shingle").agg(count("*").alias("docs")).filter("docs > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc_nulls_last("docs"), "shingle"
    )
    tail = struct(
        count("*").over(frequency_window).alias("count"),
        F.sum(col("weight") - 1).over(frequency_window).alias("surplus"),
        F.sum("weight").over(Window.partitionBy("doc_id")).alias("total"),
    )
    tail_fraction = (col("tail.count") + col("tail.surplus")) / col("tail.total")
    return materialise(
        look_up(shingles, doc_frequencies, ["shingle"], "left")
        .withColumn("tail", tail)
        .filter(
            col("docs").isNotNull()
            & (tail_fraction >= resemblance.threshold - _TOLERANCE)
        )
        .select("doc_id", "shingle", "tail")
    )


def _may_match(one: Column, other: Column, resemblance: SimilarityConfig) -> Column:
    """Check whether the similarity upper bound for two `tail` structs meets the threshold.

    Documents that share fractions a and b of their weight have similarity <= 1 / (1/a + 1/b - 1).
    """
    max_overlap = least(one["count"], other["count"])
    a, b = (
        least((max_overlap + tail.surplus) / tail.total, lit(1.0))
        for tail in (one, other)
    )
    return 1 / (1 / a + 1 / b - 1) >= resemblance.threshold - _TOLERANCE


def _filter_unresolved(members: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Keep members that may still match another cluster in their group, adding the group `size`."""
    best_tail = struct(
        F.max("tail.count").alias("count"),
        F.max("tail.surplus").alias("surplus"),
        F.min("tail.total").alias("total"),
    )
    group_stats = members.groupBy("shingle").agg(
        _has_multiple_clusters(), best_tail.alias("best_tail"), count("*").alias("size")
    )
    is_candidate = _may_match(col("tail"), col("best_tail"), resemblance)
    mixed_members = look_up(members, group_stats.filter("mixed"), ["shingle"])
    return mixed_members.filter(is_candidate).select(*members.columns, "size")


def _select_pivots(members: DataFrame, pivot_count: int) -> DataFrame:
    """Select up to `pivot_count` pivots per group.

    Groups within that limit use every member. Larger groups are hashed into `pivot_count` bins,
    and the member with the highest potential overlap is selected from each bin.
    """
    bin_id = when(
        col("size") > pivot_count, pmod(F.hash("doc_id"), pivot_count)
    ).otherwise(col("doc_id"))
    priority = struct(col("tail.count") / col("tail.total"), "doc_id")
    best = max_by(struct("doc_id", "class_id", "tail"), priority).alias("best")
    return members.groupBy("shingle", bin_id).agg(best).select("shingle", "best.*")


def _build_pivot_pairs(
    pivots: DataFrame, members: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    pairs = members.join(
        pivots.toDF("shingle", "pivot", "pivot_class", "pivot_tail"), "shingle"
    )
    is_cross_cluster = col("class_id") != col("pivot_class")
    is_candidate = _may_match(col("tail"), col("pivot_tail"), resemblance)
    return pairs.filter(is_cross_cluster & is_candidate).select("doc_id", "pivot")


def _verified(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the (`doc_id`, `pivot`) pairs whose exact similarity meets the threshold."""

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text", "pivot_text"):
            doc_sets, pivot_sets = (
                weighted_shingles(
                    split_words(batch[name], alphabet), resemblance.shingle_words
                )
                for name in ("text", "pivot_text")
            )
            similarities = [
                probability_jaccard(doc_sets[i], pivot_sets[i])
                for i in range(len(batch))
            ]
            is_match = np.array(similarities) >= resemblance.threshold - _TOLERANCE
            yield {name: batch[name].filter(is_match) for name in ("doc_id", "pivot")}

    text_pairs = (
        pairs.distinct()
        .join(texts, "doc_id")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
    )
    return map_batches(text_pairs, verify_batches, "doc_id long, pivot long")
