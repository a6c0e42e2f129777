"""Find benchmark items in documents by MinHash containment search, using only Spark built-ins.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the entire item, so sketching whole documents does not work. Instead, items are partitioned by size
in powers of two, and documents are split into windows sized for each partition. The probability
that a window's MinHash matches one of an item's shingles equals the fraction of the window that
the item contains. Larger items allow wider windows, and so fewer lookups. Every candidate document
is then verified by exact shingle containment.
"""

from collections.abc import Callable
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    first,
    flatten,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlens.llm.steps import select_id_and_text, materialise

# Broadcast the benchmark's shingle index if it is at most this many bytes.
_MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 0.01,
    broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair whose `containment` is at least `threshold`.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document.
    Words are lowercased runs of letters and digits. A contiguous passage that meets the threshold
    is always found. For scattered shingles, the worst-case false negative probability is at most
    `miss_rate`. There are no false positives.

    Texts that are null or have fewer than `shingle_size` words never match. In both tables, rows
    with the same ID (including null) are grouped together. If either is empty, so is the result.
    """
    index = materialise(_item_shingles(items, shingle_size))
    entry_bytes = F.sum(octet_length("shingle") + _BYTES_PER_ENTRY)
    partition_bytes = dict(index.groupBy("partition").agg(entry_bytes).collect())
    widths = {
        part: window_width(2**part, threshold, miss_rate)
        for part in partition_bytes or [0]
    }
    # Above the broadcast limit, fall back to shuffle joins and let Spark split skewed keys.
    maybe_broadcast = (
        broadcast if sum(partition_bytes.values()) <= broadcast_bytes else lambda df: df
    )

    texts = select_id_and_text(docs).select(struct("doc_id").alias("doc"), "text")
    min_hashes = _window_minima(texts, widths, shingle_size)
    join_keys = ["partition", "hash"]
    hits = min_hashes.join(
        maybe_broadcast(index.select(join_keys)), join_keys, "left_semi"
    )
    candidates = texts.join(
        materialise(hits.select("doc").distinct()), "doc", "left_semi"
    )

    shingles = _with_shingles(candidates, shingle_size, _join_words).select(
        "doc", explode_outer(array_distinct("shingles")).alias("shingle")
    )
    return (
        shingles.join(maybe_broadcast(index), "shingle")
        .groupBy("doc", "item")
        .agg((F.size(collect_set("shingle")) / first("size")).alias("containment"))
        .filter(col("containment") >= threshold)
        .select("doc.doc_id", "item.item_id", "containment")
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a `contaminated` flag, match count and best-matching item for each row of `docs`.

    `matches` is the output of `find_benchmark_items`. Ties are broken by the lowest `item_id`.
    """
    best_match = F.min(struct(-col("containment"), "item_id"))
    match_stats = matches.groupBy(struct("doc_id").alias("doc")).agg(
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    doc_keys = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id")).alias("doc")
    )
    return doc_keys.join(match_stats, "doc", "left").select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )


def expand_items_with_lines(items: DataFrame, min_words: int = 8) -> DataFrame:
    """Return each item's full text, plus each line that is long enough to identify the item.

    Use this when lines may have been removed from documents. `item_id` is a hash of the text.
    """
    lines = F.filter(
        split("text", "\n"), lambda line: F.size(_tokenize(line)) >= min_words
    )
    expanded = items.select(explode(array_append(lines, col("text"))).alias("text"))
    return expanded.select(xxhash64("text").alias("item_id"), "text")


def window_width(item_size: int, threshold: float, miss_rate: float) -> int:
    """Return the widest window, in shingles, that detects items of at least `item_size` shingles.

    With s shared shingles, windows of width w miss all of them with probability at most
    `(1 - 1/w)**s`, and a contiguous run of `2w - 1` shingles always covers a full window.
    """
    min_overlap = max(ceil(threshold * item_size - 1e-9), 1)
    return max(
        min(floor(1 / (1 - miss_rate ** (1 / min_overlap))), (min_overlap + 1) // 2), 1
    )


def _tokenize(text: Column | str) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _with_shingles(
    texts: DataFrame, shingle_size: int, shingle_fn: Callable[..., Column]
) -> DataFrame:
    """Add a `shingles` array by applying `shingle_fn` to each n-gram of `shingle_size` words."""
    words = col("words")
    count = array_size(words) - shingle_size + 1
    ngrams = transform(
        sequence(lit(0), count - 1),
        lambda i: shingle_fn(*(words[i + n] for n in range(shingle_size))),
    )
    return texts.withColumn("words", _tokenize("text")).withColumn(
        "shingles", when(count > 0, ngrams)
    )


def _item_shingles(items: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per `item` and distinct `shingle`, with its `hash` and the item's size."""
    texts = items.select(
        struct("item_id").alias("item"), make_valid_utf8("text").alias("text")
    )
    distinct_shingles = array_distinct(flatten(collect_set("shingles")))
    shingle_sets = (
        _with_shingles(texts, shingle_size, _join_words)
        .groupBy("item")
        .agg(distinct_shingles.alias("shingles"))
    )
    size = F.size("shingles").alias("size")
    words = split("shingle", " ")
    return shingle_sets.select(
        "item", size, explode("shingles").alias("shingle")
    ).withColumns(
        {
            "partition": length(F.bin("size")) - 1,
            "hash": xxhash64(*(words[n] for n in range(shingle_size))),
        }
    )


def _window_minima(
    texts: DataFrame, widths: dict[int, int], shingle_size: int
) -> DataFrame:
    """Return the minimum `hash` per `doc`, `partition` and window, using each partition's width."""
    hashes = col("shingles")
    partition_widths = [
        struct(lit(partition).alias("partition"), lit(width).alias("width"))
        for partition, width in sorted(widths.items())
    ]
    starts = sequence(lit(1), array_size(hashes), "width")
    # Make the minimum non-nullable, or Spark would recompute it for the join's null filter.
    min_hash = coalesce(array_min(F.slice(hashes, "start", "width")), lit(0))
    return (
        _with_shingles(texts, shingle_size, xxhash64)
        .select("doc", hashes, inline(array(*partition_widths)))
        .withColumn("start", explode(starts))
        .select("doc", "partition", min_hash.alias("hash"))
    )
