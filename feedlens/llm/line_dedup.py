"""Remove near-duplicates of earlier lines using an exact set-similarity join.

The join is PPJoin (Xiao et al., 2008). Each line is represented as the set of its lower-cased
words, ordered by ascending frequency. Two similar sets must share a token in their *prefixes*, so
lines are only compared within the posting lists of their prefix tokens. Length, positional and
bitmap filters (Sandes et al., 2020) then prune pairs that cannot be similar. The filters produce
no false negatives, and the remaining pairs are verified against their full word sets.

One earlier match is enough to remove a line, so each line is first compared with only its earliest
candidate. This resolves a cluster of similar lines with one pair per line. If many lines in a
posting list remain unmatched, they are compared with increasingly large samples of that list. Only
lines that are still unmatched are compared with all their other candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlens.llm import arrays
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    compute_log_counts,
    select_id_and_text,
    map_batches,
    materialise,
    sanitise_utf8,
)
from feedlens.llm.words import split_lines, split_words, word_alphabet
from feedlens.operators.ranking import top_per_group
from feedlens.operators.skew import look_up
from feedlens.session import scratch

# Identifies a line and defines which lines are *earlier*. `line` packs the line number (high bits)
# with a digest of the whole text (low bits), which distinguishes different texts with the same ID.
_LINE_KEY = ["doc_id", "line"]
_DIGEST_BITS = 32

# One index entry per line and prefix token. `low` and `high` are the halves of the line's bitmap.
_LINE_FIELDS = {"doc_id": "i8", "line": "i8", "size": "i4", "low": "i8", "high": "i8"}
_ENTRY_DTYPE = np.dtype([*_LINE_FIELDS.items(), ("token", "i8"), ("position", "i4")])
_CANDIDATE_ENTRY_SCHEMA = (
    "doc_id long, line long, size int, low long, high long, token long, position int, "
    "block long, blocks long, candidate struct<doc_id: long, line: long>"
)

# Tokens sort by 8 bits of log frequency and then 40 bits of their hash.
_HASH_BITS = 40
_TOKEN_BITS = 48

_ENTRIES_PER_BUNDLE = 2**15
_PAIRS_PER_BATCH = 2**16

# A token is hot if more than this many of its lines have a candidate but no match yet.
_HOT_TOKEN_THRESHOLD = 16
# Initial sample size for a hot token's posting list, and the growth factor between passes.
_SAMPLE_GROWTH = 16


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds implied by a Jaccard threshold of `shared / total`, for NumPy arrays and columns."""

    shared: int
    total: int

    def is_enough(self, overlap, size, other_size):
        return overlap * (self.shared + self.total) >= (size + other_size) * self.shared

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size * (self.total - self.shared) // self.total + 1, size)

    def largest_match(self, size: np.ndarray) -> np.ndarray:
        return size * self.total // self.shared


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    block_size: int = 2048,
    counter_bits: int = 22,
) -> DataFrame:
    """Remove near-duplicate lines within and across documents.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_lines`, `removed_lines`
    and the other columns nested in `doc`.

    A line is removed if its Jaccard similarity with any earlier line, kept or not, is at least
    `threshold`. Lines are split on line feeds, numbered from 0, and ordered by `doc_id` and line
    number. Words are runs of letters and digits.

    The other parameters only affect performance. Long posting lists are split into blocks of about
    `block_size` lines. Word frequencies are estimated over all texts in `2**counter_bits` hashed
    counters, which should not be far fewer than the number of distinct words.

    Lines without words are kept. A null text stays null and has no lines. Rows with a null ID are
    excluded from comparison and keep all their lines. Duplicate rows are treated as one document
    and get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = select_id_and_text(docs).dropna().withColumn("digest", _digest(col("text")))
    with scratch(keep_last=True):
        kept = materialise(
            _group_lines_by_text(
                _find_lines_to_keep(texts, bounds, block_size, counter_bits)
            )
        )
    return _rebuild_documents(docs, kept)


def _find_lines_to_keep(
    texts: DataFrame, bounds: _JaccardBounds, block_size: int, bits: int
) -> DataFrame:
    lines = _build_token_sets(texts, _estimate_token_frequencies(texts, bits), bounds)
    distinct_sets = materialise(
        top_per_group(lines, ["set"], _LINE_KEY, 1, rank_as=None).drop("set"),
        large=True,
    )
    entries = materialise(
        _find_candidate_entries(
            distinct_sets,
            _estimate_block_counts(distinct_sets, block_size, bits),
            bounds,
        )
    )
    words = materialise(_get_line_word_hashes(texts, entries))

    earliest_candidates = (
        entries.dropna().groupBy(_LINE_KEY).agg(F.min("candidate").alias("candidate"))
    )
    duplicates = materialise(_verified(earliest_candidates, words, bounds))
    duplicates = _add_hot_token_matches(entries, duplicates, words, bounds)
    remaining_duplicates = _verified(
        _find_remaining_candidates(entries, duplicates, bounds), words, bounds
    )
    return distinct_sets.join(
        duplicates.unionByName(remaining_duplicates), _LINE_KEY, "left_anti"
    )


def _digest(text: Column) -> Column:
    return shiftrightunsigned(xxhash64(text), 64 - _DIGEST_BITS)


def _estimate_token_frequencies(texts: DataFrame, bits: int) -> np.ndarray:
    """Return log-scaled word counts, one byte per hashed counter."""

    def iter_word_slots(batches: Batches) -> Iterator[np.ndarray]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text"):
            yield arrays.slots(split_words(batch["text"], alphabet).hashes(), bits)

    return compute_log_counts(texts.select("text"), iter_word_slots, bits)


def _explode_lines(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", size=2**22):
        lines, counts = split_lines(batch["text"])
        doc_indices = arrays.parent_indices(counts)
        line_ids = (
            arrays.spans(0, counts) << _DIGEST_BITS
            | batch["digest"].to_numpy()[doc_indices]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "line": line_ids,
                "text": lines,
            }
        )


def _build_token_sets(
    texts: DataFrame, log_counts: np.ndarray, bounds: _JaccardBounds
) -> DataFrame:
    """Compute each line's `size`, `prefix`, bitmap (`low`, `high`) and set fingerprint (`set`)."""
    log_counts_bc = texts.sparkSession.sparkContext.broadcast(log_counts)
    bits = len(log_counts).bit_length() - 1

    def tokenise_lines(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(_explode_lines(batches), "text"):
            words = split_words(batch["text"], alphabet)
            hashes = words.hashes()
            # The line index is in the highest bits, so one sort orders the tokens of all lines.
            keys = arrays.parent_indices(words.counts) << (_TOKEN_BITS - _HASH_BITS)
            keys |= log_counts_bc.value[arrays.slots(hashes, bits)]
            keys = np.sort(
                keys << _HASH_BITS | hashes.view(np.int64) & (2**_HASH_BITS - 1)
            )
            keys = keys[arrays.is_run_start(keys)]
            offsets = np.searchsorted(keys, np.arange(len(batch) + 1) << _TOKEN_BITS)
            tokens = keys & (2**_TOKEN_BITS - 1)
            sizes = np.diff(offsets)
            bitmaps = np.zeros(2 * len(batch), np.int64)
            np.bitwise_xor.at(
                bitmaps, keys >> _TOKEN_BITS << 1 | keys >> 6 & 1, 1 << (keys & 63)
            )
            prefix_lengths = bounds.prefix_length(sizes)
            prefixes = tokens[arrays.spans(offsets[:-1], prefix_lengths)]
            yield {
                "doc_id": batch["doc_id"],
                "line": batch["line"],
                "size": sizes,
                "low": bitmaps[0::2],
                "high": bitmaps[1::2],
                "prefix": arrays.to_list_array(
                    prefixes, arrays.lengths_to_offsets(prefix_lengths)
                ),
                "set": arrays.segment_sums(arrays.mix64(tokens), offsets).view(
                    np.int64
                ),
            }

    schema = "doc_id long, line long, size int, low long, high long, prefix array<long>, set long"
    # Sets get a 128-bit fingerprint. Lines without words use their line key, so they never match.
    has_words = col("size") > 0
    fingerprint = struct(
        when(has_words, col("set")).otherwise(col("doc_id")),
        when(has_words, xxhash64("size", "low", "high", "prefix")).otherwise(
            col("line")
        ),
    )
    return map_batches(texts, tokenise_lines, schema).withColumn("set", fingerprint)


def _estimate_block_counts(
    token_sets: DataFrame, block_size: int, bits: int
) -> np.ndarray:
    """Return block counts that fit each posting list, indexed by the token's lowest `bits` bits."""
    slot = col("token") % 2**bits
    required_blocks = ceil(col("count") / block_size)
    token_counts = (
        token_sets.select(explode("prefix").alias("token")).groupBy("token").count()
    )
    oversized = (
        token_counts.filter(required_blocks > 1)
        .groupBy(slot)
        .agg(F.max(required_blocks))
        .toArrow()
    )
    slots, blocks = (column.to_numpy() for column in oversized.columns)
    block_counts = np.ones(2**bits, np.min_scalar_type(blocks.max(initial=1)))
    block_counts[slots] = blocks
    return block_counts


def _find_candidate_entries(
    token_sets: DataFrame, block_counts: np.ndarray, bounds: _JaccardBounds
) -> DataFrame:
    """Return the index entries that may match, each with the earliest `candidate` in its `block`.

    Entries are small and numerous, so they are shuffled in binary *bundles* of whole blocks. Bundle
    size is roughly independent of the corpus, and this is much cheaper than one row per entry.
    """
    block_counts_bc = token_sets.sparkSession.sparkContext.broadcast(block_counts)
    (entry_count,) = token_sets.agg(
        F.sum(col("size") * (1 - bounds.shared / bounds.total) + 1)
    ).first()
    bundle_count = int(entry_count or 0) // _ENTRIES_PER_BUNDLE + 1

    def assign_blocks(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's block, its token's block count, and a hash of token and block."""
        lookup = block_counts_bc.value
        blocks = lookup[entries["token"] & (len(lookup) - 1)].astype(np.int64)
        block = (
            arrays.slots(arrays.mix64(entries["doc_id"] ^ entries["line"]), 30) * blocks
            >> 30
        )
        return (
            block,
            blocks,
            arrays.mix64(entries["token"] ^ arrays.mix64(block).view(np.int64)),
        )

    def pack_bundles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            entries = _build_index_entries(batch)
            bundle_ids = assign_blocks(entries)[2] % bundle_count
            order = np.argsort(bundle_ids)
            starts = np.flatnonzero(arrays.is_run_start(bundle_ids[order]))
            packed = arrays.to_binary_array(
                entries.take(order), np.append(starts, len(order))
            )
            yield {"bundle": bundle_ids[order[starts]], "entries": packed}

    def find_bundle_candidates(bundle: pa.Table) -> pa.Table:
        entries, _ = arrays.from_binary_array(
            bundle["entries"].combine_chunks(), _ENTRY_DTYPE
        )
        block, blocks, block_keys = assign_blocks(entries)
        is_paired, earliest = _find_earliest_candidates(entries, block_keys, bounds)
        rows = np.flatnonzero(is_paired | (blocks > 1))
        line_keys = pa.record_batch(
            {name: entries[name] for name in _LINE_KEY}
        ).to_struct_array()
        candidates = line_keys.take(
            pa.array(earliest[rows], mask=earliest[rows] == rows)
        )
        extra_columns = {
            "block": block[rows],
            "blocks": blocks[rows],
            "candidate": candidates,
        }
        return pa.table(
            {name: entries[name][rows] for name in _ENTRY_DTYPE.names} | extra_columns
        )

    bundles = map_batches(token_sets, pack_bundles, "bundle long, entries binary")
    return bundles.groupBy("bundle").applyInArrow(
        find_bundle_candidates, _CANDIDATE_ENTRY_SCHEMA
    )


def _build_index_entries(token_sets: pa.RecordBatch) -> np.ndarray:
    lengths = token_sets["prefix"].value_lengths().to_numpy()
    entries = np.empty(lengths.sum(), _ENTRY_DTYPE)
    for name in _LINE_FIELDS:
        entries[name] = np.repeat(token_sets[name].to_numpy(), lengths)
    entries["token"], entries["position"] = token_sets[
        "prefix"
    ].flatten(), arrays.spans(0, lengths)
    return entries


def _find_earliest_candidates(
    entries: np.ndarray, blocks: np.ndarray, bounds: _JaccardBounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each entry is paired, and the index of the earliest of it and its candidates."""
    is_paired = np.zeros(len(entries), bool)
    earliest = np.arange(len(entries))
    for left, right in _iter_candidate_pairs(entries, blocks, bounds):
        is_paired[left] = is_paired[right] = True
        rows = np.flatnonzero(is_paired)
        sorted_rows = rows[np.lexsort((entries["line"][rows], entries["doc_id"][rows]))]
        rank = np.zeros(len(entries), np.int64)
        rank[sorted_rows] = np.arange(len(rows))
        min_rank = rank[earliest]
        np.minimum.at(min_rank, left, rank[right])
        np.minimum.at(min_rank, right, rank[left])
        earliest[rows] = sorted_rows[min_rank[rows]]
    return is_paired, earliest


def _iter_candidate_pairs(
    entries: np.ndarray, blocks: np.ndarray, bounds: _JaccardBounds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for entries that share a block and pass all filters."""
    block = np.unique(blocks, return_inverse=True)[1] << 32
    order = np.argsort(block | entries["size"])
    block = block[order]
    size, position, low, high = (
        entries[name][order].astype(np.int64)
        for name in ("size", "position", "low", "high")
    )
    # Positional filter: overlap is bounded by the tokens remaining from the first shared token on.
    remaining = size - position
    shorter = np.flatnonzero(bounds.is_enough(remaining, size, size))
    max_size = np.minimum(bounds.largest_match(size[shorter]), 2**32 - 1)
    pair_counts = (
        np.searchsorted(block | size, block[shorter] | max_size, "right") - shorter - 1
    )
    for chunk in arrays.slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(shorter[chunk], pair_counts[chunk])
        right = arrays.spans(shorter[chunk] + 1, pair_counts[chunk])
        mask = bounds.is_enough(
            np.minimum(remaining[left], remaining[right]), size[left], size[right]
        )
        left, right = left[mask], right[mask]
        # Bitmap filter: each differing bit implies at least one token found in only one line.
        hamming = sum(
            np.bitwise_count((x[left] ^ x[right]).view(np.uint64)) for x in (low, high)
        )
        mask = bounds.is_enough(
            (size[left] + size[right] - hamming) // 2, size[left], size[right]
        )
        yield order[left[mask]], order[right[mask]]


def _add_hot_token_matches(
    entries: DataFrame, duplicates: DataFrame, words: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Extend `duplicates` by probing increasingly large samples of each hot token's posting list.

    One early line just below the threshold can be a false-positive candidate for a whole cluster of
    similar lines. A sample of s lines leaves about 1/s of that cluster unmatched, so each pass
    costs a few pairs per line.
    """
    unmatched_counts = (
        entries.dropna()
        .join(duplicates, _LINE_KEY, "left_anti")
        .groupBy("token")
        .count()
    )
    hot_tokens = materialise(
        unmatched_counts.filter(col("count") > _HOT_TOKEN_THRESHOLD).select("token")
    )
    if hot_tokens.isEmpty():
        return duplicates
    hot_entries = materialise(entries.join(hot_tokens, "token", "left_semi"))
    line_keys = hot_entries.select(struct(*_LINE_KEY).alias("place"))
    words = materialise(words.join(line_keys, "place", "left_semi"))
    unmatched = materialise(
        hot_entries.dropna().join(duplicates, _LINE_KEY, "left_anti")
    )
    list_lengths = hot_entries.groupBy("token").agg(count("*").alias("length"))
    (max_length,) = list_lengths.agg(F.max("length")).first()

    uniform_hash = shiftrightunsigned(xxhash64(*_LINE_KEY), 11) / 2.0**53
    sample_size = _SAMPLE_GROWTH
    while sample_size < max_length:
        sample = look_up(hot_entries, list_lengths, ["token"]).filter(
            uniform_hash * col("length") < sample_size
        )
        candidates = sample.drop("block").join(
            unmatched.select("token", "block").distinct(), "token"
        )
        pairs = _probe_candidates(candidates, unmatched, bounds)
        matched = materialise(_verified(pairs, words, bounds).distinct())
        duplicates = duplicates.unionByName(matched)
        unmatched = unmatched.join(matched, _LINE_KEY, "left_anti")
        sample_size *= _SAMPLE_GROWTH
    return duplicates


def _find_remaining_candidates(
    entries: DataFrame, duplicates: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return all earlier candidates for unmatched lines, from every block of their posting lists."""
    eligible = entries.filter(col("candidate").isNotNull() | (col("blocks") > 1))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    probes = eligible.join(duplicates, _LINE_KEY, "left_anti").withColumn(
        "block", all_blocks
    )
    return _probe_candidates(entries, probes, bounds)


def _probe_candidates(
    entries: DataFrame, probes: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Pair each probe line with every earlier `candidate` in its block that passes the filters."""

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        size = col("size").cast("long")
        fields = [struct(*_LINE_KEY).alias("place"), size.alias("size"), "low", "high"]
        line = struct(*fields, (size - col("position")).alias("left"))
        return df.select("token", "block", line.alias(alias))

    probe, candidate = col("one"), col("other")
    hamming = sum(
        bit_count(probe[half].bitwiseXOR(candidate[half])) for half in ("low", "high")
    )
    max_overlap = least(
        probe.left, candidate.left, shiftright(probe.size + candidate.size - hamming, 1)
    )
    return (
        prepare_join_side(probes, "one")
        .join(prepare_join_side(entries, "other"), ["token", "block"])
        .filter(
            bounds.is_enough(max_overlap, probe.size, candidate.size)
            & (candidate.place < probe.place)
        )
        .select("one.place.*", candidate.place.alias("candidate"))
        .distinct()
    )


def _group_lines_by_text(lines: DataFrame) -> DataFrame:
    """Collect the sorted line `numbers` for each `doc_id` and `digest`."""
    digest = col("line").bitwiseAND(2**_DIGEST_BITS - 1).alias("digest")
    line_number = shiftright("line", _DIGEST_BITS).cast("int")
    return lines.groupBy("doc_id", digest).agg(
        sort_array(collect_set(line_number)).alias("numbers")
    )


def _get_line_word_hashes(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the key (`place`) and distinct 64-bit word hashes (`words`) of each given line."""

    def hash_words(batches: Batches) -> Iterator[Columns]:
        alphabet = word_alphabet()
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"], alphabet)
            hashes = arrays.to_list_array(words.hashes().view(np.int64), words.offsets)
            yield {"place": batch["place"], "words": hashes}

    def build_line_struct(line_number: Column) -> Column:
        line_id = shiftleft(line_number.cast("long"), _DIGEST_BITS) + col("digest")
        line_key = struct("doc_id", line_id.alias("line"))
        return struct(line_key.alias("place"), get("lines", line_number).alias("text"))

    selected_texts = texts.join(
        _group_lines_by_text(lines).hint("shuffle_hash"), ["doc_id", "digest"]
    )
    split_texts = selected_texts.withColumn("lines", split("text", "\n"))
    selected_lines = split_texts.select(inline(transform("numbers", build_line_struct)))
    schema = "place struct<doc_id: long, line: long>, words array<long>"
    return map_batches(selected_lines, hash_words, schema).withColumn(
        "words", array_distinct("words")
    )


def _verified(pairs: DataFrame, words: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return the lines whose exact similarity with their `candidate` meets the threshold."""
    with_words = pairs.select(struct(*_LINE_KEY).alias("place"), "candidate").join(
        words, "place"
    )
    joined = with_words.join(words.toDF("candidate", "other_words"), "candidate")
    word_sets = array_intersect("words", "other_words"), "words", "other_words"
    return joined.filter(
        bounds.is_enough(*(F.size(x).cast("long") for x in word_sets))
    ).select("place.*")


def _rebuild_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    other_columns = struct("*").dropFields("text").alias("doc")
    texts = docs.select(other_columns, col("doc_id").cast("long"), sanitise_utf8())
    lines = col("lines")
    numbers = col("numbers")
    empty_array = array().cast("array<int>")
    all_numbers = coalesce(sequence(lit(0), array_size(lines) - 1), empty_array)
    retained_numbers = when(col("doc_id").isNull(), all_numbers).otherwise(
        coalesce(numbers, empty_array)
    )
    deduplicated_text = array_join(
        transform(numbers, lambda number: get(lines, number)), "\n"
    )
    return (
        texts.withColumn("digest", _digest(col("text")))
        .join(kept.hint("shuffle_hash"), ["doc_id", "digest"], "left")
        # Without the explode, a downstream filter would make Spark re-split the text for each line.
        .withColumn("lines", explode(array(split("text", "\n"))))
        .withColumn("numbers", retained_numbers)
        .select(
            "doc",
            "doc_id",
            when(lines.isNotNull(), deduplicated_text).alias("text"),
            array_size(all_numbers).alias("n_lines"),
            array_except(all_numbers, numbers).alias("removed_lines"),
        )
    )
