"""Find benchmark passages in documents with the Wu-Manber multi-pattern search.

Documents and benchmark items are normalized so that every word is delimited by single spaces. A window of item words
is then a plain byte string. The search slides a frame over the text and inspects only its last block of bytes: a shift
table gives the distance the frame can advance without missing a match. When the shift is zero, the suffix hash selects
a bucket of candidate patterns, which are compared with the text directly.

The search doesn't shuffle document text. The benchmark is broadcast in size-bounded parts, with one scan per part.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_column, share, encode_utf8
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import running_total
from tillhouse.plans.scratch import materialize

# Digits, letters and all non-ASCII bytes are word characters; A-Z is lowercased.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_FRAME_LENGTH = 63
_LANE_BYTES = 256
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SPANS_TYPE = "array<struct<start long, end long>>"


class _TextBuffer:
    """Normalized texts concatenated into one buffer, each terminated by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = np.frombuffer(
            b"".join(
                b" %b \n" % text.translate(_NORMALIZATION_TABLE) for text in texts
            ),
            np.uint8,
        )
        is_repeated_space = np.append(
            False, (normalized[1:] == 32) & (normalized[:-1] == 32)
        )
        normalized = normalized[~is_repeated_space[: len(normalized)]]
        self.data = normalized.tobytes() + bytes(8)
        self.spaces = np.flatnonzero(normalized == 32)
        self.first_space = np.append(
            0, np.searchsorted(self.spaces, np.flatnonzero(normalized == 10))
        )

    def windows(self, window_words: int) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start byte, end byte) for each text's distinct windows, including surrounding spaces."""
        for text_index, spaces in enumerate(
            np.split(self.spaces, self.first_space[1:-1])
        ):
            if len(spaces) > 1:
                bounds = zip(
                    spaces.tolist(),
                    (spaces[min(window_words, len(spaces) - 1) :] + 1).tolist(),
                )
                yield from {
                    self.data[start:end]: (text_index, start, end)
                    for start, end in bounds
                }.values()


class _WuManber:
    """Shift table and hash buckets for patterns of similar length, given as (item, start, end) ranges of ``data``."""

    def __init__(self, data: bytes, patterns: np.ndarray):
        starts = patterns[:, 1]
        self.data = data
        self.frame = min(int((patterns[:, 2] - starts).min()), _MAX_FRAME_LENGTH)
        self.block = min(self.frame // 2 + 2, 8)
        self.bits = min((16 * self.frame * len(patterns)).bit_length(), 25)
        self.shifts = np.full(1 << self.bits, self.frame - self.block + 1, np.uint8)
        for offset in range(self.frame - self.block + 1):
            self.shifts[self._hash(data, starts + offset)] = (
                self.frame - self.block - offset
            )
        buckets = self._bucket(data, starts)
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.patterns = patterns[order]

    def _hash(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[offsets] & np.uint64(
            256**self.block - 1
        )
        return (blocks * _GOLDEN_RATIO >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Build bucket keys from each frame's suffix and prefix hashes, since many patterns share a suffix."""
        return self._hash(
            data, offsets + self.frame - self.block
        ) << self.bits | self._hash(data, offsets)

    def stops(self, text: bytes) -> np.ndarray:
        """Return candidate match offsets, where the shift is zero. The scan is vectorized across lanes of the text."""
        scan_end = max(len(text) - 7 - self.frame, 0)
        offsets = np.arange(0, scan_end, _LANE_BYTES)
        lane_ends = np.minimum(offsets + _LANE_BYTES, scan_end)
        candidates = [offsets[:0]]
        while len(offsets):
            shift = self.shifts[self._hash(text, offsets + self.frame - self.block)]
            candidates.append(offsets[shift == 0])
            offsets = offsets + np.maximum(shift, 1)
            offsets, lane_ends = (
                offsets[offsets < lane_ends],
                lane_ends[offsets < lane_ends],
            )
        return np.concatenate(candidates)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (start byte, end byte of the longest match, all matching items) for each offset with a match."""
        candidates = self.stops(text)
        bucket_starts, bucket_ends = (
            np.searchsorted(self.buckets, self._bucket(text, candidates), side)
            for side in ("left", "right")
        )
        for offset, bucket_start, bucket_end in np.column_stack(
            [candidates, bucket_starts, bucket_ends]
        )[bucket_starts < bucket_ends].tolist():
            bucket = self.patterns[bucket_start:bucket_end].tolist()
            matches = [
                (end - start, item)
                for item, start, end in bucket
                if text.startswith(self.data[start:end], offset)
            ]
            if matches:
                yield offset, offset + max(matches)[0], [item for _, item in matches]


class _WindowMatcher:
    """Matches benchmark item windows in texts. Short windows get separate tables so they don't limit every shift."""

    def __init__(self, items: pa.Table, window_words: int):
        buffer = _TextBuffer(encode_utf8(items["text"]))
        patterns = np.fromiter(buffer.windows(window_words), np.dtype((np.int32, 3)))
        length_classes = np.log2(
            np.minimum(patterns[:, 2] - patterns[:, 1], _MAX_FRAME_LENGTH)
        ).astype(int)
        self.item_ids = items["item_id"].to_pylist()
        self.tables = [
            _WuManber(buffer.data, patterns[length_classes == n])
            for n in np.unique(length_classes)
        ]

    def search(self, texts: pa.Array) -> list:
        """Return each text's word count, matched word spans and matched item ids."""
        buffer = _TextBuffer(encode_utf8(texts))
        matched_items = [set() for _ in range(len(texts))]
        is_matched = np.zeros(len(buffer.spaces), dtype=bool)
        spans = [[] for _ in matched_items]
        for table in self.tables:
            for start, end, item_indices in table.occurrences(buffer.data):
                start_word, end_word = buffer.spaces.searchsorted((start, end - 1))
                is_matched[start_word:end_word] = True
                matched_items[
                    buffer.first_space.searchsorted(start_word, "right") - 1
                ].update(item_indices)
        for span in np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2):
            text_index = buffer.first_space.searchsorted(span[0], "right") - 1
            spans[text_index].append(
                tuple((span - buffer.first_space[text_index]).tolist())
            )
        return [
            np.diff(buffer.first_space) - 1,
            spans,
            [[self.item_ids[item] for item in items] for items in matched_items],
        ]


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more parts. A part may exceed ``part_bytes`` by less than one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    items_with_size = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    )
    partitioned_items = running_total(
        items_with_size, [], ["item_id", "text"], F.col("bytes"), "end"
    )
    partitioned_items = partitioned_items.select(
        "item_id", "text", F.floor(F.col("end") / part_bytes).alias("part")
    )
    for part in partitioned_items.agg(F.collect_set("part")).first()[0] or [0]:
        yield partitioned_items.filter(F.col("part") == part).toArrow()


def _scan(docs: DataFrame, items: pa.Table, window_words: int) -> DataFrame:
    broadcast_matcher = share(docs.sparkSession, _WindowMatcher(items, window_words))
    schema = f"n_words long, spans {_SPANS_TYPE}, items array<string>"
    matches = map_column(
        docs,
        F.col("text"),
        lambda texts: broadcast_matcher.value.search(texts),
        schema,
        keep=_DOCUMENT_KEYS,
    )
    materialized_matches = materialize(matches, "benchmark-hits")
    broadcast_matcher.destroy()
    return materialized_matches


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Sorting dominates the cost.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """
    starts, ends = (F.sort_array(spans[field]) for field in ("start", "end"))
    boundaries = F.arrays_zip(
        starts, F.array_prepend(ends, F.lit(None).cast("long"))
    ).cast(_SPANS_TYPE)
    gaps = F.filter(
        boundaries,
        lambda boundary: ~(boundary["start"] <= boundary["end"]).eqNullSafe(True),
    )
    return F.arrays_zip(
        F.array_compact(gaps["start"]), F.array_compact(gaps["end"])
    ).cast(_SPANS_TYPE)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Report which words in ``docs`` (doc_id, text) match a window of an item in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. Each document gets ``n_words``, ``n_hit``, the matched ``spans`` (zero-based word
    positions, end exclusive), the ids of the matched ``items`` as sorted strings, and ``contaminated``, which is true
    if at least one word and at least ``threshold_pct`` percent of the words match. ``part_bytes`` limits how much
    benchmark text is broadcast at once and doesn't affect the result.

    In both tables, null and blank texts have no words, and texts are never truncated. Duplicate items count once; an
    item with a null id still matches but isn't listed. Texts with a shared or null doc_id are evaluated independently
    and distinguished by ``text_hash`` (XXH64); duplicate rows are reported once. Other columns are ignored. An empty
    benchmark matches nothing, and empty ``docs`` returns an empty DataFrame.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    scans = [
        _scan(docs, items, window_words) for items in _parts(benchmark, part_bytes)
    ]
    by_document = reduce(lambda acc, scan: acc.union(scan), scans).groupBy(
        *_DOCUMENT_KEYS
    )
    report = by_document.agg(
        F.max("n_words").alias("n_words"),
        _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.sort_array(
            F.array_compact(F.array_distinct(F.flatten(F.collect_set("items"))))
        ).alias("items"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_pct * F.col("n_words")
    )
    return report.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns and duplicates in the rest."""
    report = find_contamination(docs, benchmark, window_words, threshold_pct)
    contaminated_keys = materialize(
        report.filter("contaminated").select(*_DOCUMENT_KEYS), "contaminated"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return lookup_join(
        keyed_docs, contaminated_keys, _DOCUMENT_KEYS, "left_anti", nulls_match=True
    ).select("row.*")
