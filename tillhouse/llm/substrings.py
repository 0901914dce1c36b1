"""Cut out passages that an earlier document already holds, finding them by difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences reach every residue. Wherever two copies of
a passage start, some step shorter than the period therefore puts both on cover positions. Hashing a short run of words
(an *anchor*) only at those positions is enough for any two equal windows to share an aligned anchor.

1. Anchors are hashed at cover positions, and those that occur more than once are kept.
2. Each kept anchor is extended left and right, to the windows that contain it. Equal windows meet by a 128-bit hash,
   and all but those of the earliest document are marked. Occurrences are never paired.
3. The marked windows of a document are joined into spans, which are cut from its text.

In both shuffles a task first settles the repeats among its own rows and sends them on under their document's id. A
passage that a third of the corpus holds thus reaches its hash's partition once per slice, not once per document.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    list_array,
    concat_ranges,
    run_starts,
    slices,
    encode_utf8,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.scratch import materialize

_SLICE_BYTES = 4 << 20
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_DOCUMENT_KEYS = ["doc_id", "variant"]
_MARKER_SCHEMA = "doc_id long, variant long, position long, settled boolean"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text string"


def difference_cover(period: int) -> tuple[int, ...]:
    """A smallest set of residues whose differences cover all residues, such as 0, 1 and 3 modulo 7."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _Words(NamedTuple):
    """The hashed words of some documents, end to end."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        each = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in encode_utf8(texts)
        ]
        return cls(
            np.concatenate([np.empty(0, np.uint64), *each]),
            np.fromiter(map(len, each), np.int64),
        )

    def run_hashes(
        self, row: np.ndarray, position: np.ndarray, length: int, seed: int
    ) -> np.ndarray:
        """Hash the ``length`` words from each position, as a sum with a different odd factor for each place."""
        start = (np.cumsum(self.counts) - self.counts)[row] + position
        total = np.zeros(len(row), np.uint64)
        for place in range(length):
            total += self.hashes[start + place] * np.uint64(
                xxh3_64_intdigest(b"%d" % place, seed) | 1
            )
        return total.view(np.int64)


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add ``variant``, which tells apart the texts under one id. For a unique id it is zero, which compresses away."""
    shared_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1"), "shared-ids"
    )
    variant = F.when(F.col("count").isNotNull(), F.xxhash64("text")).otherwise(0)
    return lookup_join(docs, shared_ids, "doc_id", nulls_match=True).select(
        "doc_id", variant.alias("variant"), "text"
    )


def _distinct_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the rows that hold no null, with a repeated row once in each."""
    for batch in slices((batch.drop_null() for batch in batches), "text", _SLICE_BYTES):
        keys = np.column_stack([batch[name].to_numpy() for name in _DOCUMENT_KEYS])
        yield batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _build_marker_batch(
    batch: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row) for name in _DOCUMENT_KEYS} | columns
    )


def _document_shuffle_keys(batch: pa.RecordBatch) -> np.ndarray:
    """For each document, the key under which its settled marks pass through a shuffle."""
    return batch["doc_id"].to_numpy() ^ batch["variant"].to_numpy()


def _positions_by_document(marks: DataFrame) -> DataFrame:
    return (
        marks.repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set("position").alias("positions"))
    )


def _find_shared_anchors(docs: DataFrame, window_words: int, period: int) -> DataFrame:
    """For each document, the positions of its anchors that occur elsewhere too."""
    covered = np.isin(np.arange(period), difference_cover(period))
    anchor_words = window_words - period + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _distinct_slices(batches):
            words = _Words.of(batch["text"])
            places = np.where(
                words.counts >= window_words, words.counts - anchor_words + 1, 0
            )
            row = np.repeat(np.arange(len(batch)), places)
            position = concat_ranges(np.zeros_like(places), places)
            row = row[covered[position % period]]
            position = position[covered[position % period]]
            hashes = words.run_hashes(row, position, anchor_words, seed=0)
            distinct, first, copies = np.unique(
                hashes, return_index=True, return_counts=True
            )
            key = _document_shuffle_keys(batch)[row]
            settled = np.ones(len(row), dtype=bool)
            key[first], settled[first] = distinct, copies > 1
            yield _build_marker_batch(
                batch, row, position=position, settled=settled, key=key
            )

    rows = docs.mapInArrow(anchors, f"{_MARKER_SCHEMA}, key long")
    shared = F.col("settled") | (F.count("*").over(Window.partitionBy("key")) > 1)
    return _positions_by_document(rows.withColumn("shared", shared).filter("shared"))


def _extend_anchors(
    batch: pa.RecordBatch, window_words: int, period: int
) -> pa.RecordBatch:
    """Hash each window that contains a shared anchor, and settle those that an earlier document of the slice holds."""
    words = _Words.of(batch["text"])
    anchors = batch["positions"]
    row = np.repeat(np.arange(len(batch)), words.counts)
    position = concat_ranges(np.zeros_like(words.counts), words.counts)
    anchor_row = np.repeat(np.arange(len(batch)), anchors.value_lengths())
    anchor = anchors.flatten().to_numpy()
    first_word = (np.cumsum(words.counts) - words.counts)[anchor_row]
    last_start = words.counts - window_words
    reached = np.zeros(len(row), dtype=bool)
    for start in (anchor - step for step in range(period)):
        reached[
            (first_word + start)[(start >= 0) & (start <= last_start[anchor_row])]
        ] = True
    row, position = row[reached], position[reached]
    doc_id = batch["doc_id"].to_numpy()[row]
    high, low = (words.run_hashes(row, position, window_words, seed) for seed in (1, 2))
    order = np.lexsort((doc_id, low, high))
    starts = run_starts(high[order], low[order])
    settled = np.empty(len(row), dtype=bool)
    settled[order] = doc_id[order] > doc_id[order][starts][np.cumsum(starts) - 1]
    high[settled], low[settled] = _document_shuffle_keys(batch)[row[settled]], 0
    return _build_marker_batch(
        batch, row, position=position, settled=settled, high=high, low=low
    )


def _find_repeated_windows(
    anchored: DataFrame, window_words: int, period: int
) -> DataFrame:
    """For each document, the positions of its windows that a document with a smaller id holds too."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _distinct_slices(batches):
            yield _extend_anchors(batch, window_words, period)

    rows = anchored.mapInArrow(windows, f"{_MARKER_SCHEMA}, high long, low long")
    repeated = F.col("settled") | (
        F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("high", "low"))
    )
    return _positions_by_document(
        rows.withColumn("repeated", repeated).filter("repeated")
    )


def _remove_windows(
    text: bytes, windows: np.ndarray, window_words: int
) -> tuple[int, np.ndarray, bytes]:
    """The number of words, the spans of words that the windows cover, and the text without those spans."""
    blank = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(blank[:-1] & ~blank[1:]), len(text))
    windows = np.sort(windows[windows + window_words < len(offsets)])
    if not len(windows):
        return len(offsets) - 1, np.empty((0, 2), np.int64), text
    gaps = np.diff(windows) > window_words
    spans = np.column_stack(
        [windows[np.append(True, gaps)], windows[np.append(gaps, True)] + window_words]
    )
    edges = [0, *offsets[spans.ravel()], len(text)]
    return (
        len(offsets) - 1,
        spans,
        b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, period: int = 7
) -> DataFrame:
    """Remove every word covered by a window of consecutive words that a document with a smaller doc_id holds too.

    Words are split at ASCII white space and compared as written; windows are judged on the input. For every row of
    ``docs`` (doc_id, text) the result has ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word positions
    from 0, end excluded) and the remaining ``text``, in which kept words keep the white space after them. A longer
    ``period`` hashes fewer but shorter anchors; it doesn't change the result.

    A null text has no words and stays null. A text shorter than a window is kept, as are repeats within a document.
    Texts of any length are read whole. Rows that share a doc_id are each judged on their own text and returned, and
    none removes from another. A row without doc_id is returned unchanged and removes nothing. Other columns are
    ignored; no rows give no rows.
    """
    if not 1 <= period <= window_words:
        raise ValueError(
            "the period must be between 1 and the number of words in a window"
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows = batch["positions"].fill_null([]).to_numpy(zero_copy_only=False)
            n_words, spans, texts = zip(
                *(
                    _remove_windows(*doc, window_words)
                    for doc in zip(encode_utf8(batch["text"]), windows)
                )
            )
            bounds = pa.StructArray.from_arrays(
                list(np.concatenate(spans).T), ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words),
                    "n_removed": [int(np.diff(each).sum()) for each in spans],
                    "spans": list_array([len(each) for each in spans], bounds),
                    "text": pa.array(
                        texts,
                        pa.string(),
                        mask=batch["text"].is_null().to_numpy(zero_copy_only=False),
                    ),
                }
            )

    docs = _with_variants(docs.select(F.col("doc_id").cast("long"), "text"))
    anchors = materialize(
        _find_shared_anchors(docs, window_words, period), "shared-anchors"
    )
    # Both joins keep all documents, so that they read one and the same shuffle of the texts.
    repeated = _find_repeated_windows(
        docs.join(anchors, _DOCUMENT_KEYS, "left"), window_words, period
    )
    return docs.join(repeated, _DOCUMENT_KEYS, "left").mapInArrow(cut, _RESULT_SCHEMA)
