"""Nearest-centroid language identification, with several centroids per language and outlier rejection.

Each text is represented as an L2-normalized TF-IDF vector of character 1- to 3-grams. Spherical k-means fits a few
centroids per language to cover its different registers. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if it scores far below labelled texts of the same language and length.

Document frequencies and rejection thresholds are computed from all labelled texts. Only the centroids are fitted on a
sample, of at most ``sample_per_language`` distinct texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array, map_column, run_starts, share, slices
from tillhouse.operators.ranking import top_k_per_group

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
UNDETERMINED = "und"
# A centroid takes 256 KB, so the broadcast model stays within 256 MB.
MAX_CENTROIDS = 1024
# Small slices keep the n-gram arrays in the CPU cache and row indices within 16 bits.
_SLICE_BYTES = 1 << 17
_KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(2654435761)


class _Vectors(NamedTuple):
    """A batch of sparse vectors: the feature count of each vector, plus flattened feature indices and weights."""

    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def counted(cls, texts: pa.Array) -> "_Vectors":
        """Count hashed n-grams per text, after lowercasing and collapsing each run of non-letters to one separator."""
        lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
        code_points = np.frombuffer(
            "".join(f" {text} " for text in lowercased).encode("utf-32-le"), np.uint32
        )
        row_ids = np.repeat(
            np.arange(len(lowercased), dtype=np.uint32),
            [len(text) + 2 for text in lowercased],
        )
        is_letter = np.char.isalpha(
            np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
        )[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1) | run_starts(row_ids)
        code_points = (code_points * is_letter)[keep_mask]
        row_ids = row_ids[keep_mask] << FEATURE_BITS
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[offset:] + 1
            ) * _HASH_MULTIPLIER
            is_valid = (
                row_ids[offset:] == row_ids[: len(hashes)]
                if offset
                else code_points > 0
            )
            keys.append((row_ids[offset:] | hashes >> 32 - FEATURE_BITS)[is_valid])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(
            np.bincount(keys >> FEATURE_BITS, minlength=len(texts)),
            (keys % FEATURES).astype(np.int64),
            counts,
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature values within each vector."""
        totals = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return totals

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF vectors. Sublinear TF scaling keeps repeated words from dominating."""
        weights = (1 + np.log(self.weights)) * idf[self.features]
        return self._replace(
            weights=weights / np.repeat(np.sqrt(self.sums(weights**2)), self.sizes)
        )

    def nearest(self, centroids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and cosine similarity. Ties go to the first centroid."""
        best_index = np.zeros(len(self.sizes), np.int64)
        best_similarity = np.zeros(len(self.sizes))
        for index, centroid in enumerate(centroids):
            similarity = self.sums(self.weights * centroid[self.features])
            best_index[similarity > best_similarity] = index
            best_similarity = np.maximum(best_similarity, similarity)
        return best_index, np.minimum(best_similarity, 1.0)

    def centroid(self, member_mask: np.ndarray) -> np.ndarray:
        """Return the L2-normalized mean of the vectors selected by ``member_mask``."""
        total = np.bincount(
            self.features, self.weights * np.repeat(member_mask, self.sizes), FEATURES
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids and their languages. ``floors[language][n]`` is the rejection threshold for length class n."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: dict[str, list[float]]

    def judge(self, texts: pa.Array) -> list:
        """Return each text's language, similarity, length class (feature count's bit length) and rejection flag."""
        vectors = _Vectors.counted(texts).weighted(self.idf)
        centroid_indices, scores = vectors.nearest(self.centroids)
        length_classes = [
            size.bit_length() if self.languages else 0
            for size in vectors.sizes.tolist()
        ]
        languages = [
            self.languages[index] if n else UNDETERMINED
            for index, n in zip(centroid_indices, length_classes)
        ]
        thresholds = [
            self.floors[lang][n] if lang in self.floors else 0
            for lang, n in zip(languages, length_classes)
        ]
        return [languages, scores, length_classes, scores <= thresholds]


def _inverse_document_frequency(labelled_docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(FEATURES, np.int64)
        for batch in slices(batches, "text", _SLICE_BYTES):
            doc_freq += np.bincount(
                _Vectors.counted(batch["text"]).features, minlength=FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "holders": doc_freq[doc_freq > 0]}
        )

    counts = (
        labelled_docs.select("text")
        .mapInArrow(count_doc_frequencies, "feature long, holders long")
        .groupBy("feature")
        .sum("holders")
    )
    features, doc_freq = (column.to_numpy() for column in counts.toArrow().columns)
    # Smooth the IDF so features in under 1% of texts get similar weights, or a serial number would outweigh a page of prose.
    return 1 - np.log(
        0.99 * np.bincount(features, doc_freq, FEATURES) / max(num_docs, 1) + 0.01
    )


def _cluster(sample: pa.Table, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample. Empty clusters are dropped."""
    sample = sample.sort_by("draw")
    features, weights = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "weights")
    )
    vectors = _Vectors(
        pc.list_value_length(sample["features"]).to_numpy(), features, weights
    )
    assignments = np.arange(len(sample)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        centroids = [
            vectors.centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
        assignments = vectors.nearest(centroids)[0]
    return pa.table({"lang": sample["lang"][: len(centroids)], "centroid": centroids})


def _fit_centroids(
    labelled_docs: DataFrame,
    lang_counts: DataFrame,
    idf: np.ndarray,
    num_clusters: int,
    sample_size: int,
) -> pa.Table:
    """Fit centroids per language, sampling by text hash so that duplicates, ids and partitioning have no effect."""

    def vectorize(texts: pa.Array) -> list:
        vectors = _Vectors.counted(texts).weighted(idf)
        return [
            list_array(vectors.sizes, vectors.features),
            list_array(vectors.sizes, vectors.weights),
        ]

    hashed_docs = labelled_docs.withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    ).join(F.broadcast(lang_counts), "lang")
    candidates = (
        hashed_docs.filter(F.col("draw") <= 2 * sample_size / F.col("distinct"))
        .select("lang", "draw", "text")
        .distinct()
    )
    sample = top_k_per_group(candidates, ["lang"], ["draw"], sample_size, "place")
    schema = "features array<long>, weights array<double>"
    vectors = map_column(
        sample, F.col("text"), vectorize, schema, keep=["lang", "draw"]
    )
    by_language = vectors.filter(F.size("features") > 0).groupBy("lang")
    centroids = by_language.applyInArrow(
        lambda group: _cluster(group, num_clusters),
        "lang string, centroid array<float>",
    )
    return centroids.toArrow().sort_by("lang")


def _score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str]
) -> DataFrame:
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, length_class int, rejected boolean"
    return map_column(
        docs,
        F.col("text"),
        lambda texts: broadcast_model.value.judge(texts),
        schema,
        keep,
    )


def _fit_thresholds(
    labelled_docs: DataFrame, model: LanguageModel, margin: float
) -> dict[str, list[float]]:
    """Return ``margin`` times the first-percentile score of correct predictions, per language and length class."""
    correct_predictions = _score_documents(labelled_docs, model, ["lang"]).filter(
        "lang = lang_pred"
    )
    histogram = correct_predictions.groupBy(
        "lang", "length_class", F.round("score", 3).alias("score")
    ).count()
    window = Window.partitionBy("lang", "length_class")
    cumulative_fraction = F.sum("count").over(window.orderBy("score")) / F.sum(
        "count"
    ).over(window)
    trimmed_histogram = histogram.withColumn("share", cumulative_fraction).filter(
        "share >= 0.01"
    )
    p1_scores = {
        (lang, n): score
        for lang, n, score in trimmed_histogram.groupBy("lang", "length_class")
        .min("score")
        .collect()
    }

    def get_threshold(language: str, length_class: int) -> float:
        """Use the nearest length class with labelled texts. Halving the feature count divides the similarity by √2."""
        observed_classes = [
            n for n in range(FEATURE_BITS + 2) if (language, n) in p1_scores
        ]
        nearest_class = min(
            observed_classes, key=lambda n: abs(n - length_class), default=length_class
        )
        return (
            margin
            * p1_scores.get((language, nearest_class), 0)
            * min(2 ** ((length_class - nearest_class) / 2), 1)
        )

    return {
        lang: [get_threshold(lang, n) for n in range(FEATURE_BITS + 2)]
        for lang in set(model.languages)
    }


def fit_language_model(
    labelled_docs: DataFrame,
    num_clusters: int = 4,
    sample_per_language: int = 1000,
    margin: float = 0.5,
) -> LanguageModel:
    """Fit a model on the rows of ``labelled_docs`` with non-null ``text`` and ``lang``. Other columns are ignored.

    A larger ``margin`` rejects more texts: at 1, about 1% of the labelled texts. Without labelled rows the model has no
    languages. Since the model is broadcast, requesting more than ``MAX_CENTROIDS`` centroids in total raises ValueError.
    """
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    counts_df = labelled_docs.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text").alias("distinct")
    )
    lang_counts = counts_df.limit(MAX_CENTROIDS + 1).toArrow()
    if len(lang_counts) * num_clusters > MAX_CENTROIDS:
        raise ValueError(
            f"these languages need over {MAX_CENTROIDS} centroids; ask for fewer clusters per language"
        )
    idf = _inverse_document_frequency(labelled_docs, sum(lang_counts[1].to_pylist()))
    centroid_table = _fit_centroids(
        labelled_docs,
        labelled_docs.sparkSession.createDataFrame(lang_counts),
        idf,
        num_clusters,
        sample_per_language,
    )
    centroids = (
        pc.list_flatten(centroid_table["centroid"]).to_numpy().reshape(-1, FEATURES)
    )
    model = LanguageModel(idf, centroids, centroid_table["lang"].to_pylist(), floors={})
    return replace(model, floors=_fit_thresholds(labelled_docs, model, margin))


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns with ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` per row.

    Predictions use only ``text``, which is never truncated. A rejected text still reports its nearest language, and
    ties go to the language that sorts first. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected; the same applies to every text if the model has no languages. Duplicate rows and null ids are preserved.
    An output column replaces a ``keep`` column of the same name. Empty input returns an empty DataFrame. No shuffle is
    required.
    """
    return _score_documents(docs, model, keep).drop("length_class")
