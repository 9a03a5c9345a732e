"""Language identification with a nearest-centroid classifier over TF-IDF character n-grams."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema, broadcast_object, map_text_batches
from millrace.llm.words import lengths_to_offsets
from millrace.sources.workspace import materialize

UNDETERMINED = "und"

# N-grams of length 1 to MAX_NGRAM_LENGTH are hashed into 2**FEATURE_BITS features.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16

# Caps the broadcast centroids at 256 MB. Fitting raises an error if it could exceed this limit.
MAX_CENTROIDS = 1_024

_NUM_FEATURES = 2**FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 25
_MIN_CLUSTER_SIZE = 10

# A cluster's outlier threshold (``edge``) is this quantile of its members' cosine similarities.
_OUTLIER_FRACTION = 0.01

_VECTOR_SCHEMA = "lang string, rank bigint, features array<int>, weights array<double>"
_CLUSTER_SCHEMA = (
    "lang string, cluster int, size bigint, edge double, centroid array<float>"
)


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row ``i``'s features and weights start at ``offsets[i]``."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                self.sums(self.weights * centroid.take(self.features))
                for centroid in centroids
            ]
        )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the character n-grams within each text's words, including the word boundaries.

    A word is a lowercased run of letters and combining marks. Texts without letters have no words.
    """
    texts = pc.utf8_lower(texts.fill_null(""))
    joined = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    lengths = pc.utf8_length(texts).to_numpy() + 2
    char_classes = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        char_classes[code_point] = {"L": 2, "M": 1}.get(
            unicodedata.category(chr(code_point))[0], 0
        )
    char_classes = char_classes.take(code_points)
    has_letter = (
        np.maximum.reduceat(char_classes, lengths_to_offsets(lengths)[:-1]) == 2
    )
    in_word = (char_classes > 0) & np.repeat(has_letter, lengths)
    symbols = code_points.astype(np.uint32) * in_word + np.uint32(1)

    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    row_keys, hashes, keys = (
        np.repeat(base_keys[:-1], lengths),
        np.zeros(len(code_points) + 1, np.uint32),
        [],
    )
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[n - 1 :]) * _HASH_MULTIPLIER
        masks = [in_word[shift : shift + len(hashes)] for shift in range(n)]
        is_valid = np.all(masks[1:-1], axis=0) if n > 2 else np.any(masks, axis=0)
        keys.append((row_keys[: len(hashes)] | hashes >> 32 - FEATURE_BITS)[is_valid])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return _SparseVectors(
        np.searchsorted(keys, base_keys), (keys % _NUM_FEATURES).astype(np.intp), counts
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.weights)) * idf.take(counts.features)
    norms = np.sqrt(counts.sums(weights * weights))
    return counts._replace(weights=weights / np.repeat(norms, np.diff(counts.offsets)))


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spherical_k_means(
    vectors: _SparseVectors, max_clusters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit centroids and each row's cluster and cosine. Undersized clusters are dropped."""
    lengths = np.diff(vectors.offsets)
    clusters = np.arange(len(lengths)) % max(
        1, min(max_clusters, len(lengths) // _MIN_CLUSTER_SIZE)
    )
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(clusters)
        flat_indices = np.repeat(clusters, lengths) * _NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.weights, len(sizes) * _NUM_FEATURES
        ).reshape(len(sizes), -1)
        centroids = _l2_normalise(sums[sizes >= min(_MIN_CLUSTER_SIZE, sizes.max())])
        cosines = vectors.cosines(centroids)
        clusters, prev_clusters = cosines.argmax(axis=0), clusters
        if np.array_equal(clusters, prev_clusters):
            break
    return centroids, clusters, cosines.max(axis=0)


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted classifier: IDF weights, and centroids with their language and outlier threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    edges: np.ndarray

    def _nearest(self, texts: pa.Array) -> list[np.ndarray]:
        vectors = _tfidf_vectors(texts, self.idf)
        cosines = vectors.cosines(self.centroids)
        has_letter = np.diff(vectors.offsets) > 0
        best = cosines.argmax(axis=0)
        nearest = np.where(has_letter, self.languages[best], UNDETERMINED)
        return [nearest, cosines.max(axis=0).clip(0, 1), self.edges[best]]

    def classify(self, docs: DataFrame, tolerance: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``nearest`` language, ``score``, ``rejected`` and ``lang``.

        The score is the cosine similarity between the full ``text`` and the nearest centroid. A
        text is rejected if its score is at most ``1 - tolerance`` times the cluster's outlier
        threshold. ``lang`` is "und" for rejected texts and the nearest language otherwise.

        Null texts and texts without letters get "und" with score 0, as does every text if there was
        no usable training data. Ties resolve to the first language in sorted order. Only the text
        is used, so ids may be null or duplicated and other columns are ignored. Each text is
        processed by a single task, in memory linear in its length. Empty input gives empty output.
        """
        broadcast_model = broadcast_object(docs.sparkSession, self)
        scored = map_text_batches(
            docs.selectExpr("bigint(doc_id) doc_id", "string(text) text"),
            lambda ids, texts: [ids, *broadcast_model.value._nearest(texts)],
            "doc_id bigint, nearest string, score double, edge double",
        )
        rejected = F.col("score") <= F.col("edge") * (1 - tolerance)
        lang = F.when(rejected, UNDETERMINED).otherwise(F.col("nearest"))
        return scored.withColumns({"rejected": rejected, "lang": lang}).drop("edge")


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batch: pa.Array) -> list[np.ndarray]:
        counts = np.bincount(_count_ngrams(batch).features)
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_text_batches(
        texts, count_doc_freqs, "feature bigint, texts bigint"
    )
    features, counts = partial_counts.groupBy("feature").sum("texts").toArrow().columns
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), _NUM_FEATURES)
    return 1 + np.log((1 + n_texts) / (1 + doc_freqs))


def _cluster_by_language(
    sample: DataFrame, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Cluster each language's sample independently, within a single task."""
    schema = ddl_to_arrow_schema(_CLUSTER_SCHEMA)

    def vectorise(langs: pa.Array, ranks: pa.Array, texts: pa.Array) -> list:
        offsets, *arrays = _tfidf_vectors(texts, idf)
        return [
            langs,
            ranks,
            *[pa.ListArray.from_arrays(offsets, array) for array in arrays],
        ]

    def fit_clusters(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        offsets = lengths_to_offsets(pc.list_value_length(rows["features"]).to_numpy())
        arrays = [
            pc.list_flatten(rows[name]).to_numpy() for name in ("features", "weights")
        ]
        centroids, clusters, cosines = _spherical_k_means(
            _SparseVectors(offsets, *arrays), max_clusters
        )
        cluster_ids, sizes = np.unique(clusters, return_counts=True)
        thresholds = [
            np.quantile(cosines[clusters == cluster_id], _OUTLIER_FRACTION)
            for cluster_id in cluster_ids
        ]
        langs = rows["lang"][: len(cluster_ids)]
        return pa.table(
            [langs, cluster_ids, sizes, thresholds, centroids[cluster_ids].tolist()],
            schema=schema,
        )

    vectors = map_text_batches(sample, vectorise, _VECTOR_SCHEMA).filter(
        "size(features) > 0"
    )
    cluster_table = (
        vectors.groupBy("lang").applyInArrow(fit_clusters, _CLUSTER_SCHEMA).toArrow()
    )
    return cluster_table.sort_by([("lang", "ascending"), ("cluster", "ascending")])


def _inlier_cluster_mask(
    centroids: np.ndarray, languages: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Flag each language's largest cluster, plus clusters closest to their own language's mean.

    The remaining clusters consist of mislabelled texts and would misclassify other languages.
    """
    unique_langs, lang_indices = np.unique(languages, return_inverse=True)
    sizes_by_lang = sizes * (lang_indices == np.arange(len(unique_langs))[:, None])
    is_inlier = (_l2_normalise(sizes_by_lang @ centroids) @ centroids.T).argmax(
        axis=0
    ) == lang_indices
    is_inlier[sizes_by_lang.argmax(axis=1)] = True
    return is_inlier


def _smallest_ranks_per_language(
    ranks: DataFrame, lang_counts: DataFrame, sample_size: int
) -> DataFrame:
    """Return the `sample_size` smallest ranks for each language.

    Ranks are uniformly distributed hashes, so the cutoff can be estimated from their count. After
    pre-filtering, each window partition holds only about twice the rows needed, regardless of skew.
    """
    quantile = F.col("rank") / 2.0**64 + 0.5
    is_candidate = quantile * F.col("distinct") < 2 * sample_size + 50
    candidates = ranks.join(F.broadcast(lang_counts), "lang").filter(is_candidate)
    row_number = (
        F.row_number().over(Window.partitionBy("lang").orderBy("rank")).alias("place")
    )
    return candidates.select("lang", "rank", row_number).filter(
        F.col("place") <= sample_size
    )


def fit_language_classifier(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1_000,
) -> LanguageCentroids:
    """Fit a classifier on rows with a non-null ``lang`` and a ``text`` that contains a letter.

    Document frequencies use all such rows. Each language's centroids are fitted on a sample of at
    most `sample_per_language` distinct texts, chosen by smallest hash.
    """
    valid_rows = labelled.selectExpr(
        "string(lang) lang", "xxhash64(text) rank", "string(text) text"
    )
    valid_rows = valid_rows.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    ranks = materialize(valid_rows.groupBy("lang", "rank").count())
    sizes = ranks.groupBy("lang").agg(
        F.count("*").alias("distinct"), F.sum("count").alias("texts")
    )
    sizes = sizes.limit(MAX_CENTROIDS + 1).toArrow()
    if len(sizes) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{len(sizes)} languages would need more than {MAX_CENTROIDS} centroids"
        )
    idf = _compute_idf(valid_rows.select("text"), sum(sizes["texts"].to_pylist()))

    sample_keys = _smallest_ranks_per_language(
        ranks, labelled.sparkSession.createDataFrame(sizes), sample_per_language
    )
    sample = valid_rows.join(
        F.broadcast(sample_keys), ["lang", "rank"], "left_semi"
    ).distinct()
    cluster_table = _cluster_by_language(sample, idf, centroids_per_language)
    if not cluster_table:
        zero_centroid = np.zeros((1, _NUM_FEATURES))
        return LanguageCentroids(
            idf, zero_centroid, np.array([UNDETERMINED]), np.ones(1)
        )
    centroids = (
        pc.list_flatten(cluster_table["centroid"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    languages, sizes, thresholds = [
        cluster_table[name].to_numpy() for name in ("lang", "size", "edge")
    ]
    is_inlier = _inlier_cluster_mask(centroids, languages, sizes)
    return LanguageCentroids(
        idf, centroids[is_inlier], languages[is_inlier], thresholds[is_inlier]
    )
