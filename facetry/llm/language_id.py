"""Identify a text's language with a nearest-centroid classifier.

Each text is a normalised TF-IDF vector of character n-grams. Spherical k-means fits several
centroids per language, so that one label can cover several scripts or styles. A text is rejected if
its similarity to the nearest centroid is far below the mean for that language and text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.errors import ConfigError
from facetry.frames import literal_frame, alias_columns
from facetry.functions.text import column
from facetry.llm.arrays import sizes_to_offsets
from facetry.llm.batches import annotate, split_into_batches
from facetry.llm.columns import text_or_empty
from facetry.llm.ngrams import NUM_FEATURES, NGramCounts

UNDETERMINED = "und"

# Limits the size of the model sent to every task: each centroid takes 256 KiB.
MAX_CENTROIDS = 1024

_STEPS_PER_DOUBLING = 4
_TEXTS_PER_CENTROID = 25
_CLUSTERING_STEPS = 10
_NUM_LENGTH_BANDS = 33


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has one unit-norm column per cluster; ``owners`` holds their language indices.

    ``typical`` is the mean cosine per language and length band (bit length of the letter count).
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    typical: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, cosine similarity and length band."""
        counts = NGramCounts(texts)
        cosines = np.array(
            [
                weights @ self.centroids.take(features, 0)
                for features, weights in counts.vectors(self.idf)
            ]
        )
        scores = cosines.max(axis=1).clip(0, 1).astype(np.float64)
        return self.owners[cosines.argmax(axis=1)], scores, np.frexp(counts.letters)[1]


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on the rows with a non-null label and at least one letter in the text.

    The IDF and mean cosines use all of those rows. A language's centroids are fitted to at most
    ``sample_per_language`` distinct, untruncated texts, chosen by smallest hash. If no rows
    qualify, the model predicts only ``und`` and rejects no text that contains a letter.
    """
    labelled_df = docs.select(
        *alias_columns(
            label=column(label_column).cast("string"), text=text_or_empty(text_column)
        )
    ).filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    sample_df = _sample_per_language(
        labelled_df, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _inverse_document_frequencies(labelled_df)
    vectors_df = annotate(
        sample_df,
        F.col("text"),
        partial(_build_tfidf_vectors, idf=idf),
        "features array<int>, weights array<float>",
    )
    clusters = (
        vectors_df.drop("text")
        .groupBy("label")
        .applyInArrow(
            lambda rows: _fit_spherical_kmeans(
                rows, sample_per_language, centroids_per_language
            ),
            "label string, centroid binary",
        )
        .collect()
    )
    labels, centroids = zip(
        *sorted(clusters) or [(UNDETERMINED, bytes(4 * NUM_FEATURES))], strict=True
    )
    languages = sorted(set(labels))
    model = LanguageModel(
        languages,
        idf,
        centroids=np.column_stack(
            [np.frombuffer(centroid, "<f4") for centroid in centroids]
        ),
        owners=np.array([languages.index(label) for label in labels]),
        typical=np.zeros((len(languages), _NUM_LENGTH_BANDS)),
    )
    return replace(model, typical=_compute_mean_cosines(labelled_df, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_ratio: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    A text is rejected if its score is below ``min_score_ratio`` times the mean for its language and
    length band; ``lang_pred`` is still the nearest language, with ties broken alphabetically. A
    text that is null or has no letters is rejected as ``und`` with score 0. Each row is scored
    independently on its full text, so duplicate rows are preserved and empty input stays empty.
    """

    def predict(texts: pa.Array) -> list:
        nearest, scores, bands = model.nearest(texts)
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            np.where(bands, nearest + 1, 0)
        )
        return [
            labels,
            scores,
            (bands == 0) | (scores < min_score_ratio * model.typical[nearest, bands]),
        ]

    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, text_or_empty(text_column), predict, schema)


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, chosen by smallest hash.

    Builds a log-scale histogram of the hashes and takes as many bins per language as fit. This
    avoids ranking all of a language's texts in a single task.
    """
    hashed_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    hash_bin = F.floor(_STEPS_PER_DOUBLING * F.log2(F.col("draw") + 1.0)).alias("step")
    histogram_df = (
        hashed_df.select("label", "draw").distinct().groupBy("label", hash_bin).count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("step"))
    last_bin = F.coalesce(
        F.max(F.when(F.col("so_far") <= sample_size, F.col("step"))), F.min("step")
    )
    cutoffs = (
        histogram_df.withColumn("so_far", cumulative_count)
        .groupBy("label")
        .agg(last_bin)
    )
    cutoffs = cutoffs.limit(max_languages + 1).collect()
    if len(cutoffs) > max_languages:
        raise ConfigError(
            f"more than {max_languages} languages; use fewer centroids for each"
        )
    cutoffs = literal_frame(
        labelled_df.sparkSession, cutoffs, "label string, last_step bigint"
    )
    sample_df = hashed_df.join(F.broadcast(cutoffs), "label").filter(
        hash_bin <= F.col("last_step")
    )
    return sample_df.select("label", "draw", "text").distinct()


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts. An extra feature holds the text count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for texts in split_into_batches(batch["text"] for batch in batches):
            counts[:-1] += np.bincount(
                NGramCounts(texts).features, minlength=NUM_FEATURES
            )
            counts[-1] += len(texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_documents, "feature bigint, texts bigint"
    )
    features, doc_counts = (
        partial_counts_df.groupBy("feature").sum("texts").toArrow().columns
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[features.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list:
    features, weights = zip(*NGramCounts(texts).vectors(idf), strict=True)
    return [
        pa.array(features, pa.list_(pa.int32())),
        pa.array(weights, pa.list_(pa.float32())),
    ]


def _fit_spherical_kmeans(
    rows: pa.Table, sample_size: int, max_clusters: int
) -> pa.Table:
    """Fit spherical k-means to one language's sample, using k-means++ initialisation."""
    rows = rows.sort_by("draw")[:sample_size]
    features, weights = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("features", "weights")
    )
    sizes = pc.list_value_length(rows["features"]).to_numpy()
    indices = np.arange(len(sizes))
    starts = sizes_to_offsets(sizes)[:-1]

    def compute_centroid(is_member: np.ndarray) -> np.ndarray:
        total = np.bincount(
            features, weights * np.repeat(is_member, sizes), NUM_FEATURES
        )
        return total / np.linalg.norm(total)

    def compute_cosines(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.add.reduceat(centroid[features] * weights, starts)
                for centroid in centroids
            ]
        )

    rng, centroids = np.random.default_rng(0), [compute_centroid(indices == 0)]
    while len(centroids) < min(max_clusters, len(sizes) // _TEXTS_PER_CENTROID):
        seed_weights = (1 - compute_cosines(centroids).max(axis=0)) ** 2 + 1e-12
        centroids.append(
            compute_centroid(
                indices == rng.choice(indices, p=seed_weights / seed_weights.sum())
            )
        )
    for _ in range(_CLUSTERING_STEPS):
        assignments = compute_cosines(centroids).argmax(axis=0)
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
    # Drop small outlier clusters: they are often mislabelled and would match other languages.
    cluster_sizes = np.unique(assignments, return_counts=True)[1]
    valid_centroids = np.array(centroids, "<f4")[
        cluster_sizes * 5 * max_clusters >= len(sizes)
    ]
    return pa.table(
        {
            "label": rows["label"][: len(valid_centroids)],
            "centroid": [c.tobytes() for c in valid_centroids],
        }
    )


def _compute_mean_cosines(labelled_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Average the scores of correct predictions by language and length band, interpolating gaps."""
    schema = "nearest bigint, score double, band int"
    scored_df = annotate(labelled_df, F.col("text"), model.nearest, schema)
    is_correct = F.get(F.lit(model.languages), F.col("nearest").cast("int")) == F.col(
        "label"
    )
    means_df = scored_df.groupBy("nearest", "band").agg(
        F.avg(F.when(is_correct, F.col("score")))
    )
    means_by_language = [{0: 0.0} for _ in model.languages]
    for language, band, mean in sorted(means_df.dropna().collect()):
        means_by_language[language][band] = mean
    bands = np.arange(_NUM_LENGTH_BANDS)
    return np.array(
        [
            np.interp(bands, list(band_means), list(band_means.values()))
            for band_means in means_by_language
        ]
    )
