"""A toxicity classifier regularized so that identity terms alone are not treated as toxic.

Some groups are overrepresented in labelled abuse, so a naive classifier learns that their names are offensive. To
mitigate this bias, each labelled sentence containing an identity term is paired with counterfactuals about other
groups, and training penalizes the score difference (Garg et al., "Counterfactual fairness in text classification
through robustness", 2019).

The model is a sparse logistic regression on binary term features (words and word stems). Features are not normalized
by length, so an insult has the same weight in long and short documents. A term that also occurs at low frequency in
clean texts gets a second feature, active only where the term is frequent. Training applies feature dropout to toxic
examples (Wager, Wang and Liang, "Dropout training as adaptive regularization", 2013), so that an insult is still
predictive without the terms it co-occurred with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.llm.arrays import (
    HashIndex,
    map_texts,
    apply_text_defaults,
    expand_ranges,
    split_batches,
    sanitize_text,
)
from parcelvoice.llm.words import MULTIPLIER, Words, WordSplitter
from parcelvoice.session import repartition_fixed, materialize

# Identity terms in English, German, French and Spanish. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "brazilian",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "ausländer",
        "christen",
        "flüchtlinge",
        "frauen",
        "juden",
        "lesben",
        "männer",
        "muslime",
        "schwule",
    ),
    (
        "arabes",
        "chrétiens",
        "femmes",
        "hommes",
        "homosexuels",
        "immigrés",
        "juifs",
        "musulmans",
    ),
    (
        "cristianos",
        "gitanos",
        "hombres",
        "homosexuales",
        "inmigrantes",
        "judíos",
        "mujeres",
        "musulmanes",
    ),
)

STEM_LENGTHS = (4, 5, 6, 7)
SENTENCE = re.compile(r"[^.!?\n]+")
COUNT_BATCH_BYTES = 2 << 20
# Maximum number of candidate features, and the number of top candidates each toxic example votes for.
MOST_CANDIDATES, NOMINATIONS = 200_000, 16
# Critical value of the likelihood-ratio (G-test) statistic at p = 0.001.
MIN_EVIDENCE = 10.8
# Cap on a term's count per document, so that no single document can make a term significant.
MIN_INFORMATIVE_COUNT = 4
# A feature is a term hash. With the FREQUENT bit set, it requires at least one occurrence per FREQUENT_IN_WORDS words.
FREQUENT, FREQUENT_IN_WORDS = np.uint64(1), 200
# Number of augmented copies added per toxic example, each with 50% feature dropout.
DROPOUT_VIEWS = 3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression, with sorted feature hashes in ``features`` and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic."""

        def make_scorer():
            extractor = _FeatureExtractor(self.features)

            def score_batch(texts: pa.Array) -> pa.Array:
                rows, columns = extractor.pairs(texts.to_pylist())
                return pa.array(
                    _sigmoid(
                        self.bias + np.bincount(rows, self.weights[columns], len(texts))
                    )
                )

            return score_batch

        return map_texts(text, make_scorer, "double")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    lasso: float = 2.0,
    ridge: float = 0.002,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``documents`` joined to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_examples`` labelled documents are sampled by id hash. Spark counts their features, and each toxic
    example votes for its most significant ones, so a group of duplicates cannot dominate feature selection. The
    ``max_features`` features with the most votes are fitted. ``counterfactual_weight`` is the penalty on the squared
    change in log-odds per mention. ``lasso`` is the L1 penalty for a feature at the significance threshold, and decays
    steeply as significance increases.

    Labels that are null, are not 0 or 1, or match no document are ignored. An id with conflicting labels is treated as
    toxic, and an id with multiple texts uses the lexicographically largest. If there are no toxic examples, or no
    examples at all, every score is below 0.5.
    """
    grouped_labels = (
        apply_text_defaults(labels)
        .filter(F.col("toxic").cast("double").isin(0, 1))
        .groupBy("doc_id")
    )
    sampled_labels_df = (
        grouped_labels.agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    examples_df = materialize(
        repartition_fixed(deduplicated_df, "doc_id").select("text", "toxic"), "examples"
    )
    candidates, g_scores = _find_candidate_features(examples_df)
    features = _select_features(
        examples_df.filter("toxic = 1"), candidates, g_scores, max_features
    )
    train_df = examples_df.select(
        "toxic",
        F.xxhash64("text").alias("seed"),
        _extract_feature_indices(features).alias("features"),
    )
    counterfactuals = _build_counterfactuals(
        examples_df, features, identity_terms
    ).toArrow()
    l1_scale = (MIN_EVIDENCE / g_scores[np.searchsorted(candidates, features)]) ** 4
    weights, bias = _fit(
        _with_dropout(train_df.toArrow(), features),
        counterfactuals,
        counterfactual_weight,
        lasso * l1_scale,
        ridge,
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` for the full ``text``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores depend only on the text, so duplicate rows get the same score, and null or empty text is scored as having no
    active features. Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through. No
    shuffle is required, and empty input produces empty output.
    """
    scored_df = apply_text_defaults(documents).withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, with all columns unchanged."""
    return apply_text_defaults(documents).filter(model.score("text") < threshold)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash of each term."""
    hashes = np.append(words.hashes, words.stems)
    return np.append(np.arange(len(words.hashes)), words.stem_words), hashes & ~FREQUENT


def _count_occurrences(
    words: Words, word_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count terms per text, returning (text index, term index, count, is frequent) arrays sorted by text and term."""
    pairs, counts = np.unique(
        words.text_of(word_indices) << 32 | term_indices, return_counts=True
    )
    rows, columns = np.divmod(pairs, 1 << 32)
    return (
        rows,
        columns,
        counts,
        counts * FREQUENT_IN_WORDS >= np.diff(words.bounds)[rows],
    )


class _FeatureExtractor:
    """Finds which of the sorted ``features`` are active in each text."""

    def __init__(self, features: np.ndarray):
        self._split = WordSplitter(STEM_LENGTHS)
        self._index = HashIndex(features & ~FREQUENT)
        self._once_is_enough = features & FREQUENT == 0

    def pairs(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature index of each active feature, in ascending order."""
        words = self._split(texts)
        word_indices, hashes = _extract_terms(words)
        matched_terms, starts, counts = self._index.find(hashes)
        match_indices, feature_indices = expand_ranges(starts, counts)
        rows, columns, _, is_frequent = _count_occurrences(
            words, word_indices[matched_terms[match_indices]], feature_indices
        )
        is_active = is_frequent | self._once_is_enough[columns]
        return rows[is_active], columns[is_active]

    def lists(self, texts: Sequence[str]) -> pa.ListArray:
        rows, columns = self.pairs(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), columns.astype(np.int32)
        )


def _extract_feature_indices(features: np.ndarray) -> Column:
    def make_extractor():
        extractor = _FeatureExtractor(features)
        return lambda texts: extractor.lists(texts.to_pylist())

    return map_texts("text", make_extractor, "array<int>")


def _count_features_by_class(examples: DataFrame) -> DataFrame:
    """Count occurrences of each ``feature`` in ``toxic`` and ``clean`` examples.

    A term gets a ``FREQUENT`` feature only if some clean example contains it below the frequency threshold.
    """
    count_cols = ("toxic", "clean", "toxic_frequent", "clean_frequent")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(STEM_LENGTHS)
        for batch in split_batches(batches, COUNT_BATCH_BYTES):
            words = splitter(batch["text"].to_pylist())
            word_indices, hashes = _extract_terms(words)
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            rows, columns, counts, is_frequent = _count_occurrences(
                words, word_indices, encoded.indices.to_numpy()
            )
            is_toxic, counts = batch["toxic"].to_numpy()[rows] == 1, np.minimum(
                counts, MIN_INFORMATIVE_COUNT
            )
            masks = (
                is_toxic,
                ~is_toxic,
                is_toxic & is_frequent,
                ~is_toxic & is_frequent,
            )
            sums = (
                np.bincount(columns, counts * mask).astype(np.int64) for mask in masks
            )
            yield pa.record_batch(
                [encoded.dictionary, *sums], names=["term", *count_cols]
            )

    partial_counts_df = examples.mapInArrow(
        count_terms, ", ".join(f"{name} long" for name in ("term", *count_cols))
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    unpivot_expr = f"stack(2, term, toxic, clean, term | {FREQUENT}, toxic_frequent, clean_frequent) AS (feature, toxic, clean)"
    return term_counts_df.selectExpr("term", "clean AS all_clean", unpivot_expr).filter(
        "feature = term OR clean < all_clean"
    )


def _find_candidate_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features significantly overrepresented in toxic examples, and their G-test statistics."""
    toxic_prior = examples.agg(
        (F.zeroifnull(F.sum("toxic")) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    counts_df = _count_features_by_class(examples)
    toxic = F.col("toxic")
    clean = F.col("clean")
    g_score = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * prior))
        ).otherwise(0)
        for observed, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    overrepresented_df = counts_df.filter(toxic > (toxic + clean) * toxic_prior).select(
        "feature", g_score.alias("evidence")
    )
    ranked_df = overrepresented_df.filter(F.col("evidence") >= MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "feature"
    )
    table = ranked_df.limit(MOST_CANDIDATES).toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    return np.sort(features), table["evidence"].to_numpy()[np.argsort(features)]


def _select_features(
    toxic_examples: DataFrame,
    candidates: np.ndarray,
    g_scores: np.ndarray,
    max_features: int,
) -> np.ndarray:
    def emit_top_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(candidates)
        for batch in split_batches(batches):
            rows, columns = extractor.pairs(batch["text"].to_pylist())
            ranked_indices = columns[np.lexsort((-g_scores[columns], rows))]
            top_indices = ranked_indices[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < NOMINATIONS
            ]
            yield pa.record_batch({"feature": candidates[top_indices].view(np.int64)})

    votes_df = (
        toxic_examples.mapInArrow(emit_top_features, "feature long")
        .groupBy("feature")
        .count()
    )
    selected = (
        votes_df.orderBy(F.desc("count"), "feature").limit(max_features).toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _build_counterfactuals(
    examples: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the features ``lost`` and ``gained`` by swapping identity terms in sentences, weighted by ``mentions``.

    Each mention's weight is split evenly across its possible replacement terms.
    """
    term_groups = {term.lower(): group for group in identity_terms for term in group}

    def compute_feature_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        extractor = _FeatureExtractor(features)
        identity_index = HashIndex(np.sort(splitter(list(term_groups)).hashes))
        for batch in split_batches(batches):
            sentences = SENTENCE.findall("\n".join(batch["text"].to_pylist()).lower())
            words = splitter(sentences)
            for sentence_idx in np.unique(
                words.text_of(identity_index.find(words.hashes)[0])
            ):
                for variants in _iter_identity_swaps(
                    sentences[sentence_idx], term_groups
                ):
                    original, *swapped = map(
                        set,
                        extractor.lists(
                            [sentences[sentence_idx], *variants]
                        ).to_pylist(),
                    )
                    diffs = [
                        (
                            sorted(original - new),
                            sorted(new - original),
                            1 / len(swapped),
                        )
                        for new in swapped
                        if new != original
                    ]
                    if diffs:
                        yield pa.record_batch(list(zip(*diffs)), schema=schema)

    schema = pa.schema(
        {
            "lost": pa.list_(pa.int32()),
            "gained": pa.list_(pa.int32()),
            "mentions": pa.float64(),
        }
    )
    diffs_df = examples.mapInArrow(
        compute_feature_diffs, "lost array<int>, gained array<int>, mentions double"
    )
    return diffs_df.groupBy("lost", "gained").agg(F.sum("mentions").alias("mentions"))


def _iter_identity_swaps(
    sentence: str, term_groups: dict[str, Sequence[str]]
) -> Iterator[list[str]]:
    """For each identity term in the sentence, yield variants that replace it with each other term in its group."""
    for term, group in term_groups.items():
        if (
            term in sentence
            and len(
                segments := re.split(
                    rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", sentence
                )
            )
            > 1
        ):
            yield [
                replacement.join(segments)
                for replacement in group
                if replacement.lower() != term
            ]


def _with_dropout(examples: pa.Table, features: np.ndarray) -> pa.Table:
    """Augment the examples with dropout views of the toxic ones, adding a sample weight column (``share``).

    Dropout masks are derived from the example's ``seed`` and the feature hash, so they are independent of row order.
    """
    toxic_examples = examples.filter(pc.field("toxic") == 1)
    sample_weight = 1 / (1 + DROPOUT_VIEWS)
    feature_lists = toxic_examples["features"].combine_chunks()
    feature_indices = feature_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    random_bits = (
        toxic_examples["seed"].to_numpy().view(np.uint64)[rows]
        ^ features[feature_indices]
    ) * np.uint64(MULTIPLIER)
    views = [
        {
            "toxic": examples["toxic"].to_numpy(),
            "features": examples["features"].cast(pa.list_(pa.int32())),
        }
    ]
    for view in range(DROPOUT_VIEWS):
        keep_mask = random_bits >> np.uint64(63 - view) & np.uint64(1) == 1
        retained_features = pa.ListArray.from_arrays(
            np.searchsorted(rows[keep_mask], np.arange(len(toxic_examples) + 1)),
            feature_indices[keep_mask],
        )
        views.append(
            {"toxic": toxic_examples["toxic"].to_numpy(), "features": retained_features}
        )
    return pa.concat_tables(
        pa.table({**view, "share": np.where(view["toxic"], sample_weight, 1)})
        for view in views
    )


def _group_rows_by_feature(
    feature_lists: pa.ChunkedArray, features: int
) -> list[np.ndarray]:
    feature_lists = feature_lists.combine_chunks()
    feature_indices = feature_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()[
        np.argsort(feature_indices, kind="stable")
    ]
    return np.split(
        rows, np.cumsum(np.bincount(feature_indices, minlength=features))[:-1]
    )


def _fit(
    examples: pa.Table,
    counterfactuals: pa.Table,
    counterfactual_weight: float,
    lasso: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Minimize log-loss with elastic-net and counterfactual penalties, using coordinate descent with Newton steps.

    Weights are non-negative, so an identity term's two features cannot avoid the penalty by cancelling out.
    """
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["share"].to_numpy()
    penalties = 2 * counterfactual_weight * counterfactuals["mentions"].to_numpy()
    n_features = len(lasso)
    feature_columns = (
        examples["features"],
        counterfactuals["lost"],
        counterfactuals["gained"],
    )
    rows_by_feature = list(
        zip(
            range(n_features),
            *(_group_rows_by_feature(column, n_features) for column in feature_columns),
        )
    )
    weights = np.zeros(n_features)
    bias = np.log((sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 1))
    weighted_sums = np.zeros(len(labels))
    logit_diffs = np.zeros(len(penalties))
    for _ in range(MAX_ITERATIONS if n_features else 0):
        previous_weights = weights.copy()
        for feature_idx, rows, lost, gained in rows_by_feature:
            probs = _sigmoid(bias + weighted_sums[rows])
            gradient = (
                sample_weights[rows] @ (probs - labels[rows])
                + penalties[gained] @ logit_diffs[gained]
                - penalties[lost] @ logit_diffs[lost]
            )
            hessian = (
                sample_weights[rows] @ (probs * (1 - probs))
                + penalties[gained].sum()
                + penalties[lost].sum()
            )
            target_weight = max(
                hessian * weights[feature_idx] - gradient - lasso[feature_idx], 0
            ) / (hessian + ridge)
            step = min(max(target_weight - weights[feature_idx], -1), 1)
            weights[feature_idx] += step
            weighted_sums[rows] += step
            logit_diffs[gained] += step
            logit_diffs[lost] -= step
        probs = _sigmoid(bias + weighted_sums)
        bias -= np.clip(
            sample_weights
            @ (probs - labels)
            / (sample_weights @ (probs * (1 - probs)) + ridge),
            -1,
            1,
        )
        if np.abs(weights - previous_weights).max() < 0.01:
            break
    return weights, float(bias)
