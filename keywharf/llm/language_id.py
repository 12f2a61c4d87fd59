"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed byte bigrams and trigrams.
An SVM trained on only two closely related languages uses all of its weights to distinguish them. Each SVM is trained
in its own task, and prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    xxhash64,
)

from keywharf.llm.arrays import SPACE, build_translation_table, iter_chunks, encode_utf8
from keywharf.operators.dedupe import top_n_per_group
from keywharf.shipping import broadcast_by_value

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
}

MAX_EXAMPLES = 1000

# With 32 KiB of weights per SVM, a model is at most 128 MiB and safe to broadcast.
_MAX_CLASSIFIERS = 4096
_FEATURE_BITS = 13

_LETTER_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)

_PENALTY, _TOLERANCE, _MAX_EPOCHS = 10.0, 0.05, 50


class OneVsOneClassifier(NamedTuple):
    """Multiclass classifier with one binary SVM per pair of classes. Each class is a list of languages."""

    classes: list[list[str]]
    first_machine: int

    @property
    def pairs(self) -> list[tuple[int, int]]:
        """The pair of class indices for each SVM. A positive margin is a vote for the first class."""
        return list(combinations(range(len(self.classes)), 2))

    def decide(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        pairs = self.pairs
        shape = (len(self.classes), len(features))
        margins = (
            weights[self.first_machine : self.first_machine + len(pairs)] @ features.T
        )
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for (positive, negative), margin in zip(pairs, margins, strict=True):
            for class_idx, class_margin in ((positive, margin), (negative, -margin)):
                votes[class_idx] += class_margin > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margin
                )
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        predictions = np.argmax(2 * votes + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


class LanguageIdentifier(NamedTuple):
    """A family classifier, one language classifier per family, and the weights of all their SVMs."""

    among_families: OneVsOneClassifier
    within_family: list[OneVsOneClassifier]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language for each feature row, and the product of the two stages' confidences."""
        languages = np.full(len(features), UNDETERMINED, object)
        if not self.within_family:
            return languages, np.zeros(len(features))
        families, scores = self.among_families.decide(features, self.weights)
        for family in np.unique(families).tolist():
            classifier, mask = self.within_family[family], families == family
            predictions, confidence = classifier.decide(features[mask], self.weights)
            languages[mask] = [
                classifier.classes[class_idx][0] for class_idx in predictions
            ]
            scores[mask] *= confidence
        return languages, scores


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _with_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk with its features: square roots of relative n-gram frequencies, with unit L2 norm per text."""
    for chunk in iter_chunks(batches, 2**18, row_bytes=2**11):
        texts = encode_utf8(
            pc.utf8_lower(chunk["text"]), before=b"  ", after=b" ", table=_LETTER_TABLE
        )
        data = np.append(texts.values, np.uint8([SPACE, SPACE])).astype(np.uint32)
        bigrams = data[:-2] << 8 | data[1:-1]
        row_offsets = texts.spread(np.arange(len(chunk)) << _FEATURE_BITS)
        n_cells = len(chunk) << _FEATURE_BITS
        counts = np.zeros(n_cells, np.float32)
        for ngrams in (bigrams, bigrams << 8 | data[2:]):
            counts += np.bincount(
                row_offsets + (ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)),
                minlength=n_cells,
            )
        yield chunk, np.sqrt(
            counts.reshape(len(chunk), -1)
            / (2 * texts.sizes[:, None]).astype(np.float32)
        )


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(labels))
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    curvature = np.einsum("ij,ij->i", features, features) + ridge
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = labels[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            if step := max(-gradient / curvature[row], -duals[row]):
                duals[row] += step
                weights += float(step * labels[row]) * features[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def _train_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    features = np.concatenate(
        [features for _, features in _with_features(examples.to_batches())]
    )
    weights = fit_svm(features, examples["sign"].to_numpy())
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _build_classifier_hierarchy(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[OneVsOneClassifier]:
    """Return the family classifier, followed by one language classifier per family."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in sorted(languages):
        languages_by_family[family_by_language.get(language, (language,))].append(
            language
        )
    classifiers, n_svms = [], 0
    for classes in [
        list(languages_by_family.values()),
        *[[[lang] for lang in members] for members in languages_by_family.values()],
    ]:
        classifiers.append(OneVsOneClassifier(classes, n_svms))
        n_svms += len(classes) * (len(classes) - 1) // 2
    if n_svms > _MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(languages)} languages in these families need over {_MAX_CLASSIFIERS} machines"
        )
    return classifiers


def train_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageIdentifier:
    """Train a language identifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each SVM uses at most ``max_examples`` full texts per class, deduplicated and sampled by hash. A model trained on
    a single language always predicts that language, and one trained on none always predicts undetermined.
    """
    valid_docs = docs.where(col("lang").isNotNull() & _has_letter())
    labelled = valid_docs.select("lang", "text", xxhash64("text").alias("draw"))
    # n languages need at least n - 1 SVMs, so any result that reaches this limit is rejected below.
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(count_distinct("draw"))
        .limit(_MAX_CLASSIFIERS + 2)
        .collect()
    )
    classifiers = _build_classifier_hierarchy(list(text_counts), families)
    assignments = [
        (
            language,
            classifier.first_machine + pair_idx,
            sign,
            max(max_examples // len(classifier.classes[class_idx]), 1),
        )
        for classifier in classifiers
        for pair_idx, pair in enumerate(classifier.pairs)
        for class_idx, sign in zip(pair, (1, -1), strict=True)
        for language in classifier.classes[class_idx]
    ]
    weights = np.zeros(
        (sum(len(classifier.pairs) for classifier in classifiers), 2**_FEATURE_BITS),
        np.float32,
    )
    if assignments:

        def broadcast_table(rows: list[tuple], *names: str) -> DataFrame:
            return broadcast(
                docs.sparkSession.createDataFrame(
                    pa.table(list(zip(*rows, strict=True)), names=names)
                )
            )

        # Downsample first so each language keeps only slightly more texts than needed, regardless of its size.
        rates = broadcast_table(
            [
                (lang, (1.2 * max_examples + 30) / count)
                for lang, count in text_counts.items()
            ],
            "lang",
            "rate",
        )
        sampled = (
            labelled.join(rates, "lang")
            .where(col("draw") / 2.0**64 + 0.5 <= col("rate"))
            .distinct()
        )
        examples = top_n_per_group(sampled, ["lang"], ["draw"], max_examples, "rank")
        assigned = examples.join(
            broadcast_table(assignments, "lang", "machine", "sign", "quota"), "lang"
        ).where("rank <= quota")
        training_sets = assigned.select(
            "machine", "sign", "rank", "lang", "text"
        ).groupBy("machine")
        for svm_idx, weight_bytes in training_sets.applyInArrow(
            _train_binary_classifier, "machine long, weights binary"
        ).collect():
            weights[svm_idx] = np.frombuffer(weight_bytes, np.float32)
    return LanguageIdentifier(classifiers[0], classifiers[1:], weights)


def _predict_batches(
    batches: Iterator[pa.RecordBatch], identifier: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk, features in _with_features(batches):
        languages, scores = identifier.value.predict(features)
        has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
        predictions = pa.array(
            np.where(has_letter, languages, UNDETERMINED), pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": predictions,
                "score": scores * has_letter,
            }
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Classify each row's full ``text`` and return its ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    The score increases with the predicted class's minimum margin; it is not a calibrated probability. A text that is
    null or has no letters gets ``und`` with score 0, and an exact tie goes to the language that sorts first.
    Predictions depend only on the text, so null and duplicate ids pass through and other columns are ignored. Empty
    input gives empty output.
    """
    predict_fn = partial(
        _predict_batches, identifier=broadcast_by_value(docs.sparkSession, identifier)
    )
    inputs = docs.select(
        col("doc_id").cast("long"), "text", _has_letter().alias("has_letter")
    )
    return inputs.mapInArrow(predict_fn, "doc_id long, lang_pred string, score double")
