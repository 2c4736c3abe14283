"""Document quality scoring with heuristic rules and a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word unigrams, word bigrams
and character n-grams. It is trained on a bounded sample of labelled documents, and its scores are calibrated
on a held-out split with Platt scaling (Platt, "Probabilistic outputs for support vector machines", 1999).
Scoring reads each full text once and requires no shuffle.

A few insults barely change the n-gram frequencies of a well-written text. When toxicity labels are
available, a second model is therefore trained and calibrated on the presence of hashed words and stems.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    expr,
    xxhash64,
)

from stockflow.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    changes,
    mix64,
    lengths_to_offsets,
    hash_word_windows,
    hash_words,
)
from stockflow.llm.documents import ROW_KEY, with_row_key
from stockflow.llm.runtime import map_slices, ship_package, slices, store, working_space

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5
MAX_TOXICITY = 0.5

_SYMBOLS = b"#*$%&|<>"
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SLOT_BITS = 14
_N_NGRAM_TYPES = 4
_N_FEATURES = _N_NGRAM_TYPES << _SLOT_BITS
_QUALITY_L2_PENALTY = 1e-6
_CALIBRATION_FOLDS = 5
_BLOCK_ROWS = 128

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_STEM_BYTES = 5
_TOXICITY_L2_PENALTY = 1e-4
_MIN_TOXIC_ROWS = 4
_MIN_TOXIC_SHARE = 0.9

# A block of sparse matrix rows: the column indices of each row, and the corresponding values.
_SparseBlock = tuple[RaggedArray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of word hashes, with weights and a bias that map word presence to calibrated toxicity log odds."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, words: RaggedArray) -> np.ndarray:
        return (
            _sparse_dot([_build_presence_features(words, self.hashes)], self.weights)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """Weights and a bias for the calibrated log odds that a text is high quality, plus the toxicity model."""

    weights: np.ndarray
    bias: float
    toxic_words: ToxicityModel

    def probabilities(self, texts: RaggedArray, words: RaggedArray) -> np.ndarray:
        log_odds = np.full(len(texts), self.bias)
        for weights, buckets in zip(
            self.weights.reshape(_N_NGRAM_TYPES, -1), _hash_ngrams(texts, words)
        ):
            log_odds += buckets.sums(
                weights.take(buckets.values), np.float64
            ) / np.maximum(buckets.lengths, 1)
        return _sigmoid(log_odds)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000
) -> QualityModel:
    """Fit and calibrate the classifier on at most `max_rows` labelled documents, sampled by a hash of their id.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null ids, null labels and ids with conflicting
    labels are dropped, and duplicate rows count once. If either class is missing, there is nothing to learn:
    the model assigns every text a probability of 0.5, which rejects none.

    An optional binary `toxic` column trains the toxicity model on the same documents under the same rules. If the
    column or either of its classes is missing, every text has a toxicity of zero.
    """
    toxic_label = (
        "if(toxic IN (0, 1), int(toxic), NULL)"
        if "toxic" in labels.columns
        else "int(NULL)"
    )
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        expr("bigint(doc_id) AS doc_id")
    )
    valid_labels = valid_labels.agg(
        expr("avg(int(quality)) AS good"), expr(f"avg({toxic_label}) AS toxic")
    ).filter("good IN (0, 1)")
    docs = with_row_key(docs).select("doc_id", *ROW_KEY, "text")
    with working_space():
        matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = store(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows),
            "quality-labels",
        )
        sample = docs.join(broadcast(sampled_labels), "doc_id").distinct()
        feature_schema = (
            "words array<long>, features array<smallint>, shares array<float>"
        )
        vectors = map_slices(
            sample,
            _extract_features,
            f"key long, tie long, good double, toxic double, {feature_schema}",
        )
        vectors = store(
            vectors.withColumn("words", array_distinct("words")), "quality-features"
        )
        # Several texts can share a labelled id, so apply the limit to the rows as well.
        sampled_keys = broadcast(
            vectors.select(*ROW_KEY).orderBy(xxhash64(*ROW_KEY)).limit(max_rows)
        )
        table = (
            vectors.join(sampled_keys, ROW_KEY).orderBy("good", "tie", "key").toArrow()
        )
    return QualityModel(*_fit_quality_classifier(table), _fit_toxicity_model(table))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = MIN_PROBABILITY,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Score each row, returning `doc_id`, five metrics, `base_failed`, `kept`, `probability` and `toxicity`.

    Words are delimited by ASCII whitespace. The metrics count words (`n_words`), their code points (`word_chars`),
    characters in `#*$%&|<>` (`n_symbols`), non-blank lines that duplicate an earlier line (`n_dup_lines`), and
    words in 8-grams that occur more than once in the text (`n_repeat_words`). A text fails the base rules if it has
    fewer than 20 words or more than 30% repeated words. Otherwise it is kept if its quality probability is at least
    `min_probability` and its toxicity probability is at most `max_toxicity`.

    Null and empty texts have no words and fail. Long texts are not truncated. Scores depend only on the text, so
    null ids, duplicate ids and duplicate rows pass through. Other columns are ignored.
    """
    scored = _with_quality_flags(docs, model, min_probability, max_toxicity)
    return scored.select(
        "doc_id", *_METRIC_COLUMNS, "base_failed", "kept", "probability", "toxicity"
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = MIN_PROBABILITY,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving duplicates and all columns regardless of name."""
    return (
        _with_quality_flags(docs, model, min_probability, max_toxicity)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_flags(
    docs: DataFrame, model: QualityModel, min_probability: float, max_toxicity: float
) -> DataFrame:
    scored = with_row_key(docs).select(
        "doc_id", "row", _build_score_column(docs, model).alias("score")
    )
    scored = scored.select("doc_id", "row", "score.*")
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    meets_thresholds = (col("probability") >= min_probability) & (
        col("toxicity") <= max_toxicity
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_thresholds}
    )


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} long" for name in _METRIC_COLUMNS),
                "probability double",
                "toxicity double",
            ]
        )
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = slices(pa.record_batch({"text": texts}), "text")
        return pa.concat_arrays(
            [_score_texts(chunk["text"], broadcast_model.value) for chunk in chunks]
        )

    return score_batch("text")


def _score_texts(column: pa.Array, model: QualityModel) -> pa.StructArray:
    texts = RaggedArray.of_texts(column)
    words = hash_words(texts)
    counts = np.array(
        [_compute_char_and_line_counts(text) for text in texts.as_binary().to_pylist()],
        np.int64,
    )
    metrics = [
        words.lengths,
        *counts.T,
        _count_repeated_words(words),
        model.probabilities(texts, words),
    ]
    toxicity = _sigmoid(model.toxic_words.log_odds(_hash_words_and_stems(texts)))
    return pa.StructArray.from_arrays(
        [*metrics, toxicity], [*_METRIC_COLUMNS, "probability", "toxicity"]
    )


def _compute_char_and_line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(text.translate(None, _UNCOUNTED_BYTES)),
        n_symbols,
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    hashes, is_full_window = hash_word_windows(words, REPEAT_WINDOW)
    hashes += words.spread(np.arange(len(words), dtype=np.uint64))
    starts = np.flatnonzero(is_full_window)
    starts = starts[np.argsort(hashes[starts])]
    is_group_start = changes(hashes[starts])
    starts = starts[~(is_group_start & np.roll(is_group_start, -1))]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return words.sums(is_repeated)


def _shift_left(items: RaggedArray) -> RaggedArray:
    """Shift each row left by one position, padding the end with 0."""
    shifted = np.roll(items.values, -1)
    shifted[items.offsets[1:][items.lengths > 0] - 1] = 0
    return RaggedArray(shifted, items.offsets)


def _hash_ngrams(texts: RaggedArray, words: RaggedArray) -> Iterator[RaggedArray]:
    """Yield the hash buckets of each text's word unigrams, word bigrams, character bigrams and character trigrams.

    A word bigram is hashed by the difference of its word hashes, so all doubled words map to one feature.
    """
    for hashes in (words.values, words.values - _shift_left(words).values):
        yield RaggedArray(
            (mix64(hashes) >> (64 - _SLOT_BITS)).view(np.int64), words.offsets
        )

    code_points = np.frombuffer(str(texts.values, "utf-8").encode("utf-32-le"), "<u4")
    characters = RaggedArray(
        code_points, lengths_to_offsets(texts.sums((texts.values & 0xC0) != 0x80))
    )
    hashes = code_points * ODD_MULTIPLIER
    for _ in range(2):
        characters = _shift_left(characters)
        hashes += characters.values
        hashes *= ODD_MULTIPLIER
        yield RaggedArray(
            (hashes >> (64 - _SLOT_BITS)).view(np.int64), characters.offsets
        )


def _hash_words_and_stems(texts: RaggedArray) -> RaggedArray:
    """Hash each text's words and stems. A stem is a word's first `_STEM_BYTES` bytes, shared by its inflected forms.

    ASCII letters are lowercased, and all non-alphanumeric ASCII characters are word delimiters.
    """
    normalized = np.frombuffer(
        texts.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != _SPACE
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[texts.offsets[:-1][texts.lengths > 0]] = False
    in_suffix = np.logical_and.reduce(
        [np.roll(continues_word, offset) for offset in range(_STEM_BYTES)]
    )
    words = hash_words(RaggedArray(normalized, texts.offsets))
    stems = hash_words(
        RaggedArray(np.where(in_suffix, _SPACE, normalized), texts.offsets)
    )
    return RaggedArray(
        np.column_stack([words.values, ~stems.values]).ravel().view(np.int64),
        2 * words.offsets,
    )


def _build_presence_features(
    words: RaggedArray, vocabulary: np.ndarray
) -> _SparseBlock:
    """Build binary bag-of-words features, with one column per hash in `vocabulary`.

    A final column holds log1p of the row's match count, so words too rare to learn their own weight share one.
    """
    columns = pc.index_in(words.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    flat_indices = np.unique(
        (words.spread(np.arange(len(words)) * len(vocabulary)) + columns)[columns >= 0]
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(words) + 1) * len(vocabulary))
    rows = RaggedArray(
        np.insert(flat_indices % len(vocabulary), offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )
    return rows, np.insert(
        np.ones(len(flat_indices)), offsets[1:], np.log1p(np.diff(offsets))
    )


def _extract_features(batch: pa.RecordBatch) -> list:
    """Extract each text's word and stem hashes, n-gram feature indices, and relative frequencies per n-gram type."""
    texts = RaggedArray.of_texts(batch["text"])
    buckets_by_type = list(_hash_ngrams(texts, hash_words(texts)))
    rows = np.arange(len(texts))
    flat_indices = [
        buckets.spread((rows * _N_NGRAM_TYPES + ngram_type) << _SLOT_BITS)
        | buckets.values
        for ngram_type, buckets in enumerate(buckets_by_type)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    frequencies = (
        counts
        / np.column_stack([buckets.lengths for buckets in buckets_by_type]).ravel()[
            flat_indices >> _SLOT_BITS
        ]
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _N_FEATURES)
    sparse_arrays = (
        (flat_indices % _N_FEATURES).astype(np.uint16).view(np.int16),
        frequencies.astype(np.float32),
    )
    list_columns = [
        _hash_words_and_stems(texts),
        *(RaggedArray(array, offsets) for array in sparse_arrays),
    ]
    return [
        batch["key"],
        batch["tie"],
        batch["good"],
        batch["toxic"],
        *(column.as_lists() for column in list_columns),
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _fit_quality_classifier(sample: pa.Table) -> tuple[np.ndarray, float]:
    """Fit on 80% of a sample sorted by label and calibrate on the held-out 20%.

    If either class is too small to guarantee a held-out row, fit on all rows and skip calibration.
    """
    labels = sample["good"].to_numpy()
    n_minority = min(labels.sum(), (1 - labels).sum())
    if not n_minority:
        return np.zeros(_N_FEATURES), 0.0
    blocks = [_block(batch) for batch in sample.to_batches(_BLOCK_ROWS)]
    holdout_mask = (np.arange(len(labels)) % _CALIBRATION_FOLDS == 0) & (
        n_minority >= _CALIBRATION_FOLDS
    )
    weights, bias = _fit_logistic_regression(
        blocks, labels, ~holdout_mask, _N_FEATURES, _QUALITY_L2_PENALTY
    )
    if not holdout_mask.any():
        return weights, bias
    slope, intercept = _fit_calibration(
        _sparse_dot(blocks, weights)[holdout_mask] + bias, labels[holdout_mask]
    )
    return slope * weights, slope * bias + intercept


def _fit_toxicity_model(sample: pa.Table) -> ToxicityModel:
    """Fit only on words found in several toxic rows and few others, so text length alone is not a signal.

    Toxic rows are too scarce for a holdout set, so the model is fitted on all labelled rows and calibrated on
    out-of-fold scores.
    """
    labels = sample["toxic"].to_numpy()
    is_labelled = np.isin(labels, (0, 1))
    targets = (labels == 1).astype(float)
    if not 0 < targets.sum() < is_labelled.sum():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(1), -np.inf)
    word_batches = [
        RaggedArray.of_lists(batch["words"]) for batch in sample.to_batches(_BLOCK_ROWS)
    ]
    hashes, counts = np.unique(
        pc.list_flatten(sample["words"].filter(labels == 1)).to_numpy(),
        return_counts=True,
    )
    hashes = hashes[counts >= _MIN_TOXIC_ROWS]

    def compute_doc_frequencies(row_mask: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(hashes) + 1)
        for words, batch_mask in zip(
            word_batches,
            np.split(row_mask, np.cumsum([len(words) for words in word_batches])),
        ):
            indices = (
                pc.index_in(words.values, pa.array(hashes))
                .fill_null(len(hashes))
                .to_numpy()
            )
            totals += np.bincount(indices, words.spread(batch_mask), len(totals))
        return totals[:-1]

    def fit(train_mask: np.ndarray) -> ToxicityModel:
        n_rows = compute_doc_frequencies(train_mask)
        n_toxic = compute_doc_frequencies(train_mask * targets)
        vocabulary = hashes[
            (n_toxic >= _MIN_TOXIC_ROWS) & (n_toxic >= _MIN_TOXIC_SHARE * n_rows)
        ]
        blocks = [_build_presence_features(words, vocabulary) for words in word_batches]
        return ToxicityModel(
            vocabulary,
            *_fit_logistic_regression(
                blocks, targets, train_mask, len(vocabulary) + 1, _TOXICITY_L2_PENALTY
            ),
        )

    folds = np.argsort(np.lexsort((targets, ~is_labelled))) % _CALIBRATION_FOLDS
    models = [fit(is_labelled & (folds != fold)) for fold in range(_CALIBRATION_FOLDS)]
    out_of_fold_scores = np.choose(
        folds,
        [
            np.concatenate([model.log_odds(words) for words in word_batches])
            for model in models
        ],
    )
    slope, intercept = _fit_calibration(
        out_of_fold_scores[is_labelled], targets[is_labelled]
    )
    model = fit(is_labelled)
    return ToxicityModel(
        model.hashes, slope * model.weights, slope * model.bias + intercept
    )


def _fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out scores to calibrated log odds."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    score_block = (
        RaggedArray(np.zeros(len(labels), np.intp), np.arange(len(labels) + 1)),
        scores,
    )
    (slope,), intercept = _fit_logistic_regression(
        [score_block], targets, np.ones(len(labels), bool), 1, 0.0
    )
    return slope, intercept


def _block(batch: pa.RecordBatch) -> _SparseBlock:
    features = RaggedArray.of_lists(batch["features"])
    return (
        RaggedArray(features.values.view(np.uint16), features.offsets),
        RaggedArray.of_lists(batch["shares"]).values,
    )


def _sparse_dot(blocks: Sequence[_SparseBlock], weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            rows.sums(weights.take(rows.values) * values, np.float64)
            for rows, values in blocks
        ]
    )


def _fit_logistic_regression(
    blocks: Sequence[_SparseBlock],
    targets: np.ndarray,
    train_mask: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the L2-regularized mean log loss over the rows in `train_mask`."""
    row_weights = train_mask / train_mask.sum()
    block_ends = np.cumsum([len(rows) for rows, _ in blocks])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = _sparse_dot(blocks, weights) + params[-1]
        errors = row_weights * (_sigmoid(log_odds) - targets)
        gradient = l2_penalty * weights
        for (rows, values), block_errors in zip(blocks, np.split(errors, block_ends)):
            gradient += np.bincount(
                rows.values, rows.spread(block_errors) * values, n_features
            )
        loss = np.sum(row_weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        return loss + l2_penalty / 2 * np.sum(weights**2), np.append(
            gradient, errors.sum()
        )

    solution = _minimize_lbfgs(objective, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a smooth convex objective that returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(60):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(np.sum(step * direction) / curvature)
            direction = direction - alphas[-1] * gradient_delta
        if history:
            direction = direction * history[-1][2] / np.sum(history[-1][1] ** 2)
        for step, gradient_delta, curvature in history:
            direction = (
                direction
                + (alphas.pop() - np.sum(gradient_delta * direction) / curvature) * step
            )

        for _ in range(20):
            new_value, new_gradient = objective(params + direction)
            if new_value <= value + 1e-4 * np.sum(gradient * direction):
                break
            direction = direction / 2
        curvature = np.sum(direction * (new_gradient - gradient))
        if new_value >= value or curvature <= 0:
            break
        history.append((direction, new_gradient - gradient, curvature))
        params = params + direction
        value = new_value
        gradient = new_gradient
        if np.abs(gradient).max() < 1e-5:
            break
    return params
