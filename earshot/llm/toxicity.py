"""Score documents for toxicity with a factorization machine over hashed terms.

See Rendle, "Factorization machines", ICDM 2010. Each term has a weight and a latent vector, and
each pair of terms in a document contributes the dot product of their vectors. This captures
interactions that a linear model cannot, such as an insult together with the name of a group being
worse than either alone.

A term is a word or a short byte prefix of one, so that inflected forms share parameters. Its
feature value is the sublinear term frequency, 1 + log(count), with no length normalisation. A few
insults therefore weigh as much in a long text as in a short one, and repeats weigh more.

Training runs on the executors, on shards of the examples with all their terms. A term's parameters
stay at zero until the gradient of its weight or of a factor is statistically significant. A word
that is uninformative alone can thus be selected once a term it interacts with has been. Only
selected terms are stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import to_list_array
from earshot.llm.batches import run_start_indices, slice_batches
from earshot.llm.corpus import deduplicate_by_key, store, select_texts
from earshot.llm.labels import sample_by_id, clean_labels
from earshot.llm.words import hash_strings, split_words, replace_punctuation

STEM_BYTES = (4, 5, 6)
# Bytes of training text per task. Memory usage is about twenty times this.
SHARD_BYTES = 16 << 20
# Likelihood ratio threshold for a significant gradient: a p-value of about 1 in 2,000.
_SIGNIFICANCE_THRESHOLD = 12.0
# Added to every gradient's variance so that a single document cannot make a term significant.
_MIN_VARIANCE = 0.02
_TERM_BITS = 44
_PREFILTER_BITS = 18
_MODEL_SCHEMA = "shard long, terms array<long>, bias double, weights array<double>, factors array<double>"


class SparseEntries(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: sorted term hashes in `terms`, each with a weight and a row of `factors`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, entries: SparseEntries, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sums of its terms' factors weighted by feature value."""
        rows, columns, values = entries
        squared_norms = (self.factors**2).sum(axis=1)
        unary_scores = (
            self.weights[columns] - squared_norms[columns] * values / 2
        ) * values
        factor_sums = [
            np.bincount(rows, factor[columns] * values, n_rows)
            for factor in self.factors.T
        ]
        factor_sums = np.reshape(factor_sums, (self.factors.shape[1], n_rows))
        return (
            self.bias
            + np.bincount(rows, unary_scores, n_rows)
            + (factor_sums**2).sum(axis=0) / 2,
            factor_sums,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    n_factors: int = 4,
    max_examples: int = 30_000,
    rounds: int = 4,
) -> FactorizationMachine:
    """Train a model on at most `max_examples` labelled documents, sampled by a hash of their ids.

    Each shard runs up to `rounds` rounds of selecting terms by gradient and fitting the selected
    terms. The final model averages the shards' log odds. Examples are deduplicated by text and
    label. Labels other than 0 and 1, labels without a document and documents with conflicting
    labels are ignored. Unless both classes are present, every text gets the same score.
    """
    texts = select_texts(deduplicate_by_key(docs))
    matched_labels = clean_labels(labels, label).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = store(sample_by_id(matched_labels, max_examples), "chosen-labels")
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    examples = store(examples, "examples")
    total_bytes = examples.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    digest = F.xxhash64("text", "label")
    sharded = examples.withColumns(
        {"digest": digest, "shard": F.pmod(digest, F.lit(n_shards))}
    )
    sharded = sharded.repartitionById(
        n_shards, F.col("shard").cast("int")
    ).sortWithinPartitions("digest")
    model_rows = sharded.mapInArrow(
        partial(_train_shard, n_factors, rounds), _MODEL_SCHEMA
    ).collect()
    models = [
        FactorizationMachine(
            np.array(row.terms, np.int64),
            row.bias,
            np.array(row.weights),
            np.reshape(row.factors, (len(row.terms), n_factors)),
        )
        for row in sorted(model_rows)
    ]
    return average_models(models or [_baseline_model(np.zeros(0), n_factors)])


def average_models(models: list[FactorizationMachine]) -> FactorizationMachine:
    """Merge models into one that predicts their mean log odds, concatenating their factors."""
    terms = np.unique(np.concatenate([model.terms for model in models]))
    weights, factors = np.zeros(len(terms)), []
    for model in models:
        indices = np.searchsorted(terms, model.terms)
        weights[indices] += model.weights / len(models)
        factors.append(np.zeros((len(terms), model.factors.shape[1])))
        factors[-1][indices] = model.factors / math.sqrt(len(models))
    bias = float(np.mean([model.bias for model in models]))
    return FactorizationMachine(terms, bias, weights, np.hstack(factors))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return (doc_id, score), where score is the probability that the document is toxic.

    Texts that are null, empty or have no known terms get the model's base rate. Rows with a null
    doc_id are dropped, and rows are deduplicated by doc_id, keeping the smallest text. Other columns
    are ignored. Long texts are not truncated. An empty input gives an empty result.
    """
    texts = select_texts(deduplicate_by_key(docs))
    return texts.mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def _train_shard(
    n_factors: int, rounds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, labels = [], []
    for batch in slice_batches(batches):
        rows, terms, counts = _count_term_pairs(
            *map(np.concatenate, zip(*_term_hashes(batch["text"])))
        )
        chunks.append(
            ((rows + len(labels)).astype(np.int32), terms, counts.astype(np.int32))
        )
        labels += batch["label"].to_pylist()
    if not labels:
        return
    rows, terms, counts = map(np.concatenate, zip(*chunks))
    del chunks
    dict_encoded = pc.dictionary_encode(terms)
    terms = dict_encoded.dictionary.to_numpy()
    columns = dict_encoded.indices.to_numpy()
    entries = SparseEntries(rows, columns, _sublinear_tf(counts))
    model = _train_with_term_selection(
        terms, entries, np.array(labels), n_factors, rounds
    )
    list_columns = {
        n: to_list_array(getattr(model, n).reshape(1, -1))
        for n in ("terms", "weights", "factors")
    }
    model_batch = pa.record_batch(
        {"shard": batch["shard"][:1], "bias": [model.bias], **list_columns}
    )
    yield model_batch.select(["shard", "terms", "bias", "weights", "factors"])


def _train_with_term_selection(
    terms: np.ndarray,
    entries: SparseEntries,
    labels: np.ndarray,
    n_factors: int,
    rounds: int,
) -> FactorizationMachine:
    """Fit by forward selection: each round adds the terms with significant gradients and refits."""
    model = _baseline_model(labels, n_factors)
    is_active = np.zeros(len(terms), bool)
    active_entries = SparseEntries(*(values[:0] for values in entries))
    for _ in range(rounds if 0 < labels.sum() < len(labels) else 0):
        logits, factor_sums = model.logits(active_entries, len(labels))
        probs = _sigmoid(logits)
        prev_n_active = is_active.sum()
        # A weight's gradient has the same scale in every row; a factor's scales with its row sum.
        for scale in (
            np.ones(len(labels)),
            *(s / np.abs(s).max() for s in factor_sums if s.any()),
        ):
            gradients = (labels - probs) * scale
            variances = probs * (1 - probs) * scale**2
            is_active |= (
                _term_significance(entries, gradients, variances)
                >= _SIGNIFICANCE_THRESHOLD
            )
        if is_active.sum() == prev_n_active:
            break
        active_terms = np.sort(terms[is_active])
        entry_mask = is_active[entries.columns]
        columns = np.searchsorted(active_terms, terms[entries.columns[entry_mask]])
        active_entries = SparseEntries(
            entries.rows[entry_mask], columns, entries.strengths[entry_mask]
        )
        model = _fit_model(active_terms, active_entries, labels, n_factors)
    return model


def _term_significance(
    entries: SparseEntries, gradients: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return the significance of each term's summed row `gradients`, using Bennett's inequality."""
    variance = np.bincount(entries.columns, variances[entries.rows]) + _MIN_VARIANCE
    deviation = np.abs(np.bincount(entries.columns, gradients[entries.rows])) / variance
    return 2 * variance * ((1 + deviation) * np.log1p(deviation) - deviation)


def _baseline_model(labels: np.ndarray, n_factors: int) -> FactorizationMachine:
    """Return a bias-only model that predicts the positive rate, smoothed toward a 10% prior."""
    bias = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 4.5))
    return FactorizationMachine(
        np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, n_factors))
    )


def _fit_model(
    terms: np.ndarray,
    entries: SparseEntries,
    labels: np.ndarray,
    n_factors: int,
    steps: int = 200,
    l1_penalty: float = 1.0,
    l2_penalty: float = 2.0,
    dropout: float = 0.1,
) -> FactorizationMachine:
    """Minimise the log loss with Adam, using an L1 penalty on weights and an L2 penalty on factors.

    Most toxic examples contain many insults, so no single one would need a large weight. Applying
    dropout to the entries in each step trains the model to detect toxicity from fewer terms.
    """
    n_terms, (rows, columns, _), rng = len(terms), entries, np.random.default_rng(0)
    params = np.zeros(1 + n_terms * (1 + n_factors))
    weights = params[1 : 1 + n_terms]
    factors = params[1 + n_terms :].reshape(n_terms, n_factors)
    params[0] = _baseline_model(labels, n_factors).bias
    factors[:] = rng.normal(0, 0.01, factors.shape)
    model = FactorizationMachine(terms, params[0], weights, factors)
    learning_rates = np.concatenate(
        [np.full(1 + n_terms, 0.2), np.full(factors.size, 0.04)]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        masked_values = entries.strengths * (rng.random(len(rows)) >= dropout)
        logits, factor_sums = model.logits(
            SparseEntries(rows, columns, masked_values), len(labels)
        )
        errors = _sigmoid(logits) - labels
        entry_grads = errors[rows] * masked_values
        weight_grads = np.bincount(columns, entry_grads, n_terms)
        factor_grads = [
            np.bincount(columns, entry_grads * factor_sum[rows], n_terms)
            for factor_sum in factor_sums
        ]
        factor_grads = np.reshape(factor_grads, (n_factors, n_terms)).T
        self_interaction = np.bincount(columns, entry_grads * masked_values, n_terms)
        factor_grads = factor_grads + (l2_penalty - self_interaction[:, None]) * factors
        gradient = np.concatenate([[errors.sum()], weight_grads, factor_grads.ravel()])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        step_size = (
            learning_rates
            * (1 - step / (steps + 1))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.1)
        )
        params -= step_size * first_moment / (1 - 0.9**step)
        l1_threshold = l1_penalty * step_size[1 : 1 + n_terms]
        weights -= np.clip(weights, -l1_threshold, l1_threshold)
        model = replace(model, bias=params[0])
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, term hashes) for whole words, then for each stem length."""
    words, rows = split_words(replace_punctuation(pc.utf8_lower(texts)))
    lengths = pc.binary_length(words).to_numpy()
    yield rows, (hash_strings(words) >> (64 - _TERM_BITS)).view(np.int64)
    for stem_length in STEM_BYTES:
        stems = ~hash_strings(words, stem_length) >> (64 - _TERM_BITS)
        yield rows[lengths >= stem_length], stems[lengths >= stem_length].view(np.int64)


def _count_term_pairs(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, term) pairs and their counts."""
    pairs = np.sort(rows << _TERM_BITS | terms)
    starts = run_start_indices(pairs)
    counts = np.diff(starts, append=len(pairs))
    pairs = pairs[starts]
    return pairs >> _TERM_BITS, pairs & ((1 << _TERM_BITS) - 1), counts


def _count_known_terms(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return (row, index in `terms`, count) for each of the `terms` that occurs in a text."""
    mask = (1 << _PREFILTER_BITS) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[terms & mask] = True
    matches = []
    for rows, hashes in _term_hashes(texts):
        candidates = np.flatnonzero(prefilter[hashes & mask])
        columns = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
        is_known = terms[columns] == hashes[candidates]
        matches.append((rows[candidates[is_known]], columns[is_known]))
    return _count_term_pairs(*map(np.concatenate, zip(*matches)))


def _score_batches(
    model: FactorizationMachine, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, columns, counts = _count_known_terms(model.terms, batch["text"])
        logits, _ = model.logits(
            SparseEntries(rows, columns, _sublinear_tf(counts)), batch.num_rows
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(logits)})
