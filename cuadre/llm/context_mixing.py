"""A bit-level language model based on logistic mixing of hashed contexts (following Mahoney, 2005).

Each *predictor* hashes the last few bytes and the preceding bits of the current byte into a table of zero and one
counts. A *mixer* computes a weighted sum of the predictors' log-odds. A *gate* selects the weights based on the longest
previously seen context, its frequency, and the bit position. An *adaptive probability map* (APM) then refines the sum.
The mixer and the APM are trained online by mini-batch gradient descent.

The trained model's prediction for a byte depends only on its *n-gram*: the byte and the four before it. Spark therefore
counts n-grams over the whole corpus first, and training processes each distinct n-gram once, weighted by its count.
Shards of n-grams are trained in parallel and their parameters averaged. Training uses leave-one-out counts, so the
mixer sees the predictors as they would behave on unseen text.

The model also adapts during scoring: a final mixer combines the trained model with two low-order contexts, weighted by
their performance on the current text so far. It is reset for each text, so scores do not depend on other rows or on
row order.

Text is normalized before modelling: it is split on ASCII whitespace, A-Z is lowercased, and the words are joined with
spaces and terminated with a line feed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from cuadre.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    build_list_array,
    splitmix64,
    sigmoid,
)
from cuadre.llm.corpus import Columns, annotate, store, sanitized_text
from cuadre.llm.words import Words, unpack_string_array

# (context length in bytes, log2 of the hash table size) for each predictor.
PREDICTORS = ((0, 8), (1, 18), (2, 20), (3, 21), (4, 22))
SHARD_GRAMS = 250_000
ADAPTATION_RATE = 0.0005

_MAX_ORDER = max(order for order, _ in PREDICTORS)
_TABLE_OFFSETS = sizes_to_offsets(np.array([1 << bits for _, bits in PREDICTORS]))
_PSEUDOCOUNT = 0.2
_CONFIDENCE_LEVELS = 6
_NUM_GATES = (len(PREDICTORS) + 1) * _CONFIDENCE_LEVELS * 8
_MAP_KNOTS, _MAP_REACH = 13, 12.0
_LEARNING_RATE, _GRAMS_PER_STEP = 0.05, 256
_FALLBACKS = (1, 2)
_BYTES_PER_STEP = 256
_SUREST = 40.0
_TEXTS_IN_STEP = 32
_GRAMS_AT_ONCE = 4096
_GRAMS_PER_TASK = 1 << 22
_CELLS_AT_ONCE = 1 << 18
# Each byte of text needs an 8-byte n-gram, and each distinct n-gram needs 96 bytes of log-odds.
_BYTES_PER_CHUNK = 2 << 20
_BIT_POSITIONS = np.arange(8)[:, None]


@dataclass(frozen=True)
class _BitFeatures:
    """Per-bit features for a batch of n-grams. Arrays have one row per bit position and one column per n-gram."""

    values: np.ndarray
    partial_bytes: np.ndarray
    log_odds: list[np.ndarray]
    gates: np.ndarray


class _Mixer:
    """The gated mixer weights and the APM, both stored in a single ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray | None = None):
        num_weights = len(PREDICTORS) * _NUM_GATES
        if parameters is None:
            longest_order = np.arange(_NUM_GATES) // (_CONFIDENCE_LEVELS * 8) - 1
            initial_weights = np.where(
                np.arange(len(PREDICTORS))[:, None] == longest_order, 0.8, 0.05
            )
            parameters = np.append(initial_weights, np.zeros(256 * _MAP_KNOTS))
        self.parameters = parameters.astype(np.float32)
        self._size = num_weights

    def predict(
        self, features: _BitFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed and refined log-odds of a 1 bit, the lower APM knot, and the interpolation fraction."""
        weights = self.parameters[: self._size].reshape(len(PREDICTORS), _NUM_GATES)
        mixed = sum(
            row[features.gates] * odds for row, odds in zip(weights, features.log_odds)
        )
        position = np.clip(
            (mixed + _MAP_REACH) * ((_MAP_KNOTS - 1) / (2 * _MAP_REACH)),
            0,
            _MAP_KNOTS - 1.001,
        )
        lower = np.floor(position)
        knots = self._size + features.partial_bytes * _MAP_KNOTS + lower.astype(np.intp)
        frac = position - lower
        return (
            mixed,
            mixed
            + self.parameters[knots] * (1 - frac)
            + self.parameters[knots + 1] * frac,
            knots,
            frac,
        )

    def gradient(
        self, features: _BitFeatures, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the weighted log-likelihood gradient, with the mixer and the APM each scored on its own output."""
        mixed, refined, knots, frac = self.predict(features)
        mixer_error, apm_error = (
            (features.values - sigmoid(odds)) * sample_weights
            for odds in (mixed, refined)
        )
        indices = [i * _NUM_GATES + features.gates for i in range(len(PREDICTORS))] + [
            knots,
            knots + 1,
        ]
        gradients = [mixer_error * odds for odds in features.log_odds] + [
            apm_error * (1 - frac),
            apm_error * frac,
        ]
        return np.bincount(np.ravel(indices), np.ravel(gradients), len(self.parameters))


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. ``counters`` holds the zero and one counts of every predictor slot: 58 MB for any corpus."""

    counters: np.ndarray
    mixer: _Mixer

    def opinions(self, grams: np.ndarray) -> np.ndarray:
        """Return the log-odds of each n-gram's observed bits under the trained model and the ``_FALLBACKS``."""
        log_odds = np.zeros((len(grams), 1 + len(_FALLBACKS), 8), np.float32)
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            features = _compute_bit_features(
                self.counters, grams[start : start + _GRAMS_AT_ONCE]
            )
            logits = [
                self.mixer.predict(features)[1],
                *(features.log_odds[predictor] for predictor in _FALLBACKS),
            ]
            log_odds[start : start + _GRAMS_AT_ONCE] = np.moveaxis(
                np.stack(logits) * (2 * features.values - 1), -1, 0
            )
        return log_odds

    def measure(
        self, texts: pa.Array, adaptation_rate: float = ADAPTATION_RATE
    ) -> Columns:
        sizes = np.zeros(len(texts), np.int64)
        bits = np.zeros(len(texts))
        for chunk in _chunk_texts(texts):
            sizes[chunk], bits[chunk] = self._code(texts[chunk], adaptation_rate)
        return {
            "n_bytes": sizes,
            "bits_per_byte": bits / sizes,
            "log10_probability": -bits * math.log10(2),
        }

    def _code(
        self, texts: pa.Array, adaptation_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalized size in bytes and its code length in bits."""
        grams, offsets = _extract_grams(texts)
        grams = pa.array(grams).dictionary_encode()
        sizes = np.diff(offsets)
        bits = np.zeros(len(texts))
        log_odds = self.opinions(grams.dictionary.to_numpy())
        gram_ids = grams.indices.to_numpy()
        for batch in np.array_split(
            np.argsort(-sizes), math.ceil(len(texts) / _TEXTS_IN_STEP)
        ):
            bits[batch] = _adaptive_code_lengths(
                log_odds, gram_ids, offsets[batch], sizes[batch], adaptation_rate
            )
        return sizes, bits


def fit_context_mixing(
    docs: DataFrame, shard_grams: int = SHARD_GRAMS
) -> ContextMixingModel:
    """Train on all of ``docs`` in shards of about ``shard_grams`` n-grams. Empty input yields a uniform model."""
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_grams, "gram bigint, count bigint"
    )
    grams = store(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
        bytes=F.sum("count"),
    )
    counters = _collect_counters(grams.rows)
    if not grams.size:
        return ContextMixingModel(counters, _Mixer())

    broadcast_counters = docs.sparkSession.sparkContext.broadcast(counters)
    total_bytes = grams.metrics["bytes"]

    def fit_shard(shard: pa.Table) -> pa.Table:
        counts = shard["count"].to_numpy()
        parameters = _fit_mixer(
            broadcast_counters.value, shard["gram"].to_numpy(), counts
        ).parameters
        return pa.table(
            {
                "place": np.arange(len(parameters)),
                "share": parameters * (counts.sum() / total_bytes),
            }
        )

    shards = grams.rows.withColumn(
        "shard", pmod(xxhash64("gram"), lit(math.ceil(grams.size / shard_grams)))
    )
    weighted_params = shards.groupBy("shard").applyInArrow(
        fit_shard, "place bigint, share double"
    )
    averaged_params = (
        weighted_params.groupBy("place")
        .agg(F.sum("share").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    broadcast_counters.destroy()
    return ContextMixingModel(counters, _Mixer(averaged_params["value"].to_numpy()))


def score_context_mixing(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add or replace the columns ``n_bytes`` (after normalization), ``bits_per_byte`` and ``log10_probability``.

    Null and empty texts count as one byte, the terminator. Each row is scored independently and in full, so identical
    texts get identical scores.
    """
    # Broadcast the counters: in the closure, a worker would hold a pickled and an unpickled copy again for every task.
    broadcast_counters = docs.sparkSession.sparkContext.broadcast(model.counters)
    mixer = model.mixer

    def score_batch(texts: pa.Array) -> Columns:
        return ContextMixingModel(broadcast_counters.value, mixer).measure(texts)

    return annotate(
        docs,
        score_batch,
        "n_bytes bigint, bits_per_byte double, log10_probability double",
    )


def _adaptive_code_lengths(
    log_odds: np.ndarray,
    gram_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Return the code lengths in bits of a batch of texts, which must be sorted longest first.

    Each text has its own final mixer, with separate weights per bit position. It starts with all weight on the trained
    model and takes a gradient step after every ``_BYTES_PER_STEP`` bytes.
    """
    position_mask = np.tile(np.eye(8, dtype=np.float32), (log_odds.shape[1], 1))
    log_odds = log_odds.reshape(len(log_odds), -1)
    nats = np.zeros(len(sizes))
    weights = np.tile(
        np.eye(*position_mask.shape, dtype=np.float32), (len(sizes), 1, 1)
    )
    for offset in range(0, sizes[0], _BYTES_PER_STEP):
        num_active = np.count_nonzero(sizes > offset)
        positions = np.arange(offset, min(offset + _BYTES_PER_STEP, sizes[0]))
        is_padding = positions >= sizes[:num_active, None]
        inputs = log_odds.take(
            gram_ids[starts[:num_active, None] + positions * ~is_padding], axis=0
        )
        error_odds = np.exp(np.clip(inputs @ -weights[:num_active], -_SUREST, _SUREST))
        error_odds[is_padding] = 0
        nats[:num_active] += np.log1p(error_odds).sum(axis=(1, 2), dtype=np.float64)
        weights[:num_active] += (
            rate * position_mask * (inputs.mT @ (error_odds / (1 + error_odds)))
        )
    return nats / math.log(2)


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, releasing unused Arrow memory before each because NumPy cannot reuse it."""
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CHUNK):
        pa.default_memory_pool().release_unused()
        yield chunk


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each normalized byte (with that byte least significant) and per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        build_list_array(words.bounds, words.strings.cast(pa.binary())), b" "
    )
    data, offsets = unpack_string_array(
        pc.binary_join_element_wise(b"\n" * 7, joined, b"\n", b"")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    is_content = np.ones(len(data), bool)
    is_content[offsets[:-1, None] + np.arange(7)] = False
    return (windows & (1 << 8 * _MAX_ORDER + 8) - 1)[
        is_content[7:]
    ], offsets - 7 * np.arange(len(offsets))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing whenever the buffer exceeds ``_GRAMS_PER_TASK`` rows."""
    buffer = []

    def flush() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(buffer)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer.clear()
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    for batch in batches:
        for chunk in _chunk_texts(batch["text"]):
            grams, counts = np.unique(
                _extract_grams(batch["text"][chunk])[0], return_counts=True
            )
            buffer.append(pa.table({"gram": grams, "count": counts}))
            if sum(map(len, buffer)) > _GRAMS_PER_TASK:
                yield from flush()
    if buffer:
        yield from flush()


def _compute_context_slots(
    grams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each bit's value, the preceding bits of its byte prefixed with a 1, and its slot in each predictor."""
    prefixed_bytes = grams & 0xFF | 0x100
    partial_bytes = prefixed_bytes >> 8 - _BIT_POSITIONS
    slots = []
    for (order, bits), offset in zip(PREDICTORS, _TABLE_OFFSETS):
        context_hash = (
            splitmix64((grams >> 8 & (1 << 8 * order) - 1).astype(np.uint64))
            >> 64 - bits
        )
        slots.append(offset + (context_hash.astype(np.int64) ^ partial_bytes))
    return prefixed_bytes >> 7 - _BIT_POSITIONS & 1, partial_bytes, slots


def _compute_bit_features(
    counters: np.ndarray, grams: np.ndarray, leave_out: bool = False
) -> _BitFeatures:
    values, partial_bytes, slots = _compute_context_slots(grams)
    values, log_odds = values.astype(np.float32), []
    seen = np.ones(values.shape, bool)
    depth = np.zeros(values.shape, np.uint8)
    support = np.ones_like(values)
    for indices in slots:
        zeros, ones = np.moveaxis(counters.take(indices, axis=0), -1, 0)
        if leave_out:
            zeros, ones = zeros - (1 - values), ones - values
        # A context can only have been seen if all shorter ones were; otherwise its count is a hash collision.
        seen &= zeros + ones > 0
        log_odds.append(np.log((ones + _PSEUDOCOUNT) / (zeros + _PSEUDOCOUNT)) * seen)
        depth += seen
        support = np.where(seen, zeros + ones, support)
    confidence = np.minimum(
        np.log2(support) * 0.6 + 0.5, _CONFIDENCE_LEVELS - 1
    ).astype(np.intp)
    return _BitFeatures(
        values,
        partial_bytes,
        log_odds,
        (depth * _CONFIDENCE_LEVELS + confidence) * 8 + _BIT_POSITIONS,
    )


def _collect_counters(gram_counts: DataFrame) -> np.ndarray:
    num_cells = 2 * int(_TABLE_OFFSETS[-1])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in batches:
            values, _, slots = _compute_context_slots(batch["gram"].to_numpy())
            for indices in slots:
                np.add.at(
                    totals,
                    np.ravel(2 * indices + values),
                    np.tile(batch["count"].to_numpy(), 8),
                )
        for start in range(0, num_cells, _CELLS_AT_ONCE):
            nonzero_cells = start + np.flatnonzero(
                totals[start : start + _CELLS_AT_ONCE]
            )
            yield pa.record_batch(
                {"cell": nonzero_cells.astype(np.int32), "count": totals[nonzero_cells]}
            )

    partial_counts = gram_counts.mapInArrow(count_partition, "cell int, count bigint")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counters = np.zeros(num_cells, np.float32)
    counters[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counters.reshape(-1, 2)


def _fit_mixer(counters: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> _Mixer:
    """Train a mixer with AdaGrad for one epoch, visiting the n-grams in hash order."""
    mixer = _Mixer()
    order = np.argsort(splitmix64(grams.astype(np.uint64)))
    sum_squared_gradients = np.ones(len(mixer.parameters))
    weights = counts / counts.mean()
    for batch in np.array_split(order, math.ceil(len(order) / _GRAMS_PER_STEP)):
        gradient = mixer.gradient(
            _compute_bit_features(counters, grams[batch], leave_out=True),
            weights[batch],
        )
        sum_squared_gradients += gradient**2
        mixer.parameters += _LEARNING_RATE * gradient / np.sqrt(sum_squared_gradients)
    return mixer
