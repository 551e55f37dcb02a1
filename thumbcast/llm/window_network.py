"""A small network that predicts a masked token from the context tokens on both sides of it.

The context embeddings are concatenated and passed through one hidden ReLU layer. The output is a hierarchical softmax:
a token id is written in mixed radix, and each digit is predicted by a small softmax whose prior is the corpus frequency
of that digit given the earlier ones. The product is a proper distribution over all ids at a fraction of the cost of a
full softmax, and an untrained network is equivalent to the unigram model.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

BOUNDARY = 0

_SCORING_ROWS = 1024
_STEPS_PER_DECAY = 32
_WEIGHT_DECAY = 0.1
_SQUARINGS = 4
_LOGIT_UNIT = 6 << _SQUARINGS


@dataclass(frozen=True)
class NetworkShape:
    """The context size on each side, the layer widths, and the radices, whose product is the number of token ids."""

    radius: int = 2
    embedding: int = 8
    hidden: int = 32
    radices: tuple[int, ...] = (4, 32, 8, 8, 8)

    def __post_init__(self):
        if (
            min(self.radius, self.embedding, self.hidden) < 1
            or not 2 < self.n_ids <= 1 << 16
        ):
            raise ValueError("a network needs positive sizes and from 3 to 65,536 ids")
        if self.embedding % 2:
            raise ValueError("embeddings need an even width")

    @property
    def n_ids(self) -> int:
        """The number of token ids."""
        return math.prod(self.radices)

    @property
    def layers(self) -> list[tuple[int, int]]:
        """The shapes of the embeddings, the hidden weights and biases, and the output weights with their biases."""
        hidden = [(self.hidden, 2 * self.radius * self.embedding), (self.hidden, 1)]
        return [
            (self.n_ids, self.embedding),
            *hidden,
            (sum(self.radices), self.hidden + 1),
        ]

    def ids_by_leading_digits(self) -> list[int]:
        """Return all ids sorted by their first digit, then their second, and so on. The boundary id comes first."""
        return np.arange(self.n_ids).reshape(self.radices[::-1]).T.ravel().tolist()

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return a flat parameter vector with random embeddings and hidden weights, and zeros elsewhere."""
        scales = (0.3, math.sqrt(2 / self.layers[1][1]), 0, 0)
        rng = np.random.default_rng(seed)
        parts = [
            rng.normal(0, scale, math.prod(layer))
            for layer, scale in zip(self.layers, scales)
        ]
        return np.concatenate(parts).astype(np.float32)


class WindowNetwork:
    """A masked-token network with its own copy of ``weights``. ``counts`` is the corpus frequency of each id.

    Its methods take a ``stream`` of ids with ``radius`` boundary ids around every text, and ``positions`` in it.
    """

    def __init__(self, shape: NetworkShape, counts: np.ndarray, weights: np.ndarray):
        self.weights = np.array(weights, np.float32)
        parts = np.split(
            self.weights, list(accumulate(map(math.prod, shape.layers)))[:-1]
        )
        self._embeddings, *self._dense = (
            part.reshape(layer) for part, layer in zip(parts, shape.layers)
        )
        self._window = np.r_[-shape.radius : 0, 1 : shape.radius + 1][:, None]
        self._shares = unigram_probabilities(counts)
        self._digit_rows = [
            slice(*bounds) for bounds in pairwise([0, *accumulate(shape.radices)])
        ]

        ids = np.arange(shape.n_ids)
        n_prefixes = 1
        priors = []
        target_rows = []
        prefixes = ids[: max(shape.n_ids // shape.radices[-1], shape.radices[0])]
        for radix, rows in zip(shape.radices, self._digit_rows):
            joint = np.bincount(ids % (n_prefixes * radix), self._shares).reshape(
                radix, n_prefixes
            )
            priors.append(np.log(joint / joint.sum(axis=0))[:, prefixes % n_prefixes])
            target_rows.append(rows.start + ids // n_prefixes % radix)
            n_prefixes *= radix
        self._answers = np.array(target_rows, np.uint16).T.copy()
        # The first two digits' priors depend only on the first, so they enter the output layer via its one-hot vector.
        priors = (np.vstack(priors) / _LOGIT_UNIT).astype(np.float32)
        self._n_early = sum(shape.radices[:2])
        self._later_priors = priors[self._n_early :].T.copy()
        self._early_priors = priors[:, : shape.radices[0]].copy()
        self._early_priors[self._n_early :] = 0
        self._first_digits = np.arange(shape.radices[0])[:, None]

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of the token at each position, given its context."""
        probs = np.empty(len(positions))
        for start in range(0, len(positions), _SCORING_ROWS):
            *_, exp_logits, sums, target_indices = self._forward(
                stream, positions[start : start + _SCORING_ROWS]
            )
            probs[start : start + _SCORING_ROWS] = (
                exp_logits.take(target_indices) / sums
            ).prod(axis=0, dtype=np.float64)
        return np.log(np.maximum(probs, np.finfo(float).tiny))

    def gradients(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context ids, and the embedding and dense gradients of the summed negative log-likelihood."""
        context_ids, inputs, hidden, logit_grad, sums, target_indices = self._forward(
            stream, positions
        )
        for rows, scale in zip(self._digit_rows, 1 / sums):
            logit_grad[rows] *= scale
        logit_grad.put(target_indices, logit_grad.take(target_indices) - 1)
        hidden_weights, _, output_weights = self._dense
        hidden_grad = output_weights[:, :-1].T @ logit_grad
        hidden_grad *= hidden[:-1] > 0
        dense_grad = np.concatenate(
            [hidden_grad @ inputs, hidden_grad.sum(axis=1), logit_grad @ hidden.T],
            axis=None,
        )
        return (
            context_ids.ravel(),
            (hidden_grad.T @ hidden_weights).reshape(context_ids.size, -1),
            dense_grad,
        )

    def train(
        self, stream: np.ndarray, positions: np.ndarray, batch: int, rate: float
    ) -> None:
        """Train for one pass over the positions in order, using Adam for the dense layers and SGD for the embeddings.

        An embedding's step size decreases with the expected number of occurrences of its token in a batch.
        """
        dense = self.weights[self._embeddings.size :]
        mean = np.zeros_like(dense)
        mean_sq = np.zeros_like(dense)
        step_sizes = -20 * rate / np.sqrt(1 + self._shares * batch * len(self._window))
        step_sizes = np.repeat(
            step_sizes.astype(np.float32)[:, None], self._embeddings.shape[1], axis=1
        )
        # View the embeddings as complex numbers so that each scatter-add updates two values.
        packed = self._embeddings.view(np.complex64).ravel()
        offsets = np.arange(len(packed)).reshape(len(step_sizes), -1)
        for step, start in enumerate(range(0, len(positions), batch), start=1):
            context_ids, embedding_grad, dense_grad = self.gradients(
                stream, positions[start : start + batch]
            )
            embedding_grad *= step_sizes.take(context_ids, axis=0)
            np.add.at(
                packed,
                offsets.take(context_ids, axis=0).ravel(),
                embedding_grad.view(np.complex64).ravel(),
            )
            mean += 0.1 * (dense_grad - mean)
            mean_sq += 0.01 * (dense_grad * dense_grad - mean_sq)
            dense -= (
                rate
                / (1 - 0.9**step)
                * mean
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-4)
            )
            if step % _STEPS_PER_DECAY == 0:
                self._decay(math.exp(-rate * _WEIGHT_DECAY * _STEPS_PER_DECAY))

    def _decay(self, factor: float) -> None:
        """Apply weight decay to the dense layers and centre each softmax's weights, so long runs do not diverge.

        Otherwise, under Adam the weights keep growing until the embedding updates overshoot, and the logits of a
        softmax drift down together until their exponentials underflow.
        """
        for layer in self._dense:
            layer *= factor
        for softmax_weights in (self._dense[-1][rows] for rows in self._digit_rows):
            softmax_weights -= softmax_weights.mean(axis=0)

    def _forward(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a forward pass. Activations have one column per position, so the small softmaxes run across long rows.

        The last three results are the exponentiated logits, their sum per softmax, and the target digits' flat indices.
        """
        hidden_weights, hidden_bias, output_weights = self._dense
        context_ids = np.ascontiguousarray(
            stream.take(positions + self._window).T, np.intp
        )
        targets = stream.take(positions).astype(np.intp)
        n_positions = len(positions)
        inputs = self._embeddings.take(context_ids, axis=0).reshape(n_positions, -1)
        target_rows = np.ascontiguousarray(
            self._answers.take(targets, axis=0).T, np.intp
        )
        activations = np.empty(
            (len(hidden_bias) + 1 + len(self._first_digits), n_positions), np.float32
        )
        hidden = activations[: len(hidden_bias) + 1]
        np.matmul(hidden_weights, inputs.T, out=hidden[:-1])
        hidden[:-1] += hidden_bias
        hidden[-1] = 1
        # np.maximum is vectorised against an array, but not against a scalar.
        np.maximum(hidden, np.zeros_like(hidden), out=hidden)
        activations[len(hidden) :] = target_rows[0] == self._first_digits
        logits = (
            np.concatenate([output_weights / _LOGIT_UNIT, self._early_priors], axis=1)
            @ activations
        )
        logits[self._n_early :] += self._later_priors.take(
            targets, axis=0, mode="wrap"
        ).T
        exp_logits = _approximate_exp(logits)
        sums = np.array([np.add.reduce(exp_logits[rows]) for rows in self._digit_rows])
        return (
            context_ids,
            inputs,
            hidden,
            exp_logits,
            sums,
            target_rows * n_positions + np.arange(n_positions),
        )


def unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return unigram probabilities, with additive smoothing for ids that are absent from the corpus."""
    return (counts + 1e-3) / (counts + 1e-3).sum()


def build_token_stream(
    lengths: np.ndarray, ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boundary-padded stream of texts with the given lengths, and each token's position in it."""
    positions = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * radius, lengths
    )
    stream = np.full(len(ids) + (len(lengths) + 1) * radius, BOUNDARY, np.uint16)
    stream[positions] = ids
    return stream, positions


def _approximate_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp(logits * _LOGIT_UNIT)`` by scaling and squaring a Pade approximant.

    The result is within 0.3% from exp(-10) to exp(10). It can neither overflow nor reach 0, and unlike ``np.exp`` it is
    vectorised on every processor.
    """
    denominator = np.square(logits)
    denominator += 1 / 3
    result = denominator + logits
    result /= np.subtract(denominator, logits, out=denominator)
    for _ in range(_SQUARINGS):
        np.square(result, out=result)
    return result
