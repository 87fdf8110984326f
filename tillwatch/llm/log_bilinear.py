"""A log-bilinear language model, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The next symbol's embedding is predicted as a position-weighted sum of the context symbols' embeddings.
The softmax is factored over equal-sized classes as P(class) * P(symbol | class), so exact normalisation takes two
small matrix products rather than one over the whole vocabulary.
"""

from dataclasses import dataclass, replace

import numpy as np

from tillwatch.llm.batches import positions_in_groups

# Tokens in a group share their noise samples, so the noise logits can be computed as a matrix product.
NOISE_SAMPLES = 16
GROUP_TOKENS = 64
STEP_GROUPS = 64

# AdaGrad's initial accumulator value. It limits the update from a single occurrence of a rare symbol.
DAMPING = 10.0

SCORING_TOKENS = 2**14


@dataclass(frozen=True)
class LogBilinear:
    """The model's shape and parameters. ``unigram`` holds the symbols' probabilities, one row per class."""

    unigram: np.ndarray
    context_length: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context_length: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        size = (unigram.size + 1 + context_length) * dimensions + (
            unigram.size + len(unigram)
        ) * (dimensions + 1)
        model = cls(unigram, context_length, dimensions, np.zeros(size, np.float32))
        inputs, position_weights, outputs = model._views(model.parameters)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        position_weights[:] = 1 / np.arange(1, context_length + 1)[:, None]
        outputs[:, -1] = np.log(model._output_frequencies())
        return model

    def trained(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> "LogBilinear":
        """Return a copy of the model trained for one shuffled epoch on concatenated documents of the given lengths."""
        model = replace(self, parameters=self.parameters.copy())
        contexts = self._contexts(symbols, lengths)
        groups = np.resize(
            rng.permutation(len(symbols)),
            (-(-len(symbols) // GROUP_TOKENS), GROUP_TOKENS),
        )
        noise = rng.choice(
            self.unigram.size, (len(groups), NOISE_SAMPLES), p=self.unigram.ravel()
        )
        squared_grad_sum = np.full_like(model.parameters, DAMPING)
        # Ramp up the batch size so that even a short epoch makes many updates.
        batch_ends = np.minimum(np.arange(len(groups)) + 1, STEP_GROUPS).cumsum()
        split_points = batch_ends[batch_ends < len(groups)]
        for batch_indices, batch_noise in zip(
            np.split(groups, split_points), np.split(noise, split_points)
        ):
            gradient = model.gradient(
                contexts[:, batch_indices], symbols[batch_indices], batch_noise
            )
            squared_grad_sum += gradient * gradient
            model.parameters[:] -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for each group's symbols and their classes against its noise samples."""
        inputs, position_weights, outputs = self._views(self.parameters)
        gradient = np.zeros_like(self.parameters)
        d_inputs, d_position_weights, d_outputs = self._views(gradient)
        # Subtract the log expected noise count from the bias, so a dot product is the log-odds of target versus noise.
        nce_outputs = outputs.copy()
        nce_outputs[:, -1] -= np.log(NOISE_SAMPLES * self._output_frequencies())

        context_vectors = inputs.take(contexts, axis=0)
        predicted = self._predict(context_vectors)
        d_predicted = np.zeros_like(predicted)
        for target_ids, noise_ids in (
            (symbols, noise),
            (self._class_rows(symbols), self._class_rows(noise)),
        ):
            target_vectors = nce_outputs.take(target_ids, axis=0)
            noise_vectors = nce_outputs.take(noise_ids, axis=0)
            target_error = (
                _sigmoid(np.einsum("gtd,gtd->gt", predicted, target_vectors))[..., None]
                - 1
            )
            noise_error = _sigmoid(predicted @ noise_vectors.mT)
            d_predicted += target_error * target_vectors + noise_error @ noise_vectors
            _scatter_add_rows(d_outputs, target_ids, target_error * predicted)
            _scatter_add_rows(d_outputs, noise_ids, noise_error.mT @ predicted)
        d_predicted = np.ascontiguousarray(d_predicted[..., :-1])
        d_position_weights[:] = np.einsum("cgtd,gtd->cd", context_vectors, d_predicted)
        _scatter_add_rows(
            d_inputs, contexts, position_weights[:, None, None] * d_predicted
        )
        return gradient

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each symbol given the preceding ones in its document."""
        inputs, _, outputs = self._views(self.parameters)
        symbol_vectors = outputs[: self.unigram.size].reshape(*self.unigram.shape, -1)
        class_vectors = outputs[self.unigram.size :]
        contexts = self._contexts(symbols, lengths)
        class_ids, index_in_class = np.divmod(symbols, self.unigram.shape[1])
        indices_by_class = np.split(
            np.argsort(class_ids, kind="stable"), np.bincount(class_ids).cumsum()[:-1]
        )
        log_probs = np.zeros(len(symbols))
        for class_id, token_indices in enumerate(indices_by_class):
            for start in range(0, len(token_indices), SCORING_TOKENS):
                batch_indices = token_indices[start : start + SCORING_TOKENS]
                predicted = self._predict(
                    inputs.take(contexts[:, batch_indices], axis=0)
                ).T
                log_probs[batch_indices] = _log_softmax_at(
                    class_vectors @ predicted, class_id
                )
                log_probs[batch_indices] += _log_softmax_at(
                    symbol_vectors[class_id] @ predicted, index_in_class[batch_indices]
                )
        return log_probs

    def _views(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, position weights and output (symbol and class) embeddings with bias."""
        inputs, position_weights, outputs = np.split(
            flat,
            self.dimensions * np.cumsum([self.unigram.size + 1, self.context_length]),
        )
        dim = self.dimensions
        return (
            inputs.reshape(-1, dim),
            position_weights.reshape(-1, dim),
            outputs.reshape(-1, dim + 1),
        )

    def _contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the context symbols, one row per lag, using a padding symbol before the start of a document."""
        positions = positions_in_groups(lengths)
        lags = range(1, self.context_length + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), self.unigram.size)
                for lag in lags
            ]
        )

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        """Return the predicted embeddings, each with a trailing 1 for the bias term."""
        predicted = np.ones(
            (*context_vectors.shape[1:-1], self.dimensions + 1), np.float32
        )
        predicted[..., :-1] = np.einsum(
            "c...d,cd->...d", context_vectors, self._views(self.parameters)[1]
        )
        return predicted

    def _class_rows(self, symbols: np.ndarray) -> np.ndarray:
        return self.unigram.size + symbols // self.unigram.shape[1]

    def _output_frequencies(self) -> np.ndarray:
        return np.concatenate([self.unigram.ravel(), self.unigram.sum(axis=1)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    rows = rows.ravel().astype(np.intp)
    for column, column_values in enumerate(values.reshape(len(rows), -1).T):
        table[:, column] += np.bincount(rows, column_values, len(table))


def _log_softmax_at(logits: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    logits -= logits.max(axis=0)
    return logits[rows, np.arange(logits.shape[1])] - np.log(np.exp(logits).sum(axis=0))
