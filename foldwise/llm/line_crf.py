"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters. A content line scores ``features @ weights``; label b after a scores ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for each sequence of lines as booleans, breaking ties in favour of content."""
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            labels += self._viterbi(scores[start:end])
        return np.array(labels, bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        boilerplate = 0.0
        content = scores[0]
        backpointers = []
        for score in scores[1:]:
            backpointers.append(
                (
                    content + trans_10 >= boilerplate + trans_00,
                    content + trans_11 >= boilerplate + trans_01,
                )
            )
            boilerplate, content = (
                max(content + trans_10, boilerplate + trans_00),
                max(content + trans_11, boilerplate + trans_01) + score,
            )
        path = [content >= boilerplate]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> "LineCrf":
        """Return the MAP estimate for equal-length sequences, under a Gaussian prior centred on this model.

        ``features`` has shape (sequences, lines, features) and ``labels`` has shape (sequences, lines).
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _crf_from_parameters(parameters).loss(features, labels)
            delta = parameters - prior
            return (loss + l2_penalty * delta @ delta / 2) / labels.size, (
                gradient + l2_penalty * delta
            ) / labels.size

        return _crf_from_parameters(_minimize_bfgs(objective, prior))

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient with the forward-backward algorithm."""
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
        log_potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line in range(log_potentials.shape[1]):
            forward[:, line + 1] = np.logaddexp.reduce(
                forward[:, line, :, None] + log_potentials[:, line], axis=1
            )
        for line in reversed(range(log_potentials.shape[1])):
            backward[:, line] = np.logaddexp.reduce(
                log_potentials[:, line] + backward[:, line + 1, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward[:, -1], axis=1)

        content_marginals = np.exp(forward[..., 1] + backward[..., 1] - log_z[:, None])
        pair_marginals = np.exp(
            forward[:, :-1, :, None]
            + log_potentials
            + backward[:, 1:, None, :]
            - log_z[:, None, None, None]
        )
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        loss = (
            log_z.sum()
            - (scores * labels).sum()
            - transition_counts @ self.transitions.ravel()
        )
        weight_gradient = np.einsum("sl,slf->f", content_marginals - labels, features)
        return loss, np.concatenate(
            [
                weight_gradient,
                pair_marginals.sum(axis=(0, 1)).ravel() - transition_counts,
            ]
        )


def _crf_from_parameters(parameters: np.ndarray) -> LineCrf:
    return LineCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` by BFGS with backtracking line search, until the gradient vanishes."""
    (value, gradient), inv_hessian = objective(point), np.eye(len(point))
    while np.abs(gradient).max() > 1e-6:
        step = -inv_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 0:
            break
        correction = np.eye(len(point)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = correction @ inv_hessian @ correction.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
    return point
