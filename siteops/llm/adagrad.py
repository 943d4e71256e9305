"""AdaGrad optimiser for small models trained on bounded samples."""

import numpy as np


class AdaGrad:
    """Updates a parameter array in place, with an adaptive learning rate per parameter."""

    def __init__(
        self, parameters: np.ndarray, rate: float | np.ndarray, damping: float
    ):
        self._parameters = parameters
        self._rates = np.broadcast_to(
            np.asarray(rate, parameters.dtype), parameters.shape
        )
        self._squares = np.full_like(parameters, damping)

    def descend(
        self, gradient: np.ndarray, lasso=None, ridge=None, at=slice(None)
    ) -> None:
        """Take a gradient descent step, then apply the L1 and L2 proximal operators.

        If ``at`` is given, only those indices are updated. They must be unique, and the other
        arguments must be aligned with them.
        """
        self._squares[at] = squared_grad_sum = self._squares[at] + gradient**2
        step_size = self._rates[at] / np.sqrt(squared_grad_sum)
        updated = self._parameters[at] - step_size * gradient
        if lasso is not None:
            updated -= np.clip(updated, -step_size * lasso, step_size * lasso)
        if ridge is not None:
            updated /= 1 + step_size * ridge
        self._parameters[at] = updated
