"""Train a small dense network on a single shard with mini-batch Adam.

Spark assigns rows to tasks and merges the results of all tasks; see ``trainer``.
"""

from __future__ import annotations

import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# An Adam update makes a dozen passes over its arrays. Chunks of this length stay in the CPU cache between passes.
ADAM_STRETCH = 2**15

# Maps a batch's network outputs and labels to its summed loss components and the loss gradient for each output.
Objective = Callable[[np.ndarray, np.ndarray], tuple[dict[str, float], np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. ``dropout`` has one rate per hidden layer, or is empty."""

    objective: Objective
    hidden_dims: tuple[int, ...]
    outputs: int
    lr: float
    batch_size: int
    dropout: tuple[float, ...] = ()
    batch_norm: bool = False
    weight_decay: float = 0.0
    seed: int = 42

    @property
    def layer_names(self) -> list[str]:
        return [f"hidden{depth + 1}" for depth in range(len(self.hidden_dims))] + [
            "head"
        ]

    def shapes(self, width: int) -> dict[str, tuple[int, ...]]:
        """Return the name and shape of every trainable tensor for the given input width."""
        shapes = {}
        for layer, units in zip(self.layer_names, (*self.hidden_dims, self.outputs)):
            shapes |= {f"{layer}.weight": (width, units), f"{layer}.bias": (units,)}
            if self.batch_norm and layer != "head":
                shapes |= {f"{layer}.gain": (units,), f"{layer}.shift": (units,)}
            width = units
        return shapes


@dataclass(frozen=True)
class Epoch:
    """Settings for one epoch: at least ``passes`` passes over the rows and ``min_steps`` sequential updates."""

    passes: float = 1.0
    min_steps: int = 0
    watch_gradients: bool = False

    def steps(self, shard_rows: int, batch_size: int) -> int:
        """Return the number of sequential updates per shard, at least ``min_steps`` regardless of shard count."""
        return max(
            math.ceil(self.passes * math.ceil(shard_rows / batch_size)), self.min_steps
        )


class NetworkTrainer:
    """Trains a network. Weights, Adam moments and batch-norm statistics share one flat ``state`` for averaging."""

    def __init__(
        self,
        config: TrainingConfig,
        width: int,
        state: np.ndarray | None = None,
        steps_done: int = 0,
    ):
        self.recipe, self.steps_done = config, steps_done
        shapes = config.shapes(width)
        size = sum(map(math.prod, shapes.values()))
        layout = {"weights": (size,), "first_moment": (size,), "second_moment": (size,)}
        if config.batch_norm:
            layout |= {
                f"{layer}.norm": (2, units)
                for layer, units in zip(config.layer_names, config.hidden_dims)
            }
        self.state = _aligned_copy(
            np.zeros(sum(map(math.prod, layout.values())), np.float32)
            if state is None
            else state
        )
        self.parts = _split_into_views(self.state, layout)
        self.tensors = _split_into_views(self.parts["weights"], shapes)
        gradient, scratch = (
            _aligned_copy(np.zeros(n, self.state.dtype))
            for n in (size, min(size, ADAM_STRETCH))
        )
        self.gradients = _split_into_views(gradient, shapes)
        buffers = [
            *(
                self.parts[name]
                for name in ("weights", "first_moment", "second_moment")
            ),
            gradient,
        ]
        self._stretches = [
            (
                *(buffer[start : start + ADAM_STRETCH] for buffer in buffers),
                scratch[: size - start],
            )
            for start in range(0, size, ADAM_STRETCH)
        ]
        if state is None:
            self._initialise()

    def _initialise(self) -> None:
        rng = np.random.default_rng(self.recipe.seed)
        for layer in self.recipe.layer_names:
            bound = max(len(self.tensors[f"{layer}.weight"]), 1) ** -0.5
            for name in (f"{layer}.weight", f"{layer}.bias"):
                self.tensors[name][:] = rng.uniform(
                    -bound, bound, self.tensors[name].shape
                )
            if f"{layer}.gain" in self.tensors:
                self.tensors[f"{layer}.gain"][:] = 1

    def learn(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        rng,
        watch_gradients: bool = False,
    ) -> dict:
        """Run one update per (features, labels) batch. Return the state and statistics for ``merge_shard_results``."""
        totals = Counter()
        gradient_history = (
            {name: [] for name in self.gradients} if watch_gradients else {}
        )
        last_step_at = time.perf_counter()
        for features, labels in batches:
            sampled_at = time.perf_counter()
            totals.update(self.differentiate(features, labels, rng))
            for name, history in gradient_history.items():
                flat = self.gradients[name].ravel()
                history.append(
                    (
                        flat.min(),
                        flat.max(),
                        np.einsum("i->", flat) / flat.size,
                        flat @ flat / flat.size,
                    )
                )
            self._adam_step()
            totals.update(
                steps=1, rows=len(labels), sample_seconds=sampled_at - last_step_at
            )
            last_step_at = time.perf_counter()
            totals["update_seconds"] += last_step_at - sampled_at
        totals["step_rows"] = self.steps_done * totals["rows"]
        gradient_stats = {
            name: _merge_gradient_stats(history)
            for name, history in gradient_history.items()
        }
        return {
            "state": self.state,
            "totals": dict(totals),
            "gradients": gradient_stats,
        }

    def differentiate(self, x: np.ndarray, labels: np.ndarray, rng) -> dict[str, float]:
        """Run the forward and backward passes for one batch, fill ``gradients`` and return the summed losses.

        Gradients are divided by the configured batch size, so that rows in a partial last batch are not overweighted.
        """
        config = self.recipe
        tensors = self.tensors
        gradients = self.gradients
        tape = []
        for depth, layer in enumerate(config.layer_names):
            inputs = x
            normalised = None
            std = None
            mask = None
            x = inputs @ tensors[f"{layer}.weight"]
            x += tensors[f"{layer}.bias"]
            if layer != "head":
                if config.batch_norm:
                    normalised, std = self._standardise(x, self.parts[f"{layer}.norm"])
                    x = normalised * tensors[f"{layer}.gain"]
                    x += tensors[f"{layer}.shift"]
                mask = _relu_dropout_mask(
                    x, config.dropout[depth] if config.dropout else 0.0, rng
                )
                x *= mask
            tape.append((layer, inputs, normalised, std, mask))

        losses, grad = config.objective(x, labels)
        grad = (grad / config.batch_size).astype(self.state.dtype)
        while tape:
            layer, inputs, normalised, std, mask = tape.pop()
            if mask is not None:
                grad *= mask
            if normalised is not None:
                gradients[f"{layer}.shift"][:] = grad.sum(axis=0)
                gradients[f"{layer}.gain"][:] = np.einsum("ij,ij->j", grad, normalised)
                normalised *= gradients[f"{layer}.gain"] / len(grad)
                grad -= normalised
                grad -= gradients[f"{layer}.shift"] / len(grad)
                grad *= tensors[f"{layer}.gain"] / std
            np.matmul(inputs.T, grad, out=gradients[f"{layer}.weight"])
            grad.sum(axis=0, out=gradients[f"{layer}.bias"])
            if tape:
                # For a single unit this is an outer product, which broadcasting computes faster than ``@`` does.
                weight_t = tensors[f"{layer}.weight"].T
                grad = grad * weight_t if len(weight_t) == 1 else grad @ weight_t
        return losses

    def _standardise(
        self, x: np.ndarray, running_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Standardise a batch in place and update the layer's running mean and variance."""
        n = len(x)
        mean = x.mean(axis=0)
        x -= mean
        sum_squares = np.einsum("ij,ij->j", x, x)
        momentum = (
            max(NORM_MOMENTUM, 1 / (self.steps_done + 1)) * n / self.recipe.batch_size
            if self.steps_done
            else 1
        )
        running_stats += momentum * (
            np.stack([mean, sum_squares / max(n - 1, 1)]) - running_stats
        )
        std = np.sqrt(sum_squares / n + NORM_EPSILON)
        x /= std
        return x, std

    def _adam_step(self) -> None:
        self.steps_done += 1
        # The moments are stored as decayed sums; dividing by these total weights gives bias-corrected means.
        first_correction, second_correction = (
            (1 - beta**self.steps_done) / (1 - beta) for beta in ADAM_BETAS
        )
        for weights, first_moment, second_moment, gradient, scratch in self._stretches:
            if self.recipe.weight_decay:
                gradient += np.multiply(weights, self.recipe.weight_decay, out=scratch)
            first_moment *= ADAM_BETAS[0]
            first_moment += gradient
            second_moment *= ADAM_BETAS[1]
            second_moment += np.square(gradient, out=scratch)
            np.sqrt(second_moment, out=scratch)
            scratch += ADAM_EPSILON * math.sqrt(second_correction)
            np.divide(first_moment, scratch, out=scratch)
            scratch *= self.recipe.lr * math.sqrt(second_correction) / first_correction
            weights -= scratch
        if self.steps_done % 64 == 0:
            # Flush tiny values to zero: inactive units decay towards subnormals, which make arithmetic much slower.
            self.state[np.abs(self.state) < 1e-30] = 0


def shuffled_batches(
    rows: int, batch_size: int, steps: range, seed: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield the row indices for each of the given steps, sampling without replacement and reshuffling every pass."""
    batches_per_pass = math.ceil(rows / batch_size)
    for step in steps:
        pass_index, batch_index = divmod(step, batches_per_pass)
        if batch_index == 0 or step == steps.start:
            order = np.random.default_rng([*seed, pass_index]).permutation(rows)
        yield order[batch_index * batch_size : (batch_index + 1) * batch_size]


def merge_shard_results(results: list[dict]) -> dict:
    """Merge per-shard training results: average the states, weighted by row count, and aggregate the statistics."""
    totals, gradients = merge_training_stats(
        [result["totals"] for result in results],
        [result["gradients"] for result in results],
    )
    state = sum(
        result["state"] * (result["totals"]["rows"] / totals["rows"])
        for result in results
    )
    return {"state": state, "totals": totals, "gradients": gradients}


def merge_training_stats(
    totals: list[dict], gradients: list[dict]
) -> tuple[dict, dict]:
    return (
        {name: sum(stats[name] for stats in totals) for name in totals[0]},
        {
            name: _merge_gradient_stats([stats[name] for stats in gradients])
            for name in gradients[0]
        },
    )


def _merge_gradient_stats(summaries) -> list[float]:
    """Merge (min, max, sum of means, sum of mean squares) summaries into one."""
    mins, maxes, means, mean_squares = np.asarray(summaries, np.float64).T
    return [
        float(mins.min()),
        float(maxes.max()),
        float(means.sum()),
        float(mean_squares.sum()),
    ]


def _aligned_copy(flat: np.ndarray) -> np.ndarray:
    """Return a 64-byte-aligned copy, so that SIMD loads and stores do not cross cache lines."""
    buffer = np.empty(flat.nbytes + 64, np.uint8)
    aligned = buffer[-buffer.ctypes.data % 64 :][: flat.nbytes].view(flat.dtype)
    aligned[:] = flat
    return aligned


def _split_into_views(
    flat: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    views = np.split(
        flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        name: view.reshape(shape) for (name, shape), view in zip(shapes.items(), views)
    }


def _relu_dropout_mask(x: np.ndarray, dropout: float, rng) -> np.ndarray:
    """Return a multiplicative mask that applies ReLU and inverted dropout."""
    is_active = x > 0
    if dropout:
        random_ints = rng.bit_generator.random_raw(x.size // 4 + 1).view(np.uint16)[
            : x.size
        ]
        is_active &= random_ints.reshape(x.shape) >= round(dropout * 2**16)
    mask = is_active.view(np.uint8).astype(np.float32)
    return (
        np.multiply(mask, np.float32(1 / (1 - dropout)), out=mask) if dropout else mask
    )
