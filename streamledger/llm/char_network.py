"""A small character-level CNN that scores a string in its context.

Characters are embedded, convolved, passed through a ReLU and max-pooled separately over the left
context, the string and the right context. One hidden layer maps the pooled features to a logit.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from streamledger.llm.logistic import sigmoid

LEFT, MIDDLE, RIGHT = 32, 48, 16
INPUT_WIDTH = LEFT + MIDDLE + RIGHT
REGIONS = (
    slice(0, LEFT),
    slice(LEFT, LEFT + MIDDLE),
    slice(LEFT + MIDDLE, INPUT_WIDTH),
)
# ID 0 is padding, and all non-ASCII characters map to the last ID.
VOCAB_SIZE = 129
EMBEDDING, KERNEL, FILTERS, HIDDEN = 8, 5, 24, 16
TRAIN_BATCH_SIZE = 64
SCORING_BATCH_SIZE = 512
LEARNING_RATE = 0.01

Window = tuple[str, str, str]
# Character IDs, labels and per-example loss weights.
TrainingBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def windows(before: str, value: str, after: str) -> list[Window]:
    """Split ``value`` into windows that fit the network's input, each with its own context."""
    if len(value) <= MIDDLE:
        return [(before[-LEFT:], value, after[:RIGHT])]
    text = before + value + after
    first_start = len(before)
    size = min(len(value), MIDDLE)
    last_start = first_start + len(value) - size
    return [
        (
            text[max(0, i - LEFT) : i],
            text[i : i + size],
            text[i + size : i + size + RIGHT],
        )
        for i in [*range(first_start, last_start, MIDDLE), last_start]
    ]


def encode(examples: Sequence[Window]) -> np.ndarray:
    padded = "".join(
        before.rjust(LEFT, "\0") + value.ljust(MIDDLE, "\0") + after.ljust(RIGHT, "\0")
        for before, value, after in examples
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return (
        np.minimum(code_points, VOCAB_SIZE - 1)
        .astype(np.uint8)
        .reshape(-1, INPUT_WIDTH)
    )


class CharNetwork:
    def __init__(self, rng: np.random.Generator) -> None:
        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, np.sqrt(2 / fan_in), (fan_in, fan_out))

        # Initialize from character classes so rare characters behave like others in their class.
        embedding = rng.normal(0, 0.3, (VOCAB_SIZE, EMBEDDING))
        for column, predicate in enumerate(
            (str.islower, str.isupper, str.isdigit, str.isspace)
        ):
            embedding[:, column] = [
                predicate(chr(char_id)) for char_id in range(VOCAB_SIZE)
            ]
        weights = {
            "embedding": embedding,
            "kernel": init_layer(KERNEL * EMBEDDING, FILTERS),
            "kernel_bias": np.zeros(FILTERS),
            "hidden": init_layer(len(REGIONS) * FILTERS, HIDDEN) / 2,
            "hidden_bias": np.zeros(HIDDEN),
            "output": init_layer(HIDDEN, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, char_ids: np.ndarray) -> np.ndarray:
        result = np.empty(len(char_ids))
        for start in range(0, len(char_ids), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            patches = _extract_conv_patches(char_ids[batch])
            conv_out = (
                self._convolved(patches[pos])[1]
                for pos in _active_positions(char_ids[batch])
            )
            result[batch] = self._pooled(conv_out)[-1]
        return result

    def as_vector(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def load(self, vector: np.ndarray) -> None:
        """Load the weights from a flat vector in ``as_vector`` order."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        self.weights = {
            name: part.reshape(values.shape).astype(values.dtype)
            for (name, values), part in zip(
                self.weights.items(), np.split(vector, ends)
            )
        }

    def train(
        self, batches: Iterable[TrainingBatch], start_step: int, total_steps: int
    ) -> None:
        """Minimise cross-entropy with Adam, resuming after ``start_step`` completed steps.

        Each batch is one step. The learning rate decays linearly to zero over ``total_steps``.
        """
        exp_avg = {name: np.zeros_like(values) for name, values in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            decay = 1 - (start_step + step - 1) / total_steps
            step_size = (
                LEARNING_RATE * decay * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for name, grad in self.gradients(*batch).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (grad**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def gradients(
        self,
        char_ids: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> dict[str, np.ndarray]:
        """Return the cross-entropy gradient for each weight array.

        The loss is a weighted sum if ``sample_weights`` is given, and the batch mean otherwise.
        """
        patches = _extract_conv_patches(char_ids)
        embedded, conv_out = self._convolved(patches)
        pooled, hidden, logits = self._pooled(conv_out[region] for region in REGIONS)
        sample_weights = 1 / len(labels) if sample_weights is None else sample_weights
        d_logits = ((sigmoid(logits) - labels) * sample_weights).astype(logits.dtype)
        d_hidden = np.outer(d_logits, self.weights["output"]) * (1 - hidden**2)
        d_pooled = d_hidden @ self.weights["hidden"].T * (pooled > 0)

        d_conv = np.zeros_like(conv_out)
        is_max = np.zeros(patches.shape[:2], bool)
        example_idx = np.arange(len(char_ids))[:, None]
        for pos, d_region in zip(
            _active_positions(char_ids), np.hsplit(d_pooled, len(REGIONS))
        ):
            max_positions = pos[conv_out[pos].argmax(axis=0)]
            d_conv[max_positions, example_idx, np.arange(FILTERS)] = d_region
            is_max[max_positions, example_idx] = True
        d_conv = d_conv.reshape(-1, FILTERS)
        # Max pooling only backpropagates to the patches at the argmax positions.
        d_patch = (d_conv @ self.weights["kernel"].T).compress(is_max.ravel(), axis=0)
        d_patch, ids = d_patch.reshape(-1, EMBEDDING), patches[is_max].ravel().astype(
            np.intp
        )
        return {
            "embedding": np.stack(
                [np.bincount(ids, grad, VOCAB_SIZE) for grad in d_patch.T], 1
            ),
            "kernel": embedded.T @ d_conv,
            "kernel_bias": d_conv.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _convolved(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the convolution output by position and example."""
        embedded = (
            self.weights["embedding"]
            .take(patches, axis=0)
            .reshape(-1, KERNEL * EMBEDDING)
        )
        return embedded, (embedded @ self.weights["kernel"]).reshape(
            *patches.shape[:2], FILTERS
        )

    def _pooled(self, regions: Iterable[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Max-pool each region and return the pooled features, hidden activations and logits."""
        weights = self.weights
        maxima = [conv_out.max(axis=0) + weights["kernel_bias"] for conv_out in regions]
        pooled = np.maximum(np.hstack(maxima), 0)
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        return pooled, hidden, hidden @ weights["output"] + weights["output_bias"]


def _active_positions(char_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each region's positions, keeping only the first of each batch-wide padding run.

    The rest of the run would produce the same convolution output, so it cannot affect max pooling.
    """
    has_text = np.convolve(char_ids.any(axis=0), np.ones(KERNEL), "same") > 0
    for region in REGIONS:
        region_mask = has_text[region]
        yield region.start + np.flatnonzero(
            region_mask | np.append(True, region_mask[:-1])
        )


def _extract_conv_patches(char_ids: np.ndarray) -> np.ndarray:
    """Return patches indexed by position, then example, so pooling reads contiguous memory."""
    padded = np.pad(char_ids.T, ((KERNEL // 2, KERNEL // 2), (0, 0)))
    return np.lib.stride_tricks.sliding_window_view(padded, KERNEL, axis=0)
