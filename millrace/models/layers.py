"""NumPy forward passes of neural network layers over one batch."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class Layer(NamedTuple):
    """Layer weights. Kernels have one row per input and one column per bias element."""

    kernel: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the kernel and the bias along the last axis."""
        outputs = inputs.reshape(-1, len(self.kernel)) @ self.kernel + self.bias
        return outputs.reshape(*inputs.shape[:-1], -1)

    @property
    def is_lstm(self) -> bool:
        return len(self.bias) == 4 * len(self.recurrent)


class RecurrentState(NamedTuple):
    """The hidden state (`output`) of a recurrent layer and, for an LSTM, its cell state."""

    output: np.ndarray
    cell: np.ndarray


def init_layer(
    rng: np.random.Generator, inputs: int, outputs: int, units: int = 0
) -> Layer:
    """Create a Glorot-initialised layer, with an orthogonal recurrent kernel if `units` is set."""
    limit = np.sqrt(6 / (inputs + outputs))
    kernel = rng.uniform(-limit, limit, (inputs, outputs))
    orthogonal = np.linalg.qr(rng.normal(size=(outputs, units)))[0].T
    return Layer(
        *(param.astype(np.float32) for param in (kernel, np.zeros(outputs), orthogonal))
    )


def relu(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0)


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def apply_dense_layers(layers: list[Layer], inputs: np.ndarray) -> np.ndarray:
    """Apply dense layers in sequence, with a ReLU after all but the last."""
    for layer in layers[:-1]:
        inputs = relu(layer(inputs))
    return layers[-1](inputs)


def convolve(layer: Layer, images: np.ndarray) -> np.ndarray:
    """Apply a zero-padded 3x3 convolution followed by a ReLU."""
    padded = np.pad(images, ((0, 0), (1, 1), (1, 1), (0, 0)))
    patches = sliding_window_view(padded, (3, 3), axis=(1, 2)).transpose(
        0, 1, 2, 4, 5, 3
    )
    return relu(layer(patches.reshape(*images.shape[:3], -1)))


def max_pool(images: np.ndarray) -> np.ndarray:
    """Apply 2x2 max pooling."""
    row_max = np.maximum(images[:, ::2], images[:, 1::2])
    return np.maximum(row_max[:, :, ::2], row_max[:, :, 1::2])


def recurrent_step(
    layer: Layer, projected_input: np.ndarray, state: RecurrentState
) -> RecurrentState:
    """Run one time step. `projected_input` already has the layer's kernel and bias applied."""
    preactivation = projected_input + state.output @ layer.recurrent
    if not layer.is_lstm:
        return RecurrentState(np.tanh(preactivation), state.cell)
    gate_inputs = np.ascontiguousarray(
        preactivation.reshape(len(preactivation), 4, -1).swapaxes(0, 1)
    )
    gates = np.tanh(gate_inputs / 2) / 2 + 0.5
    gates[2] = np.tanh(gate_inputs[2])
    input_gate, forget_gate, candidate, output_gate = gates
    cell = forget_gate * state.cell + input_gate * candidate
    return RecurrentState(output_gate * np.tanh(cell), cell)


def unroll(layer: Layer, projected_inputs: np.ndarray) -> list[RecurrentState]:
    """Return the initial zero state and the state after each step of time-major inputs."""
    zeros = np.zeros(
        (projected_inputs.shape[1], len(layer.recurrent)), projected_inputs.dtype
    )
    states = [RecurrentState(zeros, zeros)]
    for projected_input in projected_inputs:
        states.append(recurrent_step(layer, projected_input, states[-1]))
    return states
