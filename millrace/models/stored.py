"""Neural networks loaded from a weights table, with layer shapes validated against their input."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.models.layers import (
    Layer,
    RecurrentState,
    convolve,
    apply_dense_layers,
    max_pool,
    recurrent_step,
    relu,
    softmax,
    unroll,
)

# The network is shipped to every task, so layers with more weights than this are rejected.
MAX_LAYER_WEIGHTS = 5_000_000


class _LayerReader:
    """Collects the named layers of one network, then validates and reshapes each for its input."""

    def __init__(self, table: DataFrame, network: str, names: list[str]):
        self._network = network
        within_limit = (
            f"size(kernel) + size(bias) + size(recurrent_kernel) <= {MAX_LAYER_WEIGHTS}"
        )
        layers_df = table.filter(
            F.col("layer_name").isin([f"{network}/{name}" for name in names])
        )
        weights_sql = f"IF({within_limit}, array(kernel, bias, recurrent_kernel), NULL)"
        self._stored = dict(layers_df.selectExpr("layer_name", weights_sql).collect())

    def layer(
        self, name: str, inputs: int, gates: int = 0, outputs: int | None = None
    ) -> Layer:
        """Load and validate a layer. `gates` is 0 for dense, 1 for simple RNN and 4 for LSTM."""
        name = f"{self._network}/{name}"
        if name not in self._stored:
            raise ValueError(f"layer {name} is missing")
        if self._stored[name] is None:
            raise ValueError(f"layer {name} has more than {MAX_LAYER_WEIGHTS} weights")
        kernel, bias, recurrent = (
            np.array(param, np.float64) for param in self._stored[name]
        )
        units = outputs or max(len(bias) // max(gates, 1), 1)
        width = units * max(gates, 1)
        expected = (inputs * width, width, units * width if gates else 0)
        actual = (kernel.size, bias.size, recurrent.size)
        if actual != expected:
            raise ValueError(
                f"layer {name} is misshapen: kernel, bias and recurrent kernel "
                f"hold {actual} values instead of {expected}"
            )
        if not np.isfinite(np.concatenate([kernel, bias, recurrent])).all():
            raise ValueError(f"layer {name} holds values that are not finite")
        return Layer(kernel.reshape(inputs, width), bias, recurrent.reshape(-1, width))

    def dense_chain(self, names: list[str], inputs: int, outputs: int) -> list[Layer]:
        """Load a stack of dense layers, each taking the previous layer's output as input."""
        layers = []
        for name in names:
            layers.append(
                self.layer(name, inputs, outputs=outputs if name == names[-1] else None)
            )
            inputs = len(layers[-1].bias)
        return layers


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, count + 1)]


def load_recurrent_layers(
    table: DataFrame, network: str, channels: int, gates: int
) -> list[Layer]:
    """Load two stacked recurrent layers and a dense layer with one output."""
    reader = _LayerReader(table, network, ["layer1", "layer2", "out"])
    first = reader.layer("layer1", channels, gates)
    second = reader.layer("layer2", len(first.recurrent), gates)
    return [first, second, reader.layer("out", len(second.recurrent), outputs=1)]


@dataclass(frozen=True)
class ConvNet:
    """A CNN with three blocks of two convolutions and max pooling, followed by two dense layers."""

    convolutions: list[Layer]
    head: list[Layer]

    @classmethod
    def load(
        cls, table: DataFrame, shape: tuple[int, int, int], classes: int
    ) -> "ConvNet":
        conv_names = _numbered_names("conv", 6)
        head_names = ["dense", "out"]
        reader = _LayerReader(table, "convnet", conv_names + head_names)
        height, width, channels = shape
        convolutions = []
        for name in conv_names:
            convolutions.append(reader.layer(name, 9 * channels))
            channels = len(convolutions[-1].bias)
        flattened_size = (height // 8) * (width // 8) * channels
        return cls(
            convolutions, reader.dense_chain(head_names, flattened_size, classes)
        )

    def probabilities(self, images: np.ndarray) -> np.ndarray:
        for first, second in zip(self.convolutions[::2], self.convolutions[1::2]):
            images = max_pool(convolve(second, convolve(first, images)))
        return softmax(apply_dense_layers(self.head, images.reshape(len(images), -1)))


@dataclass(frozen=True)
class Autoencoder:
    """An autoencoder with a 2-D latent space and a classification head on the latent codes."""

    encoder: list[Layer]
    decoder: list[Layer]
    head: list[Layer]

    @classmethod
    def load(cls, table: DataFrame, inputs: int, classes: int) -> "Autoencoder":
        encoder, decoder, head = (
            _numbered_names(prefix, 4) for prefix in ("enc", "dec", "head")
        )
        reader = _LayerReader(table, "autoencoder", encoder + decoder + head)
        return cls(
            reader.dense_chain(encoder, inputs, 2),
            reader.dense_chain(decoder, 2, inputs),
            reader.dense_chain(head, 2, classes),
        )

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        return relu(apply_dense_layers(self.encoder, inputs))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return relu(apply_dense_layers(self.decoder, codes))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return softmax(apply_dense_layers(self.head, codes))


@dataclass(frozen=True)
class Translator:
    """A bidirectional LSTM encoder over character ids, with an LSTM decoder per target language."""

    forward: Layer
    backward: Layer
    decoders: dict[str, tuple[Layer, Layer]]

    @classmethod
    def load(
        cls, table: DataFrame, vocab_size: int, languages: tuple[str, ...]
    ) -> "Translator":
        names = [
            f"{prefix}_{language}"
            for prefix in ("decoder", "out")
            for language in languages
        ]
        reader = _LayerReader(table, "translator", ["forward", "backward", *names])
        forward, backward = (
            reader.layer(name, vocab_size, 4) for name in ("forward", "backward")
        )
        units = len(forward.recurrent) + len(backward.recurrent)
        decoders = {
            language: (
                reader.layer(f"decoder_{language}", vocab_size, 4, outputs=units),
                reader.layer(f"out_{language}", units, outputs=vocab_size),
            )
            for language in languages
        }
        return cls(forward, backward, decoders)

    def encode(self, ids: np.ndarray) -> RecurrentState:
        """Encode a batch of source sequences into the initial decoder state."""
        directions = ((self.forward, ids.T), (self.backward, ids.T[::-1]))
        final_states = [
            unroll(layer, (layer.kernel + layer.bias)[seq])[-1]
            for layer, seq in directions
        ]
        return RecurrentState(
            np.hstack([s.output for s in final_states]),
            np.hstack([s.cell for s in final_states]),
        )

    def _read(
        self, language: str, ids: np.ndarray, state: RecurrentState
    ) -> tuple[np.ndarray, RecurrentState]:
        """Run one decoder step on one id per row; return the next-id logits and the new state."""
        decoder, output_layer = self.decoders[language]
        state = recurrent_step(decoder, decoder.kernel[ids] + decoder.bias, state)
        return output_layer(state.output), state

    def greedy_ids(
        self,
        language: str,
        state: RecurrentState,
        start_id: int,
        stop_ids: list[int],
        max_steps: int,
    ) -> np.ndarray:
        """Decode greedily, feeding the most likely id at each step back as the next input.

        A row that emits one of the `stop_ids` stops decoding and is padded with zeros.
        """
        output_ids = np.zeros((len(state.output), max_steps), int)
        rows = np.arange(len(output_ids))
        ids = np.full(len(output_ids), start_id)
        for step in range(max_steps):
            logits, state = self._read(language, ids, state)
            output_ids[rows, step] = ids = logits.argmax(axis=1)
            is_active = ~np.isin(ids, stop_ids)
            if not is_active.any():
                break
            rows, ids = rows[is_active], ids[is_active]
            state = RecurrentState(state.output[is_active], state.cell[is_active])
        return output_ids

    def label_probabilities(
        self, language: str, state: RecurrentState, ids: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each step's label, with teacher forcing on the true `ids`."""
        probabilities = np.empty(labels.shape)
        for step in range(ids.shape[1]):
            logits, state = self._read(language, ids[:, step], state)
            probabilities[:, step] = softmax(logits)[
                np.arange(len(ids)), labels[:, step]
            ]
        return probabilities
