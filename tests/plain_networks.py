"""NumPy reference implementations that run the stored networks on one example at a time."""

import numpy as np
import pyarrow.parquet as pq


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def softmax(z):
    return np.exp(z - z.max()) / np.exp(z - z.max()).sum()


class ReferenceNetwork:
    def __init__(self, data_dir: str, network_name: str):
        rows = pq.read_table(f"{data_dir}/network_layers.parquet").to_pylist()
        self.layers = {
            row.pop("layer_name").removeprefix(f"{network_name}/"): {
                weight_name: np.reshape(row[weight_name], (-1, len(row["bias"])))
                for weight_name in ("kernel", "recurrent_kernel", "bias")
            }
            for row in rows
        }

    def dense(self, layer_name, x):
        return (
            x @ self.layers[layer_name]["kernel"] + self.layers[layer_name]["bias"][0]
        )

    def relus(self, layer_names, x):
        for layer_name in layer_names.split():
            x = np.maximum(self.dense(layer_name, x), 0)
        return x

    def zeros(self, layer_name):
        return [np.zeros(len(self.layers[layer_name]["recurrent_kernel"]))] * 2

    def step(self, layer_name, x, h, c):
        z = self.dense(layer_name, x) + h @ self.layers[layer_name]["recurrent_kernel"]
        if len(z) == len(h):
            return np.tanh(z), c
        i, f, g, o = np.split(z, 4)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        return sigmoid(o) * np.tanh(c), c

    def forecast(self, window):
        state1 = self.zeros("layer1")
        state2 = self.zeros("layer2")
        for x in np.array(window):
            state1 = self.step("layer1", x, *state1)
            state2 = self.step("layer2", state1[0], *state2)
        return self.relus("out", state2[0])[0]

    def classify_colour(self, pixels):
        image = np.reshape(pixels, (32, 32, 3)).astype(float)
        for layer_number in range(1, 7):
            size, padded = len(image), np.pad(image, ((1, 1), (1, 1), (0, 0)))
            patches = [
                padded[y : y + 3, x : x + 3].ravel() for y, x in np.ndindex(size, size)
            ]
            image = self.relus(f"conv{layer_number}", np.array(patches)).reshape(
                size, size, -1
            )
            if layer_number % 2 == 0:
                image = image.reshape(size // 2, 2, size // 2, 2, -1).max(axis=(1, 3))
        return softmax(self.dense("out", self.relus("dense", image.ravel())))

    def autoencode(self, pixels):
        """Return the latent code, the reconstructed image and the class probabilities."""
        latent = self.relus("enc1 enc2 enc3 enc4", np.array(pixels) / 255)
        probabilities = softmax(
            self.dense("head4", self.relus("head1 head2 head3", latent))
        )
        return latent, self.relus("dec1 dec2 dec3 dec4", latent), probabilities

    def read_source(self, token_ids):
        final_states = []
        for layer_name, sequence in (
            ("forward", token_ids),
            ("backward", token_ids[::-1]),
        ):
            state = self.zeros(layer_name)
            for x in np.eye(30)[sequence]:
                state = self.step(layer_name, x, *state)
            final_states.append(state)
        return np.hstack(final_states)

    def next_character(self, corpus, previous_id, state):
        state = self.step(f"decoder_{corpus}", np.eye(30)[previous_id], *state)
        return softmax(self.dense(f"out_{corpus}", state[0])), state
