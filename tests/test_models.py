from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from millrace.models.stored import Autoencoder, load_recurrent_layers
from millrace.sources.tables import read_table


def make_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(20, size=(3000, 3)).astype(float)
    label = np.where(x[:, 0] > 7, x[:, 1], -x[:, 2]) + rng.normal(size=3000)
    df = make_df(spark, id=range(3000), features=x, label=label)
    return df.withColumns({"held_out": F.col("id") < 500, "key": F.xxhash64("id")})


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"layer_name": "replace(layer_name, 'dec2', 'other')"}, "dec2 is missing"),
        ({"kernel": "slice(kernel, 2, size(kernel))"}, "enc1 is misshapen"),
        ({"bias": "transform(bias, value -> float('NaN'))"}, "not finite"),
    ],
)
def test_load_rejects_corrupt_layers(spark, small_dir, change, fault):
    layers_df = read_table(spark, small_dir, "network_layers")
    corrupt_df = layers_df.withColumns(
        {name: F.expr(expr) for name, expr in change.items()}
    )
    with pytest.raises(ValueError, match=fault):
        Autoencoder.load(corrupt_df, inputs=784, classes=10)


def test_load_rejects_input_shape_mismatch(spark, small_dir):
    with pytest.raises(ValueError, match="layer1 is misshapen"):
        load_recurrent_layers(
            read_table(spark, small_dir, "network_layers"), "sales_lstm", 3, gates=4
        )
