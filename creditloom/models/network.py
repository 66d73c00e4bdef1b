"""Store trained networks with their preprocessing in a ``saved_models`` table, and run inference per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc

from creditloom.functions.numbers import sigmoid
from creditloom.models.matrices import to_dense_vectors, products
from creditloom.models.minibatch import NORM_EPSILON
from creditloom.operators.encoding import Encoder
from creditloom.sources.tables import write_local_table

NETWORKS_PER_PASS = 32


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer. ``weight`` has one row per unit. The four batch-normalisation fields are all set or all None."""

    weight: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray | None = None
    norm_var: np.ndarray | None = None
    norm_gain: np.ndarray | None = None
    norm_shift: np.ndarray | None = None

    def affine(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(matrix, offset)`` for ``inputs @ matrix + offset``, with batch normalisation folded in."""
        if self.norm_mean is None:
            return self.weight.T.copy(), self.bias
        scale = self.norm_gain / np.sqrt(self.norm_var + NORM_EPSILON)
        return (self.weight.T * scale).copy(), (
            self.bias - self.norm_mean
        ) * scale + self.norm_shift


@dataclass(frozen=True, eq=False)
class Network:
    """A trained network. A 'classifier' outputs the logit of default, a 'policy' the deny and approve action values."""

    network_id: int
    kind: str
    encoder: Encoder
    layers: Sequence[Layer]

    @property
    def hidden_dims(self) -> list[int]:
        return [len(layer.bias) for layer in self.layers[:-1]]

    def outputs(self, loans_df: DataFrame) -> Column:
        """Return the output layer's values for each loan in a raw or parsed DataFrame."""
        return forward(self.encoder.sparse_vector(loans_df), self.layers)

    def default_probability(self, loans_df: DataFrame) -> Column:
        return sigmoid(self.outputs(loans_df)[0])

    def save(self, spark: SparkSession, output_dir: str, *others: Network) -> None:
        """Write this network and any others to the directory's ``saved_models`` table, which the scoring jobs read."""
        write_local_table(
            spark,
            [network._to_row() for network in (self, *others)],
            output_dir,
            "saved_models",
        )

    def _to_row(self) -> dict:
        layers = [
            {
                name: None if values is None else values.tolist()
                for name, values in vars(layer).items()
            }
            for layer in self.layers
        ]
        return {
            "network_id": self.network_id,
            "kind": self.kind,
            "inputs": self.encoder.to_records(),
            "layers": layers,
        }

    @classmethod
    def from_row(cls, row: Row) -> Network:
        layers = [
            Layer(*(None if values is None else np.array(values) for values in layer))
            for layer in row.layers
        ]
        return cls(
            row.network_id,
            row.kind,
            Encoder.from_records(entry.asDict() for entry in row.inputs),
            layers,
        )


def iter_network_batches(
    saved_models_df: DataFrame, kind: str
) -> Iterator[list[Network]]:
    """Yield all saved networks of the given kind in batches, oldest first. Raise LookupError if there are none."""
    for ids in batched(_list_network_ids(saved_models_df, kind), NETWORKS_PER_PASS):
        rows = saved_models_df.where(col("network_id").isin(*ids)).collect()
        yield [
            Network.from_row(row)
            for row in sorted(rows, key=lambda row: row.network_id)
        ]


def load_latest_network(saved_models_df: DataFrame, kind: str) -> Network:
    """Load the saved network of the given kind with the highest id. Raise LookupError if there is none."""
    row = saved_models_df.where(col("kind") == kind).orderBy(desc("network_id")).first()
    if row is None:
        raise _no_saved_model_error(kind)
    return Network.from_row(row)


def _list_network_ids(saved_models_df: DataFrame, kind: str) -> list[int]:
    if (
        rows := saved_models_df.where(col("kind") == kind)
        .select("network_id")
        .collect()
    ):
        return sorted(row.network_id for row in rows)
    raise _no_saved_model_error(kind)


def _no_saved_model_error(kind: str) -> LookupError:
    return LookupError(f"No saved {kind} exists; train one first")


def forward(features: Column | str, *layer_stacks: Sequence[Layer]) -> Column:
    """Return the concatenated outputs of one or more networks on a dense or sparse vector, in double precision.

    ReLU follows every layer but the last, so a single-layer stack is a linear model. Null features are treated as 0.
    """
    networks = [[layer.affine() for layer in layers] for layers in layer_stacks]

    def apply_layers(layers: list, x: np.ndarray) -> np.ndarray:
        """Complete the forward pass, given inputs already multiplied by the first layer's weights."""
        for depth, (weight, bias) in enumerate(layers):
            x = np.maximum(x, np.zeros(len(weight)), out=x) @ weight if depth else x
            x += bias
        return x

    @arrow_udf("array<double>")
    def network_outputs(vectors: pa.Array) -> pa.Array:
        outputs = (
            [apply_layers(layers, x) for x in products(vectors, layers[0][0])]
            for layers in networks
        )
        return to_dense_vectors(np.hstack([np.vstack(chunks) for chunks in outputs]))

    return network_outputs(features)
