"""Linear and tree models as Spark ML pipelines, whose stages are column expressions that run in the JVM.

A pipeline reads the array column `inputs`, a window of log flux. It adds `fitted`, the model's outputs in log flux,
and `predicted`, those outputs clipped to a range. It is saved and loaded like any other `PipelineModel`.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.arrays import added_up, dot, numbers, once
from fluxloom.models.compiled import (
    build_mllib_linear_model,
    build_mllib_gbt_model,
    make_predict_fn,
)
from fluxloom.models.forecaster import Forecaster, Scaler
from fluxloom.models.regressors import (
    ClippedLinearRegressor,
    LinearRegressor,
    Regressor,
    TreeEnsemble,
)

# Below this number of weights, the Spark jobs needed to build an MLlib model cost more than they save.
_COMPILED_WEIGHTS_THRESHOLD = 64


class ArrayStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages that map one array of doubles to another."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    @abstractmethod
    def apply(self, values: Column) -> Column:
        """Return the stage as a column expression, which can also be used inside `F.aggregate`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self.apply(F.col(self.getInputCol()))
        )


class _ScalerStage(ArrayStage):
    means = Param(
        Params._dummy(),
        "means",
        "the mean at each position",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "the positive scale at each position",
        TypeConverters.toListFloat,
    )

    def scaler(self) -> Scaler:
        return Scaler(
            np.array(self.getOrDefault(self.means)),
            np.array(self.getOrDefault(self.scales)),
        )


class Standardiser(_ScalerStage):
    """Standardises each array element: (x - mean) / scale."""

    def apply(self, values: Column) -> Column:
        means = numbers(self.scaler().means)
        scales = numbers(self.scaler().scales)
        return F.transform(
            values, lambda value, position: (value - means[position]) / scales[position]
        )


class InverseStandardiser(_ScalerStage):
    """Converts each array element back to its original scale: z * scale + mean."""

    def apply(self, values: Column) -> Column:
        if len(scaler := self.scaler()) == 1:
            # A higher-order function would also disable codegen for the preceding stage.
            return F.array(values[0] * float(scaler.scales[0]) + float(scaler.means[0]))
        means = numbers(self.scaler().means)
        scales = numbers(self.scaler().scales)
        return F.transform(
            values, lambda value, position: value * scales[position] + means[position]
        )


def _pool_inputs(weights: np.ndarray, values: Column) -> tuple[np.ndarray, Column]:
    """Sum-pool inputs with identical weight columns, such as the minutes of a span, if that reduces computation."""
    unique_weights, pool_ids, sizes = np.unique(
        weights, axis=1, return_inverse=True, return_counts=True
    )
    if weights.shape[1] + unique_weights.size >= weights.size:
        return weights, values
    positions = numbers(pool_ids.ravel().argsort(kind="stable"), "int")
    starts = sizes.cumsum() - sizes + 1

    def sum_pools(inputs: Column) -> Column:
        def sum_pool(start: Column, size: Column) -> Column:
            return F.aggregate(
                F.slice(positions, start, size),
                F.lit(0.0),
                lambda acc, idx: acc + F.get(inputs, idx),
            )

        return F.zip_with(numbers(starts, "int"), numbers(sizes, "int"), sum_pool)

    return unique_weights, once(values, sum_pools)


class LinearHead(ArrayStage):
    """Computes `bias + weights @ input`, with one row of weights per output."""

    weights = Param(
        Params._dummy(),
        "weights",
        "a row of weights per result",
        TypeConverters.toListListFloat,
    )
    bias = Param(
        Params._dummy(), "bias", "the bias of each result", TypeConverters.toListFloat
    )

    def linear_map(self) -> LinearRegressor:
        return LinearRegressor(
            np.array(self.getOrDefault(self.weights)),
            np.array(self.getOrDefault(self.bias)),
        )

    def apply(self, values: Column) -> Column:
        if self.is_one_wide_row():
            return once(values, self._compiled)
        linear = self.linear_map()
        pooled_weights, values = _pool_inputs(linear.weights, values)
        weights = numbers(pooled_weights)
        bias = numbers(linear.bias)
        return once(
            values,
            lambda inputs: F.zip_with(
                weights, bias, lambda row, row_bias: row_bias + dot(row, inputs)
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Skip the `once` lambda where possible: a column can be reused without it, which keeps codegen enabled."""
        predict_fn = self._compiled if self.is_one_wide_row() else self.apply
        return dataset.withColumn(
            self.getOutputCol(), predict_fn(F.col(self.getInputCol()))
        )

    def is_one_wide_row(self) -> bool:
        """Return whether the model has a single output and too many weights for interpreted evaluation."""
        n_outputs, n_inputs = self.linear_map().weights.shape
        return n_outputs == 1 and n_inputs >= _COMPILED_WEIGHTS_THRESHOLD

    def _compiled(self, inputs: Column) -> Column:
        """Compute the single output with MLlib. The output is null if any input is null."""
        spark = SparkSession.active()
        linear = self.linear_map()
        result = make_predict_fn(
            spark,
            build_mllib_linear_model(spark, linear.weights[0], float(linear.bias[0])),
        )(inputs)
        return F.array(
            F.nanvl(
                result,
                F.when(F.forall(inputs, lambda value: value.isNotNull()), np.nan),
            )
        )


class TreeHead(ArrayStage):
    """Sums the predictions of the trees in a `TreeEnsemble` into a single output.

    MLlib traverses the trees in compiled code, so the expression size is independent of the number of trees.
    """

    roots = Param(
        Params._dummy(),
        "roots",
        "the first node of each tree",
        TypeConverters.toListInt,
    )
    features = Param(
        Params._dummy(),
        "features",
        "the position that each node tests",
        TypeConverters.toListInt,
    )
    values = Param(
        Params._dummy(),
        "values",
        "each node's threshold or leaf value",
        TypeConverters.toListFloat,
    )
    children = Param(
        Params._dummy(),
        "children",
        "each node's right and left child",
        TypeConverters.toListInt,
    )
    depth = Param(
        Params._dummy(), "depth", "the most splits above any leaf", TypeConverters.toInt
    )

    def ensemble(self) -> TreeEnsemble:
        params = (self.roots, self.features, self.values, self.children)
        roots, features, values, children = (
            np.array(self.getOrDefault(param)) for param in params
        )
        return TreeEnsemble(
            roots,
            features,
            values,
            children.reshape(-1, 2),
            values,
            self.getOrDefault(self.depth),
        )

    def apply(self, values: Column) -> Column:
        return once(values, self._compiled)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Skip the `once` lambda: a column can be reused without it, which keeps codegen enabled."""
        return dataset.withColumn(
            self.getOutputCol(), self._compiled(F.col(self.getInputCol()))
        )

    def _compiled(self, inputs: Column) -> Column:
        spark = SparkSession.active()
        return F.array(
            make_predict_fn(spark, build_mllib_gbt_model(spark, self.ensemble()))(
                inputs
            )
        )


class Clipper(ArrayStage):
    """Clips each array element to a lower and an upper bound."""

    limits = Param(
        Params._dummy(),
        "limits",
        "the lowest and the highest value",
        TypeConverters.toListFloat,
    )

    def apply(self, values: Column) -> Column:
        lower_bound, upper_bound = map(F.lit, self.getOrDefault(self.limits))
        return F.transform(
            values, lambda value: F.least(F.greatest(value, lower_bound), upper_bound)
        )


def _build_head(regressor: Regressor, **columns: str) -> ArrayStage:
    match regressor:
        case LinearRegressor(weights, bias) | ClippedLinearRegressor(
            LinearRegressor(weights, bias)
        ):
            return LinearHead(weights=weights, bias=bias, **columns)
        case TreeEnsemble(roots, features, thresholds, children, leaf_values, depth):
            values = np.where(
                children[:, 0] == np.arange(len(children)), leaf_values, thresholds
            )
            nodes = {
                "roots": roots,
                "features": features,
                "values": values,
                "children": children.ravel(),
            }
            return TreeHead(
                depth=depth,
                **{name: array.tolist() for name, array in nodes.items()},
                **columns,
            )
    raise TypeError(f"a {type(regressor).__name__} cannot be a pipeline stage")


def build_pipeline(
    model: Forecaster, lower_bound: float, upper_bound: float
) -> PipelineModel:
    """Build a pipeline from a linear or tree model and its scalers, clipping predictions to the log flux bounds."""
    inputs = model.per_position
    targets = model.targets
    return PipelineModel(
        [
            Standardiser(
                inputCol="inputs",
                outputCol="z_inputs",
                means=inputs.means,
                scales=inputs.scales,
            ),
            _build_head(model.regressor, inputCol="z_inputs", outputCol="z_fitted"),
            InverseStandardiser(
                inputCol="z_fitted",
                outputCol="fitted",
                means=targets.means,
                scales=targets.scales,
            ),
            Clipper(
                inputCol="fitted",
                outputCol="predicted",
                limits=[lower_bound, upper_bound],
            ),
        ]
    )


def get_pipeline_dimensions(pipeline: PipelineModel) -> tuple[int, int]:
    """Return the number of inputs and outputs of a pipeline."""
    standardiser, _, inverse_standardiser, _ = pipeline.stages
    return len(standardiser.scaler()), len(inverse_standardiser.scaler())


def _unscale_thresholds(trees: TreeEnsemble, input_scaler: Scaler) -> TreeEnsemble:
    """Return an equivalent ensemble whose thresholds apply to unstandardised inputs.

    Inverse-scaling a threshold introduces rounding error, which could send a window to a different leaf. Instead,
    binary search the ranks of all doubles, bit by bit, for the largest that standardises to at most the threshold.
    """
    scaler = Scaler(
        input_scaler.means[trees.feature], input_scaler.scales[trees.feature]
    )
    sign = np.uint64(2**63)

    def rank_to_double(ranks: np.ndarray) -> np.ndarray:
        magnitude = np.minimum(
            np.where(ranks >= sign, ranks, ~ranks) & ~sign,
            np.float64(np.inf).view(np.uint64),
        )
        return (magnitude | ~ranks & sign).view(float)

    ranks = np.zeros(len(trees.threshold), np.uint64)
    with np.errstate(over="ignore"):
        for bit in range(64):
            candidates = ranks | sign >> bit
            ranks = np.where(
                scaler.standardise(rank_to_double(candidates)) > trees.threshold,
                ranks,
                candidates,
            )
    return replace(trees, threshold=rank_to_double(ranks))


def fuse_stages(pipeline: PipelineModel) -> list[ArrayStage]:
    """Return equivalent stages with scaling folded into the weights or thresholds to avoid standardising windows."""
    standardiser, head, inverse_standardiser, clipper = pipeline.stages
    input_scaler = standardiser.scaler()
    column = standardiser.getInputCol()
    if isinstance(head, TreeHead):
        trees = _unscale_thresholds(head.ensemble(), input_scaler)
        return [
            _build_head(trees, inputCol=column, outputCol=head.getOutputCol()),
            inverse_standardiser,
            clipper,
        ]
    linear = head.linear_map()
    target_scaler = inverse_standardiser.scaler()
    bias = target_scaler.restore(
        linear.predict(input_scaler.standardise(np.zeros(len(input_scaler))))
    )
    weights = linear.weights / input_scaler.scales * target_scaler.scales[:, None]
    return [
        LinearHead(
            weights=weights,
            bias=bias,
            inputCol=column,
            outputCol=inverse_standardiser.getOutputCol(),
        ),
        clipper,
    ]
