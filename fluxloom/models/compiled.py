"""Convert fitted models to MLlib for inference in compiled code. MLlib only accepts them in its saved-model format."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.arrays import numbers
from fluxloom.models.regressors import TreeEnsemble
from fluxloom.session import new_scratch_path
from fluxloom.sources.folders import staging_folder, write_json

_DEFAULT_NODE = {
    "feature": -1,
    "threshold": 0.0,
    "left_node": -1,
    "right_node": -1,
    "leaf_value": 0.0,
}

# Training statistics are not needed for inference, so they are set to zero.
_NODE_DATA_EXPR = """struct(
    int(id) AS id, leaf_value AS prediction, 0D AS impurity, array(0D, 0D, 0D) AS impurityStats, 0L AS rawCount,
    0D AS gain, int(left_node) AS leftChild, int(right_node) AS rightChild,
    struct(int(feature) AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
) AS nodeData"""


def make_predict_fn(
    spark: SparkSession, model: PredictionModel
) -> Callable[[Column], Column]:
    """Wrap a model as a function of an array column. The column is evaluated several times, and nulls become NaN.

    MLlib only exposes a DataFrame transform, so its prediction UDF is extracted from the analyzed plan. This also
    makes it usable inside a fold such as `F.aggregate`.
    """
    dummy_df = model.transform(
        spark.range(0).select(
            array_to_vector(F.array("id")).alias(model.getFeaturesCol())
        )
    )
    udf_expr = dummy_df._jdf.queryExecution().analyzed().projectList().last().child()
    jvm = spark._jvm
    to_seq = jvm.PythonUtils.toSeq
    scala_none = jvm.scala.Option.empty()
    udf_class = jvm.org.apache.spark.sql.expressions.SparkUserDefinedFunction
    predict_udf = udf_class(
        udf_expr.function(),
        udf_expr.dataType(),
        to_seq([]),
        scala_none,
        scala_none,
        False,
        True,
    )

    def predict(features: Column) -> Column:
        complete_features = F.when(~F.array_contains(features, np.nan), features)
        nan_filled = F.transform(
            features, lambda value: F.coalesce(value, F.lit(np.nan))
        )
        vector = array_to_vector(
            F.coalesce(
                complete_features,
                nan_filled,
                F.array_repeat(F.lit(np.nan), model.numFeatures),
            )
        )
        return Column(predict_udf.apply(to_seq([vector._jc])))

    return predict


def _build_metadata(spark: SparkSession, model_type: str, **params: str) -> dict:
    id_fields = {
        "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
        "uid": model_type,
    }
    return id_fields | {
        "paramMap": params,
        "defaultParamMap": {},
        "timestamp": 0,
        "sparkVersion": spark.version,
    }


def build_mllib_gbt_model(
    spark: SparkSession, ensemble: TreeEnsemble
) -> GBTRegressionModel:
    """Build an MLlib GBT model that predicts the sum of the ensemble's leaf values."""
    trees = list(enumerate(ensemble.to_nodes()))
    nodes = [
        {"tree": tree_id, "id": node_id, **_DEFAULT_NODE, **node}
        for tree_id, tree in trees
        for node_id, node in enumerate(tree)
    ]
    node_data = spark.createDataFrame(pa.Table.from_pylist(nodes)).selectExpr(
        "int(tree) AS treeID", _NODE_DATA_EXPR
    )
    tree_metadata = json.dumps(
        _build_metadata(spark, "DecisionTree", impurity="variance")
    )
    weights = spark.range(len(trees)).selectExpr(
        "int(id) AS treeID", f"'{tree_metadata}' AS metadata", "1D AS weights"
    )
    sizes = {"numFeatures": int(ensemble.feature.max()) + 1, "numTrees": len(trees)}
    with staging_folder(spark, new_scratch_path(spark, "trees")) as folder:
        write_json(
            spark,
            f"{folder}/metadata/part-00000",
            _build_metadata(spark, "GBT", impurity="variance") | sizes,
            None,
        )
        node_data.coalesce(1).write.parquet(f"{folder}/data")
        weights.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        return GBTRegressionModel.load(folder)


def build_mllib_linear_model(
    spark: SparkSession, weights: np.ndarray, bias: float
) -> LinearRegressionModel:
    """Build an MLlib linear model that predicts `bias + dot(weights, input)`."""
    columns = {
        "intercept": F.lit(bias),
        "coefficients": array_to_vector(numbers(weights)),
        "scale": F.lit(1.0),
    }
    with staging_folder(spark, new_scratch_path(spark, "weights")) as folder:
        write_json(
            spark,
            f"{folder}/metadata/part-00000",
            _build_metadata(spark, "Linear"),
            None,
        )
        spark.range(1, numPartitions=1).withColumns(columns).drop("id").write.parquet(
            f"{folder}/data"
        )
        return LinearRegressionModel.load(folder)
