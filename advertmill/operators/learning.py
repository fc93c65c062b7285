"""Train binary classifiers on bags of tokens, using logistic regression on hashed features.

Feature hashing keeps the model size fixed regardless of vocabulary, and MLlib distributes each training iteration
across the cluster. Callers provide each example's features in an array column named `tokens`.
"""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor, lit, log2

from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import create_literal_table
from advertmill.sources.workspace import checkpoint

N_FEATURES = 2**16
TRAINING_PASSES = 20

_VERSION_SCHEMA = "version STRING"


def feature_token(name: str, value: Column) -> Column:
    """Return the token `name=value`, or just the name if the value is null."""
    return concat_ws("=", lit(name), value.cast("string"))


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale so that similar counts produce the same token."""
    return floor(log2(count + 1))


def train_model(
    examples: DataFrame, path: str, penalty: float, n_features: int = N_FEATURES
) -> PipelineModel:
    """Fit a model with an L2 `penalty` to the examples whose `label` is 0 or 1, and return the saved model.

    The model is saved under `path` alongside earlier versions, and only then published as the active version.
    """
    spark = examples.sparkSession
    labelled = examples.where(col("label").isNotNull()).select("tokens", "label")
    # One empty example per class keeps the fit defined when the data has only one class, or none.
    placeholders = create_literal_table(
        spark, [([], 0), ([], 1)], "tokens ARRAY<STRING>, label INT"
    ).coalesce(1)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    training_data = checkpoint(
        hashing_tf.transform(labelled.unionByName(placeholders)).drop("tokens")
    )
    classifier = LogisticRegression(
        regParam=penalty, maxIter=TRAINING_PASSES, standardization=False
    )
    version = uuid4().hex
    PipelineModel([hashing_tf, classifier.fit(training_data)]).save(f"{path}/{version}")
    SnapshotTable(spark, f"{path}/in_use").publish(
        create_literal_table(spark, [(version,)], _VERSION_SCHEMA)
    )
    return PipelineModel.load(f"{path}/{version}")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the most recently trained model under `path`."""
    version = (
        SnapshotTable(spark, f"{path}/in_use", _VERSION_SCHEMA).read().first().version
    )
    return PipelineModel.load(f"{path}/{version}")


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace the `tokens` column with `score`, the predicted probability of label 1."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *examples.drop("tokens").columns, probability.alias("score")
    )
