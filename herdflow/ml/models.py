"""Task definitions, training, scoring and persistence for the health, milk and fertility models."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    date_add,
    get,
    lit,
    xxhash64,
)

from herdflow.errors import MissingModelError, NotEnoughDataError
from herdflow.functions.numbers import clamp
from herdflow.functions.times import day_of, time_literal
from herdflow.operators import aggregates, examples
from herdflow.operators.layout import MAX_CONCURRENT_JOBS, cached
from herdflow.schemas import FERTILITY_LABELS, HEALTH_LABELS, HOURLY_MEANS, TIME
from herdflow.sources import storage

SEED = 42
# Small training sets use up to SMALL_TASKS partitions, sized by the minimum. Larger sets get
# enough partitions to stay within the maximum.
MIN_EXAMPLES_PER_TASK = 10_000
MAX_EXAMPLES_PER_TASK = 1_000_000
SMALL_TASKS = 8
# A running fit caches a few hundred bytes per training example.
CACHED_EXAMPLES_PER_CORE = 2_000_000
_MAX_FLOAT = 3.4e38


@dataclass(frozen=True)
class History:
    """Input DataFrames for training and inference. Each model needs only a subset.

    ``cow_hours`` is the feature table, ``cow_days`` the daily rollup and ``checks`` the
    fertility checks. They are read several times, so they should be materialized.
    """

    cow_hours: DataFrame | None = None
    cow_days: DataFrame | None = None
    checks: DataFrame | None = None

    @classmethod
    def of_features(cls, features: DataFrame, checks: DataFrame | None = None) -> Self:
        """Build a ``History`` from a feature table, deriving the daily rollup."""
        return cls(features, aggregates.daily_means(features), checks)


def _with_midnight_feature_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("feature_hour", col("day").cast(TIME))


def _as_examples(
    df: DataFrame, target_col: str, known_on: Column, example_id: Column
) -> DataFrame:
    return df.withColumns(
        {"actual": col(target_col), "known_on": known_on, "example_id": example_id}
    )


def _health_examples(history: History) -> DataFrame:
    example_id = xxhash64("cow_id", "feature_hour")
    return _as_examples(
        history.cow_hours, "health_status", day_of("feature_hour"), example_id
    )


def _milk_examples(history: History) -> DataFrame:
    pairs = _with_midnight_feature_hour(examples.milk_pairs(history.cow_days))
    example_id = xxhash64("cow_id", "day")
    return _as_examples(pairs, "next_day_milk_yield", date_add("day", 1), example_id)


def _fertility_examples(history: History) -> DataFrame:
    pairs = _with_midnight_feature_hour(
        examples.fertility_pairs(history.cow_days, history.checks)
    )
    return _as_examples(pairs, "label", col("day"), col("check_id"))


@dataclass(frozen=True)
class Task:
    """A prediction task: regression if ``labels`` is empty, otherwise classification.

    ``cases`` returns the rows to score, keyed by ``cow_id`` and ``feature_hour``. ``examples``
    returns such rows with the target (``actual``), the date it became available (``known_on``)
    and an ``example_id``.
    """

    name: str
    table: str
    inputs: tuple[str, ...]
    labels: tuple[str, ...]
    cases: Callable[[History], DataFrame]
    examples: Callable[[History], DataFrame]
    estimator: Callable[[], Estimator]
    model_class: type

    @property
    def answer(self) -> str:
        """The name of this task's prediction column."""
        return "predicted_label" if self.labels else "predicted_value"


HEALTH = Task(
    name="health",
    table="cow_health_monitoring_table",
    inputs=HOURLY_MEANS,
    labels=HEALTH_LABELS,
    cases=lambda history: history.cow_hours,
    examples=_health_examples,
    estimator=lambda: RandomForestClassifier(
        numTrees=16, maxDepth=7, maxBins=64, seed=SEED
    ),
    model_class=RandomForestClassificationModel,
)
MILK = Task(
    name="milk_yield",
    table="milk_yield_predictions",
    inputs=examples.MILK_INPUTS,
    labels=(),
    cases=lambda history: _with_midnight_feature_hour(history.cow_days),
    examples=_milk_examples,
    estimator=lambda: RandomForestRegressor(
        numTrees=20,
        maxDepth=5,
        minInstancesPerNode=10,
        featureSubsetStrategy="all",
        seed=SEED,
    ),
    model_class=RandomForestRegressionModel,
)
# Fertile days are rare, so class weights give each label the same total weight.
FERTILITY = Task(
    name="fertility",
    table="fertility_prediction",
    inputs=examples.FERTILITY_INPUTS,
    labels=FERTILITY_LABELS,
    cases=lambda history: _with_midnight_feature_hour(history.cow_days),
    examples=_fertility_examples,
    estimator=lambda: GBTClassifier(
        maxIter=8, maxDepth=3, minInstancesPerNode=3, weightCol="balance", seed=SEED
    ),
    model_class=GBTClassificationModel,
)
TASKS = (HEALTH, MILK, FERTILITY)


def _with_vectors(task: Task, df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Rounding to float32 masks summation-order noise in means."""
    rounded_cols = (
        clamp(col(name), _MAX_FLOAT).cast("float").cast("double")
        for name in task.inputs
    )
    return df.withColumn("features", array_to_vector(array(*rounded_cols)))


def max_concurrent_fits(spark: SparkSession, example_count: int) -> int:
    """Return how many fits of this size can run concurrently without cache eviction."""
    cache_capacity = CACHED_EXAMPLES_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(MAX_CONCURRENT_JOBS, cache_capacity // example_count))


def train(task: Task, examples: DataFrame, cutoff: date | None = None) -> Model:
    """Train a model, using only examples whose target was known before ``cutoff`` if given.

    Random forest sampling depends on partitioning and row order, so both are determined only by
    the example IDs and count. The same examples then produce the same model on any cluster.
    """
    if cutoff:
        examples = examples.filter(col("known_on") < lit(cutoff))
    count_exprs = (count_if(col("actual") == label) for label in task.labels)
    example_count, *label_counts = examples.agg(F.count("*"), *count_exprs).first()
    if not example_count:
        cutoff_suffix = f" before {cutoff}" if cutoff else ""
        raise NotEnoughDataError(
            f"no examples to train the {task.name} model{cutoff_suffix}"
        )
    num_partitions = max(
        min(SMALL_TASKS, math.ceil(example_count / MIN_EXAMPLES_PER_TASK)),
        math.ceil(example_count / MAX_EXAMPLES_PER_TASK),
    )
    partitioned = examples.select("example_id", "actual", *task.inputs).repartition(
        num_partitions, "example_id"
    )
    with cached(
        partitioned.sortWithinPartitions("example_id").drop("example_id")
    ) as train_df:
        return task.estimator().fit(
            _with_target(task, _with_vectors(task, train_df), label_counts)
        )


def _with_target(task: Task, examples: DataFrame, label_counts: list[int]) -> DataFrame:
    """Add the numeric ``label`` and, for classifiers, the class weight column ``balance``."""
    if not task.labels:
        return examples.withColumn("label", col("actual"))
    label_index = (array_position(lit(list(task.labels)), col("actual")) - 1).cast(
        "int"
    )
    class_weights = [
        sum(label_counts) / len(label_counts) / max(count, 1) for count in label_counts
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(task.labels)}}
    return examples.select(
        "features",
        label_index.cast("double").alias("label", metadata=label_metadata),
        get(lit(class_weights), label_index).alias("balance"),
    )


def predict(
    task: Task, model: Model, df: DataFrame, prediction_time: datetime | None = None
) -> DataFrame:
    """Add ``predicted_label`` and ``predicted_value``, plus ``prediction_time`` if given.

    The label is null for regression, and the value is null for classification.
    """
    label, value = lit(None), col("prediction")
    if task.labels:
        label = get(lit(list(task.labels)), value.cast("int"))
        value = lit(None)
    return model.transform(_with_vectors(task, df)).select(
        *df.columns,
        label.cast("string").alias("predicted_label"),
        value.cast("double").alias("predicted_value"),
        *(
            [time_literal(prediction_time).alias("prediction_time")]
            if prediction_time
            else []
        ),
    )


class ModelStore:
    """Versioned model storage per task. A new version becomes current only once fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _journal(self, task: Task) -> storage.Journal:
        return storage.Journal(self._spark, f"{self._folder}/{task.name}")

    def has(self, task: Task) -> bool:
        """Return whether a model has been saved for the task."""
        return bool(self._journal(task).latest())

    def save(self, task: Task, model: Model, **metadata: Any) -> None:
        """Save a model as the task's current version. Earlier versions are retained."""
        version = storage.unique_name("version")
        model.write().save(f"{self._folder}/{task.name}/{version}")
        self._journal(task).append({**metadata, "version": version})

    def load(self, task: Task) -> Model:
        """Load the current model version for the task."""
        version = self._journal(task).latest().get("version")
        if not version:
            raise MissingModelError(
                f"no {task.name} model is stored in {self._folder}; run with retraining first"
            )
        return task.model_class.load(f"{self._folder}/{task.name}/{version}")
