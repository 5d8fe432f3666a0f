"""Classify an offer's data quality fault from its field values, for unlabelled feeds."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.literals import literal_array, create_literal_df
from offermill.functions.times import HOUR
from offermill.operators.validation import CHECKS, flag_offers
from offermill.schemas import NORMAL, STORED_OFFER_FIELDS, ddl
from offermill.sources.tables import collect_config_rows
from offermill.workspace import materialize

_MAX_DEPTH = 12
_FIELDS = [name for name in STORED_OFFER_FIELDS if name != "data_quality"]
_NULL_COUNT = " + ".join(f"int({name} IS NULL)" for name in _FIELDS)
_LABEL_COLUMNS = {"place": "int", "label": "string"}

# SQL predicates that define the model's binary features.
_FEATURE_EXPRESSIONS = [
    *CHECKS,
    *[f"{name} IS NULL" for name in _FIELDS],
    *[f"null_count >= {count}" for count in (2, 3, 4, 8)],
    "price_rub < 0",
    "price_rub > top_price * 20L",
    "isnan(seller_rating)",
    f"unix_micros(event_ts) - unix_micros(received_at) > {12 * HOUR}",
    r"product_name RLIKE r'[\x00-\x08\x0B\x0C\x0E-\x1F]'",
    "product_name != listed_name",
]


@dataclass(frozen=True)
class FaultClassifier:
    """A decision tree over binary features, with the label for each class index."""

    tree: DecisionTreeClassificationModel
    labels: list[str]

    @classmethod
    def fit(
        cls, offers: DataFrame, catalog: DataFrame, max_labels: int = 10_000
    ) -> "FaultClassifier":
        """Train on all labelled offers, with one class per distinct label.

        More than ``max_labels`` distinct labels suggests free text and raises ``ValueError``.

        Offers with the same features and label are aggregated into one weighted example. This gives
        the same tree as training on all rows, but scans the table once instead of once per level.
        """
        examples = materialize(
            _add_feature_flags(offers.filter(F.isnotnull("data_quality")), catalog)
            .groupBy("symptoms", "data_quality")
            .agg(F.count("*").cast("double").alias("weight"))
        )
        labels = _labels_by_frequency(examples, max_labels) or [NORMAL]
        examples = examples.unionByName(
            _create_placeholder_examples(offers.sparkSession, labels[0])
        )
        label_index = (
            F.array_position(_label_array(labels), F.col("data_quality")) - 1.0
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}
        }
        train_df = examples.select(
            _feature_vector(),
            label_index.alias("label", metadata=label_metadata),
            "weight",
        )
        estimator = DecisionTreeClassifier(
            weightCol="weight", impurity="entropy", maxDepth=_MAX_DEPTH, seed=0
        )
        return cls(estimator.fit(train_df), labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FaultClassifier":
        labels_df = spark.read.schema(ddl(_LABEL_COLUMNS)).parquet(f"{path}/labels")
        labels = [label for _, label in sorted(collect_config_rows(labels_df))]
        return cls(DecisionTreeClassificationModel.load(f"{path}/tree"), labels)

    def save(self, spark: SparkSession, path: str) -> None:
        self.tree.save(f"{path}/tree")
        create_literal_df(spark, enumerate(self.labels), _LABEL_COLUMNS).write.parquet(
            f"{path}/labels"
        )

    def predict(self, offers: DataFrame, catalog: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its ``confidence``, the class probability at the leaf."""
        scored = self.tree.transform(
            _add_feature_flags(offers, catalog).select("*", _feature_vector())
        )
        return scored.select(
            *offers.columns,
            F.get(_label_array(self.labels), F.col("prediction").cast("int")).alias(
                "predicted"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per label, over labelled offers."""
    confusion = predictions.filter(F.isnotnull("data_quality")).groupBy(
        "data_quality", "predicted"
    )
    label_counts = confusion.count().selectExpr(
        "stack(2, data_quality, count, 0L, if(data_quality = predicted, count, 0L),"
        " predicted, 0L, count, 0L) AS (label, offers, predictions, correct)"
    )
    return (
        label_counts.groupBy("label")
        .agg(
            *[F.sum(name).alias(name) for name in ("offers", "predictions", "correct")]
        )
        .withColumns(
            {
                "precision": F.try_divide("correct", "predictions"),
                "recall": F.try_divide("correct", "offers"),
            }
        )
    )


def _add_feature_flags(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    flags_sql = ", ".join(f"coalesce({expr}, false)" for expr in _FEATURE_EXPRESSIONS)
    return (
        flag_offers(offers, catalog, "product_name AS listed_name")
        .withColumn("null_count", F.expr(_NULL_COUNT))
        .withColumn("symptoms", F.expr(f"array({flags_sql})"))
    )


def _feature_vector() -> Column:
    """Build the feature vector. Marking features as binary avoids random sampling for splits."""
    attributes = {
        "binary": [{"idx": index} for index in range(len(_FEATURE_EXPRESSIONS))]
    }
    metadata = {
        "ml_attr": {"attrs": attributes, "num_attrs": len(_FEATURE_EXPRESSIONS)}
    }
    vector = array_to_vector(F.col("symptoms").cast("array<double>"))
    return vector.alias("features", metadata=metadata)


def _labels_by_frequency(examples: DataFrame, max_labels: int) -> list[str]:
    totals = examples.groupBy("data_quality").agg(F.sum("weight").alias("weight"))
    labels = totals.orderBy(F.desc("weight"), "data_quality").take(max_labels + 1)
    if len(labels) > max_labels:
        raise ValueError(f"the offers have more than {max_labels} different labels")
    return [row.data_quality for row in labels]


def _label_array(labels: list[str]) -> Column:
    return literal_array(enumerate(labels), _LABEL_COLUMNS)["label"]


def _create_placeholder_examples(spark: SparkSession, label: str) -> DataFrame:
    """Create two all-false examples of negligible weight, as training needs at least two rows."""
    columns = {
        "symptoms": "array<boolean>",
        "data_quality": "string",
        "weight": "double",
    }
    return create_literal_df(
        spark, [([False] * len(_FEATURE_EXPRESSIONS), label, 2.0**-10)] * 2, columns
    )
