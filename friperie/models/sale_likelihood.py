"""Predict a search listing's sale probability from its first snapshot."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from friperie.models.features import attribute_terms, bag_of_terms, vectorizer
from friperie.models.holdout import (
    Evaluation,
    has_training_rows,
    is_held_out,
    save_with_evaluation,
)
from friperie.operators.latest import keep_first
from friperie.search.snapshots import SIGHTING_ORDER
from friperie.sources.scratch import checkpoint

_NUMERIC_COLUMNS = ("likes", "price_cents")
_CATEGORICAL_COLUMNS = ("universe", "parent_cat", "category", "direct_shipping")
INPUT_COLUMNS = (*_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS)

_RIDGE = 0.01
_MAX_ITERATIONS = 15


@dataclass(frozen=True)
class SaleModel:
    """Logistic regression on log-transformed likes and price, plus hashed categorical features."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, num_features: int = 1 << 12) -> "SaleModel":
        """Fit `later_sold` on `INPUT_COLUMNS`, hashing categoricals into `num_features` buckets."""
        train_df = _prepare_features(train_df).withColumn(
            "label", col("later_sold").cast("double")
        )
        numeric_features = [
            f"{name}_{suffix}"
            for name in _NUMERIC_COLUMNS
            for suffix in ("log", "missing")
        ]
        stages = [
            vectorizer(num_features, output="marks"),
            VectorAssembler(
                inputCols=[*numeric_features, "marks"], outputCol="features"
            ),
            LogisticRegression(
                regParam=_RIDGE, maxIter=_MAX_ITERATIONS, family="binomial"
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, model_dir: str) -> "SaleModel":
        """Load the model from `model_dir`."""
        return cls(PipelineModel.load(f"{model_dir}/pipeline"))

    def save(self, model_dir: str) -> None:
        """Save to `model_dir`, which must not already contain a model."""
        self.pipeline.save(f"{model_dir}/pipeline")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `sale_probability` to a DataFrame containing `INPUT_COLUMNS`."""
        probability = vector_to_array(col("probability"))[1].alias("sale_probability")
        return self.pipeline.transform(_prepare_features(df)).select(
            *df.columns, probability
        )


def learn_sales(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the sale model, and score every listing that was unsold when first seen."""
    first_snapshots = keep_first(
        snapshots.filter(col("id").isNotNull()),
        ["id"],
        SIGHTING_ORDER,
        ["sold", *INPUT_COLUMNS],
        later_sold=count_if("sold") > 0,
    )
    df = checkpoint(
        first_snapshots.filter(~col("sold")).withColumn("is_test", is_held_out())
    )
    train_df = df.filter(~col("is_test"))
    output_columns = ["id", "is_test", "later_sold"]
    if not has_training_rows(train_df, model_dir):
        return df.select(*output_columns, lit(0.5).alias("sale_probability"))
    model = SaleModel.train(train_df)
    predictions = model.predict(df).select(*output_columns, "sale_probability")
    save_with_evaluation(
        model, lambda: _evaluate(predictions), df.sparkSession, model_dir
    )
    return predictions


def score_sales(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Score listings that were unsold when first seen, using the model saved in `model_dir`."""
    valid_df = snapshots.filter(col("id").isNotNull())
    unsold = keep_first(
        valid_df, ["id"], SIGHTING_ORDER, ["sold", *INPUT_COLUMNS]
    ).filter(~col("sold"))
    return SaleModel.load(model_dir).predict(unsold).select("id", "sale_probability")


def _prepare_features(df: DataFrame) -> DataFrame:
    columns = {"terms": bag_of_terms(attribute_terms(*_CATEGORICAL_COLUMNS))}
    for name in _NUMERIC_COLUMNS:
        columns[f"{name}_log"] = log1p(greatest(name, lit(0)))
        columns[f"{name}_missing"] = col(name).isNull()
    return df.withColumns(columns)


def _evaluate(predictions: DataFrame) -> Evaluation:
    test_df = predictions.filter("is_test")
    test_count, sold_count = test_df.agg(count("*"), count_if("later_sold")).first()
    auc = None
    if 0 < sold_count < test_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="sale_probability")
        auc = evaluator.evaluate(
            test_df.withColumn("label", col("later_sold").cast("double"))
        )
    return Evaluation("area under the ROC curve", auc, 0.5, test_count)
