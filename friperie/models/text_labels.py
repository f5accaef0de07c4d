"""Text classifiers that predict a listing's flat category and condition."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, get, lit, nullif

from friperie.catalog import listings as catalog
from friperie.conditions.detail_pages import with_conditions
from friperie.conditions.scale import UNMAPPED
from friperie.functions.expressions import constant
from friperie.models.features import (
    FEATURE_WIDTH,
    bag_of_terms,
    tokenize_text,
    vectorizer,
    unigrams_and_bigrams,
)
from friperie.models.holdout import (
    Evaluation,
    has_training_rows,
    is_held_out,
    save_with_evaluation,
)
from friperie.operators.reshape import union_by_name
from friperie.search import snapshots as search
from friperie.sources.scratch import checkpoint

_SMOOTHING = 0.1


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes over `terms`. Training is count-based and takes a fixed number of passes."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, train_df: DataFrame, num_features: int = FEATURE_WIDTH
    ) -> "TextClassifier":
        """Train on the string column `label`, hashing `terms` into `num_features` buckets."""
        stages = [
            StringIndexer(
                inputCol="label", outputCol="label_no", stringOrderType="frequencyDesc"
            ),
            vectorizer(num_features),
            NaiveBayes(
                labelCol="label_no",
                smoothing=_SMOOTHING,
                probabilityCol="",
                rawPredictionCol="",
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, model_dir: str) -> "TextClassifier":
        """Load the classifier from `model_dir`."""
        return cls(PipelineModel.load(f"{model_dir}/pipeline"))

    def save(self, model_dir: str) -> None:
        """Save to `model_dir`, which must not already contain a model."""
        self.pipeline.save(f"{model_dir}/pipeline")

    @property
    def labels(self) -> list[str]:
        """The training labels, in descending order of frequency."""
        return list(self.pipeline.stages[0].labelsArray[0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Classify each row's `terms` and add the label as `predicted`."""
        scored = PipelineModel(self.pipeline.stages[1:]).transform(df)
        label = get(
            constant(self.labels, "array<string>"), col("prediction").cast("int")
        )
        return scored.select(*df.columns, label.alias("predicted"))


def title_terms(title: str) -> Column:
    """Build the `terms` input column for the category classifier."""
    return bag_of_terms(unigrams_and_bigrams(title))


def description_terms(description: str, name: str) -> Column:
    """Build the `terms` input column for the condition classifier."""
    return bag_of_terms(unigrams_and_bigrams(description), tokenize_text(name))


def learn_categories(
    sightings: DataFrame, snapshots: DataFrame, model_dir: str
) -> DataFrame:
    """Train on catalogue titles and predict a flat category for listings in both markets."""
    catalog_df = catalog.current_listings(sightings, ["title", "category_id"]).select(
        lit("catalog").alias("market"),
        "id",
        is_held_out().alias("is_test"),
        col("category_id").cast("string").alias("label"),
        title_terms("title").alias("terms"),
    )
    search_df = search.current_listings(snapshots, ["name"]).select(
        lit("search").alias("market"),
        "id",
        lit(False).alias("is_test"),
        title_terms("name").alias("terms"),
    )
    return _fit_predict(union_by_name(catalog_df, search_df), model_dir).select(
        "market",
        "id",
        "is_test",
        col("label").cast("bigint").alias("known_category_id"),
        col("predicted").cast("bigint").alias("predicted_category_id"),
    )


def learn_conditions(
    snapshots: DataFrame, detail_pages: DataFrame, model_dir: str
) -> DataFrame:
    """Train on condition labels from detail pages and predict a condition for every listing."""
    listings = search.current_listings(snapshots, ["name", "description", "link"])
    df = with_conditions(listings, detail_pages).select(
        "id",
        is_held_out().alias("is_test"),
        nullif(col("condition"), lit(UNMAPPED)).alias("label"),
        description_terms("description", "name").alias("terms"),
    )
    renames = {"label": "known_condition", "predicted": "predicted_condition"}
    return _fit_predict(df, model_dir).withColumnsRenamed(renames)


def score_categories(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Predict each current search listing's flat category using the model saved in `model_dir`."""
    listings = search.current_listings(snapshots, ["name"]).withColumn(
        "terms", title_terms("name")
    )
    category_id = col("predicted").cast("bigint").alias("predicted_category_id")
    return TextClassifier.load(model_dir).predict(listings).select("id", category_id)


def score_conditions(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Predict each current search listing's condition using the model saved in `model_dir`."""
    listings = search.current_listings(snapshots, ["name", "description"])
    listings = listings.withColumn("terms", description_terms("description", "name"))
    condition = col("predicted").alias("predicted_condition")
    return TextClassifier.load(model_dir).predict(listings).select("id", condition)


def _fit_predict(df: DataFrame, model_dir: str) -> DataFrame:
    df = checkpoint(df)
    train_df = df.filter(~col("is_test") & col("label").isNotNull())
    if not has_training_rows(train_df, model_dir):
        return df.drop("terms").withColumn("predicted", lit(None).cast("string"))
    classifier = TextClassifier.train(train_df)
    predictions = classifier.predict(df).drop("terms")
    evaluate = partial(_evaluate, predictions, commonest=classifier.labels[0])
    save_with_evaluation(classifier, evaluate, df.sparkSession, model_dir)
    return predictions


def _evaluate(predictions: DataFrame, commonest: str) -> Evaluation:
    label = col("label")
    metrics = predictions.filter(col("is_test") & label.isNotNull()).agg(
        avg((col("predicted") == label).cast("int")),
        avg((label == commonest).cast("int")),
        count("*"),
    )
    return Evaluation("accuracy", *metrics.first())
