"""Asking price prediction for catalogue listings."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from friperie.catalog.listings import current_listings, has_euro_price
from friperie.models.features import (
    FEATURE_WIDTH,
    attribute_terms,
    bag_of_terms,
    tokenize_text,
    vectorizer,
)
from friperie.models.holdout import (
    Evaluation,
    has_training_rows,
    is_held_out,
    save_with_evaluation,
)
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import checkpoint, run_concurrently

INPUT_COLUMNS = ("brand_id", "category_id", "status", "size_title", "title")
# Prediction used when there are no priced listings to train on (a log price of zero).
FALLBACK_PRICE = 1.0

# Pseudo-count of zero-effect listings that shrinks each term's coefficient towards zero.
_TERM_PRIOR_ROWS = 3.0
_MAX_ITERATIONS = 15
# Pseudo-count of average listings that shrinks each brand's price level towards the market's.
_BRAND_PRIOR_ROWS = 1.0
# Keeps every predicted price finite and above zero.
_MAX_LOG_PRICE = 700.0


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression of log price on category, status, size and title, plus a brand offset.

    Brand cardinality grows with the data, so offsets are a lookup table, not model coefficients.
    """

    pipeline: PipelineModel
    brand_levels: DataFrame

    @classmethod
    def train(
        cls, train_df: DataFrame, num_features: int = FEATURE_WIDTH
    ) -> "PriceModel":
        """Fit a model of `actual_price` on `brand_id` and the `terms` added by `with_terms`."""
        regression = LinearRegression(
            labelCol="log_price",
            regParam=_TERM_PRIOR_ROWS / train_df.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            solver="l-bfgs",
        )
        train_df = train_df.withColumn("log_price", log("actual_price"))
        pipeline = Pipeline(stages=[vectorizer(num_features), regression]).fit(train_df)
        offset = F.sum(col("log_price") - col("prediction")) / (
            count("*") + _BRAND_PRIOR_ROWS
        )
        brand_levels = (
            pipeline.transform(train_df)
            .groupBy("brand_id")
            .agg(offset.alias("brand_level"))
        )
        return cls(pipeline, checkpoint(brand_levels))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PriceModel":
        """Load the model from `model_dir`."""
        brand_levels = spark.read.parquet(f"{model_dir}/brand_levels")
        return cls(PipelineModel.load(f"{model_dir}/pipeline"), brand_levels)

    def save(self, model_dir: str) -> None:
        """Save to `model_dir`, which must not already contain a model."""
        run_concurrently(
            self.brand_levels.sparkSession,
            lambda: self.pipeline.save(f"{model_dir}/pipeline"),
            lambda: self.brand_levels.write.parquet(f"{model_dir}/brand_levels"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_price` in euros, using an offset of zero for unseen brands."""
        scored = self.pipeline.transform(df).drop("features")
        scored = join_lookup(scored, self.brand_levels, ["brand_id"])
        log_price = col("prediction") + coalesce("brand_level", lit(0.0))
        clipped = greatest(least(log_price, lit(_MAX_LOG_PRICE)), lit(-_MAX_LOG_PRICE))
        return scored.select(*df.columns, exp(clipped).alias("predicted_price"))


def with_terms(listings: DataFrame) -> DataFrame:
    """Add the price model's `terms` input column, which excludes monetary fields."""
    attributes = attribute_terms("category_id", "status", "size_title")
    return listings.withColumn(
        "terms", bag_of_terms(attributes, tokenize_text("title"))
    )


def learn_prices(sightings: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the price model, and predict a price for every current listing."""
    listings = with_terms(
        current_listings(sightings, [*INPUT_COLUMNS, "price_amount", "price_currency"])
    )
    actual_price = when(has_euro_price(), col("price_amount")).alias("actual_price")
    is_test = is_held_out().alias("is_test")
    df = checkpoint(listings.select("id", is_test, actual_price, "brand_id", "terms"))
    train_df = df.filter(~col("is_test") & col("actual_price").isNotNull())
    if not has_training_rows(train_df, model_dir):
        return df.drop("brand_id", "terms").withColumn(
            "predicted_price", lit(FALLBACK_PRICE)
        )
    model = PriceModel.train(train_df)
    predictions = model.predict(df).drop("brand_id", "terms")
    save_with_evaluation(
        model, lambda: _evaluate(predictions, train_df), df.sparkSession, model_dir
    )
    return predictions


def score_prices(sightings: DataFrame, model_dir: str) -> DataFrame:
    """Predict a price for every current listing using the model saved in `model_dir`."""
    model = PriceModel.load(sightings.sparkSession, model_dir)
    listings = with_terms(current_listings(sightings, INPUT_COLUMNS))
    return model.predict(listings).select("id", "predicted_price")


def _evaluate(predictions: DataFrame, train_df: DataFrame) -> Evaluation:
    log_price = log("actual_price")
    mean_log_price = train_df.agg(avg(log_price)).scalar()
    metrics = predictions.filter(col("is_test") & log_price.isNotNull()).agg(
        sqrt(avg(F.pow(log_price - log("predicted_price"), 2))),
        sqrt(avg(F.pow(log_price - mean_log_price, 2))),
        count("*"),
    )
    return Evaluation("rmse of log price", *metrics.first())
