"""Train/test splitting and model evaluation on the holdout set."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from friperie.sources import files
from friperie.sources.scratch import run_concurrently

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return whether a listing is in the test set. Splitting by id keeps runs reproducible."""
    return col("id") % HOLD_OUT_EVERY == 0


def has_training_rows(train_df: DataFrame, model_dir: str) -> bool:
    """Return whether the training set has any rows, logging a warning if it is empty."""
    if is_empty := train_df.isEmpty():
        log.warning("nothing to learn from: no model is saved in %s", model_dir)
    return not is_empty


@dataclass(frozen=True)
class Evaluation:
    """Test set scores for a model and for a baseline that ignores the input features."""

    metric: str
    score: float | None
    baseline: float | None
    test_rows: int

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Log the metrics and save them to `model_dir`."""
        log.info("%s: %s", model_dir, self)
        files.write_text(
            spark, f"{model_dir}/evaluation.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Evaluation":
        """Load the metrics from `model_dir`."""
        return cls(**json.loads(files.read_text(spark, f"{model_dir}/evaluation.json")))


class Model(Protocol):
    """A trained model that can be saved to a directory."""

    def save(self, model_dir: str) -> None:
        """Save to `model_dir`, which must not already contain a model."""


def save_with_evaluation(
    model: Model,
    evaluate: Callable[[], Evaluation],
    spark: SparkSession,
    model_dir: str,
) -> None:
    """Save and evaluate a model concurrently. Metrics are written last as a completion marker."""
    _, evaluation = run_concurrently(spark, lambda: model.save(model_dir), evaluate)
    evaluation.save(spark, model_dir)
