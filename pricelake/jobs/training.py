"""Trains the next-day models, evaluates them on later bars and scores new dates with the saved models."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.models.next_day import LinearModel, PredictionTask
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model with its scored test set and mean squared error, which is None if the test set is empty."""

    model: LinearModel
    scored: DataFrame
    mean_squared_error: float | None


def train_and_test(
    task: PredictionTask, bars: DataFrame, lake: Lake, test_start: date
) -> Evaluation:
    """Train on the bars before `test_start`, evaluate on the rest, and save the model as a new version."""
    is_held_out = F.col("date") >= test_start
    report = Dataset(lake.report(f"{task.name}_test"))
    with cached(task.examples(bars)) as examples:
        model = task.fit(examples.filter(~is_held_out))
        scored = task.score(examples.filter(is_held_out), model)
        metrics = report.replace(scored, error=task.mean_squared_error())
    model_dir = lake.models(task.name)
    model.save(model_dir / f"{len(model_dir.glob('[0-9]*.json')) + 1:06d}.json")
    log.info(
        "%s: mean squared error %s on %d later examples",
        task.name,
        metrics["error"],
        metrics["rows"],
    )
    return Evaluation(model, report.read(scored.schema), metrics["error"])


def score_with_latest_model(
    task: PredictionTask, bars: DataFrame, lake: Lake, start: date
) -> DataFrame:
    """Score the bars dated on or after `start` with the latest saved model, without retraining."""
    versions = lake.models(task.name).glob("[0-9]*.json")
    if not versions:
        raise FileNotFoundError(
            f"No model has been saved under {lake.models(task.name).path}"
        )
    return task.score(
        task.examples(bars).filter(F.col("date") >= start),
        LinearModel.load(versions[-1]),
    )
