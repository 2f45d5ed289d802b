"""Grouped k-fold cross-fitting: each labeled row is scored by a model that was not trained on its group."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.keyed import union_all
from reelwright.runtime.staging import run_concurrently
from reelwright.runtime.storage import Storage


def assign_fold(seed: int, num_folds: int) -> Column:
    """Assign each row to a fold by hashing its ``group``."""
    return F.pmod(F.xxhash64(F.lit(seed), "group"), num_folds)


def find_fold_seed(examples: DataFrame, num_folds: int) -> tuple[int, set[int]]:
    """Return a seed that avoids hashing all groups to one fold, where possible, and the resulting non-empty folds."""
    for seed in count():
        non_empty_folds, has_multiple_groups = examples.agg(
            F.collect_set(assign_fold(seed, num_folds)),
            F.min("group") != F.max("group"),
        ).first()
        if len(non_empty_folds) > 1 or not has_multiple_groups:
            break
    return seed, set(non_empty_folds)


@dataclass(frozen=True)
class CrossFittedModel:
    """One model per fold, each trained on all other folds. The ``group`` column determines a row's fold."""

    seed: int
    folds: int
    models: dict[int, PipelineModel]

    @classmethod
    def fit(
        cls, pipeline: Pipeline, examples: DataFrame, num_folds: int = 3
    ) -> "CrossFittedModel":
        """Train the per-fold models concurrently. A fold has no model if all other folds are empty."""
        seed, non_empty_folds = find_fold_seed(examples, num_folds)
        trainable = [fold for fold in range(num_folds) if non_empty_folds - {fold}]
        tasks = [
            partial(
                pipeline.copy().fit,
                examples.filter(assign_fold(seed, num_folds) != fold),
            )
            for fold in trainable
        ]
        return cls(
            seed,
            num_folds,
            dict(
                zip(
                    trainable,
                    run_concurrently(examples.sparkSession, *tasks),
                    strict=True,
                )
            ),
        )

    def transform(self, df: DataFrame, labelled: Column) -> DataFrame:
        """Score each row with its fold's model. Requires at least one trained model.

        If a fold has no model, its unlabeled rows fall back to another fold's model and its labeled rows get nulls.
        """
        assigned_fold = assign_fold(self.seed, self.folds)
        fold = F.when(
            labelled | assigned_fold.isin(*self.models), assigned_fold
        ).otherwise(min(self.models))
        scored = [
            model.transform(df.filter(fold == fold_id))
            for fold_id, model in self.models.items()
        ]
        unscored = (
            [df.filter(~fold.isin(*self.models))]
            if len(self.models) < self.folds
            else []
        )
        return union_all(scored + unscored)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the per-fold models to a new directory."""
        run_concurrently(
            spark,
            *[
                partial(model.save, f"{path}/fold-{fold}")
                for fold, model in self.models.items()
            ],
        )
        metadata = {
            "seed": self.seed,
            "folds": self.folds,
            "trained": list(self.models),
        }
        Storage(spark).write_json(f"{path}/folds.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CrossFittedModel":
        """Load a model written by :meth:`save`."""
        metadata = Storage(spark).read_json(f"{path}/folds.json")
        models = {
            fold: PipelineModel.load(f"{path}/fold-{fold}")
            for fold in metadata["trained"]
        }
        return cls(metadata["seed"], metadata["folds"], models)
