"""Cross-fitted multinomial naive Bayes for any number of labels, stored as a label table and a count table.

Training is a single aggregation. Counts are additive, so the model for a held-out fold is the sum of the other folds.
Scoring joins rows to the weights of one fixed-size batch of labels at a time, which keeps driver memory bounded.

Input rows have a unique ``row_no``, a ``words`` array, a nullable ``label``, and a ``group`` that determines the fold.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.learning.cross_fit import assign_fold, find_fold_seed
from reelwright.operators.keyed import lookup, union_all, with_position
from reelwright.runtime.staging import materialize
from reelwright.runtime.storage import Storage

WORD_BUCKETS = 1 << 14
LABELS_PER_PASS = 32
_FOLDS = 3
_SMOOTHING = 0.3
# Two reserved buckets hold the word-independent terms: a label's prior and its per-word normalization term.
_PER_ROW, _PER_WORD = -1, -2


def _term_frequencies(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into (``bucket``, ``times``) rows: one per word occurrence and one per reserved bucket."""
    word_terms = f"transform(words, word -> (pmod(hash(word), {WORD_BUCKETS}) AS bucket, 1 AS times))"
    reserved_terms = f"array(({_PER_ROW} AS bucket, 1 AS times), ({_PER_WORD} AS bucket, size(words) AS times))"
    return rows.selectExpr(
        "* EXCEPT (words)", f"inline({word_terms} || {reserved_terms})"
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model made up of indexed ``labels`` and sparse ``counts`` per fold, label and bucket."""

    seed: int
    labels: DataFrame
    counts: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame) -> "NaiveBayes":
        """Fit the model by aggregating word counts over the labeled rows."""
        examples = rows.filter("label IS NOT NULL")
        seed, _ = find_fold_seed(examples, _FOLDS)
        terms = _term_frequencies(
            examples.select(assign_fold(seed, _FOLDS).alias("fold"), "label", "words")
        )
        counts = materialize(
            terms.groupBy("fold", "label", "bucket").agg(F.sum("times").alias("count")),
            "word-counts",
        )
        labels = with_position(
            counts.filter(F.col("bucket") == _PER_ROW).select("label").distinct(),
            ["label"],
        )
        return cls(
            seed,
            materialize(
                labels.selectExpr("label", "position - 1 AS label_no"), "labels"
            ),
            counts,
        )

    def _weights(self, first: int, size: int) -> DataFrame:
        """Return a label batch's ``weights`` per ``model`` and bucket. Model n holds out fold n; the last uses all."""
        labels = self.labels.selectExpr("label", f"int(label_no - {first}) AS place")
        counts = self.counts.join(
            F.broadcast(labels.filter(f"place BETWEEN 0 AND {size - 1}")), "label"
        )
        model_counts = counts.withColumn(
            "model", F.expr(f"explode(sequence(0, {_FOLDS}))")
        ).filter("model != fold")
        scaled_count = f"sum(count) / {_SMOOTHING}D"
        weight_expr = f"""CASE bucket WHEN {_PER_ROW} THEN ln(sum(count))
            WHEN {_PER_WORD} THEN -ln({scaled_count} + {WORD_BUCKETS}) ELSE ln({scaled_count} + 1) END AS weight"""
        label_weights = model_counts.groupBy("model", "bucket", "place").agg(
            F.expr(weight_expr)
        )
        sparse_weights = label_weights.groupBy("model", "bucket").agg(
            F.expr("map_from_entries(collect_list((place, weight))) known")
        )
        fill_expr = f"place -> coalesce(known[place], if(bucket = {_PER_ROW}, double('-inf'), 0))"
        return sparse_weights.selectExpr(
            "model",
            "bucket",
            f"transform(sequence(0, {size - 1}), {fill_expr}) AS weights",
        )

    def _best_of(self, rows: DataFrame, first: int, size: int) -> DataFrame:
        """Return each row's top label in a batch, its log ``score``, and the batch's total ``mass`` relative to it."""
        model = (
            F.when(F.isnull("label"), _FOLDS)
            .otherwise(assign_fold(self.seed, _FOLDS))
            .cast("int")
            .alias("model")
        )
        # Safe to broadcast: at most one row per model and bucket, each with up to LABELS_PER_PASS weights.
        weights = F.broadcast(self._weights(first, size))
        weighted_terms = _term_frequencies(rows.select("row_no", model, "words")).join(
            weights, ["model", "bucket"]
        )
        label_scores = F.array(
            *(F.sum(F.col("times") * F.col("weights")[i]) for i in range(size))
        )
        scored = (
            weighted_terms.groupBy("row_no")
            .agg(label_scores.alias("scores"))
            .withColumn("score", F.array_max("scores"))
        )
        return scored.filter("score > double('-inf')").selectExpr(
            "row_no",
            f"array_position(scores, score) - 1 + {first} AS label_no",
            "score",
            "aggregate(scores, 0D, (mass, one) -> mass + exp(one - score)) AS mass",
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return ``row_no``, ``label``, the ``predicted`` label and its ``probability``; ties go to the first label.

        Labeled rows are scored out-of-fold, and get nulls if all other folds are empty.
        """
        num_labels = self.labels.count()
        num_passes = max(ceil(num_labels / LABELS_PER_PASS), 1)
        size = max(ceil(num_labels / num_passes), 1)
        best = None
        for first in range(0, num_passes * size, size):
            batch_best = self._best_of(rows, first, size)
            best = materialize(
                batch_best if best is None else _merge_best_scores(best, batch_best),
                "label-scores",
            )
        predictions = lookup(
            best, self.labels.withColumnRenamed("label", "predicted"), ["label_no"]
        )
        joined = rows.select("row_no", "label").join(predictions, "row_no", "left")
        return joined.selectExpr(
            "row_no", "label", "predicted", "1 / mass AS probability"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.labels.write.parquet(f"{path}/labels")
        self.counts.write.parquet(f"{path}/counts")
        Storage(self.counts.sparkSession).write_json(
            f"{path}/folds.json", {"seed": self.seed}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a model written by :meth:`save`."""
        seed = Storage(spark).read_json(f"{path}/folds.json")["seed"]
        return cls(
            seed,
            spark.read.parquet(f"{path}/labels"),
            spark.read.parquet(f"{path}/counts"),
        )


def _merge_best_scores(running_best: DataFrame, batch_best: DataFrame) -> DataFrame:
    ranked = F.expr(
        "sort_array(collect_list((-score AS cost, label_no, mass))) AS ranked"
    )
    return (
        union_all([running_best, batch_best])
        .groupBy("row_no")
        .agg(ranked)
        .selectExpr(
            "row_no",
            "ranked[0].label_no AS label_no",
            "-ranked[0].cost AS score",
            "aggregate(ranked, 0D, (mass, one) -> mass + one.mass * exp(ranked[0].cost - one.cost)) AS mass",
        )
    )
