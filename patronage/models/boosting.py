"""Training and scoring of Spark ML gradient-boosted trees on named feature columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice
from operator import call
from queue import SimpleQueue

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patronage.functions.sql import array_of, to_column_map, named
from patronage.functions.statistics import sigmoid
from patronage.models.additive import MANY_TREES, AdditiveModel
from patronage.models.packed_boosting import PackedRows, packed
from patronage.models.trees import Split, read_trees, write_trees
from patronage.operators.rules import DataCheckError
from patronage.operators.splits import SEED
from patronage.plans.execution import materialize, new_scratch_path, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources import files

VECTOR_COLUMN = "features"
_ROWS_PER_TASK = 500_000
_LOG_ODDS_PER_MARGIN = 2.0
_VALIDATION_INTERVAL = 8
# Below this row count, task startup dominates the cost of a pass, and Spark ML starts tasks faster.
_FEWEST_PACKED_ROWS = 50_000
_MODELS_BY_LEARNER = {
    GBTClassifier: ("classification", GBTClassificationModel),
    GBTRegressor: ("regression", GBTRegressionModel),
}


def _notify_subscribers(
    subscribers: Sequence[SimpleQueue], num_trees: int | None
) -> None:
    for subscriber in subscribers:
        subscriber.put(num_trees)


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Training takes up to ``depth`` passes over the cached rows for each tree.

    The tree count, at most ``trees``, is chosen by early stopping: a trial ensemble is validated on a held-out eighth
    of the rows until its last ``patience`` trees together improve the validation loss by less than the relative
    ``tolerance``. The final model is then trained on all rows. A tolerance of ``None`` disables early stopping.
    """

    trees: int = DEFAULTS["boosting.trees"]
    depth: int = DEFAULTS["boosting.depth"]
    rate: float = DEFAULTS["boosting.rate"]
    tolerance: float | None = DEFAULTS["boosting.tolerance"]
    row_share: float = DEFAULTS["boosting.rowShare"]
    feature_share: float = DEFAULTS["boosting.featureShare"]
    patience: int = DEFAULTS["boosting.patience"]
    min_leaf_rows: int = 20
    seed: int = SEED

    @classmethod
    def configured(cls, settings: Settings) -> Boosting:
        """Build a config from the ``boosting.*`` settings."""
        names = (
            "trees",
            "depth",
            "rate",
            "tolerance",
            "rowShare",
            "featureShare",
            "patience",
        )
        return cls(*(settings(f"boosting.{name}") for name in names))

    def params(self) -> dict:
        """Return the config as Spark ML estimator params."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.rate,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": (
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }

    def has_levelled_off(self, losses: Sequence[float]) -> bool:
        """Return whether the validation losses, one per tree, meet the early stopping criterion."""
        return len(losses) > self.patience and min(losses[: -self.patience]) <= min(
            losses
        ) * (1 + self.tolerance)

    def first_near_best(self, losses: Sequence[float]) -> int:
        """Return the zero-based index of the first loss within the tolerance of the minimum."""
        threshold = min(losses) * (1 + self.tolerance)
        return next(index for index, loss in enumerate(losses) if loss <= threshold)

    def sized(
        self,
        learner: type[GBTClassifier | GBTRegressor],
        df: DataFrame,
        subscribers: Sequence[SimpleQueue] = (),
    ) -> Boosting:
        """Return this config with the tree count chosen by early stopping on :func:`prepare_training_rows` output.

        Extending the trial never lowers that count, so ``subscribers`` receive lower bounds as the trial progresses.
        """
        if self.tolerance is None:
            return self
        train_df = df.filter("NOT held_back")
        val_df = df.filter("held_back")
        if train_df.isEmpty() or val_df.isEmpty():
            return replace(self, trees=min(self.trees, self.patience), tolerance=None)
        if self._suits_packing(df):
            with packed(
                df, learner is GBTClassifier, True, self.seed
            ) as binned, self._growing(binned) as trees:
                losses: list[float] = []

                def extend_trial(trial: Boosting) -> list[float]:
                    for _, loss in islice(trees, trial.trees - len(losses)):
                        losses.append(loss)
                        _notify_subscribers(
                            subscribers, self.first_near_best(losses) + 1
                        )
                    return losses

                return self._by_trial(extend_trial)
        loss_args = ["squared"] if learner is GBTRegressor else []
        # Spark ML cannot resume training an ensemble, so each longer trial is retrained from scratch.
        return self._by_trial(
            lambda trial: list(
                trial._fit(learner, train_df).evaluateEachIteration(val_df, *loss_args)
            )
        )

    def fit(self, learner: type[GBTClassifier | GBTRegressor], df: DataFrame):
        """Fit an ensemble on all rows of ``df``, which comes from :func:`prepare_training_rows`."""
        return self.fit_alike(learner, df)[0]

    def fit_alike(
        self,
        learner: type[GBTClassifier | GBTRegressor],
        df: DataFrame,
        *other_dfs: DataFrame,
        outcome_of: Callable = call,
    ) -> list:
        """Fit an ensemble on ``df`` as :meth:`fit` does, and one with the same tree count on each of ``other_dfs``.

        Packed ensembles train concurrently with the early stopping trial, up to its latest lower bound on the count.
        ``outcome_of`` receives the trial as a callable, so that it can cache the result or return a cached one.
        """
        subscribers = [SimpleQueue() for _ in (df, *other_dfs)]

        def publish_tree_counts() -> None:
            try:
                _notify_subscribers(
                    subscribers,
                    outcome_of(partial(self.sized, learner, df, subscribers)).trees,
                )
            finally:
                _notify_subscribers(subscribers, None)

        def fit_ensemble(train_df: DataFrame, queue: SimpleQueue):
            tree_counts = iter(queue.get, None)
            if not self._suits_packing(train_df):
                return replace(self, trees=max(tree_counts))._fit(learner, train_df)
            with packed(train_df, learner is GBTClassifier, False, self.seed) as binned:
                return self._fit_packed(learner, binned, tree_counts)

        fit_jobs = (
            partial(fit_ensemble, train_df, queue)
            for train_df, queue in zip((df, *other_dfs), subscribers)
        )
        return run_concurrently(df.sparkSession, publish_tree_counts, *fit_jobs)[1:]

    def _fit_packed(
        self,
        learner: type[GBTClassifier | GBTRegressor],
        binned: PackedRows,
        tree_counts: Iterable[int],
    ):
        """Fit an ensemble incrementally, extending it to each of the non-decreasing ``tree_counts`` in turn."""
        roots = []
        with self._growing(binned) as trees:
            for num_trees in tree_counts:
                roots += [root for root, _ in islice(trees, num_trees - len(roots))]
        spark, (package, model_cls) = binned.spark, _MODELS_BY_LEARNER[learner]
        path = new_scratch_path(spark)
        num_features = len(binned.booster.thresholds)
        params = {
            **self.params(),
            "maxIter": len(roots),
            "weightCol": "weight",
            "impurity": "variance",
        }
        write_trees(
            spark, path, f"{package}.{model_cls.__name__}", roots, num_features, params
        )
        return model_cls.read().session(spark).load(path)

    def _fit(self, learner: type[GBTClassifier | GBTRegressor], df: DataFrame):
        return learner(weightCol="weight", **self.params()).fit(df)

    def _by_trial(self, compute_losses: Callable[[Boosting], list[float]]) -> Boosting:
        """Choose the tree count, tripling the trial's size until the loss plateaus or ``trees`` is reached."""
        trial = replace(self, trees=min(self.trees, 4 * self.patience), tolerance=None)
        while True:
            losses = compute_losses(trial)
            if trial.trees == self.trees or self.has_levelled_off(losses):
                return replace(trial, trees=self.first_near_best(losses) + 1)
            trial = replace(trial, trees=min(self.trees, 3 * trial.trees))

    def _suits_packing(self, df: DataFrame) -> bool:
        return (
            self.row_share == self.feature_share == 1
            and df.count() >= _FEWEST_PACKED_ROWS
        )

    def _growing(self, binned: PackedRows) -> closing:
        return closing(binned.grow(self.depth, self.rate, self.min_leaf_rows))


def fit_ensembles(
    configs: Sequence[Boosting],
    learner: type[GBTClassifier | GBTRegressor],
    df: DataFrame,
) -> list:
    """Fit one ensemble per config concurrently, as :meth:`Boosting.fit` would, binning only once if possible."""
    spark, first = df.sparkSession, configs[0]
    compatible = all(
        replace(other, trees=first.trees, depth=first.depth, rate=first.rate) == first
        for other in configs
    )
    if not (compatible and first.tolerance is None and first._suits_packing(df)):
        return run_concurrently(
            spark, *(partial(config.fit, learner, df) for config in configs)
        )
    with packed(df, learner is GBTClassifier, False, first.seed) as binned:
        return run_concurrently(
            spark,
            *(
                partial(config._fit_packed, learner, binned, [config.trees])
                for config in configs
            ),
        )


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression for the features as an array of doubles, with nulls replaced by NaN."""
    return array_of(
        f"coalesce(double({feature}), double('NaN'))" for feature in features
    )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector column that Spark ML expects."""
    return df.withColumn(VECTOR_COLUMN, array_to_vector(expr(feature_array(features))))


def partition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by the unique ``keys``, flag an eighth of the rows as ``held_back``, and materialize.

    Learners sample and sum per partition. This layout depends only on the keys and ``row_count``, so the same rows
    give the same model regardless of input partitioning or cluster size.
    """
    num_partitions = max(min(row_count // 10_000 + 1, 8), row_count // _ROWS_PER_TASK)
    flagged_df = df.select(
        "*",
        *named(
            held_back=f"pmod(xxhash64('held back', {', '.join(keys)}), {_VALIDATION_INTERVAL}) = 0"
        ),
    )
    return materialize(
        flagged_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def prepare_training_rows(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str = "1D",
) -> DataFrame:
    """Return feature vectors (also as ``numbers`` arrays), labels, weights and ``held_back`` validation flags.

    The rows are partitioned by ``keys`` using :func:`partition_deterministically`.
    """
    row_count = df.count()
    if not row_count:
        raise DataCheckError("there are no rows to train on")
    labelled_df = df.select(
        *keys, *features, *named(label=f"double({label})", weight=f"double({weight})")
    )
    vector_df = with_feature_vector(
        partition_deterministically(labelled_df, keys, row_count), features
    )
    return vector_df.select(
        VECTOR_COLUMN,
        "label",
        "weight",
        "held_back",
        *named(numbers=feature_array(features)),
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its feature names."""

    ensemble: GBTClassificationModel | GBTRegressionModel
    features: Sequence[str]

    @classmethod
    def classifier(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        weight: str = "1D",
        boosting: Boosting = Boosting(),
    ) -> BoostedTrees:
        """Fit a classifier for the log-odds of a 0/1 ``label``. Both ``label`` and ``weight`` are SQL expressions."""
        return cls(
            boosting.fit(
                GBTClassifier, prepare_training_rows(df, keys, features, label, weight)
            ),
            features,
        )

    @classmethod
    def regressor(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        boosting: Boosting = Boosting(),
    ) -> BoostedTrees:
        """Fit a least-squares regressor for a numeric ``label``."""
        return cls(
            boosting.fit(
                GBTRegressor, prepare_training_rows(df, keys, features, label)
            ),
            features,
        )

    @property
    def is_classifier(self) -> bool:
        """Whether the model is a classifier, whose output is log-odds."""
        return isinstance(self.ensemble, GBTClassificationModel)

    @cached_property
    def roots(self) -> list[Split | float]:
        """The root of each tree, scaled so that the tree outputs sum to the model's output."""
        spark = SparkSession.active()
        self.ensemble.save(path := new_scratch_path(spark))
        scale = _LOG_ODDS_PER_MARGIN if self.is_classifier else 1.0
        return read_trees(
            spark, path, [scale * weight for weight in self.ensemble.treeWeights]
        )

    @property
    def terms(self) -> AdditiveModel:
        """The equivalent :class:`AdditiveModel`, which can be truncated, scaled and added to others."""
        return AdditiveModel(self.features, roots=self.roots)

    def with_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's output column: log-odds for a classifier, the predicted label otherwise."""
        if self.ensemble.getNumTrees >= MANY_TREES:
            return self.terms.with_output(df, output_col)
        scored_df = self.ensemble.transform(
            with_feature_vector(df, self.features), self._output_columns(output_col)
        ).drop(VECTOR_COLUMN)
        if not self.is_classifier:
            return scored_df
        return scored_df.withColumn(
            output_col, vector_to_array(output_col)[1] * _LOG_ODDS_PER_MARGIN
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a classifier's uncalibrated probability."""
        return self.with_output(df, output_col).withColumns(
            to_column_map(**{output_col: sigmoid(output_col)})
        )

    def _output_columns(self, output_col: str) -> dict:
        model = self.ensemble
        if self.is_classifier:
            return {
                model.rawPredictionCol: output_col,
                model.probabilityCol: "",
                model.predictionCol: "",
            }
        return {model.predictionCol: output_col}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble and its feature list."""
        self.ensemble.save(f"{path}/trees")
        files.write_json(
            spark,
            f"{path}/features.json",
            {"classifier": self.is_classifier, "features": self.features},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/features.json")
        model_cls = (
            GBTClassificationModel if metadata["classifier"] else GBTRegressionModel
        )
        return cls(model_cls.load(f"{path}/trees"), metadata["features"])
