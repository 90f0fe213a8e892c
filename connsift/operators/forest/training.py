"""Random forest training: sample, bin and bootstrap the rows, then grow each tree within a single task."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from connsift.layout import KNOWN_CLASSES
from connsift.operators.counting import class_columns, with_class_no
from connsift.operators.forest.binning import Binning
from connsift.operators.forest.codes import release_memory
from connsift.operators.forest.growing import (
    ColumnarBag,
    GrowthParams,
    grow_tree,
    read_bag,
    splittable_features,
    drop_rare_indicators,
)
from connsift.operators.forest.model import Forest, node_schema
from connsift.operators.forest.settings import ForestSettings
from connsift.operators.joins import repartition_small_scan
from connsift.operators.labels import class_sizes
from connsift.operators.sampling import stratified_sample, train_quotas
from connsift.sources.storage import release, snapshot


@dataclass(frozen=True)
class TrainingSet:
    """Binned training rows, materialized for reuse across fits, with class sizes before and after sampling."""

    rows: DataFrame
    binning: Binning
    classes: Sequence[str]
    class_sizes: dict[str, int]
    offered_sizes: dict[str, int]

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        indicators: int = 0,
        settings: ForestSettings = ForestSettings(),
        origins: Mapping[str, str] | None = None,
        classes: Sequence[str] = KNOWN_CLASSES,
        key: str = "conn_id",
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "TrainingSet":
        """Build a training set from up to ``settings.max_rows`` rows whose ``attack`` label is in ``classes``.

        ``key`` is the row ID column. See :meth:`Binning.fit` for ``origins``. The optional ``prepare``
        computes the features and runs after sampling, so it only processes the selected rows.
        """
        labelled_df = rows.filter(col("attack").isin(*classes))
        sample_sizes = input_sizes = class_sizes(labelled_df)
        if not input_sizes:
            raise ValueError(
                f"there are no rows of the classes {list(classes)} to fit on"
            )
        fraction = Fraction(settings.max_rows, sum(input_sizes.values()))
        if fraction < 1:
            labelled_df = stratified_sample(labelled_df, fraction, key, settings.seed)
            sample_sizes = {
                name: quota
                for name, quota in train_quotas(input_sizes, fraction).items()
                if quota
            }
        if needs_snapshot := fraction < 1 or prepare is not None:
            labelled_df = snapshot(prepare(labelled_df) if prepare else labelled_df)
        binning = Binning.fit(labelled_df, features, indicators, settings.bins, origins)
        binned_df = binning.transform(
            with_class_no(repartition_small_scan(labelled_df), classes),
            [col(key).alias("key"), "class_no"],
        )
        training = cls(snapshot(binned_df), binning, classes, sample_sizes, input_sizes)
        if needs_snapshot:
            release(labelled_df)
        return training


def fit_forest(
    training: TrainingSet,
    row_weights: Mapping[str, float],
    folder: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a random forest using ``row_weights`` as per-class sample weights and save it to ``folder``."""
    if not all(row_weights.get(name, 0) > 0 for name in training.class_sizes):
        raise ValueError(
            f"each of the classes {list(training.class_sizes)} needs a positive weight"
        )
    class_weights = {name: float(row_weights.get(name, 0)) for name in training.classes}

    # Task t grows trees t, t + tasks, ..., which share a bag. The task count does not affect the trees.
    parallelism = training.rows.sparkSession.sparkContext.defaultParallelism
    num_bags = settings.bag_count
    tasks = min(num_bags * math.ceil(parallelism / num_bags), settings.trees)
    nodes_df = (
        training.rows.selectExpr("*", f"explode(sequence(0, {tasks - 1})) AS task")
        .selectExpr(
            "task",
            "class_no",
            "bins",
            "positions",
            f"{settings.draws('key', f'task % {num_bags}')} AS draws",
        )
        .filter("draws > 0")
        .repartitionById(tasks, "task")
        .groupBy("task")
        .applyInArrow(
            _make_training_task(training, class_weights, settings, tasks),
            node_schema(training.classes),
        )
    )
    return Forest.save(folder, nodes_df, settings, training.binning, class_weights)


def _make_training_task(
    training: TrainingSet,
    class_weights: Mapping[str, float],
    settings: ForestSettings,
    tasks: int,
) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return an ``applyInArrow`` function that grows a task's trees from their bag, yielding each as it completes."""
    num_numeric = len(training.binning.features)
    vote_columns = class_columns(training.classes)
    seed = settings.seed
    num_trees = settings.trees
    num_classes = len(vote_columns)
    params = GrowthParams(
        np.array(list(class_weights.values())),
        math.isqrt(training.binning.width),
        settings.max_depth,
        settings.min_leaf_rows,
        settings.min_split_rows,
    )

    def grow_trees(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bag, original_indices = drop_rare_indicators(
            read_bag(batches, num_numeric, num_classes), params.min_leaf_rows
        )
        columns = ColumnarBag(bag, num_classes)
        features = splittable_features(bag, params)
        release_memory()
        for tree_id in range(key[0].as_py(), num_trees, tasks):
            nodes = grow_tree(
                columns, features, params, np.random.default_rng([seed, tree_id, 1])
            )
            nodes["feature"] = original_indices[nodes["feature"]]
            votes = dict(zip(vote_columns, nodes.pop("votes").T))
            yield pa.record_batch(
                {
                    "tree": np.full(len(nodes["node"]), tree_id, np.int32),
                    **nodes,
                    **votes,
                }
            )
        del bag, columns
        release_memory()

    return grow_trees
