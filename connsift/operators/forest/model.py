"""A fitted random forest, stored as a node table, and its scoring methods."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from connsift.functions.decisions import top_class
from connsift.functions.expressions import quoted
from connsift.operators.counting import class_columns
from connsift.operators.forest.binning import Binning
from connsift.operators.forest.codes import (
    LEAF,
    as_lists,
    as_matrix,
    iter_chunks,
    to_codes,
)
from connsift.operators.forest.settings import ForestSettings
from connsift.operators.forest.walking import (
    BROADCAST_NODES,
    Tree,
    count_votes_with_early_exit,
    drop_unused_indicators,
    pack_trees,
    count_votes,
)
from connsift.sources.storage import read_json, materialize_table, write_json


def node_schema(classes: Sequence[str]) -> str:
    """Return the DDL schema of a forest's node table.

    ``node`` is 1 for the root, and node ``i`` has children ``2i`` and ``2i + 1``. ``decrease`` is the split's
    reduction in weighted Gini impurity, and ``row_count`` is the number of bag rows that reach the node.
    The class columns hold leaf votes.
    """
    vote_fields = ", ".join(f"{name} int" for name in class_columns(classes))
    return f"tree int, node bigint, feature int, cut tinyint, decrease double, row_count int, {vote_fields}"


@dataclass(frozen=True)
class Forest:
    """A random forest saved in ``folder``. The keys of ``row_weights`` define the class order."""

    spark: SparkSession
    folder: str
    settings: ForestSettings
    binning: Binning
    row_weights: dict[str, float]
    tree_sizes: list[int]

    @classmethod
    def save(
        cls,
        folder: str,
        nodes_df: DataFrame,
        settings: ForestSettings,
        binning: Binning,
        row_weights: dict[str, float],
    ) -> "Forest":
        """Write the node table and then the metadata, which goes last because loading requires it."""
        tree_sizes = dict(
            materialize_table(nodes_df, f"{folder}/nodes")
            .groupBy("tree")
            .count()
            .collect()
        )
        metadata = {
            "settings": asdict(settings),
            "row_weights": row_weights,
            "tree_sizes": [tree_sizes.get(tree, 0) for tree in range(settings.trees)],
            "binning": asdict(binning),
        }
        write_json(nodes_df.sparkSession, f"{folder}/forest.json", metadata)
        return cls.load(nodes_df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        metadata = read_json(spark, f"{folder}/forest.json")
        settings = ForestSettings(**metadata.pop("settings"))
        return cls(
            spark, folder, settings, Binning(**metadata.pop("binning")), **metadata
        )

    @property
    def classes(self) -> list[str]:
        return list(self.row_weights)

    @property
    def nodes(self) -> DataFrame:
        return self.spark.read.schema(node_schema(self.classes)).parquet(
            f"{self.folder}/nodes"
        )

    @property
    def node_count(self) -> int:
        return sum(self.tree_sizes)

    def blocks(self) -> list[range]:
        """Group the trees into contiguous ranges that each fit within the broadcast node limit."""
        if max(self.tree_sizes) > BROADCAST_NODES:
            raise ValueError(
                f"a tree has more than {BROADCAST_NODES} nodes; fit it on fewer rows"
            )
        block_starts, block_size = [0], 0
        for tree, size in enumerate(self.tree_sizes):
            if block_size + size > BROADCAST_NODES:
                block_starts.append(tree)
                block_size = 0
            block_size += size
        return [
            range(*bounds) for bounds in pairwise([*block_starts, self.settings.trees])
        ]

    def with_probabilities(self, rows: DataFrame, key: str = "conn_id") -> DataFrame:
        """Add a ``p_<class>`` column per class with its leaf probability averaged over all trees."""
        votes = self._class_votes(0)
        total = " + ".join(votes.values())
        probability_exprs = (
            f"{count} / ({total}) AS {quoted(f'p_{name.lower()}')}"
            for name, count in votes.items()
        )
        return (
            self.with_votes(rows, key).selectExpr("*", *probability_exprs).drop("votes")
        )

    def with_prediction(
        self, rows: DataFrame, key: str = "conn_id", name: str = "predicted"
    ) -> DataFrame:
        """Add a column with the most probable class."""
        return with_predictions(rows, {name: self})

    def out_of_bag(self, rows: DataFrame, key: str = "conn_id") -> DataFrame:
        """Add each training row's out-of-bag tree count (``oob_trees``) and prediction (null if the count is 0)."""
        oob_mask = self.settings.omissions(quoted(key))
        # The first `remainder` bags each have one extra tree.
        trees_per_bag, remainder = divmod(self.settings.trees, self.settings.bag_count)
        extra_trees = f"size(array_remove(slice({oob_mask}, 1, {remainder}), false))"
        scored_df = self.with_votes(rows, key, out_of_bag=True).selectExpr(
            "*",
            f"{trees_per_bag} * size(array_remove({oob_mask}, false)) + {extra_trees} AS oob_trees",
        )
        return scored_df.selectExpr(
            "*", f"IF(oob_trees > 0, {self.winner()}, NULL) AS predicted"
        ).drop("votes")

    def with_votes(
        self,
        rows: DataFrame,
        key: str = "conn_id",
        tree_counts: Sequence[int] | None = None,
        out_of_bag: bool = False,
    ) -> DataFrame:
        """Add ``votes``: per-class counts from the first n trees, concatenated for each n in ``tree_counts``.

        ``tree_counts`` must be ascending. Trees are broadcast in blocks, so the rows are not shuffled.
        """
        tree_counts = list(tree_counts or [self.settings.trees])
        num_classes = len(self.classes)
        num_bags = self.settings.bag_count

        def count_chunk_votes(
            trees: list[Tree], codes: np.ndarray, bag_mask: pa.Array
        ) -> np.ndarray:
            return count_votes(
                trees,
                codes,
                num_classes,
                tree_counts,
                as_matrix(bag_mask, num_bags) if out_of_bag else None,
            )

        oob_mask = self.settings.omissions(quoted(key))
        return _with_vote_counts(
            rows, [self], count_chunk_votes, oob_mask if out_of_bag else "true"
        )

    def winner(self, stage: int = 0) -> str:
        """Return SQL for the class with the most ``votes`` at index ``stage`` of ``tree_counts``."""
        return top_class(self._class_votes(stage))

    def importances(self) -> DataFrame:
        """Return the ``importance`` of each feature used in a split, keyed by 1-based ``ordinal``.

        Importance is the feature's fraction of a tree's Gini decrease, averaged over trees with at least one split.
        """
        splits_df = self.nodes.filter(f"feature != {LEAF}")
        tree_totals_df = splits_df.groupBy("tree").agg(F.sum("decrease").alias("whole"))
        summary_df = tree_totals_df.selectExpr(
            "count(*) AS trees", "collect_list(struct(tree, whole)) AS wholes"
        )
        # The broadcast side has only one row per tree.
        return (
            splits_df.join(
                broadcast(summary_df.selectExpr("trees", "inline(wholes)")), "tree"
            )
            .groupBy(expr("feature + 1 AS ordinal"))
            .agg(expr("sum(decrease / whole / trees) AS importance"))
        )

    def _class_votes(self, stage: int) -> dict[str, str]:
        offset = stage * len(self.classes)
        return {
            name: f"votes[{idx}]" for idx, name in enumerate(self.classes, start=offset)
        }

    def _shared_trees(self) -> Callable[[], list[Tree]]:
        """Return a function that tasks call to load the broadcast trees."""
        blocks = self._shared_blocks
        return lambda: [Tree(*fields) for block in blocks for fields in block.value]

    @cached_property
    def _shared_blocks(self) -> list[Broadcast]:
        nodes_df = self.nodes.drop("decrease")
        vote_columns = class_columns(self.classes)
        block_dfs = (
            nodes_df.filter(col("tree").between(block[0], block[-1]))
            for block in self.blocks()
        )
        # Use plain tuples so executors can deserialize them without this package installed.
        blocks = (
            list(map(tuple, pack_trees(block_df.toArrow(), vote_columns)))
            for block_df in block_dfs
        )
        return [self.spark.sparkContext.broadcast(block) for block in blocks]


def with_predictions(rows: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add one prediction column per forest, named by its key in ``forests``. Rows are binned only once."""
    first, *others = forests.values()
    if any(
        (other.binning, other.classes) != (first.binning, first.classes)
        for other in others
    ):
        raise ValueError(
            "forests that predict together must be fitted on the same training set"
        )
    num_classes = len(first.classes)

    def count_chunk_votes(
        trees: list[Tree], codes: np.ndarray, _: pa.Array
    ) -> np.ndarray:
        return count_votes_with_early_exit(trees, codes, num_classes)

    prediction_exprs = (
        f"{first.winner(idx)} AS {quoted(name)}" for idx, name in enumerate(forests)
    )
    return (
        _with_vote_counts(rows, [first, *others], count_chunk_votes)
        .selectExpr("*", *prediction_exprs)
        .drop("votes")
    )


def _with_vote_counts(
    rows: DataFrame,
    forests: Sequence[Forest],
    count: Callable[[list[Tree], np.ndarray, pa.Array], np.ndarray],
    bag_mask_expr: str = "true",
) -> DataFrame:
    """Add a ``votes`` array that concatenates the result of ``count`` for each forest.

    ``count`` receives the forest's trees, a chunk's codes and the chunk's values of the SQL ``bag_mask_expr``.
    """
    binning = forests[0].binning
    tree_loaders = [forest._shared_trees() for forest in forests]
    binner, (num_numeric, width) = binning.binner(), binning.shape

    @arrow_udf("array<bigint>")
    def compute_votes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        models, index_map = drop_unused_indicators(
            [load_trees() for load_trees in tree_loaders], num_numeric, width
        )
        names = ["bins", "positions", "voters"]
        binned = (
            pa.record_batch([binner(values), *rest], names) for values, *rest in batches
        )
        for chunk in iter_chunks(binned, int(index_map.max()) + 1):
            codes = to_codes(chunk["bins"], chunk["positions"], num_numeric, index_map)
            yield as_lists(
                np.hstack([count(trees, codes, chunk["voters"]) for trees in models])
            )

    return rows.select(
        "*", compute_votes(*binning.inputs(rows), expr(bag_mask_expr)).alias("votes")
    )
