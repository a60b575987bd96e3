"""A random forest trained with Spark ML and evaluated as a column expression.

The expression can score array elements in place, which avoids exploding them into rows and
shuffling to regroup them by document.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, lit, transform, when

from tastemesh.llm.text import nested_literal, let, total
from tastemesh.runtime import files
from tastemesh.runtime.scratch import new_scratch_path

_NODES_SCHEMA = (
    "array<struct<feature: int, bound: double, low: int, high: int, vote: int>>"
)


@dataclass(frozen=True)
class Forest:
    """A JSON-serializable representation of a random forest.

    Attributes:
        nodes: The nodes of all trees. A node branches to ``low`` if its ``feature`` is at most
            ``bound``, and to ``high`` otherwise. A leaf points to itself and predicts ``vote``.
        roots: The index of each tree's root node.
        depth: The maximum number of edges from a root to a leaf.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def grow(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> "Forest":
        """Train a forest on rows with a numeric ``features`` array and a ``label`` of 0 or 1."""
        if examples.isEmpty():
            raise ValueError("A forest needs at least one labelled example.")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            seed=seed,
            featureSubsetStrategy="onethird",
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        return cls.of(examples.sparkSession, model)

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Build a forest from a fitted model by saving it and reading back its node table."""
        model_path = new_scratch_path(spark, "forest")
        model.save(model_path)
        node_table = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        node_rows = sorted(node_table.collect())
        files.remove_temp_folder(spark, model_path)
        node_indices = {
            (node.treeID, node.id): index for index, node in enumerate(node_rows)
        }
        nodes = [
            {
                "feature": max(node.split.featureIndex, 0),
                "bound": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
                "low": node_indices.get((node.treeID, node.leftChild), index),
                "high": node_indices.get((node.treeID, node.rightChild), index),
                "vote": int(node.prediction),
            }
            for index, node in enumerate(node_rows)
        ]
        roots = [index for index, node in enumerate(node_rows) if node.id == 0]
        return cls(nodes, roots, model.getMaxDepth())

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict label 1 for a feature array."""

        def average_votes(nodes: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                is_low = values[node.feature] <= node.bound
                return nodes[when(is_low, node.low).otherwise(node.high)]

            def predict(root: Column) -> Column:
                return aggregate(
                    array_repeat(lit(0), self.depth), nodes[root], select_child
                ).vote

            return total(
                transform(nested_literal(self.roots, "array<int>"), predict)
            ) / len(self.roots)

        nodes_literal = nested_literal(self.nodes, _NODES_SCHEMA)
        return let(
            nodes_literal,
            lambda nodes: let(features, lambda values: average_votes(nodes, values)),
        )
