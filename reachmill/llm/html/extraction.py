"""Train the DOM node classifier with MLlib and apply it to pages without a shuffle."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from reachmill.defaults import SEED
from reachmill.llm.batches import iter_chunks
from reachmill.llm.html.forest import DomForest
from reachmill.llm.html.layouts import example_page
from reachmill.scratch import checkpoint

TRAINING_PARTITIONS = 4


class Split(NamedTuple):
    """An internal decision tree node. Each child is either another split or a weighted leaf value."""

    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


class NodeClassifier(NamedTuple):
    """Gradient-boosted trees evaluated in Python, so DOM nodes are scored in the task that parses their page."""

    trees: list[Split | float]

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "NodeClassifier":
        """Build a classifier by parsing an MLlib model's tree debug strings, which list nodes in pre-order."""

        def parse_subtree(matches: Iterator[re.Match], weight: float) -> Split | float:
            feature, threshold, value = next(matches).groups()
            if value:
                return weight * float(value)
            return Split(
                int(feature),
                float(threshold),
                parse_subtree(matches, weight),
                parse_subtree(matches, weight),
            )

        node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
        weighted_trees = zip(model.trees, model.treeWeights)
        return cls(
            [
                parse_subtree(node_pattern.finditer(tree.toDebugString), weight)
                for tree, weight in weighted_trees
            ]
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return half the log odds that each DOM node (one column of `features`) contains main text."""
        margins = np.zeros(features.shape[1])
        stack = [(tree, np.arange(len(margins))) for tree in self.trees]
        while stack:
            subtree, nodes = stack.pop()
            if isinstance(subtree, float):
                margins[nodes] += subtree
            elif len(nodes):
                goes_left = features[subtree.feature][nodes] <= np.float64(
                    subtree.threshold
                )
                stack += [
                    (subtree.at_most, nodes[goes_left]),
                    (subtree.above, nodes[~goes_left]),
                ]
        return margins


def fit_node_model(
    pages: DataFrame,
    sample_pages: int = 200,
    example_pages: int = 2_000,
    trees: int = 16,
    depth: int = 8,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on the DOM nodes of a bounded set of pages.

    The training set is `example_pages` synthetic pages plus at most `sample_pages` input pages, sampled by hash. An
    input page contributes only if `DomForest.labels` can label it from its label attributes or semantic markup.
    """
    is_sampled = pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_pages
    sample_df = (
        pages.select("html")
        .dropna()
        .filter(is_sampled)
        .distinct()
        .orderBy("html")
        .limit(sample_pages)
    )
    generate_page_udf = arrow_udf(
        lambda seeds: pa.array(map(example_page, seeds.to_pylist()), pa.string()),
        "string",
    )
    synthetic_df = pages.sparkSession.range(
        example_pages, numPartitions=TRAINING_PARTITIONS
    ).select(generate_page_udf("id"))
    nodes_df = sample_df.union(synthetic_df).mapInArrow(
        _extract_labelled_nodes, "label double, features array<float>"
    )
    row_hash = xxhash64("features", "label")
    partitioned_df = nodes_df.repartition(TRAINING_PARTITIONS, row_hash).coalesce(
        TRAINING_PARTITIONS
    )
    training_df = partitioned_df.sortWithinPartitions(row_hash).withColumn(
        "features", array_to_vector("features")
    )
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=30, seed=SEED
    )
    return estimator.fit(checkpoint(training_df))


def extract_main_text(pages: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Add a `text` column with the main content of each page's full `html`, without boilerplate, comments or markup.

    Character references are decoded, ASCII whitespace is collapsed to single spaces, and blocks are joined with a
    space in document order. Null or empty pages, and pages without main text, yield an empty string. Malformed and
    deeply nested markup is parsed on a best-effort basis. Pages are processed independently without a shuffle, so
    duplicate rows are preserved. An existing `text` column is overwritten.
    """
    classifier = NodeClassifier.of(model)

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = []
        for chunk in iter_chunks(batch):
            forest = DomForest(chunk.to_pylist())
            texts += forest.page_texts(
                forest.decode(classifier.margins(forest.features()))
            )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk for batch in batches if len(batch) for chunk in iter_chunks(batch["html"])
    ):
        forest = DomForest(chunk.to_pylist())
        labels, is_labelled = forest.labels()
        features = forest.features().T[is_labelled]
        offsets = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
        vectors = pa.ListArray.from_arrays(offsets, features.ravel())
        yield pa.record_batch(
            {"label": labels[is_labelled].astype(float), "features": vectors}
        )
