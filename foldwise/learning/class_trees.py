"""Reduce multiclass classification to binary classification using nested dichotomies.

The classes are the leaves of a binary tree (Frank and Kramer, 2004), and each row is used only for the splits on
the path to its class. A class's probability is the product of the branch probabilities on that path, so class
probabilities sum to 1, and the binary log loss summed over a row's splits equals its multiclass log loss. With a
Huffman tree, the mean number of splits per row is less than the class entropy plus one.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline

from foldwise.functions.columns import sql_array
from foldwise.functions.vectors import append_categorical_feature
from foldwise.learning.matrices import LABEL_COL, class_count, with_class_label


@dataclass(frozen=True)
class ClassTree:
    """A binary tree of classes. ``questions`` lists its splits top-down as ``[negative classes, positive classes]``."""

    questions: list[list[list[int]]]

    @classmethod
    def of_sizes(cls, class_sizes: Sequence[int]) -> "ClassTree":
        """Build a Huffman tree from class sizes.

        Later classes take the positive branch, so a feature correlated with ordinal classes has the same
        direction of effect at every split.
        """
        heap = sorted(
            (size, [class_index]) for class_index, size in enumerate(class_sizes)
        )
        splits = []
        while len(heap) > 1:
            (size, classes), (other_size, other_classes) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            splits.append(sorted([classes, other_classes]))
            heapq.heappush(heap, (size + other_size, sorted(classes + other_classes)))
        return cls(splits[::-1])

    @classmethod
    def fit(cls, df: DataFrame) -> "ClassTree":
        """Build the tree for all declared classes, including those with no rows."""
        class_sizes = dict(df.groupBy(LABEL_COL).count().collect())
        return cls.of_sizes(
            [class_sizes.get(class_index, 0) for class_index in range(class_count(df))]
        )

    @property
    def paths(self) -> list[list[tuple[int, int]]]:
        """The root-to-leaf path of each class as ``(split index, branch)`` pairs, where the branch is 0 or 1."""
        paths = [[] for _ in range(len(self.questions) + 1)]
        for split_index, branches in enumerate(self.questions):
            for branch, classes in enumerate(branches):
                for class_index in classes:
                    paths[class_index].append((split_index, branch))
        return paths

    def ask(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per split on its class's path.

        The split index is appended as the last feature, and the branch becomes the binary label.
        """
        step_template = "named_struct('__asked', {}D, '__given', {})"
        paths = expr(
            sql_array(
                sql_array(step_template.format(*step) for step in path)
                for path in self.paths
            )
        )
        exploded_df = df.select("*", inline(get(paths, col(LABEL_COL).cast("int"))))
        return with_class_label(
            append_categorical_feature(exploded_df, "__asked", len(self.questions)),
            "__given",
            2,
        ).drop("__given")

    def probabilities(self, positive_probs: Sequence[Column]) -> Column:
        """Compute the array of class probabilities from each split's positive-branch probability."""
        branch_probs = [(1 - prob, prob) for prob in positive_probs]
        return array(
            *[
                reduce(mul, (branch_probs[split][branch] for split, branch in path))
                for path in self.paths
            ]
        )
