"""Extract the main text of web pages using a decision tree over shallow block features.

As in Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text Features",
2010, a block is classified by its own word count and link density and those of its two neighbours.
The tree can also use structural features from the markup. Only parsing runs in Python; the tree
is evaluated as a Spark expression on each page's blocks, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm.html_blocks import Block, text_blocks
from shoptrail.llm.rows import get_unique_column_name

# Features are (field, offset) pairs: 0 is the current block, -1 the previous and 1 the next.
FEATURES = [(field, 0) for field in Block._fields[1:]] + [
    (field, offset) for offset in (-1, 1) for field in ("words", "link_density")
]

# Minimum number of blocks on each side of a split, and minimum decrease in total impurity.
# Splits below these limits overfit to individual pages.
_LEAF_BLOCKS, _LEAST_GAIN = 8, 3.0

# The tree first splits on whether a block is inside a marked article and whether its page has one.
_FORCED_SPLITS = [(("in_content", 0), 1.5), (("page_content", 0), 1.5)]

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64()}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each child is another split or a boolean leaf (True for main text)."""

    feature: tuple[str, int]
    threshold: float
    at_most: Split | bool
    above: Split | bool


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from a DataFrame of pages using a trained decision tree."""

    tree: Split | bool

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = 2_000, max_depth: int = 7
    ) -> MainTextExtractor:
        """Train on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash."""
        pages_df = labelled_df.select("html", "main_text").dropna()
        return cls.from_examples(
            pages_df.orderBy(F.xxhash64("html")).take(max_pages), max_depth
        )

    @classmethod
    def from_examples(
        cls, pages: Iterable[tuple[str, str]], max_depth: int = 7
    ) -> MainTextExtractor:
        """Train on ``(html, main_text)`` pairs, where the main text has one block per line."""
        features, labels = [], []
        for html, main_text in pages:
            blocks, main_lines = dict(enumerate(text_blocks(html))), set(
                main_text.split("\n")
            )
            for i, block in blocks.items():
                features.append(
                    [
                        getattr(blocks.get(i + offset), field, 0)
                        for field, offset in FEATURES
                    ]
                )
                labels.append(block.text in main_lines)
        if not labels:
            raise ValueError("the labelled pages have no text to learn from")
        return cls(
            _build_tree_with_forced_splits(
                _FORCED_SPLITS, np.array(features), np.array(labels), max_depth
            )
        )

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the main content blocks of ``html``, joined by newlines.

        Pages that are null, empty or have no main text yield an empty string. Pages are parsed in
        full regardless of length, even if their markup is malformed. Rows are processed
        independently, so duplicates and nulls in other columns have no effect, and empty input
        produces empty output.
        """

        @F.arrow_udf(from_arrow_type(_BLOCKS_ARROW_TYPE))
        def parse(html: pa.Array) -> pa.Array:
            chunks = (
                html[i : i + 256].fill_null("") for i in range(0, len(html) or 1, 256)
            )
            parsed_chunks = (
                list(map(text_blocks, chunk.to_pylist())) for chunk in chunks
            )
            return pa.concat_arrays(
                [pa.array(parsed, _BLOCKS_ARROW_TYPE) for parsed in parsed_chunks]
            )

        blocks_col = get_unique_column_name(pages_df, "blocks")
        blocks = F.col(blocks_col)

        def is_main_text(block: Column, index: Column) -> Column:
            context = {
                0: block,
                -1: F.get(blocks, index - 1),
                1: F.get(blocks, index + 1),
            }
            values = {
                (field, offset): F.coalesce(context[offset][field], F.lit(0))
                for field, offset in FEATURES
            }
            return _build_prediction_column(self.tree, values)

        text = F.array_join(F.filter(blocks, is_main_text)["text"], "\n")
        return (
            pages_df.withColumn(blocks_col, parse("html"))
            .withColumn("text", text)
            .drop(blocks_col)
        )


def _build_prediction_column(
    node: Split | bool, values: Mapping[tuple[str, int], Column]
) -> Column:
    if isinstance(node, bool):
        return F.lit(node)
    is_left = values[node.feature] <= node.threshold
    return F.when(is_left, _build_prediction_column(node.at_most, values)).otherwise(
        _build_prediction_column(node.above, values)
    )


def _build_tree_with_forced_splits(
    forced_splits: list[tuple], features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Apply the ``(feature, threshold)`` pairs in ``forced_splits``, then fit a subtree per branch.

    A fully greedy tree would let rules learned from unmarked pages drop text from marked articles.
    """
    if not forced_splits:
        return _build_tree(features, labels, max_depth)
    (feature, threshold), *remaining = forced_splits
    is_left = features[:, FEATURES.index(feature)] <= threshold
    if min(is_left.sum(), (~is_left).sum()) < _LEAF_BLOCKS:
        return _build_tree_with_forced_splits(remaining, features, labels, max_depth)
    subsets = [(features[mask], labels[mask]) for mask in (is_left, ~is_left)]
    return Split(
        feature,
        threshold,
        *[
            _build_tree_with_forced_splits(remaining, *subset, max_depth)
            for subset in subsets
        ],
    )


def _build_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Build a decision tree by greedily choosing the split that most reduces Gini impurity."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * _LEAF_BLOCKS or labels.min() == labels.max():
        return majority_label
    order = features.argsort(axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    num_left = np.arange(1, len(labels))[:, None]
    num_right = len(labels) - num_left
    left_positives = labels[order].cumsum(axis=0)[:-1]
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / num_left) + right_positives * (
        1 - right_positives / num_right
    )
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(num_left, num_right) >= _LEAF_BLOCKS
    )
    is_valid &= impurity <= labels.sum() * (1 - labels.mean()) - _LEAST_GAIN
    if not is_valid.any():
        return majority_label
    split_index, feature_index = np.unravel_index(
        np.where(is_valid, impurity, np.inf).argmin(), impurity.shape
    )
    threshold = float(
        sorted_values[split_index : split_index + 2, feature_index].mean()
    )
    is_left = features[:, feature_index] <= threshold
    children = [
        _build_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    ]
    if children[0] == children[1]:
        return children[0]
    return Split(FEATURES[feature_index], threshold, *children)
