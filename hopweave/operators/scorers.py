"""Raw final-layer output from external models, as rows of ``scorer``, ``node_id`` and ``heads``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from hopweave.columns import MASKS, SPLITS
from hopweave.functions.vectors import (
    argmax,
    concat_heads,
    is_finite_matrix,
    log_softmax,
    mean_heads,
)
from hopweave.operators.metrics import ACCURACY, NEGATIVE_LOG_LIKELIHOOD, labelled_nodes

# Deduplication key for score rows.
KEY_COLUMNS = ["scorer", "node_id"]


@dataclass(frozen=True)
class HeadScores:
    """A table of scores. A row is valid if it has ``n_heads`` arrays of ``n_classes`` finite scores."""

    rows: DataFrame
    n_heads: int
    n_classes: int

    def sound(self) -> HeadScores:
        return replace(self, rows=self.rows.filter(self._is_sound))

    def merged(self) -> DataFrame:
        """Return the ``concatenated`` and ``averaged`` heads of each valid, deduplicated row."""
        deduped = self.sound().rows.dropDuplicates(KEY_COLUMNS)
        return deduped.selectExpr(
            *KEY_COLUMNS,
            f"{concat_heads('heads')} AS concatenated",
            f"{self._means} AS averaged",
        )

    def decoded(self) -> DataFrame:
        """Return ``log_probs`` and ``pred`` for every row, including duplicates. Invalid rows get nulls."""
        means = self.rows.selectExpr(
            *KEY_COLUMNS, f"if({self._is_sound}, {self._means}, NULL) AS means"
        )
        return means.selectExpr(
            *KEY_COLUMNS,
            f"{log_softmax('means')} AS log_probs",
            f"{argmax('means')} AS pred",
        )

    def predictions(self) -> DataFrame:
        """Return ``log_probs`` and ``pred`` for valid rows, deduplicated by scorer and node."""
        return self.sound().decoded().dropDuplicates(KEY_COLUMNS)

    def loss(self, nodes: DataFrame) -> DataFrame:
        """Compute each scorer's mean negative log-likelihood over the ``n`` labelled nodes it scored."""
        losses = self._with_labels(nodes).selectExpr(
            "scorer", f"{NEGATIVE_LOG_LIKELIHOOD} AS loss"
        )
        return losses.groupBy("scorer").agg(
            expr("count(loss) AS n"), expr("avg(loss) AS loss")
        )

    def split_accuracy(self, nodes: DataFrame) -> DataFrame:
        """Compute the accuracy and the number of unscored nodes for each scorer and split."""
        split_counts_sql = ", ".join(
            f"'{split}', count_if({mask})" for split, mask in zip(SPLITS, MASKS)
        )
        split_sizes = (
            labelled_nodes(nodes, self.n_classes)
            .selectExpr(f"map({split_counts_sql})")
            .scalar()
        )
        split_structs = (
            f"""named_struct(
                'split', '{split}',
                'n', count_if({mask} AND pred IS NOT NULL),
                'n_correct', count_if({mask} AND pred = label))"""
            for split, mask in zip(SPLITS, MASKS)
        )
        return (
            self._with_labels(nodes)
            .groupBy("scorer")
            .agg(expr(f"array({', '.join(split_structs)}) AS report"))
            .select("scorer", inline("report"), split_sizes.alias("n_members"))
            .selectExpr(
                "scorer",
                "split",
                "n",
                "n_members[split] - n AS n_unscored",
                "n_correct",
                ACCURACY,
            )
        )

    @property
    def _is_sound(self) -> str:
        return is_finite_matrix("heads", self.n_heads, self.n_classes)

    @property
    def _means(self) -> str:
        return mean_heads("heads", self.n_heads, self.n_classes)

    def _with_labels(self, nodes: DataFrame) -> DataFrame:
        """Left-join labels, keeping invalid rows and unlabelled nodes as nulls so no scorer is dropped."""
        deduped = self.decoded().dropDuplicates(KEY_COLUMNS)
        return deduped.join(labelled_nodes(nodes, self.n_classes), "node_id", "left")
