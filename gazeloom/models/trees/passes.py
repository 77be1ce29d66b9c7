"""Spark jobs that find each level's splits, sample random thresholds, grow subtrees and aggregate votes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gazeloom.models.trees.histograms import TRIAL_SHIFT, Histogram, Runs, packed
from gazeloom.models.trees.kernels import (
    HistogramFn,
    FinalizeFn,
    ForestKernels,
    TreeLevel,
    count_extremes,
    merged,
    ranges,
)
from gazeloom.models.trees.nodes import NodeRouter
from gazeloom.models.trees.subtrees import SmallNodes
from gazeloom.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    broadcast,
    tuned,
    checkpoint_to_parquet,
)

VOTE_SCHEMA = "fit int, row_id long, label double, parts long"
_NODES_PER_STRIPE = 1 << 12
_MEMBERS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestPasses:
    """Spark jobs that scan ``examples`` to train a forest and predict with it.

    ``examples`` has ``row_id``, ``row_hash``, ``label``, the features ``x`` and one ``held_out`` flag per fit.
    """

    examples: DataFrame
    kernels: ForestKernels
    n_tasks: int
    n_rows: int

    def outcomes(self, level: TreeLevel) -> pa.Table:
        """Return the best split or the leaf votes of each open ``node``.

        A split has a ``slot`` (an index into the node's ``features``), a ``cut`` and a ``gain``;
        ``n_low`` and ``n_high`` count the rows on either side. A leaf vote has slot -1, a ``target``
        and its ``parts``. An impure node that has no gain but can be retried is omitted.
        """
        schema = "node int, slot short, cut short, gain double, target int, parts long, n_low long, n_high long"
        return self._reduced(
            level, self.kernels.count_targets, self.kernels.decide, schema
        ).sort_by("node")

    def random_cuts(
        self, level: TreeLevel, fits: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        """Return a cut per node and candidate feature, at the given fraction of the feature's range in that node."""
        bin_ranges = self._reduced(
            level, count_extremes, ranges, "trial long, low long, high long"
        )
        trial, low, high = (column.to_numpy() for column in bin_ranges.columns)
        cuts = np.zeros(level.features.shape, np.uint8)
        feature = level.features.take(trial)
        for fit, binning in self.kernels.binnings.items():
            fit_indices = np.flatnonzero(fits[trial // cuts.shape[1]] == fit)
            for feature_idx, centres in enumerate(binning.centres):
                indices = fit_indices[feature[fit_indices] == feature_idx]
                min_value = centres[low[indices]]
                max_value = centres[high[indices]]
                threshold = min_value + fractions.take(trial[indices]) * (
                    max_value - min_value
                )
                cuts.put(
                    trial[indices], np.searchsorted(centres, threshold, "right") - 1
                )
        return cuts

    def votes(
        self, router: NodeRouter, leaf_ids: np.ndarray, leaf_votes: np.ndarray
    ) -> DataFrame:
        """Route held-out rows to their leaves and return the vote ``parts`` per ``fit``, ``row_id`` and ``label``.

        ``leaf_votes`` has one row of targets and one of parts, sorted by ``leaf_ids``.
        """
        kernels = self.kernels

        def tally_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for fit, rows in kernels.rows_by_fit(
                batches, model_bc.value[0], held_out=True
            ):
                yield kernels.tally(fit, rows, *model_bc.value)

        with broadcast(
            self.examples.sparkSession, (router, Runs.of(leaf_ids), *leaf_votes)
        ) as model_bc:
            return checkpoint_to_parquet(
                self.examples.mapInArrow(tally_votes, VOTE_SCHEMA)
            )

    def subtree_votes(self, nodes: SmallNodes, n_rows: int) -> DataFrame:
        """Like :meth:`votes`, but for the subtrees grown from small nodes that hold ``n_rows`` rows in total."""
        spark = self.examples.sparkSession
        with tuned(spark, SHUFFLE_CLEANUP_SETTINGS), broadcast(
            spark, nodes
        ) as nodes_bc:
            votes = self._finished(
                nodes, nodes_bc, n_rows, self.kernels.subtree_votes, VOTE_SCHEMA
            )
            return checkpoint_to_parquet(
                votes.groupBy("fit", "row_id", "label").agg(
                    F.sum("parts").alias("parts")
                )
            )

    def subtree_gains(self, nodes: SmallNodes, n_rows: int) -> pa.Table:
        """Return the total split ``gain`` per ``tree`` and ``feature`` for the subtrees grown from small nodes."""
        spark = self.examples.sparkSession
        with tuned(spark, SHUFFLE_CLEANUP_SETTINGS), broadcast(
            spark, nodes
        ) as nodes_bc:
            schema = "tree int, feature long, gain double"
            gains = self._finished(
                nodes, nodes_bc, n_rows, self.kernels.subtree_gains, schema
            )
            # Sum in sorted order so that floating-point rounding is deterministic.
            total = expr(
                "aggregate(sort_array(collect_list(gain)), 0D, (total, gain) -> total + gain) AS gain"
            )
            return gains.groupBy("tree", "feature").agg(total).toArrow()

    def _finished(
        self,
        nodes: SmallNodes,
        nodes_bc: Broadcast[SmallNodes],
        n_rows: int,
        subtree_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Repartition the rows of small nodes by bundle, sort training rows first, and apply ``subtree_fn``."""
        kernels = self.kernels
        n_cores = self.examples.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            int(nodes.bundle[-1]) + 1,
            n_cores * math.ceil(n_rows / (n_cores * _MEMBERS_PER_TASK)),
        )
        blocks = self.examples.mapInArrow(
            lambda batches: kernels.blocks(batches, nodes_bc.value),
            "bundle int, held_out boolean, nodes binary, values binary, weights binary, bins binary",
        )
        bundles = blocks.repartitionById(n_tasks, col("bundle")).sortWithinPartitions(
            "bundle", "held_out"
        )
        return bundles.mapInArrow(
            lambda batches: subtree_fn(batches, nodes_bc.value), schema
        )

    def _reduced(
        self,
        level: TreeLevel,
        histogram_fn: HistogramFn,
        finalize_fn: FinalizeFn,
        schema: str,
    ) -> pa.Table:
        """Build partial histograms per task, merge them by stripe (a range of nodes), and finalize each stripe."""
        kernels, (n_nodes, n_slots) = self.kernels, level.features.shape
        keys_per_stripe = (
            min(_NODES_PER_STRIPE, math.ceil(n_nodes / (8 * self.n_tasks))) * n_slots
            << TRIAL_SHIFT
        )

        def build_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for histogram in kernels.histograms(batches, level_bc.value, histogram_fn):
                starts, _ = Runs.of(stripe := histogram.keys // keys_per_stripe)
                keys, weights, sums = (
                    np.split(values, starts[1:]) for values in histogram
                )
                # Delta-encode the sorted keys, since deltas compress far better.
                key_deltas = [np.diff(part, prepend=0) for part in keys]
                columns = [
                    list(map(packed, parts)) for parts in (key_deltas, weights, sums)
                ]
                yield pa.record_batch(
                    [stripe[starts].astype(np.int32), *columns],
                    ["stripe", *Histogram._fields],
                )

        def finalize_stripe(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from finalize_fn(level_bc.value, merged(batches))

        spark = self.examples.sparkSession
        with tuned(spark, SHUFFLE_CLEANUP_SETTINGS), broadcast(
            spark, level
        ) as level_bc:
            partials = self.examples.mapInArrow(
                build_partials, "stripe int, keys binary, weights binary, sums binary"
            )
            stripes = partials.repartitionById(self.n_tasks, col("stripe")).groupBy(
                "stripe"
            )
            return stripes.applyInArrow(finalize_stripe, schema).toArrow()
