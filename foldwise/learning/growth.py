"""Train the trees of any number of fits in shared passes over the data.

Rows are binned once and checkpointed in blocks, along with each boosted fit's margins. Each pass adds the newly
finished boosting steps to the margins, checkpoints them, and extends every unfinished tree by one level: tasks build a
histogram per node, Spark aggregates these across row partitions, and the task that receives the final aggregate
chooses the splits. Only the splits are collected to the driver, and only unfinished trees are sent back to the tasks.
Code and settings are broadcast once for all passes, and each task deserialises only its own trees. Each pass cleans up
the blocks it replaced and its shuffle files, so disk usage does not grow with the number of trees.

Blocks are partitioned along two axes. Rows are hash-partitioned by row ID, and fits are assigned to as many shards as
it takes to use all cores and keep partitions small. The folds and repeats in a shard share one stored copy of the rows,
so each adds only its labels and margins. All sums are exact, so partitioning never affects a model.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.learning.binning import FineBins, TrainingView, build_training_views
from foldwise.learning.fits import FitSpec, as_block, get_required_columns, sigmoid
from foldwise.learning.groves import (
    BinnedRows,
    SplitCriterion,
    Frontier,
    TreeGroup,
    TrainingBatch,
    TreeParams,
    SplitSearch,
)
from foldwise.learning.rows import TrainingRows
from foldwise.operators.sums import tree_sum_and_finalise, sparse
from foldwise.runtime import (
    PARTITION_BYTES,
    RollingCheckpoint,
    core_count,
    init_worker,
    broadcast_pickled,
    coalesce_batches,
)

# Row partitions go below the maximum size only to use idle cores. Below the minimum, histograms outweigh the row data.
MOST_PART_ROWS = 200_000
MIN_PARTITION_ROWS = 8_000
BLOCK_ROWS = 100_000
BATCH_BYTES = 8 * 2**20
MOST_INLINE_BYTES = 2**19

# A record holds either a team's block, or the sums or splits for the search ``key``. ``origin`` is the row partition.
_SCHEMA = "team INT, key BIGINT, origin BIGINT, vector BINARY"
_ARROW_SCHEMA = pa.schema(
    {"team": pa.int32(), "key": pa.int64(), "origin": pa.int64(), "vector": pa.binary()}
)
_Record = tuple[int | None, int | None, int, bytes]
# Sentinel ``team`` value for chunks shared by all teams in a shard. These sort first within their partition.
_SHARED = -1


class TrainingPlan(NamedTuple):
    """A fit's tree groups and the pass in which each starts. ``first_margin`` is set only for boosted fits."""

    shape: TreeParams
    criterion: SplitCriterion
    groves: Sequence[TreeGroup]
    starts: Sequence[int]
    first_margin: float | None = None

    @property
    def is_boosted(self) -> bool:
        """Whether each tree group is fitted to the residuals of the previous ones."""
        return self.first_margin is not None


class _SharedChunk(NamedTuple):
    """A view-independent chunk of a row partition, with fine bins keyed by feature name."""

    stretch_no: int
    row_ids: np.ndarray
    keys: np.ndarray
    fine_bins: dict[str, np.ndarray]


class _ChunkSelection(NamedTuple):
    """A view's selection from a shared chunk: bitsets of its training and held-out rows, and its bin ``lookups``."""

    stretch_no: int
    chosen: np.ndarray
    lookups: list[tuple[str, np.ndarray]]

    def block(
        self, chunk: _SharedChunk, labels: np.ndarray, margins: dict[int, np.ndarray]
    ) -> _ViewBlock:
        train_indices, held_out_indices = map(
            np.flatnonzero, np.unpackbits(self.chosen, axis=1).view(bool)
        )
        order = np.concatenate([train_indices, held_out_indices])
        bins = np.array(
            [
                lookup.take(chunk.fine_bins[name].take(order))
                for name, lookup in self.lookups
            ]
        )
        return _ViewBlock(
            chunk.row_ids.take(order),
            labels,
            chunk.keys.take(train_indices),
            bins,
            margins,
            tuple(self),
        )


class _ViewBlock(NamedTuple):
    """A block of a view's rows. Training rows come first and have ``keys``; held-out rows follow.

    If ``pick`` is set, serialisation omits the fields that can be rebuilt from the shard's shared chunk.
    """

    row_ids: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    bins: np.ndarray
    margins: dict[int, np.ndarray]
    pick: tuple | None = None

    def packed(self) -> bytes:
        return pickle.dumps(
            tuple(
                self._replace(row_ids=None, keys=None, bins=None) if self.pick else self
            )
        )

    @classmethod
    def unpacked(
        cls, serialised: bytes, shared_chunks: dict[int, _SharedChunk]
    ) -> _ViewBlock:
        if not (block := cls(*pickle.loads(serialised))).pick:
            return block
        selection = _ChunkSelection(*block.pick)
        return selection.block(
            shared_chunks[selection.stretch_no], block.labels, block.margins
        )

    def held_out(self) -> _ViewBlock:
        held_out = slice(len(self.keys), None)
        margins = {
            fit_no: fit_margins[held_out]
            for fit_no, fit_margins in self.margins.items()
        }
        return _ViewBlock(
            self.row_ids[held_out],
            self.labels[held_out],
            self.keys[:0],
            self.bins[:, held_out],
            margins,
        )


class _TreeGroupRef(NamedTuple):
    """Identifies a tree group by team, fit and index within the fit. A team is one shard's copy of a training view."""

    team: int
    fit_no: int
    grove_no: int


class _FitConfig(NamedTuple):
    """Per-fit settings that are constant across passes."""

    shape: TreeParams
    criterion: SplitCriterion
    columns: list[int]

    def search(self, frontier: Frontier) -> SplitSearch:
        return SplitSearch(frontier, self.shape, self.criterion)

    def lesson(
        self,
        block: _ViewBlock,
        binned: BinnedRows,
        fit_no: int,
        finished: Sequence[TreeGroup],
    ) -> TrainingBatch:
        """Add the ``finished`` boosting steps to the block's margins in place, and return its training batch."""
        rows = binned.only(self.columns)
        margins = block.margins.get(fit_no)
        train_slice = slice(len(block.keys))
        for group in finished:
            margins += group.margins(rows)
        row_stats = self.criterion.figures(
            block.labels[train_slice], None if margins is None else margins[train_slice]
        )
        return TrainingBatch(rows, block.keys, row_stats)


class _PassPayload:
    """Serialised tree groups for one pass, by team and fit: the finished groups, and the growing ones by search key.

    Large payloads are broadcast separately, so only the workers that process that team load them.
    """

    def __init__(
        self,
        spark: SparkSession,
        finished: dict[_TreeGroupRef, TreeGroup],
        growing: dict[_TreeGroupRef, TreeGroup],
    ) -> None:
        by_team = defaultdict(lambda: defaultdict(lambda: ([], {})))
        self._packs = {}
        for (team, fit_no, _), group in finished.items():
            by_team[team][fit_no][0].append(tuple(group))
        for key, ((team, fit_no, _), group) in enumerate(growing.items()):
            by_team[team][fit_no][1][key] = tuple(group)
        for team, by_fit in by_team.items():
            payload = pickle.dumps(dict(by_fit))
            self._packs[team] = (
                payload
                if len(payload) <= MOST_INLINE_BYTES
                else spark.sparkContext.broadcast(payload)
            )

    def of(self, team: int) -> dict[int, tuple[list[tuple], dict[int, tuple]]]:
        if (payload := self._packs.get(team)) is None:
            return {}
        return pickle.loads(payload if isinstance(payload, bytes) else payload.value)

    def release(self) -> None:
        for payload in self._packs.values():
            if not isinstance(payload, bytes):
                payload.destroy()


def _to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
    for batch in batches:
        *id_columns, vectors = batch.columns
        yield from zip(
            *(column.to_pylist() for column in id_columns),
            (vector.as_py() for vector in vectors),
        )


def _to_record_batches(records: Iterable[_Record]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        if (n_bytes := n_bytes + len(record[-1])) >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), _ARROW_SCHEMA)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), _ARROW_SCHEMA)


def _read_and_cache_chunks(
    batches: Iterable[pa.RecordBatch], shared_chunks: dict[int, _SharedChunk]
) -> Iterator[_Record]:
    """Yield every record in a partition, caching its shared chunks in ``shared_chunks`` as they are read."""
    for record in _to_records(batches):
        if record[0] == _SHARED:
            chunk = _SharedChunk(*pickle.loads(record[-1]))
            shared_chunks[chunk.stretch_no] = chunk
        yield record


def _held_out_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shared_chunks = {}
    blocks = (
        record
        for record in _read_and_cache_chunks(batches, shared_chunks)
        if record[0] != _SHARED
    )
    return _to_record_batches(
        (*ids, _ViewBlock.unpacked(block, shared_chunks).held_out().packed())
        for *ids, block in blocks
    )


class _WorkerTasks(NamedTuple):
    """Worker-side logic. With one row partition (``has_one_part``), sums are complete and splits are chosen locally."""

    rules: dict[int, _FitConfig]
    has_one_part: bool

    def add_up(
        self, batches: Iterator[pa.RecordBatch], payload: _PassPayload
    ) -> Iterator[pa.RecordBatch]:
        """Return the histograms of each team's growing tree groups, and its blocks with updated margins.

        Each team's blocks are contiguous, and only one team is held in memory at a time.
        """
        init_worker()
        records = _read_and_cache_chunks(batches, shared_chunks := {})
        teams = (
            (*ids, map(itemgetter(3), team_records))
            for ids, team_records in groupby(records, itemgetter(0, 2))
        )
        return _to_record_batches(
            record
            for team in teams
            for record in self._of_team(*team, shared_chunks, payload)
        )

    def _of_team(
        self,
        team: int,
        origin: int,
        serialised: Iterable[bytes],
        shared_chunks: dict[int, _SharedChunk],
        payload: _PassPayload,
    ) -> Iterator[_Record]:
        if by_fit := payload.of(team):
            blocks = [_ViewBlock.unpacked(block, shared_chunks) for block in serialised]
            binned = [BinnedRows.of(block.bins) for block in blocks]
            for fit_no, (finished, growing) in by_fit.items():
                config, boosting_steps = self.rules[fit_no], [
                    TreeGroup(*group) for group in finished
                ]
                training_batches = [
                    config.lesson(block, rows, fit_no, boosting_steps)
                    for block, rows in zip(blocks, binned)
                ]
                for key, group in zip(growing, map(TreeGroup._make, growing.values())):
                    search = config.search(group.frontier())
                    sums = search.empty_sums(training_batches)
                    for batch in training_batches:
                        search.add(sums, group, batch)
                    yield None, key, origin, (
                        search.next_level(sums) if self.has_one_part else sparse(sums)
                    )
            serialised = (block.packed() for block in blocks)
        yield from ((team, None, origin, block) for block in serialised)

    def choose(self, sums: np.ndarray, fit_no: int, frontier: tuple) -> bytes:
        """Choose the best splits from fully aggregated histograms."""
        init_worker()
        return self.rules[fit_no].search(Frontier(*frontier)).next_level(sums)

    def vote(
        self, batches: Iterator[pa.RecordBatch], payload: _PassPayload
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield held-out rows per fit, with ``votes`` summed over ``n_voters``: a booster or a team's forest trees."""
        for team, _, _, serialised in _to_records(batches):
            row_ids, labels, _, bins, margins, _ = pickle.loads(serialised)
            predictions = [
                (fit_no, sigmoid(fit_margins.astype(float)), 1)
                for fit_no, fit_margins in margins.items()
            ]
            for fit_no, (finished, _) in payload.of(team).items():
                rows, groups = BinnedRows.of(bins[self.rules[fit_no].columns]), [
                    TreeGroup(*group) for group in finished
                ]
                n_trees = sum(group.n_trees for group in groups)
                predictions.append(
                    (fit_no, sum(group.margins(rows) for group in groups), n_trees)
                )
            base_columns = {"row_id": row_ids, "label": labels.astype(np.int32)}
            for fit_no, votes, n_voters in predictions:
                yield fit_no, pa.record_batch(
                    base_columns
                    | {"votes": votes, "n_voters": np.full(len(votes), n_voters)}
                )


def _round_up_partitions(n_partitions: int, cores: int) -> int:
    """Round the partition count up to a divisor or multiple of ``cores`` so none are idle, unless it adds over 50%."""
    return next(
        (
            n
            for n in range(n_partitions, n_partitions * 3 // 2 + 1)
            if not (cores % n and n % cores)
        ),
        n_partitions,
    )


class TreeTrainer:
    """Trains multiple tree-based fits in shared passes."""

    def __init__(self, training: TrainingRows, fits: Sequence[FitSpec]) -> None:
        if not training.n_rows:
            raise ValueError("There are no rows to train on.")
        self.fits = fits
        self.views = {
            fit_no: view
            for view in build_training_views(training, fits)
            for fit_no in view.fit_nos
        }
        self.columns = {
            fit_no: view.columns(fits[fit_no]) for fit_no, view in self.views.items()
        }
        self.recipes = {
            fit_no: fits[fit_no].learner.recipe(
                fits[fit_no], view.n_rows, view.n_positive
            )
            for fit_no, view in self.views.items()
        }
        cores = core_count(training.rows.sparkSession)
        work_units = list(self._shares())
        partitions_for_cores = min(
            cores // len(work_units), training.n_rows // MIN_PARTITION_ROWS
        )
        self._n_parts = _round_up_partitions(
            max(-(-training.n_rows // MOST_PART_ROWS), partitions_for_cores), cores
        )
        shards_for_memory = -(
            -training.n_rows
            * self._bytes_per_row()
            // (self._n_parts * PARTITION_BYTES)
        )
        n_shards = min(
            max(-(-cores // self._n_parts), shards_for_memory), len(work_units)
        )
        self._places, teams = self._deal(work_units, n_shards)
        self._stored = RollingCheckpoint()
        self._blocks = self._stored.advance(
            self._first_blocks(training, teams, n_shards)
        )
        configs = {
            fit_no: _FitConfig(plan.shape, plan.criterion, self.columns[fit_no])
            for fit_no, plan in self.recipes.items()
        }
        self._tasks = broadcast_pickled(
            training.rows.sparkSession, _WorkerTasks(configs, self._n_parts == 1)
        )

    def _shares(self) -> Iterator[tuple[int, range]]:
        """Yield independent work units: all tree groups of a boosted fit, or a single tree group of a forest."""
        for fit_no, plan in self.recipes.items():
            unit_size = len(plan.groves) if plan.is_boosted else 1
            yield from (
                (fit_no, range(start, start + unit_size))
                for start in range(0, len(plan.groves), unit_size)
            )

    def _bytes_per_row(self) -> int:
        """Return an upper bound on row size: an ID, key, label and bins per view, plus a margin per boosted fit."""
        bytes_per_view = {
            view.fit_nos[0]: 8 + 4 + 1 + len(view.edges) for view in self.views.values()
        }
        return sum(bytes_per_view.values()) + 4 * sum(
            plan.is_boosted for plan in self.recipes.values()
        )

    def _deal(
        self, work_units: Sequence[tuple[int, range]], n_shards: int
    ) -> tuple[list[_TreeGroupRef], list[tuple[int, TrainingView]]]:
        """Balance work units across shards by cost. Units are ordered by view, so few views need a second copy."""
        costs = []
        for fit_no, group_indices in work_units:
            params, _, groups, *_ = self.recipes[fit_no]
            cost_per_tree = (
                params.max_depth
                * params.n_candidates
                * params.subsample
                * self.views[fit_no].n_rows
            )
            costs.append(
                1 + cost_per_tree * sum(groups[i].n_trees for i in group_indices)
            )
        midpoints = np.cumsum(costs) - np.divide(costs, 2)
        refs, teams = [], []
        for (fit_no, group_indices), shard in zip(
            work_units, (midpoints * n_shards / sum(costs)).astype(int).tolist()
        ):
            if (
                not teams
                or teams[-1][0] != shard
                or teams[-1][1] is not self.views[fit_no]
            ):
                teams.append((shard, self.views[fit_no]))
            refs += [_TreeGroupRef(len(teams) - 1, fit_no, i) for i in group_indices]
        return refs, teams

    def _first_blocks(
        self,
        training: TrainingRows,
        teams: Sequence[tuple[int, TrainingView]],
        n_shards: int,
    ) -> DataFrame:
        base_margins = [{} for _ in teams]
        for team, fit_no, _ in self._places:
            if self.recipes[fit_no].is_boosted:
                base_margins[team][fit_no] = self.recipes[fit_no].first_margin
        fine_bins = FineBins([view for _, view in teams])
        team_counts = Counter(shard for shard, _ in teams)
        lookups = [fine_bins.lookups(view) for _, view in teams]
        multi_team_shards = [shard for shard, n in team_counts.items() if n > 1]

        def bin_chunk(chunk_no: int, batch: pa.Table) -> Iterator[_Record]:
            """Bin a chunk and yield its records. ``key`` holds the shard index until they are repartitioned."""
            table = as_block(batch)
            origin = TaskContext.get().partitionId()
            keys = batch["_key"].to_numpy().astype(np.uint32) | 1
            chunk = _SharedChunk(
                chunk_no, batch["row_id"].to_numpy(), keys, fine_bins.of(table)
            )
            yield from (
                (_SHARED, shard, origin, pickle.dumps(tuple(chunk)))
                for shard in multi_team_shards
            )
            for team, (shard, (fit, *_)) in enumerate(teams):
                is_training = fit.training_rows(table)
                is_held_out = (
                    fit.held_out_rows(table)
                    & ~is_training
                    & ~np.isnan(table[fit.label])
                )
                labels = np.concatenate(
                    [table[fit.label][is_training], table[fit.label][is_held_out]]
                ).astype(np.int8)
                margins = {
                    fit_no: np.full(len(labels), margin, np.float32)
                    for fit_no, margin in base_margins[team].items()
                }
                selection = _ChunkSelection(
                    chunk_no,
                    np.packbits([is_training, is_held_out], axis=1),
                    lookups[team],
                )
                block = selection.block(chunk, labels, margins)
                yield team, shard, origin, (
                    block if shard in multi_team_shards else block._replace(pick=None)
                ).packed()

        columns = get_required_columns(self.fits, training.rows.columns)
        rows_df = training.rows.select(
            F.col("row_id").cast("long"), F.xxhash64("row_id").alias("_key"), *columns
        )
        blocks_df = rows_df.repartition(self._n_parts, "row_id").mapInArrow(
            lambda batches: _to_record_batches(
                chain.from_iterable(
                    map(bin_chunk, count(), coalesce_batches(batches, BLOCK_ROWS))
                )
            ),
            _SCHEMA,
        )
        partitioned_df = blocks_df.repartitionById(
            self._n_parts * n_shards, F.expr(f"int(origin * {n_shards} + key)")
        )
        return partitioned_df.sortWithinPartitions("team").withColumn(
            "key", F.lit(None).cast("long")
        )

    def _pass(
        self,
        finished: dict[_TreeGroupRef, TreeGroup],
        growing: dict[_TreeGroupRef, TreeGroup],
    ) -> dict[_TreeGroupRef, TreeGroup]:
        """Add ``finished`` boosting steps to the stored margins, and return the ``growing`` groups one level deeper."""
        tasks = self._tasks
        payload = _PassPayload(self._blocks.sparkSession, finished, growing)
        output_df = self._blocks.mapInArrow(
            lambda batches: tasks.value.add_up(batches, payload), _SCHEMA
        )
        if finished:
            output_df = self._stored.advance(output_df)
            self._blocks = output_df.where("key IS NULL")
        search_df = output_df.where("key IS NOT NULL")
        if self._n_parts > 1:
            search_args = [
                (ref.fit_no, tuple(group.frontier())) for ref, group in growing.items()
            ]
            search_df = tree_sum_and_finalise(
                search_df,
                self._n_parts,
                lambda key, sums: tasks.value.choose(sums, *search_args[key]),
            )
        splits_rdd = search_df.rdd
        levels = {row.key: bytes(row.vector) for row in splits_rdd.collect()}
        splits_rdd.cleanShuffleDependencies()
        payload.release()
        return {
            ref: group._replace(levels=(*group.levels, levels[key]))
            for key, (ref, group) in enumerate(growing.items())
        }

    def groves(self) -> Iterator[tuple[int, TreeGroup]]:
        """Run all passes, yielding each tree group with its fit index as soon as it is finished."""
        yield from ((ref.fit_no, group) for ref, group in self._all_passes())
        self._stored.release()

    def _all_passes(self) -> Iterator[tuple[_TreeGroupRef, TreeGroup]]:
        pending, boosting_steps, growing = defaultdict(dict), {}, {}
        for ref in self._places:
            plan = self.recipes[ref.fit_no]
            pending[plan.starts[ref.grove_no]][ref] = plan.groves[ref.grove_no]
        for pass_no in count():
            if not (pending or boosting_steps or growing):
                return
            growing |= pending.pop(pass_no, {})
            updated = (
                self._pass(boosting_steps, growing) if boosting_steps or growing else {}
            )
            growing = {
                ref: group for ref, group in updated.items() if not group.is_finished
            }
            finished = {
                ref: group for ref, group in updated.items() if ref not in growing
            }
            boosting_steps = {
                ref: group
                for ref, group in finished.items()
                if self.recipes[ref.fit_no].is_boosted
            }
            yield from finished.items()

    def held_out_scores(self) -> DataFrame:
        """Train the fits and score their held-out rows directly from the blocks, without assembling any models.

        Boosted fits retain no trees, since their scores come from the margins. When a forest spans several shards,
        each applies the trees it trained, and Spark sums their votes.
        """
        forests = {
            ref: group
            for ref, group in self._all_passes()
            if not self.recipes[ref.fit_no].is_boosted
        }
        tasks = self._tasks
        payload = _PassPayload(self._blocks.sparkSession, forests, {})
        fit_schema = pa.schema(
            {"model": pa.string(), "repeat_no": pa.int32(), "fold": pa.int32()}
        )
        fit_metadata = pa.record_batch(
            [[getattr(fit, name) for fit in self.fits] for name in fit_schema.names],
            fit_schema,
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit_no, votes in tasks.value.vote(batches, payload):
                metadata = fit_metadata.take(np.full(len(votes), fit_no))
                yield pa.record_batch(
                    votes.columns + metadata.columns,
                    votes.column_names + metadata.column_names,
                )

        schema = "row_id BIGINT, label INT, votes DOUBLE, n_voters BIGINT, model STRING, repeat_no INT, fold INT"
        held_out_df = self._stored.advance(
            self._blocks.mapInArrow(_held_out_blocks, _SCHEMA)
        )
        votes_df = held_out_df.mapInArrow(score_partition, schema)
        keys = ["row_id", "label", *fit_schema.names]
        if forests:
            votes_df = votes_df.groupBy(keys).agg(
                F.sum("votes").alias("votes"), F.sum("n_voters").alias("n_voters")
            )
        return votes_df.selectExpr(*keys, "votes / n_voters AS score")
