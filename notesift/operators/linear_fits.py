"""Many logistic regressions fitted side by side, one Spark job per step.

A search fits the same rows again and again, with other regularisation,
other class weights or another fold left out.  Here the fits with equal C share
their passes: the points they want evaluated form one matrix, a column per fit, and a
single pass over the cached rows returns every fit's loss and gradient.  Each
fit then chooses its next point by limited-memory BFGS, and drops out of the
matrix once it has converged.

A pass costs more than the arithmetic in it, so steps follow the true curvature
where it matters: among the most frequent terms, which occur together and carry
most of every note's weight, and along each other coefficient by itself.

A fit minimises ``0.5 * |w|^2 + C * sum(weight * logloss)`` with an intercept
that is not penalised.  This is strongly convex in ``w``, so at a gradient of
norm ``g`` the coefficients are within about ``g`` of the minimum.

Most terms of a corpus occur in one note only.  Whatever the other coefficients
are, the best one for such a term follows from its note alone, so tasks solve for
it on the way and the search is left with the terms that notes share.  That is
the same minimum in fewer dimensions, and a smoother way to it.

Equal notes are kept once, with the number of their copies.  Tasks hold a few
notes as a dense block at a time and add up one gradient each.
The executors combine these into one before it reaches the driver, where the
coefficients live: one number per term and fit.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 1000
# Gradient norms at which a fit ends, per unit of C: the smaller C, the smaller
# all margins.  Fold fits only rank candidates by accuracy.
TOLERANCE = 1e-7
FOLD_TOLERANCE = 1e-4
# Numbers in a matrix of points.  The optimiser keeps about 45 such matrices on
# the driver; with more terms, fewer fits run side by side.
MATRIX_SIZE = 1_000_000
# A step leaves most cores waiting, so searches of different C run side by side.
SEARCHES_AT_ONCE = 3
ROWS_PER_BLOCK = 128
# Least numbers in a piece of a sum that a task of its own adds up.
PIECE_SIZE = 100_000
BFGS_PAIRS = 20
# Numbers in a search's matrices of curvature between frequent terms, and the
# most terms in one of them.
CURVATURE_SIZE = 6_000_000
MOST_FREQUENT = 2_000
# Passes before curvature is first measured; again whenever they have doubled.
FIRST_MEASURED = 4


@dataclass(frozen=True)
class Fit:
    """One fit: regularisation, weight per class, the fold it leaves out, and how
    its classes are weighted.

    Fits that differ in the fold alone bend alike, and share measured curvature."""
    C: float
    weights: tuple[float, float] = (1.0, 1.0)
    left_out: int | None = None
    weighting: str = "none"


class Rows:
    """Training rows packed into small blocks, cached for many passes.

    A step is short, so it runs over an RDD of blocks: planning a query for every
    step takes longer than the step itself."""

    def __init__(self, rows: DataFrame):
        self.context = rows.sparkSession.sparkContext
        n_parts = max(1, rows.rdd.getNumPartitions())
        counts = rows.groupBy("term_ids", "weights", "label", "fold").agg(F.count("*").cast("int").alias("n"))
        notes = counts.repartition(n_parts, "term_ids", "weights").groupBy("term_ids", "weights").agg(
            F.collect_list(F.struct("label", "fold", "n")).alias("copies"))
        packed = notes.mapInArrow(pack_blocks, "block binary")
        self.blocks = packed.rdd.map(lambda row: pickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self):
        return self

    def __exit__(self, *error):
        self.blocks.unpersist()

    def summed(self, points: np.ndarray, shape: tuple[int, ...], add: Callable,
               finish: Callable | None = None) -> np.ndarray:
        """The sum over all notes of what ``add(total, margins, matrix, terms, notes)``
        adds to an array of ``shape``.

        ``points`` holds a row per term and one for the intercept, and a column per
        fit.  Tasks add up one piece of the array each, so that the driver gets a
        single copy however many tasks there are.  With ``finish`` each entry along
        the first axis is a piece, and ``finish(i, entry)`` takes its place."""
        if not self.blocks.getNumPartitions():
            return np.zeros(shape)
        sent = self.context.broadcast(points)
        n_pieces = shape[0] if finish else min(shape[0], self.blocks.getNumPartitions(), 1 + math.prod(shape) // PIECE_SIZE)

        def task_sum(blocks):
            at, total = sent.value, np.zeros(shape)
            for places, weights, terms, notes in blocks:
                matrix = np.zeros((len(notes.copies), len(terms)))
                matrix[places] = weights
                add(total, matrix @ at[terms] + at[-1], matrix, terms, notes)
            yield from enumerate(np.array_split(total, n_pieces))

        pieces = self.blocks.mapPartitions(task_sum).reduceByKey(np.add, n_pieces)
        if finish:
            pieces = pieces.map(lambda piece: (piece[0], finish(piece[0], piece[1][0])[None]))
        found = dict(pieces.collect())
        sent.destroy()
        return np.concatenate([found[i] for i in range(n_pieces)])


class SharedTerms(Rows):
    """The same notes, with the terms that occur in one of them only set apart.

    ``shared`` holds the numbers of the other terms; here they count from 0."""

    def __init__(self, rows: Rows, n_terms: int):
        def add(total, margins, matrix, terms, notes):
            total[terms] += np.count_nonzero(matrix, axis=0)

        self.context = rows.context
        in_notes = rows.summed(np.zeros((n_terms + 1, 0)), (n_terms + 1,), add)[:-1]
        self.shared = np.flatnonzero(in_notes > 1)
        place = np.full(n_terms, -1)
        place[self.shared] = np.arange(len(self.shared))
        self.places = self.context.broadcast(place)
        places = self.places
        self.blocks = rows.blocks.map(lambda block: set_apart(block, places.value)).persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *error):
        super().__exit__(*error)
        self.places.destroy()


@dataclass(frozen=True)
class Notes:
    """The notes of a block: their copies by label and fold, and their own terms as
    ``(note, term, weight)`` arrays."""
    copies: np.ndarray
    own: tuple[np.ndarray, np.ndarray, np.ndarray]

    def own_weight(self) -> np.ndarray:
        """The squared length of each note's own terms, as a column."""
        return np.bincount(self.own[0], self.own[2] ** 2, len(self.copies))[:, None]


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few notes at a time: where their weights lie in a dense matrix of the
    terms they use, the weights, these terms and the notes' copies."""
    for batch in batches:
        packed = []
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            part = batch.slice(start, ROWS_PER_BLOCK)
            ids, copies = part.column("term_ids"), part.column("copies")
            row, of_note = (np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                            for lists in (ids, copies))
            terms, column = np.unique(ids.flatten().to_numpy(), return_inverse=True)
            labels, folds, n = (field.to_numpy(zero_copy_only=False).astype(int) for field in copies.flatten().flatten())
            counts = np.zeros((len(ids), 2, folds.max() + 1))
            counts[of_note, labels, folds] = n
            none = np.zeros(0, int)
            packed.append(pickle.dumps(((row, column), part.column("weights").flatten().to_numpy(), terms,
                                        Notes(counts, (none, none, np.zeros(0))))))
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["block"])


def set_apart(block: tuple, place: np.ndarray) -> tuple:
    """The block with its terms renumbered by ``place``; those at -1 become the
    notes' own."""
    (row, column), weights, terms, notes = block
    shared = place[terms] >= 0
    kept = shared[column]
    own = row[~kept], terms[column[~kept]], weights[~kept]
    return (row[kept], (np.cumsum(shared) - 1)[column[kept]]), weights[kept], place[terms[shared]], Notes(notes.copies, own)


def class_weights(fits: Sequence[Fit], copies: np.ndarray) -> list[np.ndarray]:
    """For label 0 and label 1 the weight, times C, of each note's copies (down) in
    each fit (across); those in the fold left out weigh nothing."""
    left_out = np.array([-1 if fit.left_out is None else fit.left_out for fit in fits])
    kept = np.arange(copies.shape[2])[:, None] != left_out
    return [copies[:, label] @ kept * np.array([fit.C * fit.weights[label] for fit in fits]) for label in (0, 1)]


def with_own_terms(margins: np.ndarray, own: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The margins once each note's own terms have their best coefficients.

    These add ``own * (ones - (zeros + ones) * p)``, where ``p`` is the probability
    at the margin that results.  Newton steps from 0, where the curve of ``p`` turns,
    approach the one solution from one side."""
    found = margins.copy()
    rows = np.flatnonzero(own)
    margins, own, both, ones = margins[rows], own[rows], (zeros + ones)[rows], ones[rows]
    at = np.zeros_like(margins)
    for _ in range(100):
        half = 0.5 * np.tanh(0.5 * at)
        step = (at - margins + own * (both * (0.5 + half) - ones)) / (1 + own * both * (0.25 - half ** 2))
        at = at - step
        if (np.abs(step) <= 1e-14 * (1 + np.abs(at))).all():
            break
    found[rows] = at
    return found


def residuals_of(fits: Sequence[Fit], margins: np.ndarray, notes: Notes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How fast each note's loss (down) grows with its margin in each fit (across),
    its loss, and how it bends."""
    (zeros, ones), own = class_weights(fits, notes.copies), notes.own_weight()
    margins = with_own_terms(margins, own, zeros, ones)
    half = 0.5 * np.tanh(0.5 * margins)
    residuals = (zeros + ones) * (0.5 + half) - ones
    losses = zeros * np.logaddexp(0.0, margins) + ones * np.logaddexp(0.0, -margins) + 0.5 * own * residuals ** 2
    bends = (zeros + ones) * (0.25 - half ** 2)
    return residuals, losses, bends / (1 + own * bends)


def losses_and_gradients(rows: Rows, fits: Sequence[Fit], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Objective and gradient of every fit at its point."""
    n_terms = len(points) - 1

    def add(total, margins, matrix, terms, notes):
        residuals, losses, _ = residuals_of(fits, margins, notes)
        total[terms] += matrix.T @ residuals
        total[n_terms] += residuals.sum(0)
        total[n_terms + 1] += losses.sum(0)

    total = rows.summed(points, (n_terms + 2, len(fits)), add)
    values = total[-1] + 0.5 * (points[:-1] ** 2).sum(0)
    gradients = total[:-1]
    gradients[:-1] += points[:-1]
    return values, gradients


def own_coefficients(rows: SharedTerms, fits: Sequence[Fit], points: np.ndarray, n_terms: int) -> np.ndarray:
    """The coefficients of every term that occurs in one note only; 0 for others."""
    def add(total, margins, matrix, terms, notes):
        residuals, _, _ = residuals_of(fits, margins, notes)
        note, term, weight = notes.own
        total[term] -= weight[:, None] * residuals[note]

    return rows.summed(points, (n_terms + 1, len(fits)), add)[:-1]


def curvatures(rows: Rows, fits: Sequence[Fit], points: np.ndarray) -> np.ndarray:
    """The curvature of every fit's objective along each coefficient at its point.

    Frequent terms bend it thousands of times more than rare ones."""
    n_terms = len(points) - 1

    def add(total, margins, matrix, terms, notes):
        _, _, bends = residuals_of(fits, margins, notes)
        total[terms] += (matrix * matrix).T @ bends
        total[n_terms] += bends.sum(0)

    total = rows.summed(points, points.shape, add)
    total[:-1] += 1
    return np.maximum(total, 1e-12)


def inverse_curvatures(rows: Rows, groups: Sequence[Sequence[Fit]], points: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """For each group of fits the inverse of the mean matrix of second derivatives
    by the coefficients of ``frequent`` terms and, last, the intercept.

    ``points`` holds the groups' fits one after the other."""
    n, fits = len(frequent), [fit for group in groups for fit in group]
    starts = np.cumsum([0] + [len(group) for group in groups[:-1]])
    sizes = np.array([len(group) for group in groups])
    place = np.full(len(points) - 1, -1)
    place[frequent] = np.arange(n)

    def add(total, margins, matrix, terms, notes):
        bends = np.add.reduceat(residuals_of(fits, margins, notes)[2], starts, axis=1) / sizes
        used = place[terms] >= 0
        part = np.column_stack([matrix[:, used], np.ones(len(matrix))])
        at = np.append(place[terms[used]], n)
        for i in range(len(sizes)):
            total[i][np.ix_(at, at)] += part.T @ (bends[:, i, None] * part)

    def inverse(i, total):
        return np.linalg.inv(total + np.diag(np.append(np.ones(n), 1e-12)))

    return rows.summed(points, (len(groups), n + 1, n + 1), add, inverse)


class Curvature:
    """What is known of one fit's curvature; dividing by it turns a gradient into a step."""

    def __init__(self, along: np.ndarray):
        self.along, self.places, self.inverse = along, None, None

    def measured(self, along: np.ndarray, places: np.ndarray, inverse: np.ndarray) -> None:
        self.along, self.places, self.inverse = along, places, inverse

    def divide(self, vector: np.ndarray) -> np.ndarray:
        result = vector / self.along
        if self.places is not None:
            result[self.places] = np.einsum("ij,j", self.inverse, vector[self.places])
        return result


def measure(rows: Rows, fits: Sequence[Fit], points: np.ndarray, known: Sequence[Curvature]) -> None:
    """Measure the curvature of every fit at its point."""
    grouped: dict[tuple[float, str], list[int]] = {}
    for i, fit in enumerate(fits):
        grouped.setdefault((fit.C, fit.weighting), []).append(i)
    members = list(grouped.values())
    along = curvatures(rows, fits, points)
    n = min(len(points) - 1, MOST_FREQUENT, int((CURVATURE_SIZE / len(members)) ** 0.5))
    frequent = np.sort(np.argsort(-along[:-1].mean(1), kind="stable")[:n])
    inverses = inverse_curvatures(rows, [[fits[i] for i in group] for group in members],
                                  points[:, [i for group in members for i in group]], frequent)
    places = np.append(frequent, len(points) - 1)
    for group, inverse in zip(members, inverses):
        for i in group:
            known[i].measured(along[:, i].copy(), places, inverse)


def descent_direction(gradient: np.ndarray, pairs: deque, curvature: Curvature) -> np.ndarray:
    """Minus the gradient times the inverse curvature that the last steps show,
    and that of ``curvature`` where they show none."""
    direction, shares = -gradient, []
    for step, change in reversed(pairs):
        share = step @ direction / (step @ change)
        direction = direction - share * change
        shares.append(share)
    direction = curvature.divide(direction)
    if pairs:
        step, change = pairs[-1]
        direction = direction * (step @ change / (change @ curvature.divide(change)))
    for (step, change), share in zip(pairs, reversed(shares)):
        direction = direction + (share - change @ direction / (step @ change)) * step
    return direction


def minimum(point: np.ndarray, tolerance: float, curvature: Curvature) -> Generator:
    """Yields points, from the given one on, is sent ``(value, gradient)`` there,
    and returns the minimum."""
    pairs = deque(maxlen=BFGS_PAIRS)
    value, gradient = yield point
    for _ in range(MAX_STEPS):
        if np.linalg.norm(gradient) <= tolerance:
            break
        direction = descent_direction(gradient, pairs, curvature)
        slope, length = gradient @ direction, 1.0
        while True:
            step = length * direction
            new_value, new_gradient = yield point + step
            # Near the minimum a fall is smaller than the value's last digits.
            if new_value <= value + 1e-4 * length * slope + 1e-13 * abs(value):
                break
            length /= 2
            if length < 1e-12:
                return point
        change = new_gradient - gradient
        if step @ change > 0:
            pairs.append((step, change))
        point, value, gradient = point + step, new_value, new_gradient
    return point


def fit_all(rows: Rows, fits: Sequence[Fit], n_terms: int, tolerance: float = TOLERANCE,
            start: np.ndarray | None = None) -> np.ndarray:
    """The fitted coefficients: a row per term and one for the intercept, a
    column per fit.  A good ``start`` for all fits saves steps.

    Labels are 0 or 1."""
    start = np.zeros(n_terms + 1) if start is None else start
    fitted = np.zeros((n_terms + 1, len(fits)))
    with SharedTerms(rows, n_terms) as notes:
        at_once = max(1, MATRIX_SIZE // (len(notes.shared) + 1))

        def fit_some(places: list[int]) -> None:
            some = [fits[i] for i in places]
            points = fit_together(notes, some, tolerance, np.append(start[notes.shared], start[-1]))
            fitted[:-1, places] = own_coefficients(notes, some, points, n_terms)
            fitted[np.ix_(notes.shared, places)] = points[:-1]
            fitted[-1, places] = points[-1]

        # The larger C, the more steps: these start first, and do not wait for others.
        searches = []
        for C in sorted({fit.C for fit in fits}, reverse=True):
            equal = [i for i, fit in enumerate(fits) if fit.C == C]
            searches += [equal[i:i + at_once] for i in range(0, len(equal), at_once)]
        side_by_side = min(SEARCHES_AT_ONCE, at_once // max(map(len, searches), default=1))
        with ThreadPoolExecutor(max(1, side_by_side)) as pool:
            list(pool.map(fit_some, searches))
    return fitted


def fit_together(rows: Rows, fits: Sequence[Fit], tolerance: float, start: np.ndarray) -> np.ndarray:
    """The minimum of each of ``fits``, searched in passes that all of them share."""
    along = curvatures(rows, fits, np.zeros((len(start), len(fits))))
    known = [Curvature(along[:, i].copy()) for i in range(len(fits))]
    searches = [minimum(start, tolerance * fit.C, curvature) for fit, curvature in zip(fits, known)]
    points = {i: next(search) for i, search in enumerate(searches)}
    fitted = np.zeros((len(start), len(fits)))
    passes, measured_at = 0, FIRST_MEASURED
    while points:
        active = list(points)
        at, searched = np.column_stack([points[i] for i in active]), [fits[i] for i in active]
        if passes == measured_at:
            measure(rows, searched, at, [known[i] for i in active])
            measured_at *= 2
        values, gradients = losses_and_gradients(rows, searched, at)
        passes += 1
        for column, i in enumerate(active):
            try:
                points[i] = searches[i].send((values[column], gradients[:, column].copy()))
            except StopIteration as done:
                fitted[:, i] = done.value
                del points[i]
    return fitted


def left_out_accuracy(rows: Rows, fits: Sequence[Fit], fitted: np.ndarray) -> np.ndarray:
    """Share of rows in each fit's left-out fold whose label it predicts, 1
    exactly when the margin is positive; NaN for an empty fold."""
    left_out = np.array([fit.left_out for fit in fits])

    def add(total, margins, matrix, terms, notes):
        tested = np.arange(notes.copies.shape[2])[:, None] == left_out
        zeros, ones = (notes.copies[:, label] @ tested for label in (0, 1))
        total[0] += np.where(margins > 0, ones, zeros).sum(0)
        total[1] += (zeros + ones).sum(0)

    right, tested = rows.summed(fitted, (2, len(fits)), add)
    return np.divide(right, tested, out=np.full(len(fits), np.nan), where=tested > 0)


def with_margin(rows: DataFrame, coefficients: np.ndarray, intercept: float, out_col: str = "margin") -> DataFrame:
    """Adds each row's margin under one fitted model."""
    sent = rows.sparkSession.sparkContext.broadcast(coefficients)

    @F.pandas_udf("double")
    def margin(term_ids: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([intercept + float(sent.value[ids] @ w) for ids, w in zip(term_ids, weights)], dtype=float)

    return rows.withColumn(out_col, margin("term_ids", "weights"))
