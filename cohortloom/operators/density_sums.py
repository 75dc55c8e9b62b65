"""Accumulate DBCV density sums, ``copies * distance ** -d`` per point, between two bands of blocks.

Nearby points are evaluated pairwise. Between well-separated boxes the kernel is smooth enough for
a polynomial to match it to the precision of the rounded distances, so those boxes are evaluated
on interpolation grids (Fong and Darve, 2009). Every point contributes to every sum, but the cost
per point depends on its neighbourhood and is almost independent of its cluster's size.

Grid-to-grid interactions can also avoid pairwise evaluation. The kernel is approximated by a sum
of Gaussians, each separable over the axes, so an interaction reduces to one small matrix product
per axis. This makes fine grids affordable, which extends interpolation to much closer boxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from cohortloom.operators.dbcv_tiles import Block

# Target relative error for the worst-case pair between two boxes. Full sums are far more accurate.
TOLERANCE = 1e-9
MAX_GRID_SIZE = 2048
# Grids are not used below this gap, where the rounding of each distance becomes significant.
MIN_GAP = 1e-3
# Grids evaluated one axis at a time may be larger than those evaluated pairwise.
MAX_FINE_GRID_SIZE = 16_384

_GAUSSIAN_STEP = 0.28
_GAUSSIAN_BATCH_SIZE = 4
_POINT_BATCH_SIZE = 512
_TERMS_IN_CACHE = 32_768


def _lagrange_basis(values: np.ndarray, ticks: np.ndarray) -> np.ndarray:
    """Evaluate the Lagrange basis polynomials at ``values``, returning one row per tick."""
    if len(ticks) == 1:
        return np.ones((1, len(values)))
    tick_diffs = (ticks[:, None] - ticks) / np.ptp(ticks) + np.eye(len(ticks))
    offsets = (values - ticks[:, None]) / np.ptp(ticks)
    offsets[np.abs(offsets) < 1e-100] = 1e-100
    terms = 1 / (offsets * tick_diffs.prod(axis=1)[:, None])
    return terms / terms.sum(axis=0)


class _InterpolationGrid:
    """Weighted grid ``points`` that approximate a box's far field and accumulate its ``sums``."""

    def __init__(self, box: Box, ticks: Sequence[np.ndarray]) -> None:
        self.ticks = ticks
        self.size = math.prod(map(len, ticks))
        self.is_small = self.size <= min(MAX_GRID_SIZE, 0.7 * len(box.points))
        self._members = box.points
        self._member_copies = box.copies

    @cached_property
    def points(self) -> np.ndarray:
        """The Cartesian product of the ticks on each axis."""
        return np.reshape(
            np.meshgrid(*self.ticks, indexing="ij"), (len(self.ticks), -1)
        ).T

    @cached_property
    def copies(self) -> np.ndarray:
        """The box's ``copies``, distributed over the grid points by interpolation weight."""
        copies = self._member_copies
        return sum(
            (first * copies[rows]) @ rest.T for rows, first, rest in self._bases()
        ).ravel()

    @cached_property
    def sums(self) -> np.ndarray:
        """The running sum per grid point, allocated lazily to save memory on unused grids."""
        return np.zeros(self.size)

    def _bases(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, first-axis basis and tensor product of the other bases."""
        for start in range(0, len(self._members), _POINT_BATCH_SIZE):
            rows = slice(start, start + _POINT_BATCH_SIZE)
            first, *other_bases = map(
                _lagrange_basis, self._members[rows].T, self.ticks
            )
            rest = np.ones_like(first[:1])
            for basis in other_bases:
                rest = (rest[:, None] * basis).reshape(-1, basis.shape[1])
            yield rows, first, rest

    def hand_down(self, box: Box) -> None:
        """Interpolate the grid's sums at the points of ``box`` and add them to its sums."""
        if "sums" not in vars(self):
            return
        sums = self.sums.reshape(len(self.ticks[0]), -1)
        for rows, first, rest in self._bases():
            box.sums[rows] += (first * (sums @ rest)).sum(axis=0)


class Box:
    """A tree node of points, ``copies`` and running ``sums``: a leaf block or two ``halves``."""

    def __init__(
        self,
        points: np.ndarray,
        copies: np.ndarray,
        sums: np.ndarray,
        halves: Sequence[Box],
    ) -> None:
        self.points = points
        self.copies = copies
        self.sums = sums
        self.halves = halves
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.width = float((self.high - self.low).max())
        self._grids: dict[int, _InterpolationGrid | None] = {}

    @cached_property
    def _few_values(self) -> list[np.ndarray | None]:
        values = map(np.unique, self.points.T)
        return [distinct if len(distinct) <= 32 else None for distinct in values]

    def _build_grid(self, gap: float, nb_spare: int = 0) -> _InterpolationGrid | None:
        """Build a grid from Chebyshev nodes per axis, or the distinct coordinates if fewer."""
        ticks = []
        size_budget = min(MAX_FINE_GRID_SIZE, 5 * len(self.points))
        for low, high, values in zip(self.low, self.high, self._few_values):
            radius = (high - low) / 2
            nb_ticks = (
                math.ceil(-math.log(TOLERANCE) / math.asinh(gap / radius))
                if radius
                else 1
            )
            nb_ticks += nb_spare
            if values is None or len(values) > nb_ticks:
                if nb_ticks > min(size_budget, 48):
                    return None
                angles = np.pi * (np.arange(nb_ticks) + 0.5) / nb_ticks
                values = np.unique(low + radius * (1 + np.cos(angles)))
            ticks.append(values)
            size_budget /= len(values)
        return _InterpolationGrid(self, ticks) if size_budget >= 1 else None

    def grid(self, gap: float) -> _InterpolationGrid | None:
        """Return a cached grid accurate at distance ``gap``, or None if no grid is suitable."""
        if gap < MIN_GAP or not self.width:
            return None
        level = math.floor(2 * math.log2(gap / self.width))
        level -= level % 2 if level > 4 else 0
        if level not in self._grids:
            gap = self.width * 2 ** (level / 2)
            nb_axes = len(self.low)
            grid = self._build_grid(gap)
            if grid and not grid.is_small and nb_axes > 3:
                # Fine grids are used for nearby boxes, where a steeper kernel needs more ticks.
                grid = self._build_grid(gap, nb_spare=nb_axes - 2)
            self._grids[level] = grid
        return self._grids[level]

    def release_grids(self) -> None:
        """Flush this box's own grids into its sums and clear the grid cache."""
        for grid in filter(None, self._grids.values()):
            grid.hand_down(self)
        self._grids.clear()

    def settle(self) -> np.ndarray:
        """Flush all grids in this subtree and return the final sum for each point."""
        self.release_grids()
        for child in self.halves:
            child.settle()
        return self.sums


def build_box_tree(
    blocks: Sequence[Block], group_ids: np.ndarray
) -> tuple[np.ndarray, Box]:
    """Return the node IDs and root box for ``blocks``. Blocks in the same group are split last."""
    centres = np.array([block.points.mean(axis=0) for block in blocks])
    size = sum(len(block.nodes) for block in blocks)
    nodes = np.empty(size, np.int64)
    points = np.empty((centres.shape[1], size)).T
    copies, sums = np.empty(size), np.zeros(size)
    return nodes, _build_subtree(
        blocks, group_ids, centres, Block(nodes, points, copies), sums
    )


def _build_subtree(
    blocks: Sequence[Block],
    group_ids: np.ndarray,
    centres: np.ndarray,
    out: Block,
    sums: np.ndarray,
) -> Box:
    """Recursively bisect the blocks and copy them to the start of ``out`` in leaf order."""
    halves, size = [], 0
    if len(blocks) == 1:
        size = len(blocks[0].nodes)
        for column, values in zip(out, blocks[0]):
            column[:size] = values
    else:
        labels = group_ids if np.ptp(group_ids) else np.arange(len(blocks))
        labels = np.unique(labels, return_inverse=True)[1]
        split_coords = centres[:, np.ptp(centres, axis=0).argmax()]
        order = np.argsort(
            np.bincount(labels, split_coords) / np.bincount(labels), kind="stable"
        )
        is_lower = np.isin(labels, order[: len(order) // 2])
        for rows in map(np.flatnonzero, (is_lower, ~is_lower)):
            subset = [blocks[row] for row in rows]
            free = slice(size, None)
            halves.append(
                _build_subtree(
                    subset, group_ids[rows], centres[rows], out.only(free), sums[free]
                )
            )
            size += len(halves[-1].points)
    return Box(out.points[:size], out.value[:size], sums[:size], halves)


def _add_pairs(
    a: Box | _InterpolationGrid, b: Box | _InterpolationGrid, gap: float, rounded: bool
) -> None:
    """Add each pair's kernel term to the sums of both points, which are at least ``gap`` apart.

    Computing ``|x|^2 + |y|^2 - 2 x.y`` as a matrix product is much faster than direct subtraction,
    which is used only for pairs at risk of catastrophic cancellation. Lengths are in units of 1e-9.
    """
    centre = a.points.mean(axis=0)
    power = a.points.shape[1]
    x = (a.points - centre) * 1e9
    y = (b.points - centre) * 1e9
    xx = np.square(x).sum(axis=1)
    yy = np.square(y).sum(axis=1)
    x = np.column_stack([x, xx, np.ones(len(x))])
    y = np.vstack([-2 * y.T, np.ones(len(y)), yy])
    cancellation_threshold = max(xx.max() / 50, 1)
    batch_size = max(_TERMS_IN_CACHE // len(yy), 1)
    buffers = np.empty((2, batch_size, len(yy)))
    for start in range(0, len(x), batch_size):
        rows, coincident_pairs = slice(start, start + batch_size), []
        squared_dist, terms = buffers[:, : len(xx[rows])]
        np.matmul(x[rows], y, out=squared_dist)
        if (gap * 1e9) ** 2 < cancellation_threshold:
            close_pairs = np.flatnonzero(squared_dist < cancellation_threshold)
            row, column = np.divmod(close_pairs, len(yy))
            diffs = (p[row] - q[column] for p, q in zip(a.points[rows].T, b.points.T))
            dist = np.sqrt(sum(map(np.square, diffs))) * 1e9
            dist = np.rint(dist) if rounded else dist
            squared_dist.put(close_pairs, np.square(np.maximum(dist, 1)))
            coincident_pairs = close_pairs[dist == 0]
        if rounded or power % 2:
            np.sqrt(squared_dist, out=terms)
        if rounded:
            np.square(np.rint(terms, out=terms), out=squared_dist)
        product = terms if power % 2 else squared_dist
        for _ in range((power - 1) // 2):
            product = np.multiply(product, squared_dist, out=terms)
        np.divide(1e9**power, product, out=terms)
        terms.put(coincident_pairs, 0)
        a.sums[rows] += terms @ b.copies
        if a is not b:
            b.sums += a.copies[rows] @ terms


def _approximate_power_with_gaussians(
    power: int, min_dist: float, max_dist: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return rates and weights approximating ``r**-power`` as ``sum(weight * exp(-rate * r**2))``.

    Valid for ``min_dist <= r <= max_dist``. Applies the trapezoidal rule to Euler's integral, with
    a change of variables that makes both tails decay quickly.
    """
    steps = np.arange(
        -3 - 1 / power, math.log(36 * (max_dist / min_dist) ** 2), _GAUSSIAN_STEP
    )
    rates = np.exp(steps - np.exp(-steps)) / max_dist**2
    widths = _GAUSSIAN_STEP * (1 + np.exp(-steps))
    return rates, widths * rates ** (power / 2) / math.gamma(power / 2)


def _add_grid_sums(
    a: _InterpolationGrid, b: _InterpolationGrid, gap: float, max_dist: float
) -> None:
    """Add each grid's terms to the other's sums, for points ``gap`` to ``max_dist`` apart."""
    rates, weights = _approximate_power_with_gaussians(len(a.ticks), gap, max_dist)
    sq_diffs = (
        np.square(a_ticks[:, None] - b_ticks)
        for a_ticks, b_ticks in zip(a.ticks, b.ticks)
    )
    a_to_b = [
        np.exp(-np.minimum(rates[:, None, None] * sq_diff, 100)) for sq_diff in sq_diffs
    ]
    for source, target, factors in (
        (a, b, a_to_b),
        (b, a, [factor.mT for factor in a_to_b]),
    ):
        for start in range(0, len(rates), _GAUSSIAN_BATCH_SIZE):
            batch = slice(start, start + _GAUSSIAN_BATCH_SIZE)
            values = source.copies[None]
            for factor in factors:
                # Each product contracts the first axis and appends the target axis.
                values = (
                    values.reshape(len(values), factor.shape[1], -1).mT @ factor[batch]
                )
            target.sums += weights[batch] @ values.reshape(len(values), -1)


def _is_grid_cheaper(
    a: Box, b: Box, grid_a: _InterpolationGrid, grid_b: _InterpolationGrid
) -> bool:
    """Estimate whether ``_add_grid_sums`` costs less than ``_add_pairs``, in pair evaluations."""
    nb_ticks = sum(map(len, [*grid_a.ticks, *grid_b.ticks]))
    sizes = (
        g.size if g.is_small else len(box.points)
        for box, g in ((a, grid_a), (b, grid_b))
    )
    return 600_000 + nb_ticks * math.sqrt(grid_a.size * grid_b.size) < math.prod(sizes)


def add_density_sums(a: Box, b: Box) -> None:
    """Add each box's terms to the other's sums (its own if ``a is b``). Call ``settle`` after."""
    if a is b:
        # A box's self-interaction is computed last, so its grids are no longer needed.
        a.release_grids()
    if a is b and a.halves:
        lower, upper = a.halves
        for pair in ((lower, upper), (lower, lower), (upper, upper)):
            add_density_sums(*pair)
        return
    gap = math.hypot(*np.maximum(np.maximum(a.low - b.high, b.low - a.high), 0))
    grid_a, grid_b = a.grid(gap), b.grid(gap)
    if grid_a and grid_b and _is_grid_cheaper(a, b, grid_a, grid_b):
        _add_grid_sums(
            grid_a, grid_b, gap, math.hypot(*np.maximum(a.high - b.low, b.high - a.low))
        )
        return
    grid_a, grid_b = (
        grid if grid and grid.is_small else None for grid in (grid_a, grid_b)
    )
    needs_split = [
        box for box, grid in ((a, grid_a), (b, grid_b)) if box.halves and not grid
    ]
    if needs_split:
        widest = max((box for box in (a, b) if box.halves), key=lambda box: box.width)
        for child in widest.halves:
            add_density_sums(child, b if widest is a else a)
    else:
        is_far_field = bool(grid_a or grid_b) or gap >= max(a.width, b.width, MIN_GAP)
        _add_pairs(grid_a or a, grid_b or b, gap, rounded=not is_far_field)
