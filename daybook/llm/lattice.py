"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice, the densest 8-dimensional sphere packing."""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

from daybook.llm.arrays import mix64

# The 240 points of E8 nearest to the origin. Adding one to a lattice point gives a neighbouring cell.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Maximum lattice spacing, as a multiple of the distance between two unit vectors at the similarity threshold.
MAX_SPACING = 6.0
MAX_BLOCKS = 4
TRIAL_PAIRS = 4000
ROWS_PER_BATCH = 1024


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point for each row of eight coordinates (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and the same points shifted by one half.
    """
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_err_cols = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, max_err_cols] += np.where(
        points[odd_rows, max_err_cols] >= rounded[odd_rows, max_err_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each table projects a vector to ``8 * blocks`` coordinates and decodes them to E8.

    A vector is assigned to ``probes`` cells per table: its own cell and the nearest neighbouring ones. Two
    vectors collide in every cell that both probe.
    """

    tables: int
    blocks: int
    spacing: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def design(
        cls, num_vectors: int, threshold: float, recall: float, rows_per_cell: int = 256
    ) -> "LatticeHash":
        """Choose parameters that reach ``recall`` with the fewest tables.

        At most about ``rows_per_cell`` unrelated vectors share a base cell. The recall applies to a pair
        exactly at the threshold and is higher for closer pairs. It is estimated on random pairs, since
        Gaussian projections depend only on the angle between two vectors, regardless of dimension.
        """
        max_spacing = MAX_SPACING * max(math.sqrt(2 - 2 * threshold), 0.05)
        candidates = []
        for blocks in range(1, MAX_BLOCKS + 1):
            # Cells have unit volume, so unrelated vectors' collision probability is their difference's density at 0.
            spacing = math.sqrt(4 * math.pi) * (
                rows_per_cell / max(num_vectors, 1)
            ) ** (1 / (8 * blocks))
            single_table = cls(1, blocks, min(spacing, max_spacing))
            num_tables = math.log(1 - recall) / math.log(
                1 - single_table._chance_of_meeting(threshold)
            )
            candidates.append(replace(single_table, tables=math.ceil(num_tables) + 1))
        return min(candidates, key=lambda candidate: candidate.tables)

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cell ids probed in one table, with one row per vector and its base cell first."""
        projection, shift, salts = _generate_table_params(
            self, table, unit_vectors.shape[1]
        )
        batches = np.array_split(unit_vectors, len(unit_vectors) // ROWS_PER_BATCH + 1)
        return np.concatenate(
            [
                self._visits(_quantize(batch, 20) @ projection + shift, salts)
                for batch in batches
            ]
        )

    def _visits(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the probed cell ids for each projected point.

        Before mixing, an id is linear in its lattice point, so a neighbour's is the base id plus a root's offset.
        """
        centres = nearest_points(points.reshape(-1, 8))
        scores = ((points.reshape(-1, 8) - centres) @ E8_ROOTS.T).reshape(
            len(points), self.blocks * len(E8_ROOTS)
        )
        nearest = np.argpartition(-scores, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        root_offsets = (salts[:, :8] @ _to_integer_coordinates(E8_ROOTS).T).ravel()
        base_ids = (
            _to_integer_coordinates(centres).reshape(points.shape)
            @ salts[:, :8].ravel()
            + salts[0, 8]
        )
        return mix64(
            np.column_stack([base_ids, base_ids[:, None] + root_offsets[nearest]])
        ).view(np.int64)

    def _chance_of_meeting(self, cosine: float) -> float:
        """Estimate the single-table collision probability for two vectors with this cosine similarity."""
        rng = np.random.default_rng(self.seed)
        first, noise = (
            rng.standard_normal((2, TRIAL_PAIRS, 8 * self.blocks)) / self.spacing
        )
        shift = rng.uniform(0, 2, first.shape)
        salts = rng.integers(0, 2**64, (self.blocks, 9), np.uint64)
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        collisions = shared_cell_mask(
            self._visits(first + shift, salts), self._visits(second + shift, salts)
        )
        return (collisions.any(axis=1).sum() + 0.5) / (TRIAL_PAIRS + 1)


def shared_cell_mask(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in ``cells`` that also appear in the same row of ``other_cells``."""
    return np.any([cells == other[:, None] for other in other_cells.T], axis=0)


@lru_cache(maxsize=256)
def _generate_table_params(
    hashing: LatticeHash, table: int, dimension: int
) -> tuple[np.ndarray, ...]:
    """Generate the projection, shift and salts for one table.

    Quantizing to binary fixed point makes the products exact, so every task hashes a vector to the same cells.
    """
    rng = np.random.default_rng([hashing.seed, table, dimension])
    projection = _quantize(
        rng.standard_normal((dimension, 8 * hashing.blocks)) / hashing.spacing, 10
    )
    shift = _quantize(rng.uniform(0, 2, 8 * hashing.blocks), 10)
    return projection, shift, rng.integers(0, 2**64, (hashing.blocks, 9), np.uint64)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits) / 2.0**bits


def _to_integer_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)
