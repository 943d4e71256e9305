"""Groups of similar token sets, with exact Jaccard comparison of two groups within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from siteops.llm.arrays import from_lists, offsets_to_row_indices

_CONTENT_TYPE = pa.struct(
    dict.fromkeys(("digests", "sizes", "copies", "union", "bits"), pa.binary())
)
GROUP_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("n_members", "min_size", "max_size"), pa.int64()),
        "component": pa.binary(),
        "probes": pa.list_(pa.int64()),
        "content": _CONTENT_TYPE,
    }
)
DIGEST_DTYPE = np.dtype("V16")


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as the union of their tokens plus one membership bitmap per set."""

    digests: np.ndarray
    sizes: (
        np.ndarray
    )  # Set sizes, including tokens pruned because they occur in no other set
    copies: np.ndarray  # Number of documents sharing each set
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def decode(cls, content: dict) -> "TokenGroup":
        digests = np.frombuffer(content["digests"], DIGEST_DTYPE)
        int_arrays = (
            np.frombuffer(content[name], np.int64)
            for name in ("sizes", "copies", "union")
        )
        bits = np.frombuffer(content["bits"], np.uint8).reshape(len(digests), -1)
        return cls(digests, *int_arrays, bits)

    def encode(self) -> dict:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def qualifying(
        self, shared_columns: np.ndarray, min_size: int, threshold: Fraction
    ):
        """Return the members that may match another group, and their bits in ``shared_columns``.

        ``shared_columns`` indexes the tokens that are also in the other group's union. A member's
        overlap with that union is an upper bound on its overlap with any set in that group, and
        ``min_size`` is a lower bound on the size of those sets.
        """
        membership = np.unpackbits(self.bits, axis=1)[:, shared_columns]
        max_overlap = membership.sum(axis=1, dtype=np.int64)
        min_union_size = self.sizes + np.maximum(min_size - max_overlap, 0)
        candidates = np.flatnonzero(
            _meets_jaccard_threshold(max_overlap, min_union_size, threshold)
        )
        return candidates, membership[candidates]


def _meets_jaccard_threshold(
    overlap: np.ndarray, union_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def build_groups(token_sets: pa.RecordBatch, max_cells: int) -> Iterator[dict]:
    """Recursively halve a batch until each group's matrices fit ``max_cells`` or it has one set.

    Each set's ``tokens`` must start with its ``n_probes`` rarest tokens. A group's ``component``
    is set only if all its members are already known to belong to that connected component.
    """
    offsets, tokens = from_lists(token_sets["tokens"])
    union, columns = np.unique(tokens, return_inverse=True)
    if (
        len(token_sets) > 1
        and len(token_sets) * max(len(union), len(token_sets)) > max_cells
    ):
        midpoint = len(token_sets) // 2
        yield from build_groups(token_sets[:midpoint], max_cells)
        yield from build_groups(token_sets[midpoint:], max_cells)
        return

    row_indices = offsets_to_row_indices(offsets)
    membership = np.zeros((len(token_sets), len(union)), bool)
    membership[row_indices, columns] = True
    is_probe = (
        np.arange(len(tokens))
        < (offsets[:-1] + token_sets["n_probes"].to_numpy())[row_indices]
    )
    digests = np.frombuffer(b"".join(token_sets["digest"].to_pylist()), DIGEST_DTYPE)
    sizes = token_sets["n_shingles"].to_numpy()
    doc_counts = token_sets["copies"].to_numpy()
    components = token_sets["component"].unique()
    yield {
        "n_members": len(token_sets),
        "min_size": sizes.min(),
        "max_size": sizes.max(),
        "component": components[0].as_py() if len(components) == 1 else None,
        "probes": np.unique(tokens[is_probe]),
        "content": TokenGroup(
            digests, sizes, doc_counts, union, np.packbits(membership, axis=1)
        ).encode(),
    }


def link_groups(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find all Jaccard matches between two groups, or within one group passed as both sides.

    Yields one tuple per connected component rather than per matching pair: the set digests, the
    minimum digest repeated for each set, and the number of documents that each set matches.
    """
    _, left_columns, right_columns = np.intersect1d(left.union, right.union, True, True)
    rows, left_membership = left.qualifying(left_columns, right.sizes.min(), threshold)
    if not len(rows):
        return
    columns, right_membership = right.qualifying(
        right_columns, left.sizes[rows].min(), threshold
    )

    # float32 represents integer counts exactly only up to 2^24.
    dtype = np.float32 if len(left_columns) < 1 << 24 else np.float64
    overlap = (left_membership.astype(dtype) @ right_membership.astype(dtype).T).astype(
        np.int64
    )
    adjacency = _meets_jaccard_threshold(
        overlap, left.sizes[rows, None] + right.sizes[columns] - overlap, threshold
    )
    if left is right:
        adjacency &= rows[:, None] < columns

    row_digests = left.digests[rows]
    column_digests = right.digests[columns]
    row_degrees = adjacency @ right.copies[columns]
    column_degrees = left.copies[rows] @ adjacency
    for component_rows, component_columns in _find_connected_components(adjacency):
        digests = np.concatenate(
            [row_digests[component_rows], column_digests[component_columns]]
        )
        min_digests = np.frombuffer(min(digests.tolist()) * len(digests), DIGEST_DTYPE)
        yield digests, min_digests, np.concatenate(
            [row_degrees[component_rows], column_degrees[component_columns]]
        )


def _find_connected_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each component of a bipartite graph, using BFS."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        component_rows, component_columns = [], []
        rows = np.flatnonzero(unvisited_rows)[:1]
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            component_rows.append(rows)
            component_columns.append(columns)
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
        yield np.concatenate(component_rows), np.concatenate(component_columns)
