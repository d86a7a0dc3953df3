"""Cover trees over one block of vectors, with dual-tree traversal (Beygelzimer et al., 2006).

The metric is chord distance between unit vectors, so a cosine threshold maps to a distance. A node
is a contiguous range of the reordered rows, centred on its first row. Its children cover it with
balls whose radius is the next smaller power of two.
"""

import math
from collections.abc import Iterator

import numpy as np

from wattshed.llm.shingles import concat_aranges
from wattshed.llm.vectors import Arrays, rowwise_dot

# Upper bound on chord distance error. Pairs this close to the threshold are checked by cosine.
DISTANCE_TOLERANCE = 1e-6

# A node with at most this many rows gets one leaf child per row.
_SMALL_NODE_ROWS = 8
_NODE_BATCH_SIZE = 384


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def build_tree(block: Arrays) -> Arrays:
    """Return the block's rows in tree order, plus each node's range, covering radius and children."""
    points = directions(block["vector"])
    order = np.arange(len(points))
    ranges, nodes = [(0, len(points))], []
    for start, end in ranges:
        radius, first_child = 0.0, len(ranges)
        if end - start > 1:
            members = points[order[start:end]]
            radius = float(chord_distance((members @ members[0]).min()))
            centres = np.arange(end - start)
            if end - start > _SMALL_NODE_ROWS and radius > 4 * DISTANCE_TOLERANCE:
                centres = _assign_cover_centres(
                    members, 2.0 ** math.floor(math.log2(radius - DISTANCE_TOLERANCE))
                )
            order[start:end] = order[start:end][centres.argsort(kind="stable")]
            child_ends = (
                start + np.unique(centres, return_counts=True)[1].cumsum()
            ).tolist()
            ranges += zip([start, *child_ends], child_ends)
        nodes.append((start, end, radius, first_child, len(ranges) - first_child))
    node_fields = ("start", "end", "radius", "first_child", "children")
    rows = {name: values[order] for name, values in block.items()}
    return rows | dict(zip(node_fields, map(np.array, zip(*nodes))))


def find_linked_node_pairs(
    left: Arrays, right: Arrays, cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield node pairs, one node from each tree, whose row pairs all meet the ``cosine`` threshold.

    Each matching row pair belongs to exactly one yielded node pair. A node pair is pruned if its
    balls are too far apart, accepted if they are entirely within range, and otherwise expanded
    into the children of the node with the larger radius.
    """
    max_distance = chord_distance(cosine)
    left_points = directions(left["vector"])
    right_points = directions(right["vector"])
    root = np.zeros(1, np.intp)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, is_active = stack.pop()
        left_centres = left["start"][left_nodes]
        right_centres = right["start"][right_nodes]
        left_radii = left["radius"][left_nodes] + DISTANCE_TOLERANCE
        right_radii = right["radius"][right_nodes]
        cosines = left_points[left_centres] @ right_points[right_centres].T
        if (
            chord_distance(cosines.max()) - max_distance
            > left_radii.max() + right_radii.max()
        ):
            continue
        excess_distance = chord_distance(cosines) - max_distance
        radius_sum = left_radii[:, None] + right_radii
        is_active = is_active & (excess_distance <= radius_sum)
        is_match = is_active & (excess_distance < -radius_sum)
        left_expand_radii = _expandable_radii(left, left_nodes)[:, None]
        right_expand_radii = _expandable_radii(right, right_nodes)
        is_leaf_pair = (left_expand_radii < 0) & (right_expand_radii < 0)
        if (is_borderline := is_active & is_leaf_pair & ~is_match).any():
            i, j = np.nonzero(is_borderline)
            is_match[i, j] = (
                _paired_cosines(left, left_centres[i], right, right_centres[j])
                >= cosine
            )
        if is_match.any():
            i, j = np.nonzero(is_match)
            yield left_nodes[i], right_nodes[j]
        is_active &= ~(is_match | is_leaf_pair)
        expand_left = left_expand_radii >= right_expand_radii
        stack += _expand_node_pairs(
            left, left_nodes, right_nodes, is_active & expand_left
        )
        stack += [
            (x, y, mask.T)
            for y, x, mask in _expand_node_pairs(
                right, right_nodes, left_nodes, (is_active & ~expand_left).T
            )
        ]


def _assign_cover_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, picking uncovered points as centres."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        candidates = unassigned[: _NODE_BATCH_SIZE // 3]
        for centre, in_radius in zip(
            candidates, points[candidates] @ points[unassigned].T >= 1 - radius**2 / 2
        ):
            if centres[centre] < 0:
                covered = unassigned[in_radius]
                centres[covered[centres[covered] < 0]] = centres[centre] = centre
    return centres


def _expandable_radii(tree: Arrays, nodes: np.ndarray) -> np.ndarray:
    """Return the nodes' radii, with -1 for leaves, which cannot be expanded."""
    return np.where(tree["children"][nodes] > 0, tree["radius"][nodes], -1)


def _paired_cosines(
    left: Arrays, i: np.ndarray, right: Arrays, j: np.ndarray
) -> np.ndarray:
    x, y = left["vector"], right["vector"]
    return rowwise_dot(x, i, y, j) / np.sqrt(
        rowwise_dot(x, i, x, i) * rowwise_dot(y, j, y, j)
    )


def _expand_node_pairs(
    tree: Arrays, nodes: np.ndarray, other_nodes: np.ndarray, is_active: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the active pairs in bounded batches, with each of ``nodes`` replaced by its children.

    Children of similar radius are batched together, so one bound can usually prune a whole batch.
    """
    active_rows = np.flatnonzero(is_active.any(axis=1))
    child_counts = tree["children"][nodes[active_rows]]
    parents = np.repeat(active_rows, child_counts)
    children = tree["first_child"][nodes[parents]] + concat_aranges(child_counts)
    by_radius_desc = np.argsort(-tree["radius"][children], kind="stable")
    for start in range(0, len(children), _NODE_BATCH_SIZE):
        batch = by_radius_desc[start : start + _NODE_BATCH_SIZE]
        mask = is_active[parents[batch]]
        active_cols = mask.any(axis=0)
        yield children[batch], other_nodes[active_cols], (
            mask if active_cols.all() else mask[:, active_cols]
        )
