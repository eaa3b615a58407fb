"""Brute-force reference implementations for testing the spatial operators."""

import math

import numpy as np


def edges_of(shape):
    rings = [ring for polygon in shape or [] for ring in polygon]
    return [
        (*start, *end)
        for ring in rings
        for start, end in zip(ring, [*ring[1:], *ring[:1]])
    ]


def is_inside(x, y, shape):
    """Return whether the point is strictly inside the shape. Exact for small integer and half-integer coordinates."""
    crossings = 0
    for x1, y1, x2, y2 in edges_of(shape):
        if (
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0
            and (y - y1) * (y - y2) <= 0
        ):
            return False
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return crossings % 2 == 1


def intersection_area(*shapes, num_scanlines=4_000):
    """Approximate the intersection area of all shapes by integrating over horizontal scanlines."""
    edge_arrays = [np.array(edges_of(shape), dtype=float).T for shape in shapes]
    south = max(edges[1].min() for edges in edge_arrays)
    north = min(edges[1].max() for edges in edge_arrays)
    if south >= north or max(edges[0].min() for edges in edge_arrays) >= min(
        edges[0].max() for edges in edge_arrays
    ):
        return 0.0
    y = (south + (np.arange(num_scanlines) + 0.5) * (north - south) / num_scanlines)[
        :, None
    ]
    x1, y1, x2, y2 = np.hstack(edge_arrays)
    shape_ids = np.repeat(
        np.arange(len(edge_arrays)), [edges.shape[1] for edges in edge_arrays]
    )
    crosses = (y1 > y) != (y2 > y)
    xs = np.where(
        crosses, x1 + (x2 - x1) * (y - y1) / np.where(y1 == y2, 1, y2 - y1), x1.max()
    )
    order = xs.argsort(axis=1)
    inside_mask = np.bitwise_xor.accumulate(
        np.take_along_axis(crosses * (1 << shape_ids), order, axis=1), axis=1
    )
    widths = np.diff(np.take_along_axis(xs, order, axis=1), axis=1)
    # Floating-point error leaves a tiny gap between an edge and its reverse, which must not count as area.
    widths[widths < 1e-13] = 0
    return float(
        widths[inside_mask[:, :-1] == 2 ** len(edge_arrays) - 1].sum()
        * (north - south)
        / num_scanlines
    )


def distance_between(shape_a, shape_b):
    """Return the minimum distance between the boundaries of two disjoint shapes, using complex numbers for points."""

    def iter_distances(vertex_shape, edge_shape):
        for x1, y1, x2, y2 in edges_of(edge_shape):
            start, edge_vector = complex(x1, y1), complex(x2 - x1, y2 - y1)
            for offset in (
                complex(x, y) - start for x, y, *_ in edges_of(vertex_shape)
            ):
                yield abs(
                    offset - edge_vector * min(max((offset / edge_vector).real, 0), 1)
                )

    return min(*iter_distances(shape_a, shape_b), *iter_distances(shape_b, shape_a))


def random_star_ring(rng, x, y, radius, num_vertices):
    """Return a random unclosed ring around (x, y) with no self-intersections."""
    angles = (
        math.tau * (n + 0.8 * rng.random()) / num_vertices for n in range(num_vertices)
    )
    polar_coords = ((angle, radius * rng.uniform(0.4, 1)) for angle in angles)
    return [
        [x + length * math.cos(angle), y + length * math.sin(angle)]
        for angle, length in polar_coords
    ]


def random_integer_ring(rng, max_coord, num_vertices):
    """Return a ring with random integer coordinates. It may intersect, touch or overlap itself."""
    return [
        [rng.randint(0, max_coord), rng.randint(0, max_coord)]
        for _ in range(num_vertices)
    ]
