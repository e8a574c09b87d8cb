"""Brute-force reference implementations for verifying the library's optimized algorithms."""

from collections.abc import Callable, Sequence


def find_connected_components[T](
    nodes: Sequence[T], has_edge: Callable[[T, T], object]
) -> list[list[T]]:
    """Return the sorted connected components, found by pairwise comparison."""
    components: list[list[T]] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        merged = [node, *(other for component in adjacent for other in component)]
        components = [
            *(component for component in components if component not in adjacent),
            merged,
        ]
    return sorted(map(sorted, components))


def one_edit_apart(first: str, second: str) -> bool:
    """Return whether the strings differ by exactly one character insertion, deletion or substitution."""
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions
