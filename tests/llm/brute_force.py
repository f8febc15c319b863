"""Naive reference implementations shared by several tests."""


def connected_components(nodes, edges):
    """Return the connected components as a set of frozensets of nodes."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component[a] |= component[b]
            component.update(dict.fromkeys(component[b], component[a]))
    return {frozenset(members) for members in component.values()}


def edit_distance(a, b):
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
