"""Plain-Python versions of what the operators compute, for small inputs."""

import re
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def shingle_set(text, size=5):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return frozenset()
    size = min(size, len(found))
    return frozenset(tuple(found[i:i + size]) for i in range(len(found) - size + 1))


def components(texts, threshold=(3, 4)):
    """Smallest reachable id for each id of ``texts``, over all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared * threshold[1] >= threshold[0] * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in texts}
