import hashlib
import random
from collections import defaultdict

from brute_force import words

from footfall.llm.prefix_trie import ZFastTrie, beginnings, prefix_trie, two_fattest

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, owner string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        path = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
    rows = set()
    for path, found in members.items():
        under = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in under if not any(q[:-1] == p for q in under if q)]
        saved = sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in under if p)
        ends = ",".join(map(str, sorted(i for i, last in found if last)))
        rows.add((min(found)[0], len(path), min(members[path[:-1]])[0] if path else None, len(found),
                  sum(bool(q) and q[:-1] == path for q in members), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def result(spark, conversations, **options):
    rows = [(i, turns, 7, "made up") for i, turns in conversations.items()]
    return sorted(prefix_trie(spark.createDataFrame(rows, SCHEMA), **options).select(COLUMNS).collect(), key=str)


def test_exit_nodes_match_a_search_of_all_beginnings():
    assert [two_fattest(a, b) for a, b in ((0, 1), (0, 7), (4, 7), (5, 7), (6, 7), (3, 9))] == [1, 4, 6, 6, 7, 8]
    rng = random.Random(1)
    trie, known = ZFastTrie(), {beginnings([])[0]}
    for i in range(2000):
        path = beginnings([rng.choice("ab") for _ in range(rng.randint(0, 14))])
        node = trie.exit_node(path)
        depth = max(d for d, key in enumerate(path) if key in known)
        assert node.path[depth] == path[depth] and node.start <= depth <= node.end
        trie.insert(path, [0] * len(path), 1, i)
        known |= set(path)
    assert {row[0] for row in trie.expanded()} == known


def test_trees_match_all_beginnings(spark):
    rng = random.Random(2)
    # Made-up turns from a small stock, so that conversations share beginnings and some are equal.
    stock = [("user", "a b c"), ("user", "a  b"), ("assistant", "a b c"), (None, None), ("", ""), ("use", "ra b c")]
    conversations = {i: [rng.choice(stock[:3] if d < 3 else stock) for d in range(rng.randint(0, 7))] for i in range(300)}
    conversations |= {5000: None, -3: [("user", "a b c")], 9000: [("user", "a b c")] * 200, 9001: [("user", "a b c")] * 170}
    want = sorted(expected(conversations), key=str)
    assert result(spark, conversations) == want
    assert result(spark, conversations, turns_per_task=100) == want


def test_small_tables(spark):
    assert result(spark, {}) == []
    assert result(spark, {4: []}) == sorted(expected({4: []}))
