"""Token-similarity joins: golden values and the pruned joins against brute force."""

import math
import random

import pytest

from conftest import rows_of

from footfall.operators import similarity

NAMES = "name_id bigint, name string"
# Characters a trim removes: U+0000 to U+0020.
TRIM = "".join(map(chr, range(33)))


def _names(spark, rows):
    return spark.createDataFrame(rows, NAMES)


def test_golden_distances(spark):
    names = _names(spark, [(1, "AAE HOLDING"), (2, "AAE TECHNOLOGY INTERNATIONAL"), (3, "AGRIPA HOLDING")])
    weights = {r.token: round(r.weight, 6) for r in similarity.token_weights(names).collect()}
    assert weights["AAE"] == weights["HOLDING"] == 0.590616 and weights["AGRIPA"] == 1.0

    def got(df):
        return {(r.left_id, r.right_id): round(r.distance, 6) for r in df.collect()}

    assert got(similarity.jaccard_join(names, max_distance=0.9)) == {(1, 2): 0.75, (1, 3): 0.666667}
    assert got(similarity.dice_join(names, max_distance=0.9)) == {(1, 2): 0.6, (1, 3): 0.5}
    assert got(similarity.weighted_dice_join(names, max_distance=0.9)) == {(1, 2): 0.686829, (1, 3): 0.573847}
    overlap = {(r.left_id, r.right_id): (r.shared, r.i) for r in similarity.token_overlap(names).collect()}
    assert overlap == {(1, 2): (["AAE"], 1), (1, 3): (["HOLDING"], 1)}


def test_repeated_tokens(spark):
    names = _names(spark, [(1, "a a"), (2, "a a"), (3, "  "), (4, None), (5, "b  c "), (6, "b  c")])
    jac = {(r.left_id, r.right_id): round(r.distance, 6) for r in similarity.jaccard_join(names, max_distance=0.7).collect()}
    assert jac[(1, 2)] == 0.666667 and (5, 6) in jac and jac[(5, 6)] == 0.0
    dice = {(r.left_id, r.right_id): r.distance for r in similarity.dice_join(names, max_distance=0.5).collect()}
    assert dice[(1, 2)] == 0.5
    distinct = {(r.left_id, r.right_id): r.distance
                for r in similarity.jaccard_join(names, max_distance=0.1, distinct=True).collect()}
    assert distinct == {(1, 2): 0.0, (5, 6): 0.0}


def _tokens(text):
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _brute(rows, kind, max_distance, distinct=False):
    toks = {i: _tokens(t) for i, t in rows if t is not None}
    freq = {}
    for ts in toks.values():
        for tok in ts:
            freq[tok.strip(TRIM)] = freq.get(tok.strip(TRIM), 0) + 1

    def weight(tok):
        return 1.0 / (math.log(freq[tok.strip(TRIM)]) + 1.0)

    out = {}
    ids = sorted(toks)
    for a in ids:
        for b in ids:
            if a >= b:
                continue
            shared = set(toks[a]) & set(toks[b])
            if not shared:
                continue
            i = len(shared)
            if kind == "weighted":
                wa, wb = (sum(map(weight, set(toks[i]) if distinct else toks[i])) for i in (a, b))
                d = 1 - 2 * sum(map(weight, shared)) / (wa + wb)
            else:
                s, t = (len(set(toks[a])), len(set(toks[b]))) if distinct else (len(toks[a]), len(toks[b]))
                d = 1 - i / (s + t - i) if kind == "jaccard" else 1 - 2 * i / (s + t)
            if d <= max_distance + 1e-12:
                out[(a, b)] = round(d, 6)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_pruned_joins_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up names over a tiny vocabulary, so nearly every token is shared.
    vocab = ["CO", "LTD", "STEEL", "HOLDING", "METAL", "A", "B", "C", "D", "E", "F", "G", ""]
    rows = [(i, " ".join(rng.choice(vocab) for _ in range(rng.randint(1, 6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "STEEL  CO ")]
    names = _names(spark, rows)
    for max_distance in (0.2, 0.4, 0.6):
        for kind, fn in (("jaccard", similarity.jaccard_join), ("dice", similarity.dice_join),
                         ("weighted", similarity.weighted_dice_join)):
            got = {(r.left_id, r.right_id): round(r.distance, 6) for r in fn(names, max_distance=max_distance).collect()}
            want = _brute(rows, kind, max_distance)
            assert got.keys() == want.keys(), (kind, max_distance)
            assert all(abs(got[k] - want[k]) < 1e-6 for k in got)
        for kind, fn in (("jaccard", similarity.jaccard_join), ("weighted", similarity.weighted_dice_join)):
            got = {(r.left_id, r.right_id) for r in fn(names, max_distance=max_distance, distinct=True).collect()}
            assert got == set(_brute(rows, kind, max_distance, distinct=True))


def test_left_right_join_and_best_match(spark):
    left = _names(spark, [(1, "AAE STEEL CO"), (2, "ZED METAL")])
    right = _names(spark, [(10, "AAE STEEL CO"), (11, "AAE STEEL"), (12, "AAE STEEL CO")])
    pairs = similarity.weighted_dice_join(left, right, max_distance=0.3)
    best = [tuple(r) for r in similarity.best_matches(pairs, "signup_id", "registry_id").collect()]
    assert best == [(1, 10, 0.0)]


def test_hot_tokens_spread_without_changing_results(spark):
    rng = random.Random(5)
    # Made-up names where one token is in every name, so it is hot even at
    # this size once the hot-key limit is set low.
    rows = [(i, "STEEL " + " ".join(rng.choice("ABCDEFG") for _ in range(rng.randint(0, 3)))) for i in range(80)]
    names = _names(spark, rows)
    for fn in (similarity.token_overlap, lambda n, **k: similarity.jaccard_join(n, max_distance=0.5, **k),
               lambda n, **k: similarity.weighted_dice_join(n, max_distance=0.5, **k)):
        assert rows_of(fn(names, hot_rows=3).collect()) == rows_of(fn(names).collect())


def test_hot_keys_are_bounded(spark):
    from footfall.operators.skew import hot_keys
    df = spark.range(5000).selectExpr("CAST(id % 7 AS string) AS k", "id")
    assert hot_keys(df, df, "k", max_rows=1).count() == 7
    assert hot_keys(df, df, "k", max_rows=10000).count() == 0


def test_hot_keys_are_cut_on_both_sides(spark):
    from footfall.operators.skew import hot_key_join, hot_keys
    even = spark.range(2000).selectExpr("CAST(id % 10 AS string) AS k", "id AS a")
    heavy = spark.range(3000).selectExpr("IF(id < 2900, 'x', CAST(id % 10 AS string)) AS k", "id AS b")
    few = even.limit(50).selectExpr("IF(a < 3, 'x', k) AS k", "a")
    for left, right in ((even, even.withColumnRenamed("a", "b")), (few, heavy)):
        rows = {r.k: (r._left_parts, r._right_parts) for r in hot_keys(left, right, "k", 50).collect()}
        sizes = [dict(side.groupBy("k").count().collect()) for side in (left, right)]
        assert all(sizes[side][k] / parts[side] <= 50 for k, parts in rows.items() for side in (0, 1))
        assert set(rows) == {k for k in sizes[0].keys() & sizes[1].keys() if max(s[k] for s in sizes) > 50}
        assert rows_of(hot_key_join(left, right, "k", 50).collect()) == rows_of(left.join(right, "k").collect())


def test_distance_of_exactly_the_threshold_counts(spark):
    names = spark.createDataFrame([(1, "a b c d e f g h i"), (2, "a b c d e f g j")], "name_id long, name string")
    assert similarity.jaccard_join(names, distinct=True).count() == 1
    pair = spark.createDataFrame([(1, "a b c d e f g x y z"), (2, "a b c d e f g u v w")], "name_id long, name string")
    assert [round(r.distance, 9) for r in similarity.dice_join(pair).collect()] == [0.3]
    equal = spark.createDataFrame([(t, 1, 1.0) for t in "abcdefgxyzuvw"], "token string, freq long, weight double")
    assert similarity.weighted_dice_join(pair, weights=equal).count() == 1


def test_records_with_many_tokens_keep_their_pairs(spark):
    rng = random.Random(3)
    # Made-up records of 1 to 12 tokens, each token with a weight of its own.
    records = {i: rng.sample(range(14), rng.randint(1, 12)) for i in range(50)}
    rows = [(i, str(t), t + 1, sum(t + 1 for t in tokens), t) for i, tokens in records.items() for t in tokens]
    items = spark.createDataFrame(rows, "id long, token string, w long, size long, rarity long")

    def close(df):
        return {(r.left_id, r.right_id, r.wi, r.i) for r in df.collect() if 2 * r.wi >= r.left_size + r.right_size - r.wi}

    want = set()
    for a in records:
        for b in records:
            shared = set(records[a]) & set(records[b])
            weigh = lambda tokens: sum(t + 1 for t in tokens)
            if a < b and shared and 2 * weigh(shared) >= weigh(set(records[a]) | set(records[b])):
                want.add((a, b, weigh(shared), len(shared)))
    for carried in (0, 6, 12):
        assert close(similarity.prefix_filter_pairs(items, None, 0.5, carried_tokens=carried)) == want
