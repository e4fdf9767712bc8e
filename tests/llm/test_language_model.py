import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from brute_force import words
from corpora import make_documents, prose

from footfall.llm import language_model
from footfall.llm.language_model import score, train
from footfall.llm.words import scramble, unscramble


def tokens(text):
    return [w.lower() for w in words(text)] + [None]


def discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in (1, 2, 3, 4)):
        return 0.5, 1.0, 1.5
    y = n[1] / (n[1] + 2 * n[2])
    return tuple(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3))


def reference(training):
    """The model's probability of a word after another, straight from its definition."""
    single, pairs = Counter(), Counter()
    for text in training:
        found = tokens(text)
        single.update(found)
        pairs.update(zip([None, *found], found))
    before, after = defaultdict(set), defaultdict(set)
    for a, b in pairs:
        before[b].add(a)
        after[a].add(b)
    d, e = discounts(pairs.values()), discounts([len(s) for s in before.values()])
    take = lambda table, c: table[min(c, 3) - 1] if c else 0
    even = sum(take(e, len(s)) for s in before.values()) / len(pairs) / (len(single) + 1)

    def alone(w):
        return (len(before[w]) - take(e, len(before[w]))) / len(pairs) + even if w in before else even

    def probability(a, w):
        if a not in single:
            return alone(w)
        freed = sum(take(d, pairs[a, b]) for b in after[a])
        return (pairs[a, w] - take(d, pairs[a, w]) + freed * alone(w)) / single[a]

    return single, probability


@pytest.mark.parametrize("buffered", [50, 4_000_000])
def test_scores_match_the_definition(spark, monkeypatch, buffered):
    monkeypatch.setattr(language_model, "BUFFERED", buffered)
    training = [" ".join(prose(60, seed)) for seed in range(60)] + [None, "", "Ka lo", "x " * 3000]
    texts = [*training[:3], None, " ", "never seen words", "KA lo never ka lo", "mi " * 4000, " ".join(prose(50, 900))]
    model = train(make_documents(spark, training).repartition(9))
    found = {r.doc_id: r for r in score(make_documents(spark, texts), model).collect()}
    single, probability = reference(training)
    assert math.isclose(sum(probability("ka", w) for w in [*single, "new"]), 1)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in single for w in own))
        assert math.isclose(found[i].base_score, sum(math.log10((single[w] + 1) / (single.total() + len(single) + 1)) for w in own))
        assert math.isclose(found[i].score, sum(math.log10(probability(a, w)) for a, w in zip([None, *own], own)))


def test_empty_tables(spark):
    model = train(make_documents(spark, []))
    assert [tuple(r)[1:] for r in score(make_documents(spark, ["a b"]), model).collect()] == [(3, 0, 0.0, 0.0)]
    assert score(make_documents(spark, []), model).count() == 0


def test_scramble_can_be_undone():
    values = np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64)
    assert (unscramble(scramble(values)) == values).all()
