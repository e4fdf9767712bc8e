import random

from brute_force import components, shingle_set
from corpora import make_documents, prose

from footfall.llm import ngram_join
from footfall.llm.ngram_join import near_duplicates


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def expected(texts):
    found = components(dict(enumerate(texts)))
    return {i: (len(shingle_set(t)), found[i]) for i, t in enumerate(texts)}


def edited(words, edits, seed):
    rng = random.Random(seed)
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_of_near_copies_match_all_pairs(spark):
    texts = [" ".join(prose(60, seed)) for seed in range(30)]
    for group in range(3):
        original = prose(80, 100 + group)
        texts += [edited(original, n % 9, n) for n in range(60)]
    texts += texts[:5] + [texts[40]] * 20
    random.Random(3).shuffle(texts)
    assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)


def test_shared_passage_does_not_link(spark):
    passage = prose(30, 1)
    texts = [" ".join(passage + prose(40, seed)) for seed in range(2, 40)]
    assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)


def test_comparisons_grow_with_the_group_not_with_its_square(spark, monkeypatch):
    compared = []
    verified = ngram_join.verified

    def counting(pairs, *others):
        compared[-1] += pairs.count()
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "verified", counting)
    original = prose(200, 1)
    for size in (150, 600):
        compared.append(0)
        texts = [edited(original, n % 9, n) for n in range(size)]
        assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)
    assert compared[1] < 6 * compared[0]


def test_comparisons_stay_few_without_a_central_document(spark, monkeypatch):
    compared = []
    verified = ngram_join.verified

    def counting(pairs, *others):
        compared[-1] += pairs.count()
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "verified", counting)
    original = prose(150, 1)
    for size in (200, 800):
        compared.append(0)
        texts = [edited(original, 2 + n % 4, n) for n in range(size)]
        assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)
    assert compared[1] < 6 * compared[0]


def test_odd_texts(spark):
    long_text = " ".join(prose(30000, 5))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "a b c d", "a b c d e", "a b c d e",
             "É a b c d", "é a b c d", long_text, long_text + " more", "x " * 500, "x " * 400]
    assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)


def test_threshold_is_exact(spark):
    # 12 shingles each; the second has 9 of them (exactly 3 / 4), the third 8, the fourth 9 and one of its own.
    base = [f"w{i}" for i in range(16)]
    texts = [" ".join(base), " ".join(base[:13]), " ".join(["z"] * 10 + base[4:]), " ".join(base[:13] + ["z"])]
    assert result(near_duplicates(make_documents(spark, texts))) == expected(texts)


def test_empty_table_and_clashing_columns(spark):
    assert near_duplicates(make_documents(spark, [])).count() == 0
    documents = make_documents(spark, [" ".join(prose(20, 1))] * 3).selectExpr(
        "*", "1 as node", "2 as shingle", "3 as component_id", "4 as set_key")
    assert result(near_duplicates(documents)) == {0: (16, 0), 1: (16, 0), 2: (16, 0)}
