"""Small tables of documents with made-up text."""

import random

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, texts, langs=None, sources=None):
    """A documents table; a list of languages or sources repeats over the texts."""
    pick = lambda values, i: values[i % len(values)] if values else None
    rows = [(i, t, pick(langs, i), pick(sources, i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS)


def prose(n, seed, syllables=("ka", "lo", "mi", "ter", "von", "sha", "ri", "pel", "dus", "ne")):
    """``n`` words in random order, out of 400 that the syllables make."""
    rng = random.Random("".join(syllables))
    vocabulary = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    local = random.Random(seed)
    return [local.choice(vocabulary) for _ in range(n)]
