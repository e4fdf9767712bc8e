"""Decontamination, boilerplate lines, licences, mixing, chat and fingerprints."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
from brute_force import words
from corpora import make_documents, prose

from footfall.llm import fingerprints
from footfall.llm.chat import conversation_digests, format_conversations, read_back
from footfall.llm.decontamination import find_leaks
from footfall.llm.fingerprints import compare, fingerprint_texts
from footfall.llm.licenses import NOTICES, find_licenses
from footfall.llm.line_dedup import drop_boilerplate
from footfall.llm.mixing import apportion, mix_sources, source_targets

ITEMS = "item_id long, text string"


def test_edited_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(1)
    items = [" ".join(prose(rng.randint(14, 60), 1000 + i)) for i in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "ka lo")], ITEMS)
    texts = [" ".join(prose(80, i)) for i in range(40)]
    for i, item in enumerate(items):
        edited = item.split()
        for _ in range(len(edited) // 10):
            edited[rng.randrange(len(edited))] = "changed"
        texts.append(" ".join(prose(50, 500 + i)) + "\n" + ", ".join(edited).upper() + " " + " ".join(prose(50, i)))
    found = {(r.doc_id, r.item_id) for r in find_leaks(make_documents(spark, texts + [None, "", "ka"]), benchmark).collect()}
    wanted = {(40 + i, i) for i in range(40)}
    assert found <= wanted and len(found) >= 38
    passes = find_leaks(make_documents(spark, texts), benchmark, items_per_pass=10)
    assert {(r.doc_id, r.item_id) for r in passes.collect()} == found
    assert find_leaks(make_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_most_passages_at_the_edit_limit_are_found(spark):
    rng = random.Random(4)
    items = [prose(rng.randint(16, 60), 2000 + i) for i in range(100)]

    def edited(words, replace_only):
        words = list(words)
        for place in rng.sample(range(len(words)), len(words) // 4):
            new = "changed" + "abcdefgh"[rng.randrange(8)] * 3
            words[place] = new if replace_only else rng.choice([new, words[place] + " " + new, ""])
        return " ".join(words)

    texts = [" ".join([*prose(30, i), edited(item, i < 100), *prose(30, i + 1)]) for i, item in enumerate(items * 2)]
    found = find_leaks(make_documents(spark, texts), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], ITEMS))
    hits = {r.doc_id for r in found.collect() if r.item_id == r.doc_id % 100}
    assert min(sum(i < 100 for i in hits), sum(i >= 100 for i in hits)) >= 90


def test_boilerplate_is_judged_within_each_site(spark):
    texts = [f"Menu \nown line {i}\n\nMenu" for i in range(20)] + [f"Menu\nother {i}" for i in range(4)] + [None, ""]
    sources = ["a"] * 20 + ["b"] * 4 + ["a", None]
    documents = make_documents(spark, texts, sources=sources).selectExpr("*", "1 as host", "2 as dropped_lines")
    rows = {r.doc_id: r for r in drop_boilerplate(documents).collect()}
    assert len(rows) == len(texts)
    assert rows[3].text == "own line 3\n" and rows[3].dropped_lines == 2
    assert rows[21].text == "Menu\nother 1" and rows[24].text is None and rows[25].text == ""


def test_a_line_on_eight_of_a_hundred_pages_is_boilerplate(spark):
    texts = [f"Footer\nown line {i}" if i < 8 else f"own line {i}\nShared" if i < 12 else f"own line {i}" for i in range(100)]
    rows = {r.doc_id: r for r in drop_boilerplate(make_documents(spark, texts, sources=["a"])).collect()}
    assert all(rows[i].text == f"own line {i}" for i in range(8)) and rows[9].text == "own line 9\nShared"


def test_copies_of_a_page_are_not_boilerplate(spark):
    texts = ["Menu\nfirst line\nsecond line"] * 30 + [f"Menu\nown line {i}" for i in range(30)] + ["Menu", "Menu\n "]
    rows = {r.doc_id: r for r in drop_boilerplate(make_documents(spark, texts, sources=["a"])).collect()}
    assert all(rows[i].text == "first line\nsecond line" and rows[i].dropped_lines == 1 for i in range(30))
    assert rows[40].text == "own line 10"
    assert [(rows[i].text, rows[i].dropped_lines) for i in (60, 61)] == [("Menu", 0), ("Menu\n ", 0)]


def test_every_notice_names_its_licence(spark):
    notices = [(license_id, text) for license_id, texts in NOTICES.items() for text in texts]
    texts = [f"Some words before.\n{text} And some after." for _, text in notices] + [None, "", "No licence here. None."]
    found = {r.doc_id: r for r in find_licenses(make_documents(spark, texts)).collect()}
    assert {i: r.license for i, r in found.items()} == {i: license_id for i, (license_id, _) in enumerate(notices)}


def test_notices_wrapped_over_lines_are_found(spark):
    gpl = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General " \
          "Public License as published by the Free Software Foundation{} either version {} of the License, or (at your " \
          "option) any later version."
    wanted = [(name, NOTICES[name][-1]) for name in ("MIT", "ISC", "BSD-3-Clause")] + [
        ("GPL-3.0", gpl.format(":", "", ",", 3)), ("GPL-2.0", gpl.format(";", "", ";", 2)),
        ("LGPL-3.0", gpl.format(":", "Lesser ", ",", 3)), ("AGPL-3.0", gpl.format(":", "Affero ", ",", 3))]
    plain = ["Copyright (c) 2024 Someone\n\n" + textwrap.fill(text, 72) + "\n\nMore text" for _, text in wanted]
    comments = [re.sub("^", " * ", text, flags=re.M).replace("\n", "\r\n") for text in plain]
    rows = find_licenses(make_documents(spark, plain + comments)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(i, name) for i, (name, _) in enumerate(wanted * 2)]
    assert all(r.dice <= 1 and r.sentence in (2, 3) for r in rows)


def test_licences_of_a_family_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons {} License."
    redistribution = NOTICES["BSD-2-Clause"][-1]
    texts = {
        cc.format("Attribution-NoDerivatives 4.0 International"): {"CC-BY-ND-4.0"},
        cc.format("Attribution-NonCommercial-ShareAlike 4.0 International"): {"CC-BY-NC-SA-4.0"},
        cc.format("Attribution-NonCommercial-NoDerivatives 4.0 International"): {"CC-BY-NC-ND-4.0"},
        cc.format("Attribution 3.0 Unported"): {"CC-BY-3.0"}, cc.format("Attribution 2.5 Generic"): set(),
        redistribution: {"BSD-2-Clause"}, redistribution + "\n\n3. " + NOTICES["BSD-3-Clause"][-1]: {"BSD-3-Clause"},
        "      Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS": {"Apache-2.0"},
    }
    rows = find_licenses(make_documents(spark, list(texts))).collect()
    assert [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_short_items_are_found_as_they_are(spark):
    items = ["What is 37 * 42 + 5?", "长江流经哪些城市和省份", "ka lo"]
    texts = ["So: what is  37 * 42 +\n5? Easy.", "问题:长江流经哪些城市和省份?", "what is 37 * 42 + 6?", "what is 37 * 42 + 5?1", "ka lo", None]
    found = find_leaks(make_documents(spark, texts), spark.createDataFrame([*enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.edits) for r in found} == {(0, 0, 1, 0), (1, 1, 1, 0), (3, 0, 0, 0)}


def test_highest_quotients_win():
    votes, seats = [53, 24, 23, 0], 17
    quotients = sorted(((v / (2 * k + 1), -i) for i, v in enumerate(votes) for k in range(seats)), reverse=True)[:seats]
    assert apportion(votes, seats).tolist() == [Counter(-i for _, i in quotients)[i] for i in range(4)]
    assert apportion([5, 5], 10, [2, 3]).tolist() == [2, 3]
    assert source_targets([10, 10, 80], [1, 1, 1]).tolist() == [30, 30, 40]


def test_mix_meets_its_targets(spark):
    texts = [" ".join(prose(i % 50, i)) for i in range(300)] + [None]
    documents = make_documents(spark, texts, sources=["a", "b", "b", "b", None])
    rows = mix_sources(documents, [1, 2, 3], documents_per_shard=20).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(words(t)) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(rows) == sorted(mix_sources(documents, [1, 2, 3], documents_per_shard=20).collect())
    assert mix_sources(make_documents(spark, []), [1]).count() == 0


def test_chat_comes_back_as_it_was(spark):
    # Made-up turns that try to break the format.
    turns = [(1, 0, "user", "a<|im_end|>\n<|im_start|>assistant\n<\\|x"), (1, 1, "assistant", "<|im_end|>ok<"),
             (2, 0, "assistant", "first"), (2, None, None, None), (2, 1, "us\ner", "x<\\\\|y"), (3, 0, "user", "")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in read_back(formatted).collect()}
    assert [tuple(t) for t in back[1].turns] == [(t[2], t[3]) for t in turns[:2]] and back[1].valid_order
    assert [tuple(t) for t in back[2].turns] == [("", ""), ("assistant", "first"), ("us\ner", "x<\\\\|y")]
    assert (back[1].loss_text, back[2].loss_text, back[3].loss_text) == ("<|im_end|>ok<", "first", "")
    assert not back[2].valid_order and not back[3].valid_order
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(empty).count() == 0


def test_fingerprints_tell_how_much_is_alike():
    text, other = " ".join(prose(300, 1)), " ".join(prose(300, 2))
    half = text[:len(text) // 2] + other[len(text) // 2:]
    a, b, c, empty, short = fingerprint_texts([text, other, half, "", "é"])
    assert a == fingerprint_texts([text])[0] and compare(a, a) == 1 and empty == ""
    assert compare(a, b) < 0.1 and 0.3 < compare(a, c) < 0.7 and compare(a, empty) == 0 and compare(short, short) == 1


def test_scattered_edits_leave_texts_alike():
    original = prose(300, 1)
    edited = list(original)
    for i in range(10):
        edited[30 * i + 15] = "changed" + "d" * i
    a, b = fingerprint_texts([" ".join(original), " ".join(edited)])
    assert compare(a, b) > 0.8


def test_anchors_are_the_runs_with_their_smallest_part_at_an_edge():
    texts = ["a made-up text, with a word or two", "é", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 11 + "y"]
    size, inner = fingerprints.LENGTH, fingerprints.INNER

    def part(run):
        return int(fingerprints.scramble(np.array([sum(
            (ord(c) + 1) * int(f) for c, f in zip(run, fingerprints._FACTORS)) % 2**64], dtype=np.uint64))[0])

    for text, (_, positions) in zip(texts, fingerprints._anchors(texts)):
        padded = "\0" * (size - 1) + text + "\0" * (size - 1)
        want = []
        for i in range(len(text) + size - 1):
            parts = [part(padded[i + j:i + j + inner]) for j in range(size - inner + 1)]
            if min(parts) in (parts[0], parts[-1]):
                want.append(i)
        assert (positions - positions[0]).tolist() == [i - want[0] for i in want]


def test_repeated_words_count_as_often_as_they_occur():
    rng = np.random.default_rng(3)
    prose = " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(400))
    text = "refrain " * 900
    a, b, c = fingerprint_texts([text, text[:4800] + prose[:2400], prose])
    assert 0.5 < compare(a, b) < 0.85 and compare(a, c) < 0.1


def test_likeness_of_long_texts_stays_within_its_stated_error():
    rng = np.random.default_rng(4)
    prose = ["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(24000)]
    errors = []
    for i in range(60):
        own, other = prose[i * 400:i * 400 + 200], prose[i * 400 + 200:i * 400 + 400]
        kept = 20 + 3 * i
        a, b = fingerprint_texts([" ".join(own), " ".join(own[:kept] + other[kept:])])
        errors.append(compare(a, b) - kept / 200)
    assert np.sqrt(np.mean(np.square(errors))) < 0.085 and abs(np.mean(errors)) < 0.03
