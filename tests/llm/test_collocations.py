"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

import collections
import random
import re

import pytest

pytest.importorskip("tidepool.llm")

from tidepool.llm import collocations

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plainly(rows, least, longest, top):
    """Every phrase counted in one dictionary."""
    f, total, result = collections.Counter(), collections.Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    covered = {(lang, *words[i:j]) for (lang, *words), a in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if j - i < len(words) and 100 * a >= 80 * f[(lang, *words[i:j])]}
    for (lang, *words), a in found.items():
        if (lang, *words) not in covered:
            score, _, l, r = min((2_000_000 * a // (f[(lang, *words[:k])] + f[(lang, *words[k:])]), k, f[(lang, *words[:k])], f[(lang, *words[k:])])
                                 for k in range(1, len(words)))
            result.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks = collections.Counter()
    for lang, score, a, phrase, l, r in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score


def some_rows():
    rng = random.Random(5)
    words = ["New", "new", "york", "é", "Ü", "the", "of", "🙂", "a-b"] + [f"w{i}" for i in range(40)]
    fixed = ["new york city hall", "of the", "once upon a time", "w1 w2 w3"]
    text = lambda: "".join(rng.choice([*fixed, rng.choice(words), rng.choice(words)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                           for _ in range(rng.randint(0, 60)))
    rows = [(i, text(), rng.choice(["en", "de", None]), "clash", 1) for i in range(300)]
    return rows + [rows[0]] * 40 + [(None, "of the " * 500, "en", "", 0), (7, None, "fr", "", 0), (8, "", None, "", 0), (9, " ,\n", "fr", "", 0)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((12, 1000), (4, 5)):
        found = [tuple(row) for row in collocations.mine_collocations(docs, least, 4, top).collect()]
        assert len(found) > 10 and sorted(found) == sorted(plainly(rows, least, 4, top))
    # Nearly all bits are shared by several phrases here; counts stay exact.
    monkeypatch.setattr(collocations, "TABLE_BITS", 1 << 19)
    monkeypatch.setattr(collocations, "SAMPLED", 50)
    found = [tuple(row) for row in collocations.mine_collocations(docs, 4, 3, 1000).collect()]
    assert sorted(found) == sorted(plainly(rows, 4, 3, 1000))


def test_tables_without_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([(1, "one two")], "doc_id long, text string")).count() == 0
