"""Phrase mining, fingerprints and hard negatives against plain Python versions, on rows made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.collocations import collocations, prefix_groups
from larder.llm.fingerprints import PARTS, add_fingerprints, build_lexicon, likeness
from larder.llm.hard_negatives import hilbert_keys, mine_hard_negatives

CLASHING = ("code", "word", "n", "w1", "a", "rank", "phrase", "page", "id", "score", "place", "fingerprint")


def prose(r: random.Random, words: list[str], n: int) -> str:
    """Invented text in which some words follow each other more often than others."""
    out = []
    while len(out) < n:
        k = int(r.paretovariate(0.8)) % len(words)
        out += words[k:k + r.choice([1, 1, 2, 3])]
    return "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in out)


def made_up() -> list[tuple]:
    r = random.Random(3)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 6))) for _ in range(400)]
    rows = [(k, prose(r, words, r.randint(0, 400)), r.choice(["en", "de", None, "und"])) for k in range(120)]
    again = "Of the same of the same. " * 60
    return [*rows, rows[5], (500, None, "en"), (501, "", "de"), (502, " \t\n.", None), (None, again, "en"), (503, "en de en de " * 15, "fr"),
            (504, " x  y " * 12, "fr"), (505, "w" * 100_000 + " end", "fr")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up(), "doc_id long, text string, lang string").withColumns({c: F.lit("x") for c in CLASHING})


def expected_phrases(rows: list[tuple], top: int) -> list[tuple]:
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= 10 and len(p) > 1}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        ranked = sorted((-min(cuts)[0], -a, " ".join(p).encode(), count[p[:min(cuts)[1]]], count[p[min(cuts)[1]:]])
                        for p, a in often.items() if p not in inside
                        for cuts in [[(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]])
        found += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(ranked[:top])]
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases(documents, top):
    assert sorted(map(tuple, collocations(documents, top=top).collect())) == expected_phrases(made_up(), top)


def test_prefix_groups_keep_to_the_budget():
    totals = {0: 5, 1: 5, 2: 35, 7: 4, 8: 7}
    first, parts, groups = prefix_groups(totals, 10)
    assert (first[0], first[1], first[2], parts[2]) == (0, 0, 1, 4)
    assert first[7] == 5 and first[8] == 6 and groups == 7


def test_fingerprints(documents):
    found = add_fingerprints(documents, build_lexicon(documents), keep=["doc_id", "text"]).withColumn("new", F.col("fingerprint")).collect()
    assert len(found) == len(made_up())
    assert {len(r["fingerprint"]) for r in found} == {4 * PARTS}
    assert all((set(r["fingerprint"]) == {"0"}) == (not re.search(r"[^\W_]", r["text"] or "")) for r in found)
    same = collections.defaultdict(set)
    for r in found:
        same[r["text"]].add(r["fingerprint"])
    assert all(len(v) == 1 for v in same.values())


def test_fingerprints_tell_edited_texts_from_others(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    texts = [" ".join(r.choices(words, k=n)) for n in [12, 40, 200, 1500] * 30]
    rows = [(k, t, t[:len(t) * 4 // 5] + u[len(t) * 4 // 5:len(t)], u) for k, (t, u) in enumerate(zip(texts, texts[1:]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    found = add_fingerprints(documents, build_lexicon(documents), {c: f"of_{c}" for c in ("text", "edited", "other")})
    near = found.select(likeness(found["of_text"], found["of_edited"]).alias("edited"), likeness(found["of_text"], found["of_other"]).alias("other"))
    got = near.toPandas()
    assert (got["edited"] > got["other"]).mean() > 0.97 and got["edited"].mean() > 0.4 and got["other"].mean() < 0.1


def made_up_vectors() -> list[tuple]:
    r = np.random.default_rng(4)
    middle = r.integers(-60, 60, (6, 5))
    rows = [(k, int(r.integers(3)), (middle[r.integers(6)] + r.integers(-25, 25, 5)).tolist()) for k in range(700)]
    rows += [(k, k % 3, [40, -40, 10, 0, 5]) for k in range(700, 760)]  # ties
    return [*rows, (800, None, [1] * 5), (801, 1, None), (802, 1, [1, None, 1, 1, 1]), (803, 2, [50, 50]), (804, 2, []), (810, 7, [1 << 40] * 5),
            (820, 9, [9, 9, 9, 9, 9]), (None, 1, [1, 1, 1, 1, 1])]


def expected_negatives(rows: list[tuple]) -> list[tuple]:
    rows = [(k, y, [*v, *[0] * (5 - len(v))]) for k, y, v in rows
            if None not in (k, y, v) and all(x is not None and abs(x) <= 1 << 26 for x in v)]
    found = []
    for a, label, v in rows:
        if a % 20 == 0:
            near = sorted((-int(np.dot(v, w)), k, y) for k, y, w in rows if k != a)
            for s, p, _ in [x for x in near if x[2] == label][:5]:
                fit = [x for x in near if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
                found += [(a, p, i + 1, k, -s, -t) for i, (t, k, _) in enumerate(fit)]
    return sorted(found)


def test_hard_negatives(spark):
    vectors = spark.createDataFrame(made_up_vectors(), "vec_id long, label int, vector array<long>").withColumns({c: F.lit("x") for c in CLASHING})
    got = mine_hard_negatives(vectors, vectors["vec_id"] % 20 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(made_up_vectors())


def test_curve_visits_neighbours_in_turn():
    side = 16
    cells = np.array([(x, y) for x in range(side) for y in range(side)])
    order = sorted(range(len(cells)), key=lambda k, keys=hilbert_keys(cells): keys[k].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert collocations(none).count() == 0
    assert add_fingerprints(none, build_lexicon(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert mine_hard_negatives(vectors, vectors["vec_id"] % 20 == 0).count() == 0
