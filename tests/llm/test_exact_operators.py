"""Operators with exact results, against plain Python versions on rows made up for the tests."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import decontaminate, licenses, near_duplicates, packing, quality_rules, repeats, token_counts

CLASHING = ("key", "id", "row", "label", "node", "band", "start", "length", "root", "offset")


def made_up_texts() -> list[str | None]:
    """Invented prose with shared passages, copies, edited copies, repeated words and odd texts."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    passages = [prose(80) for _ in range(4)]
    texts: list[str | None] = []
    for _ in range(80):
        text = prose(r.randint(0, 120))
        if r.random() < 0.5:
            text += r.choice(passages) + prose(r.randint(0, 60))
        if r.random() < 0.1:
            text = "ab cd " * r.randint(50, 200) + text
        texts.append(text)
    base = prose(200).split(" ")
    for k in range(25):
        texts.append(" ".join([*base[:7 * k], f"zz{k}", *base[7 * k + 1:]]))
    return [*texts, texts[3], texts[3], "", None, " \n\t ", "one two", "ONE  Two", texts[5][:500], "é" * 250,
            "Line one\nline two\nline one\n\n\nLine one # $", "All rights reserved. CC-BY 4.0 cc by",
            "GNU general public licence; General Public License, all rights\nreserved <b>"]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [*enumerate(TEXTS), (None, "a row without id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def normalised(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats(documents, empty):
    got = by_id(repeats.cut_repeats(documents))
    data = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(b[i:i + 400] for b in data for i in range(len(b) - 399))
    for k, b in enumerate(data):
        lost = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                lost[i:i + 400] = b"\1" * 400
        runs = [m.span() for m in re.finditer(b"\1+", lost)]
        assert [(r["start"], r["end"]) for r in got[k]["removed"]] == runs
        assert bytes(got[k]["kept"]) == bytes(x for x, gone in zip(b, lost) if not gone)
        assert (got[k]["n_bytes"], got[k]["n_removed"]) == (len(b), sum(lost))
    assert repeats.cut_repeats(empty).count() == 0


def test_repeats_of_over_50_words(spark):
    """Made-up texts that share 51 short words, 50 long ones, and a passage without spaces."""
    r = random.Random(9)
    word = lambda n: "".join(r.choice("abcdefghij") for _ in range(n))
    prose = lambda k, n=6: " ".join(word(n) for _ in range(k))
    short, long, run = prose(51, 2), prose(50, 12), "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(60))
    edge = prose(80)
    texts = [f"{prose(30)} {short}\n{prose(9)}", f"{short} {prose(70)}", f"{prose(3)} {long} {prose(60)}",
             f"{prose(8)} {long}", f"{prose(20)} x{run}y", f"{run} {prose(4)}", f"{prose(5)} {edge}", f"{edge[7:]} {prose(5)}",
             "ab cd " * 60, "", None, short[:-1]]
    words = [[m.span() for m in re.finditer(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", t or "")] for t in texts]
    windows = lambda k: [tuple(texts[k][a:b] for a, b in words[k][i:i + 51]) for i in range(len(words[k]) - 50)]
    seen = collections.Counter(w for k in range(len(texts)) for w in windows(k))
    got = by_id(repeats.cut_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                    characters=True, window=repeats.OVER_50_WORDS))
    for k, text in enumerate(texts):
        gone = set()
        for i, w in enumerate(windows(k)):
            gone |= set(range(words[k][i][0], words[k][i + 50][1])) if seen[w] > 1 else set()
        assert got[k]["kept"] == "".join(c for i, c in enumerate(text or "") if i not in gone)
    assert [r["n_removed"] > 0 for _, r in sorted(got.items())] == [k in (0, 1, 4, 5, 6, 7, 8) for k in range(len(texts))]


def linked_texts(texts: list[str | None], n: int = 5) -> tuple[list[set], list[int]]:
    """Every text's word shingles and the least text that links lead to, by comparing all pairs."""
    def shingles(text: str | None) -> set:
        words = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets, least, before = [shingles(t) for t in texts], list(range(len(texts))), None
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and 100 * len(a & b) >= 80 * len(a | b)]
    while least != before:
        before = list(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return sets, least


def test_near_duplicates_far_from_the_common_text(spark):
    """Edited copies of one text, and copies of those: similar to each other, not to the rest of the group."""
    r = random.Random(11)

    def edit(words: list[str], n: int) -> list[str]:
        words = list(words)
        for k in sorted(r.sample(range(len(words)), n), reverse=True):
            words[k:k + 1] = r.choice(([f"new{r.random()}"], [f"new{r.random()}"], [], [words[k], "more"]))
        return words

    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(90):
        words = edit(base, r.randint(0, 12))
        texts.append(" ".join(words))
        while r.random() < 0.5:
            words = edit(words, r.randint(1, 3))
            texts.append(" ".join(words))
    r.shuffle(texts)
    _, least = linked_texts(texts)
    got = by_id(near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [got[k]["component_id"] for k in range(len(texts))] == least


def test_near_duplicates(documents, empty):
    sets, least = linked_texts(TEXTS)
    got = by_id(near_duplicates.near_duplicates(documents))
    assert [(got[k]["n_shingles"], got[k]["component_id"], got[k]["kept"]) for k in range(len(TEXTS))] == [
        (len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, least))]
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == 1 + sum(c == k for k, c in enumerate(least))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_row_delivered_twice_stays_once(spark):
    """Made-up rows: whole repeats, with and without an id, and a copy under another id."""
    r = random.Random(4)
    a, b, c, d = (" ".join(f"w{r.random()}" for _ in range(90)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, b), (None, c), (None, c), (None, a), (4, d), (5, ""), (6, None)]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    for given in (documents, documents.where("doc_id IS NOT NULL")):
        once = corpus_pipeline.drop_near_copies(spark, given, "")
        whole = corpus_pipeline.drop_repeats(spark, once, "")
        wanted = {(1, a), (2, b), (None, c), (4, d), (5, ""), (6, None)} - ({(None, c)} if given is not documents else set())
        assert collections.Counter((x["doc_id"], x["text"]) for x in once.collect()) == collections.Counter(wanted)
        assert {(x["doc_id"], x["text"]) for x in whole.collect()} == {(i, t or "") for i, t in wanted}


def test_benchmark_text(spark, documents, empty):
    items = [(1, " ".join(TEXTS[2].split(" ")[3:40])), (2, "One, two!"), (10, " ".join(TEXTS[2].split(" ")[10:25])),
             (4, None), (5, "?"), (None, "line two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("key", F.lit(1))
    windows = decontaminate.benchmark_windows(benchmark)
    known = collections.defaultdict(set)
    for item, text in items:
        words = normalised(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            known[tuple(words[i:i + 10])].add(item)
    for max_set in (decontaminate.MAX_SET, 3):
        got = by_id(decontaminate.find_benchmark(documents, windows, max_set=max_set))
        for k, text in enumerate(TEXTS):
            words, hit, found = normalised(text), set(), set()
            for window, own in known.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= own
            assert got[k]["n_words"] == len(words)
            assert {i for run in got[k]["hits"] for i in range(run["start"], run["end"])} == hit
            assert got[k]["items"] == sorted(str(i) for i in found - {None})
        clean = decontaminate.drop_contaminated(documents, windows, max_set=max_set)
        assert clean.count() == sum(not r["hits"] for r in got.values()) and clean.columns == documents.columns
    assert decontaminate.find_benchmark(documents, windows.where("false")).where("size(hits) > 0").count() == 0
    assert decontaminate.find_benchmark(empty, windows).count() == 0


def test_quality_counts(documents, empty):
    model = quality_rules.QualityModel(np.zeros(1 << quality_rules.TERMS.bits, np.float32), 1.0, 1.0)
    got = by_id(quality_rules.apply_rules(documents, model))
    for k, text in enumerate(TEXTS):
        words = spaced(text)
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert tuple(got[k])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (got[k]["base_failed"], got[k]["kept"]) == (failed, not failed)
    assert quality_rules.apply_rules(empty, model).count() == 0


def test_packing(documents, empty):
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    long = documents.sparkSession.createDataFrame(
        [(-1, " ".join(t or "" for t in TEXTS)), (-2, "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|endoftext>")],
        "doc_id long, text string")
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL").union(long)
    pieces = packing.cut_pieces(texts, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2)
    rows = packing.pack(pieces, 3).collect()
    of = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        of[r["doc_id"]].append(r)
    for r in texts.collect():
        ids = reference.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        own = of[r["doc_id"]]
        assert (50256 in ids) == (r["doc_id"] == -2)
        assert b"".join(bytes(p["tokens"]) for p in own) == np.array(ids, "<u4").tobytes()
        assert [p["start"] for p in own] == list(np.cumsum([0] + [p["length"] for p in own])[:-1])
        assert len(own) == math.ceil(len(ids) / 1024) and all(p["length"] == 1024 for p in own[1:])
    places = collections.defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 1024 and all(sum(a) == b[0] for a, b in zip(own, own[1:]))
    assert packing.pack(packing.cut_pieces(empty, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2), 1).count() == 0


def test_packing_is_tight_and_bounded():
    lengths = np.random.default_rng(1).integers(1, 1025, 50_000).tolist()
    sequences = packing.OpenSequences(1024, 512)
    for n in lengths:
        sequences.place(n)
        assert sequences.open <= 512
    assert sequences.opened < 1.03 * sum(lengths) / 1024


def test_token_counts(spark, documents, empty):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def best(word: bytes) -> tuple[float, int]:
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            scores.append(max((scores[at][0] + pieces[word[at:end]], scores[at][1] + 1)
                              for at in range(end) if word[at:end] in pieces))
        return scores[-1]

    got = by_id(token_counts.count_tokens(documents, pieces))
    for k in (0, 1, 2, len(TEXTS) - 9, len(TEXTS) - 8, *range(len(TEXTS) - 6, len(TEXTS))):
        words = re.findall(r" ?[^ \t-\r]+|[ \t-\r]+?(?= [^ \t-\r])|[ \t-\r]+", TEXTS[k] or "")
        parts = [*map(str.encode, words)]
        score = sum(best(p)[0] for p in parts)
        assert got[k]["log_probability"] == pytest.approx(score)
        assert got[k]["n_tokens"] == sum(best(p)[1] for p in parts)
    long = ["-" * 128, "x " + "=" * 65, "一二三四五六七八九十" * 20, " " * 150 + "a", "https://example.org/" + "path/to/" * 12,
            "a" * 64, "b" * 65]
    rows = by_id(token_counts.count_tokens(spark.createDataFrame([*enumerate(long)], "doc_id long, text string"), pieces))
    for k, text in enumerate(long):
        parts = [best(w.encode()) for w in re.findall(r" ?[^ \t-\r]+|[ \t-\r]+?(?= [^ \t-\r])|[ \t-\r]+", text)]
        assert rows[k]["log_probability"] == pytest.approx(sum(p[0] for p in parts))
        assert (rows[k]["n_pretokens"], rows[k]["n_tokens"]) == (len(parts), sum(p[1] for p in parts))
    assert got[len(TEXTS) - 9]["n_tokens"] is not None and token_counts.count_tokens(empty, pieces).count() == 0


def test_license_phrases_and_texts(spark, documents, empty):
    got = by_id(licenses.scan_licenses(documents))
    for k, text in enumerate(TEXTS):
        words = normalised(text)
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert got[k]["n_words"] == len(words) and [(p["word"], p["label"]) for p in got[k]["phrases"]] == places
    body = licenses.TEMPLATES[1][1].split(" ")
    quotes = ["x " + " ".join(body), " ".join([*body[:12], "oddly", "put", *body[12:]]), " ".join(body[:9]),
              "the software of the free license is free"]
    rows = spark.createDataFrame(list(enumerate(quotes)), "doc_id long, text string")
    spans = {k: [(s["label"], s["first_word"], s["end_word"]) for s in r["spans"]]
             for k, r in by_id(licenses.scan_licenses(rows)).items()}
    assert spans == {0: [("mit", 1, len(body) + 1)], 1: [("mit", 0, len(body) + 2)], 2: [], 3: []}
    assert licenses.scan_licenses(empty).count() == 0


def test_later_parts_of_licenses_are_found():
    """Paragraphs from the middle and end of licences, and whole texts, in made-up surroundings."""
    texts = dict.fromkeys(label for label, _ in licenses.paragraphs())
    for label in texts:
        texts[label] = " ".join(text for own, text in licenses.paragraphs() if own == label)
    quotes = {"mit": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
                     "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
                     "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY",
              "apache-2.0": "6. Trademarks. This License does not grant permission to use the trade names, trademarks, service "
                            "marks, or product names of the Licensor, except as required for reasonable and customary use in "
                            "describing the origin of the Work and reproducing the content of the NOTICE file."}
    scanner = licenses.LicenseScanner()
    for label, text in [*quotes.items(), *texts.items()]:
        spans = scanner.scan(licenses.TextBlock.of([f"an invented file {text} and its end"]))["spans"][0]
        assert {s["label"] for s in spans} == {label}


def test_suffix_automaton_finds_longest_passages():
    r = random.Random(3)
    texts = [[r.randrange(3) for _ in range(40)] for _ in range(4)]
    automaton = licenses.SuffixAutomaton(texts)
    known = {tuple(t[i:j]) for t in texts for i in range(40) for j in range(i, 41)}
    words = [r.randrange(3) for _ in range(300)]
    longest = [max(n for n in range(end + 1) if tuple(words[end - n:end]) in known) for end in range(301)]
    wanted = [(e, longest[e]) for e in range(1, 301) if longest[e] >= 4 and (e == 300 or longest[e + 1] <= longest[e])]
    found = list(automaton.passages(words))
    assert [(e, n) for e, n, _ in found] == wanted
    for end, n, state in found:
        assert {(k, to) for k, t in enumerate(texts) for to in range(n, 41)
                if t[to - n:to] == words[end - n:end]} == automaton.ends[state]


