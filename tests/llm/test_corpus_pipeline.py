"""The corpus pipeline and the registered jobs, on a folder of tables made up for the tests."""

import collections
import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import decontaminate, jobs, packing, quality_rules, repeats, toxicity

CLASHING = ("expected_grade", "tail_probability", "selected", "kept", "removed", "n_removed", "n_bytes", "sequence_id", "offset",
            "piece", "key", "code", "place", "label", "id", "__text")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(6)
    words = ["".join(r.choice("aeiourstlmn") for _ in range(r.randint(3, 9))) for _ in range(2500)]
    prose = lambda n: " ".join(r.choices(words, k=n))
    passage, item = prose(70), prose(14)
    texts = [prose(r.randint(60, 150)) for _ in range(300)]
    texts = [" ".join(w.upper() + "!!" for w in t.split(" ")) if k % 4 == 0 else t for k, t in enumerate(texts)]
    for k in (1, 2, 3):
        texts[k] += " " + passage
    texts[5] += " " + item
    texts[7] = texts[6]
    rows = [*enumerate(texts), (400, None), (401, ""), (None, prose(90)), (None, prose(80) + " " + item), (6, texts[6]), (9, prose(99) + " " + item)]
    where = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0), int(k % 9 == 0)) for k in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where, rows, passage, item


def test_stages_in_turn(spark, folder):
    where, rows, passage, item = folder
    docs = spark.read.parquet(f"{where}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, where).checkpoint()
        assert docs.columns == columns
        assert docs.where(" OR ".join(f"`{c}` != 'x'" for c in CLASHING)).count() == 0
        seen[name] = collections.Counter(r["doc_id"] for r in docs.collect())
    good, once, cut, clean = seen.values()
    assert sum(1 for k in good if k is not None and k < 300 and k % 4 == 0) < 8 and sum(good.values()) > 220
    assert once[6] == 1 and once[7] == 0 and once[None] == 2
    assert docs.where(F.col("text").contains(passage[20:200]) | F.col("text").contains(item)).count() == 0
    assert cut[5] == 1 and clean[5] == 0 and clean[None] == 1  # the row without an id that holds the item goes alone
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, where).collect()
    assert {r["doc_id"] for r in pieces} == set(clean)


def test_whole_pipeline(spark, folder):
    places = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, folder[0]).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(places) > 10
    for own in map(sorted, places.values()):
        assert own[0][0] == 0 and sum(own[-1]) <= 1024 and all(sum(a) == b[0] for a, b in zip(own, own[1:]))


def test_verdicts_do_not_depend_on_partitions(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder[0]}/labels.parquet")
    for module, score in ((toxicity, toxicity.score_toxicity), (quality_rules, quality_rules.apply_rules)):
        one, two = ({tuple(r) for r in score(docs, module.fit(given, labels)).collect()} for given in (docs.coalesce(1), docs.repartition(7)))
        assert one == two


def test_contamination_is_judged_by_row(spark, folder):
    """Rows that share an id, or have none, on both sides of the limit up to which windows are sent to every task."""
    item = folder[3]
    rows = [(1, "quite clean"), (1, f"x {item}"), (None, f"{item} y"), (None, "clean too"), (2, None), (3, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    windows = decontaminate.benchmark_windows(spark.read.parquet(f"{folder[0]}/benchmark.parquet"))
    for max_set in (decontaminate.MAX_SET, 1):
        assert set(map(tuple, decontaminate.drop_contaminated(documents, windows, max_set=max_set).collect())) == {
            (1, "quite clean"), (None, "clean too"), (2, None), (3, "")}


def test_two_million_blanks_are_packed(spark):
    text = "a" + " " * 2_000_000 + "b"
    names = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.cut_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{names}.tiktoken", 2).orderBy("piece")
    ids = tokenizers.Tokenizer.from_file(f"{names}.json").encode(text, add_special_tokens=False).ids + [2]
    assert b"".join(bytes(r["tokens"]) for r in pieces.collect()) == np.array(ids, "<u4").tobytes()


def test_multikey_order():
    r = np.random.default_rng(2)
    for size, kinds in ((1, 1), (500, 3), (500, 40), (2000, 1)):
        tokens = [r.integers(0, kinds, size) for _ in range(3)]
        order = repeats.multikey_order(tokens)
        assert sorted(order) == list(range(size))
        assert [tuple(t[k] for t in tokens) for k in order] == sorted(zip(*tokens))


def test_registered_jobs(spark, folder):
    """The columns that jobs derive from their operators' results."""
    where, rows, _, item = folder
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = {r["doc_id"]: r for r in jobs.find_benchmark_text(spark, where).where("doc_id IS NOT NULL AND doc_id NOT IN (6, 9)").collect()}
    for k, text in rows:
        if k in found:
            hit = item in (text or "")
            assert tuple(found[k])[1:] == (len(words(text)), 14 * hit, int(hit), sha256(b"1" if hit else b"").hexdigest(), hit)
    data = [(text or "").encode() for _, text in rows]
    seen = collections.Counter(b[i:i + 400] for b in data for i in range(len(b) - 399))
    cut = collections.Counter(tuple(r) for r in jobs.remove_repeats(spark, where).collect())
    for (k, _), b in zip(rows, data):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        rest = bytes(x for x, lost in zip(b, gone) if not lost)
        assert (k, len(b), sum(gone), len(re.findall(b"\1+", gone)), sha256(rest).hexdigest()) in cut
    near = {r["doc_id"]: r for r in jobs.deduplicate_near(spark, where).where("doc_id IN (1, 6, 7, 400)").distinct().collect()}
    assert near[1]["n_shingles"] == len({tuple(w[i:i + 4]) for w in [(rows[1][1]).lower().split()] for i in range(len(w) - 3)})
    assert near[7]["component_id"] == 6 and not near[7]["kept"] and near[400]["n_shingles"] == 0
    pieces = jobs.pack_documents(spark, where)
    assert pieces.where("ids_crc32 < 0 OR length < 1 OR length > 1024").count() == 0 and pieces.count() >= len(rows)
    phrases = jobs.mine_phrases(spark, where)
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
