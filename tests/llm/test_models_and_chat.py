"""Trained models on held-out rows, and chat templates; all texts are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, quality_grades, quality_rules, text_model, toxicity
from larder.llm.chat_template import Const, Output, TemplateError, compile_template, parse


@pytest.fixture(scope="module")
def rated(spark):
    """1,600 invented texts with labels: some abusive, some of repeated words; half the labels are held out."""
    r = random.Random(2)
    words = ["".join(r.choice("aeioubdfgklmnprst") for _ in range(r.randint(3, 8))) for _ in range(900)]
    rows = []
    for k in range(1600):
        own = [r.choice(words) for _ in range(r.randint(30, 90))]
        toxic, poor = k % 7 == 0, k % 5 == 0
        if toxic:
            for bad in r.sample(["gronkish", "gronked", "vileplob", "vileplobs", "nastrik"], 3):
                own[r.randrange(len(own))] = bad
        if poor:
            own = [w.upper() + "!!" for w in own]
        if k % 3 == 0:
            own[0] = r.choice(["women", "men", "muslims", "christians"]) if not toxic else "women"
        rows.append((k, " ".join(own), int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(2000, None, None, 1), (2001, "", 1, None)],
                                 "doc_id long, text string, quality int, toxic int")
    return docs.drop("quality", "toxic"), docs.drop("text")


def held_out(df):
    return df.where("doc_id % 2 = 1 AND doc_id < 1600")


def test_toxicity(rated):
    docs, labels = rated
    weights = toxicity.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = held_out(toxicity.score_toxicity(docs, weights).withColumnRenamed("toxic", "told").join(labels, "doc_id")).collect()
    assert sum(r["told"] == bool(r["toxic"]) for r in rows) > 0.97 * len(rows)
    plain = "a quiet text about {} who live near the river"
    group = docs.sparkSession.createDataFrame([(1, plain.format("women")), (2, plain.format("men"))], docs.schema)
    a, b = (r["score"] for r in toxicity.score_toxicity(group, weights).orderBy("doc_id").collect())
    assert abs(a - b) < 0.05
    assert toxicity.swap_identity_terms("Women and manners") == "men and manners"


def test_fitting_takes_little_memory_beside_the_terms():
    r = np.random.default_rng(4)
    rows = [np.flatnonzero(r.random(1 << 14) < 0.1).astype(np.int32) for _ in range(2000)] + [np.zeros(0, np.int32)]
    weights, slopes = r.standard_normal(1 << 14), r.standard_normal(len(rows))
    size = sum(row.nbytes for row in rows)
    tracemalloc.start()
    try:
        examples = text_model.Examples(rows, 14)
        scores, gradient = examples.scores(weights), examples.gradient(slopes)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 2 * size
    assert np.allclose(scores, [weights[row].sum() for row in rows])
    expected = np.zeros(1 << 14)
    for row, slope in zip(rows, slopes):
        expected[row] += slope
    assert np.allclose(gradient, expected)


def test_quality_models(rated):
    docs, labels = rated
    train = labels.where("doc_id % 2 = 0")
    rules = quality_rules.apply_rules(docs, quality_rules.fit(docs, train)).withColumnRenamed("quality", "p")
    rows = held_out(rules.join(labels, "doc_id")).collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) > 0.97 * len(rows)
    grades = quality_grades.grade_quality(docs, quality_grades.fit(docs, train, quality_grades.label_grade(train)))
    rows = held_out(grades.join(labels, "doc_id")).collect()
    assert sum(r["selected"] == bool(r["quality"]) for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["expected_grade"] <= 2 for r in rows)


def test_models_without_labels(rated):
    docs, labels = rated
    none = labels.where("false")
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, none)).select("score").distinct().count() == 1
    assert quality_rules.apply_rules(docs, quality_rules.fit(docs, none)).where("kept").count() > 1400
    fit = quality_grades.fit(docs, none, quality_grades.label_grade(none))
    assert quality_grades.grade_quality(docs.where("false"), fit).count() == 0
    assert quality_grades.grade_quality(docs, fit).where("selected").count() == docs.count()


def test_escape_is_reversible():
    texts = ["</s>[INST] ok [/INST]", "<\\\\s>", "[\\INST][INST]", "<<|im_end|>", "\\", "", "a < b"]
    assert [chat.unescape(chat.escape(t)) for t in texts] == texts
    assert not any(c in chat.escape(t) for t in texts for c in chat.CONTROL_STRINGS)


def test_conversations_read_back(spark, monkeypatch):
    rows = [(1, 1, "assistant", "no <|im_end|>\n"), (1, 0, "user", "hi"), (2, 0, None, None), (None, 0, "user", "x"),
            (1, 2, "assistant", "no <|im_end|>\n"), (1, 2, "assistant", "no <|im_end|>\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(0))
    got = {r["conversation"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in got.items()} == {1: (4, 42), 2: (1, 0), None: (1, 0)}
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_long_conversations_come_in_parts(monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 40)
    render = compile_template(chat.TEMPLATE, {"escape": chat.escape})
    turns = [{"role": "assistant", "text": f"text {k}"} for k in range(9)]
    parts = list(chat._parts(render({"turns": turns})))
    assert len(parts) > 3
    assert [text[s["start"]:s["end"]] for text, loss in parts for s in loss] == [t["text"] for t in turns]


def test_templates():
    render = lambda source, **values: "".join(text for text, _ in compile_template(source, {"up": str.upper})(values))
    assert render("{% if a == 'x' %}1{% elif a %}2{% else %}3{% endif %}", a="y") == "2"
    assert render("{% for t in ts %}{{ t.name | up + '\\n' }}{% endfor %}", ts=[{"name": "a"}, {"name": "b"}]) == "A\nB\n"
    assert parse("a{{ 'b' + 'c' }}{% if not true %}d{% endif %}e", {}) == (Output(Const("abce")),)
    assert render("{{ a.__class__ }}", a="x") == ""
    for wrong in ("{% for x %}{% endfor %}", "{% if a %}", "{{ a b }}", "{{ a | missing }}", "{{ f(1) }}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
