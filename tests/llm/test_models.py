"""Held-out accuracy of the trained models on made-up labelled texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from provender.llm import toxicity
from provender.llm.text_quality import judge_quality
from provender.llm.toxicity import learn_toxicity, train


def texts(count, rng):
    return [" ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice(["n", "r", "st"]) for _ in range(rng.randrange(20, 200)))
            for _ in range(count)]


def test_toxicity_is_learned_from_whole_texts():
    rng = random.Random(5)
    rows, toxic = texts(700, rng), np.arange(700) % 3 == 0
    for i in np.flatnonzero(toxic):  # made-up bad words, a few per text
        words = rows[i].split()
        for _ in range(1 + len(words) // 40):
            words[rng.randrange(len(words))] = rng.choice(["zork", "zorkish", "vlip"])
        rows[i] = " ".join(words)
    net = train(rows[:500], toxic[:500].astype(int), np.ones(500), steps=250)
    found = net.score(pa.array([*rows[500:], None, ""])) >= 0.3
    assert (found[:200] == toxic[500:]).mean() > 0.95 and not found[200:].any()


def test_toxicity_learns_from_4000_texts_of_each_class(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, weight: np.bincount(toxic).tolist())
    docs = spark.range(9000).selectExpr("id as doc_id", "string(id) as text", "int(id % 2) as toxic")
    assert learn_toxicity(docs.drop("toxic"), docs.drop("text")) == [4000, 4000]


def test_junk_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(6)
    good, junk = texts(300, rng), ["".join(rng.choices("#$%&*|XYZ ", k=200)) for _ in range(30)]
    rows = [(i, "en" if i % 2 else None, t, "x", i) for i, t in enumerate([*good, *junk, None, ""])]
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(300, 0), (None, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, accepted string, most long")
    got = {r.doc_id: r.accepted for r in judge_quality(docs, labels).collect()}
    assert len(got) == 332 and not any(got[i] for i in range(300, 330)) and got[330] and got[331]
    assert sum(got[i] for i in range(300)) >= 297
    assert judge_quality(docs, labels.limit(0)).filter("accepted").count() == 332
    assert judge_quality(docs.limit(0), labels).columns == ["doc_id", "lang", "text", "most", "perplexity", "accepted"]


def test_perplexity_equals_the_formula(spark):
    """Interpolated modified Kneser-Ney by its definition, over all characters of a few texts."""
    texts = ["abracadabra", "abra cadabra ab", "ÀB東京ab🙂a", "bab"]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.perplexity for r in judge_quality(docs, spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")).collect()}
    grams = lambda text: [("\0\0\0" + text)[i:i + 4] for i in range(len(text))]
    counts, levels = Counter(g for t in texts[:2] for g in grams(t)), {}
    for order in range(4, 0, -1):
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [min(max(i - (i + 1) * share * n[i] / n[i - 1] if n[i - 1] else i / 2, 0.1), i) for i in (1, 2, 3)]
        levels[order] = counts, cut
        counts = Counter(g[1:] for g in counts)

    def chance(gram):
        if not gram:
            return 1 / 65536
        counts, cut = levels[len(gram)]
        own = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        if not own:
            return chance(gram[1:])
        less = lambda c: cut[min(c, 3) - 1]
        kept = own[gram] - less(own[gram]) if gram in own else 0
        return (kept + sum(map(less, own.values())) * chance(gram[1:])) / sum(own.values())

    for i, text in enumerate(texts):
        assert math.isclose(got[i], math.exp(-sum(math.log(chance(g)) for g in grams(text)) / len(text)), rel_tol=1e-5)
