"""Token counts, ranked search and spelling variants against plain versions, on made-up texts."""

import math
import os
import random
import re
from collections import Counter
from itertools import product

import pytest
from tokenizers import Tokenizer

from provender.llm import lexical_search, spelling_variants
from provender.llm.lexical_search import search_texts
from provender.llm.token_counts import add_token_counts

LOWER = {i: i + 32 for i in range(65, 91)}


def test_token_counts_equal_the_library(spark):
    rng = random.Random(1)
    marks = " '  \n\t  sdtmlrevaE1²٣!?.-éß東京🙂"
    texts = ["".join(rng.choice(marks) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(300))) for _ in range(50)]
    texts += [x * n for x in ("a", "=", " ", "ab", "\n", "é") for n in (1, 3, 64, 65, 1000)]
    texts += [None, "", "<|endoftext|>", "  <|endoftext|> '<|endoftext|>'re", "<|endof", "text|>", "'r", "it'll've", "a" * 200_000, texts[0]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in add_token_counts(docs, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert add_token_counts(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        add_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ranked(docs, items, k):
    """Scores of all documents for all items, the plain way."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    held = [(doc, Counter(terms(text))) for doc, text, *_ in docs if doc is not None and terms(text)]
    n, total = len(held), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text) if df[t]}
        scores = []
        for doc, own in held:
            m = 50 + 50 * own.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                                for t in asked if own[t]), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return out


@pytest.mark.parametrize("postings", [1 << 21, 500])
def test_search_equals_scoring_everything(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 1 << 16 if postings > 500 else 40)
    rng = random.Random(2)
    text = lambda n: " ".join(f"W{int(rng.paretovariate(0.6)) % 500}é" for _ in range(n))
    docs = [(i, text(rng.randrange(60)), 1) for i in range(300)]
    docs += [(300, docs[7][1], 1), (301, None, 1), (302, "", 1), (303, "...", 1), (5, docs[9][1], 1), (None, docs[3][1], 1), (304, text(9000), 1)]
    items = [(f"q{i}", text(12)) for i in range(12)] + [("q1", "w3é"), ("none", "zzz"), ("null", None), (None, "w1é w2é")]
    table = spark.createDataFrame(docs, "doc_id long, text string, rank int")
    asked = spark.createDataFrame(items, "item_id string, text string")
    assert {tuple(r) for r in search_texts(table, asked, 20).collect()} == ranked(docs, items, 20)
    assert search_texts(table.limit(0), asked).count() == search_texts(table, asked.limit(0)).count() == 0


def test_spellings_equal_comparing_all_words(spark):
    rng = random.Random(3)
    usual = ["".join(rng.choice("abéno") for _ in range(rng.randrange(6, 9))) for _ in range(60)]
    texts = []
    for i, word in enumerate(usual):
        texts += [f"{word.upper()}, {word}!"] * (i * 3 + 2)
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abno")
            texts += [rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])] * rng.randrange(1, 40)
    rng.shuffle(texts)
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", t.translate(LOWER)))  # É stays as it is
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected, form = set(), {}
    close = {w: [x for x in n if near(w, x)] for w in n}
    for word, found in close.items():
        best = min(found, key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n[word], len(close[word]), n.get(form[word])))
    docs = spark.createDataFrame([*((t, 1) for t in texts), (None, 1), ("", 1)], "text string, n int")
    got = {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == expected and any(row[1] for row in got)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_near_words_are_found_wherever_the_edit_is(spark, monkeypatch):
    words = {"".join(w) for letters, sizes in (("abc", (4, 5)), ("ab", range(6, 10))) for size in sizes for w in product(letters, repeat=size)}
    expected = {(w, x) for w in words for i in range(len(w) + 1) for x in (w[:i] + w[i + 1:], *(w[:i] + c + w[i + j:] for c in "abc" for j in (0, 1)))
                if x in words and x != w}
    stored, store = {}, spelling_variants.materialize
    monkeypatch.setattr(spelling_variants, "materialize", lambda df, name: stored.setdefault(name, store(df, name)))
    got = spelling_variants.near_words(spark.createDataFrame([(w, 1) for w in sorted(words)], "word string, n long"))
    assert sorted((r.word, r.near) for r in got.collect()) == sorted(expected)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("levenshtein") == 1  # both ways round from one search
    # Long words are compared only if they have more in common than a beginning or end of two or three letters.
    assert stored["letter_pairs"].filter("size > 6 and length(regexp_replace(same, '[^a-z]', '')) < 4").count() == 0


def test_words_are_whole_runs_of_enough_letters(spark):
    texts = [("Seven letters, not-so-long, SEVENS",), ("sevens7letters",), (None,), ("",), ("short",)]
    got = spelling_variants.count_words(spark.createDataFrame(texts, "text string"), 6)
    assert sorted(tuple(r) for r in got.collect()) == [("letters", 2), ("sevens", 2)]


def test_pivots_are_the_cheapest_pairs_apart():
    assert spelling_variants.choose_pivots([(0, 5), (1, 1), (2, 5)]) == {0, 2}
    assert spelling_variants.choose_pivots([(0, 5), (1, 1), (3, 2), (4, 9)]) == {1, 3}
