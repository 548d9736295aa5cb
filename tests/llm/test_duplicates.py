"""Near-duplicates, repeated passages and repeated lines against brute force on made-up texts."""

import hashlib
import random
import re

import pytest

from provender.llm import near_duplicates as near_duplicates_module
from provender.llm.near_duplicates import drop_near_duplicates, near_duplicates
from provender.llm.repeated_lines import remove_repeated_lines
from provender.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, size long, block int, band string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, near copies, shared passages, empty, NULL and repeated rows."""
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]
    base, passage = text(260), text(70)
    out = [(0, " ".join(base))]
    for i in range(1, 40):
        near = [w if rng.random() > i % 5 * 0.01 else "x" + w for w in base]
        out.append((i, "\n".join(" ".join(near[k:k + 20]) for k in range(0, len(near), 20))))
    for i in range(40, 70):
        own = text(rng.randrange(1, 150))
        out.append((i, " ".join(own + (passage if i % 3 == 0 else []) + text(5)).upper() if i % 7 == 0
                    else "  ".join(own + (passage if i % 3 == 0 else []) + text(5)) + "\t"))
    out += [(70, None), (71, ""), (72, " \n "), (73, "one"), (74, "one"), (75, "Été 東京 one two"), (3, out[3][1]), (None, out[0][1])]
    rng.shuffle(out)
    return [(i, t, 1, None, "x") for i, t in out]


def test_groups_match_pairwise_comparison(spark, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = words((text or "").translate({i: i + 32 for i in range(65, 91)}))
        if doc is not None:
            sets[doc] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_pages_of_one_template_part_by_signature(monkeypatch, spark):
    """Made-up pages that share half their words; a few are near copies."""
    rng = random.Random(6)
    template = [f"t{i}" for i in range(150)]
    pages = [template + [f"{d}x{i}" for i in range(75)] for d in range(400)]
    pages += [[*page[:-2], "edited", "end"] for page in pages[:20]]
    order = rng.sample(range(len(pages)), len(pages))
    docs = spark.createDataFrame([(i, " ".join(pages[i])) for i in order], "doc_id long, text string")
    monkeypatch.setattr(near_duplicates_module, "SIGNATURE_BLOCK", 64)
    monkeypatch.setattr(near_duplicates_module, "TEXT_BLOCK", 8)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i if i < 400 else i - 400 for i in range(420)}
    signed = near_duplicates_module.sign_documents(docs, 5, 80).toArrow()
    assert near_duplicates_module.likely_pairs(signed, 80).sum() < 400


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text), (2, text), (2, text), (9, "other"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["2", "9", "None"]


def test_passages_match_all_windows(spark, rows):
    first, expected = {}, []
    for doc, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 49 if doc is not None else 0):
            key = tuple(w[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    for doc, text, *_ in rows:
        w = words(text)
        gone = {k for i in range(len(w) - 49 if doc is not None else 0) if first[tuple(w[i:i + 50])] < doc for k in range(i, i + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((str(doc), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 50, digest=True).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(expected)
    assert sum(x[2] for x in expected) > 0


def test_later_line_runs_go(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb\nq\nb\nc"), (4, None), (5, ""),
                                  (6, "z\nz\nz\nz")], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (4, 0, "a\nb\nc\nd"), 2: (6, 4, "x\ny"), 3: (5, 0, "a\nb\nq\nb\nc"), 4: (0, 0, None), 5: (1, 0, ""),
                   6: (4, 3, "z")}


def test_long_lines_and_short_documents_are_runs_too(spark):
    long, half = "a line of more than forty characters, all by itself", "half of forty characters"
    docs = spark.createDataFrame([
        (1, f"{long}\nx\n{half}\n{half} more\ny"), (2, f"p\n{long}\nq\n{half}\nr"), (3, f"s\n{half}\n{half} more\nt"),
        (4, f"u\n{long}\nx\nv\n{long}"), (5, "short\ntext"), (6, "short\ntext"), (7, "short"), (8, " "), (9, " ")],
        "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (0, f"{long}\nx\n{half}\n{half} more\ny"), 2: (1, f"p\nq\n{half}\nr"), 3: (2, "s\nt"), 4: (3, "u\nv"),
                   5: (0, "short\ntext"), 6: (2, ""), 7: (0, "short"), 8: (0, " "), 9: (0, " ")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert [f(docs).count() for f in (near_duplicates, remove_repeated_passages, remove_repeated_lines)] == [0, 0, 0]


def test_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice("abcd") for _ in range(rng.randint(0, 40))) for _ in range(12)]
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - 2):
            stretch = tuple(lines[at:at + 3])
            gone |= {at, at + 1, at + 2} if stretch in seen else set()
            seen.add(stretch)
        expected[number] = (len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()} == expected
