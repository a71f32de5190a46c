"""Vector codes, repeated strings and spelling variants against brute force, on small rows made up here."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wideframe.llm import codes, jobs, substrings, variants


def brute_codes(vectors, parts, size, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in Python numbers."""
    rows = [[[int(np.floor(4096 * x)) for x in p] for p in np.split(np.array(v), parts)] for v in vectors]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    books = [[r[p] for r in rows[:size]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [near(r[p], book)[1] for r in rows]
            for k in range(len(book)):
                of = [r[p] for r, c in zip(rows, own) if c == k]
                book[k] = [sum(c) // len(of) for c in zip(*of)] if of else book[k]
    found = [[near(r[p], books[p]) for p in range(parts)] for r in rows]
    return [([c for _, c in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("n", [3, 400])
def test_codes_are_those_of_brute_force(spark, n):
    g = np.random.default_rng(1)
    vectors = np.round(g.normal(size=(n, 8)) * 3) / 4  # few different values: many ties
    vectors[1::5] = vectors[0]
    want, books = brute_codes(vectors, 4, 6, 3)
    odd = [(n, None), (n + 1, []), (n + 2, [1.0] * 7 + [None]), (n + 3, [float("nan")] * 8), (-1, [float("inf")] + [0.0] * 7)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd, "id long, vector array<double>")
    coded, found = codes.compress(df.withColumn("code", F.lit("x")).repartition(5), parts=4, size=6, rounds=3)
    assert [b.entries.tolist() for b in found] == books
    assert {r["id"]: (r["code"], r["error"]) for r in coded.collect()} == dict(enumerate(want))
    none, books = codes.compress(df.where("false"))
    assert none.count() == 0 and books == []


def test_a_search_compares_fewer_entries_than_there_are():
    g = np.random.default_rng(2)
    book = codes.Codebook(g.integers(-1000, 1000, (64, 2)))
    rows = book.entries[g.integers(0, 64, 500)] + g.integers(-3, 3, (500, 2))
    every = ((rows[:, None] - book.entries) ** 2).sum(axis=2)
    code, distance = book.nearest(rows)
    assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def brute_strings(texts, length):
    """Bytes that are left and spans removed, with every string of each text in a dictionary."""
    first = {}
    for i, t in sorted(texts.items()):
        for j in range(len(t) - length + 1):
            first.setdefault(t[j:j + length], i)
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for j in range(len(t) - length + 1):
            if first[t[j:j + length]] < i:
                gone[j:j + length] = True
        out[i] = bytes(b for b, x in zip(t, gone) if not x), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
    return out


@pytest.mark.parametrize("group", [2, 2000])
def test_repeated_strings_are_those_of_brute_force(spark, group, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP", group)  # so that both ways of comparing texts are taken
    r = random.Random(6)
    make = lambda n: "".join(r.choices("abcdefgh é\n", k=n))
    base, passage = make(700), make(70)
    texts = [make(r.choice((0, 10, 49, 50, 51, 300))) for _ in range(40)]
    for _ in range(40):
        own = list(base)
        for k in r.sample(range(700), r.randint(0, 12)):
            own[k] = r.choice("xyz")
        texts.append("".join(own)[r.randint(0, 60):])
    texts += [make(30) + passage + make(30) for _ in range(20)] + [passage[:49], passage[:50], base, base]
    texts += ["a" * 5000, "ab" * 3000, "a" * 200, make(90_000) + passage, "漢字" * 60, None, ""]
    r.shuffle(texts)
    want = brute_strings({i: (t or "").encode() for i, t in enumerate(texts)}, 50)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    rows = substrings.remove_repeated_strings(df.repartition(3)).collect()
    assert {x["doc_id"]: (bytes(x["kept"]), len(x["removed"])) for x in rows} == want


def test_repeated_strings_under_equal_and_missing_ids(spark):
    text = "".join(random.Random(7).choices("abcdefgh", k=80))
    rows = [(None, text), (1, text), (1, text), (2, "x" + text), (2, "y" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((x["doc_id"] or 0, len(x["kept"])) for x in substrings.remove_repeated_strings(docs).collect())
    assert left == [(0, 80), (1, 0), (1, 0), (2, 1), (2, 60)]
    assert substrings.remove_repeated_strings(docs.where("false")).count() == 0


def brute_variants(counts):
    def near(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    out = {}
    for w, n in counts.items():
        own = sorted((-counts[v], v) for v in counts if near(w, v))
        out[w] = own[0][1] if own and -own[0][0] >= 2 * n else None, n, len(own)
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return {w: (f, root(w), n, k, counts[f] if f else None) for w, (f, n, k) in out.items()}


def test_variants_are_those_of_brute_force(spark):
    r = random.Random(9)
    words = ["".join(r.choices("abÿé", k=r.randint(4, 9))) for _ in range(400)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    text = [w for w in words for _ in range(r.choice((1, 3, 4, 9, 20, 100)))]
    counts = {w: n for w, n in Counter(text).items() if n >= 3 and len(w) >= 5}
    df = spark.createDataFrame([(w, i) for i, w in enumerate([*text, None, ""])], "word string, n int")
    found = {x["word"]: (x["form"], x["root"], x["n"], x["n_near"], x["form_n"]) for x in variants.spelling_variants(df).collect()}
    assert found == brute_variants(counts)
    assert variants.spelling_variants(df.where("false")).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-Cé1x×ÿ\n漢ab"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in variants.words_in(docs).collect()] == ["Àb", "cé", "x×ÿ", "ab"]


def test_jobs_return_their_columns(spark, sf0001):
    rows = jobs.compress_embeddings(spark, sf0001).toPandas()
    assert rows["code"].str.fullmatch("[0-9a-f]{16}").all() and rows["codebooks_sha256"].nunique() == 1
    assert rows.groupby("label_error")["error"].sum().reset_index().eval("label_error == error").all()
    rows = jobs.remove_repeated_strings(spark, sf0001).toPandas()
    assert ((rows["n_removed"] > 0) == (rows["n_spans"] > 0)).all() and (rows["n_removed"] <= rows["n_bytes"]).all()


def test_nearest_embeddings_leave_out_invalid_vectors(spark, tmp_path):
    g = np.random.default_rng(4)
    rows = [(i, [float(x) for x in g.normal(size=4)], None) for i in range(120)]
    odd = {0: [float("nan"), 3.0, 3.0, 3.0], 7: [float("inf"), 1.0, 1.0, 1.0], 8: [None, 9.0, 9.0, 9.0], 9: None, 10: [-float("inf")] * 4}
    rows = [(i, odd.get(i, v), x) for i, v, x in rows]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v, _ in rows if i not in odd}
    want = [(q, k + 1, i, -s) for q in (50, 100)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == want
