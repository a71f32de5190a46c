"""Operators on text corpora against brute force, exact round trips and held-out rows, on small rows made up here."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from wideframe.llm import jaccard, language, likelihood, packing, passages, pieces, quality, search, shards, tokens, urls

DOCS = "doc_id long, text string, lang string, removed string"


def table(spark, texts, langs=None):
    """Documents with an extra column whose name some operators use themselves."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edited copies, a shared passage and odd rows."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(3000)]
    make = lambda n: r.choices(vocabulary, k=n)
    base, passage = make(300), make(60)
    out = [" ".join(make(r.choice((1, 4, 5, 30, 200)))) for _ in range(80)]
    for _ in range(60):
        own = list(base)
        for k in r.sample(range(300), r.randint(0, 20)):
            own[k] = r.choice(vocabulary)
        out.append(" ".join(own))
    out += [" ".join(make(40) + passage + make(40)) for _ in range(20)]
    return out + [None, "", "  \n ", "One two", "one\tTWO", "é" * 3000, "a b " * 4000, out[0], out[0]]


def test_byte_bpe_gives_the_ids_of_the_tokenizers_library(texts):
    path = tokens.default_tokenizer()
    plain = tokens.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    r = random.Random(1)
    odd = ["".join(r.choices([" ", "\n", "a", "B", "'s", "é", "1", ",", "漢", "<|endoftext|>", "\x85"], k=30)) for _ in range(500)]
    for text in [t for t in texts if t] + odd + ["x" * 60_000 + " y"]:
        assert tokens.byte_bpe(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, texts):
    rows = packing.pack_documents(table(spark, texts), capacity=256, keep_ids=True).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(of_doc[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist()
        assert ids == [*tokens.byte_bpe(tokens.default_tokenizer()).encode(text or ""), 0]
        assert all(r["length"] == 256 for r in own[1:])
    for own in of_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert len(of_sequence) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1


def test_near_duplicates_are_those_of_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_documents_that_share_an_id_or_have_none_stay_unless_copied(spark):
    r = random.Random(4)
    one, two, three, four = ([f"w{r.random()}" for _ in range(80)] for _ in range(4))  # made-up words
    near = lambda words: " ".join([*words[:-1], "changed"])
    one_, two_, three_, four_ = (" ".join(w) for w in (one, two, three, four))
    rows = [(1, one_), (1, one_), (1, two_), (2, near(one)), (2, three_), (None, three_), (None, four_), (None, near(four)), (None, near(two))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(x) for x in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(1, one_), (1, two_), (2, three_)} < set(kept)
    assert len({(None, four_), (None, near(four))} & set(kept)) == 1


def test_repeated_passages_go_but_the_first(spark):
    passage = "The first of these words is here. It is followed by some more words, as you see. And here is the end of it."
    rows = {r["doc_id"]: r for r in passages.remove_repeats(table(spark, [
        f"Before it. {passage} After it.", f"Something else\n{passage}\nlast line", "Before it. Short.", None, ""])).collect()}
    assert rows[0]["text"].count(passage) == 1 and not rows[0]["removed"]
    assert rows[1]["text"] == "Something else\nlast line"
    assert [(r["start"], r["end"]) for r in rows[1]["removed"]] == [(15, 16 + len(passage))]
    assert rows[2]["text"] == "Before it. Short." and rows[3]["text"] is None and rows[4]["text"] == ""


def test_passages_inside_sentences_go_from_first_to_last_word(spark):
    r = random.Random(8)
    make = lambda n: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))  # made-up words
    found = {50: make(50), 51: make(51), 400: make(400)}
    texts = [f"{make(30)} {p} {make(30)}" for p in found.values()] + [make(20) + " " + make(49)]
    rest = [(make(n), make(n)) for n in (1, 7, 90)]
    texts += [f"{a} {p.upper()}\t{b}" for (a, b), p in zip(rest, found.values())]
    twice = make(60)
    texts += [" ".join(texts[3].split()[20:]) + " other", f"{twice} and {twice} end", "a b " * 100]
    rows = {x["doc_id"]: x for x in passages.remove_repeats(table(spark, texts)).collect()}
    assert all(rows[i]["text"] == texts[i] and not rows[i]["removed"] for i in (0, 1, 2, 3, 7))
    for i, ((a, b), p) in enumerate(zip(rest, found.values()), 4):
        assert rows[i]["text"] == f"{a} {b}"
        assert [(x["start"], x["end"]) for x in rows[i]["removed"]] == [(len(a) + 1, len(a) + len(p) + 2)]
    assert rows[8]["text"] == f"{twice} and end" and rows[9]["text"] == "a b " * 25


def test_removed_runs_are_those_of_brute_force(spark, texts):
    texts = [" ".join((t or "").split()) for t in texts]
    first, want = {}, []
    for i, text in enumerate(texts):
        words = text.lower().split()
        gone = set()
        for q in range(len(words) - 49):
            at = first.setdefault(tuple(words[q:q + 50]), (i, q))
            if at[0] < i or at[1] + 50 <= q:
                gone.update(range(q, q + 50))
        want.append(" ".join(w for k, w in enumerate(text.split()) if k not in gone))
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeats(table(spark, texts), min_words=10**6).collect()}
    assert [found[i].strip() for i in range(len(texts))] == want


def test_quality_measurements_and_ablation(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = quality.ledger(table(spark, [good, "a b c d e f g h " * 5, "same line here\n" * 30, None, "#$ " * 40 + good]))
    found = {r["doc_id"]: r for r in rows.collect()}
    assert found[0]["failed"] == 0 and found[0]["n_words"] == 60 and found[3]["n_words"] == 0
    assert found[1]["n_repeat_words"] == 40 and found[2]["n_dup_lines"] == 29
    assert found[4]["n_symbols"] == 80
    lost = {(r["policy"], r["rule"]): (r["n_failed"], r["n_failed_alone"]) for r in quality.ablation(rows).collect()}
    assert lost["basic", "few_words"] == (1, 1) and lost["basic", "repeated_words"][0] == 3


def test_languages_are_told_apart_on_unseen_words(spark):
    r = random.Random(5)
    make = lambda letters: " ".join("".join(r.choices(letters, k=6)) for _ in range(30))
    texts = [make("abcde") if i % 2 else make("vwxyz") for i in range(60)]
    model = language.fit_languages(table(spark, texts, {i: "ab" if i % 2 else "vz" for i in range(40)}))
    run = "".join(r.choices("vwxyz", k=60)) + "".join(r.choices("abcde", k=30_000))  # made up: one word, as in text without spaces
    assert model.predict(run)[0] == "ab"
    docs = table(spark, texts + [None, "12 34"])
    found = {x["doc_id"]: (x["lang_pred"], x["lang_score"]) for x in language.identify(docs, model).collect()}
    assert all(found[i][0] == ("ab" if i % 2 else "vz") for i in range(60))
    assert found[60] == found[61] == ("und", 0.0)


def test_pieces_round_trip_and_stream_like_a_full_search(texts):
    codec = pieces.piece_codec(pieces.default_vocabulary())
    for text in [t for t in texts if t] + ["▁ a  b▁", "tab\tand 漢字 🙂", "\n\n x"]:
        assert codec.decode(codec.encode(text)) == text
    scores = dict(codec.pieces.values())
    for word in (" international", " unbelievableness", "anticipation"):
        best = [0.0] + [-np.inf] * len(word)
        for j in range(1, len(word) + 1):
            best[j] = max(best[i] + codec.pieces[word[i:j]][1] for i in range(j) if word[i:j] in codec.pieces)
        assert sum(scores[i] for i in codec.stream(word)) == pytest.approx(best[-1])


def test_slots_are_a_permutation_and_shards_hold_every_sequence(spark, texts):
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(shards.slots(np.arange(n), n, 7)) == list(range(n))
    docs = table(spark, texts)
    made = shards.training_shards(docs, key=3, length=64, shard_size=16)
    rows = sorted(made.collect(), key=lambda r: r["first_slot"])
    assert all(len(r["payload"]) == r["n_sequences"] * r["stride"] == 128 * len(r["doc_ids"]) for r in rows)
    want = Counter(bytes(r["ids"]) for r in shards.token_sequences(docs, 64).collect())
    payload = b"".join(r["payload"] for r in rows)
    assert Counter(payload[i:i + 128] for i in range(0, len(payload), 128)) == want
    assert b"".join(r["ids"] for r in shards.read_from(made, 21).collect()) == payload[21 * 128:]


def test_search_is_exact(spark):
    g = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in g.integers(-9, 9, 20)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20), (303, [])]
    df = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    found = defaultdict(list)
    for r in search.top_products(df.where("id < 20"), df, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    for q, own in vectors[:20]:
        every = sorted((-float(np.dot(own, v)), i) for i, v in vectors if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in every]


def test_search_counts_repeated_rows_once(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(12)]
    df = spark.createDataFrame(vectors + vectors[8:] * 2, "id long, vector array<double>")
    found = search.top_products(df.where("id >= 10"), df, 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in found] == [(10, i) for i in (11, 9, 8, 7, 6)] + [(11, i) for i in (10, 9, 8, 7, 6)]


def test_lattice_sums_all_segmentations():
    lattice = likelihood.Lattice({"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -1.5, "▁a": -3.0})
    want = np.log(np.exp(-1 - 2 - 2.5) + np.exp(-1 - 1.5) + np.exp(-3 - 2.5))
    assert lattice.score("ab") == pytest.approx(want)


def test_text_scores(spark, texts):
    docs = table(spark, texts).selectExpr("*", "doc_id % 10 = 0 held_out")
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 10 for w in own)
    total = sum(counts.values())
    for r in likelihood.score_texts(docs).collect():
        own = words[r["doc_id"]]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_urls_follow_rules_then_models(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "good.org/": "allow"}
    rows = [(i, f"http://{'spam-pills' if i % 2 else 'news-daily'}{i}.{'net' if i % 2 else 'good.org'}/{'buy' if i % 2 else 'read'}") for i in range(200)]
    rows += [(900, "http://Example.NET/en/x?q"), (901, "http://spam-pills7.info/buy"), (902, "http://news-daily9.info/read"),
             (903, None), (904, "no scheme"), (905, "http://a.net")]
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (found[900]["host"], found[900]["path"], found[900]["rule"], found[900]["verdict"]) == ("example.net", "/en/x", "example.net/en/", "allow")
    assert found[901]["verdict"] == "block" and found[902]["verdict"] == "allow"
    assert found[903]["host"] == found[904]["path"] == "" and found[905]["rule"] is None


def test_empty_tables(spark):
    none = table(spark, []).selectExpr("*", "true held_out")
    for df in (packing.pack_documents(none), jaccard.near_duplicates(none), passages.remove_repeats(none), quality.ledger(none),
               language.identify(none, language.fit_languages(none)), pieces.encode_texts(none), shards.training_shards(none, 1),
               likelihood.score_texts(none), urls.judge_urls(none.selectExpr("text url"), {"net/": "block"})):
        assert df.count() == 0


def test_piece_search_gives_ids_out_while_it_reads_one_long_run():
    codec = pieces.piece_codec(pieces.default_vocabulary())
    for character in "a=一":
        read = 0

        def characters():
            nonlocal read
            for read in range(1, 4001):
                yield character

        waiting, given = 0, 0
        for i in codec.stream(characters()):
            waiting = max(waiting, read - given)
            given += len(codec.text_of[i]) / len(character.encode())
        assert waiting <= 4 * codec.longest


def test_encoded_documents_are_decoded_to_the_same_texts(spark):
    texts = [None, "", "  two  spaces ", "tab\tand\nline", "一\U0001f600x", "same", "same"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r.text for r in pieces.decode_texts(pieces.encode_texts(docs)).collect()}
    assert found == dict(enumerate(texts))


def test_a_passage_in_hundreds_of_documents_links_only_the_similar_ones(spark):
    # Made-up documents: all share one passage, and each tenth has a near copy.
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [f"{passage} " + " ".join(f"own{i}x{k}" for k in range(60)) for i in range(400)]
    texts += [f"{texts[i]} more" for i in range(0, 400, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: i if i < 400 else 10 * (i - 400) for i in range(len(texts))}


def test_decoding_does_not_build_what_only_encoding_needs():
    codec = pieces.PieceCodec(pieces.default_vocabulary())
    assert codec.decode([codec.pieces[" the"][0]]) == " the" and "begun" not in vars(codec)
    assert codec.decode(codec.encode("over the hills")) == "over the hills" and "begun" in vars(codec)


def test_short_words_are_searched_whole_and_get_the_ids_of_the_stream():
    codec = pieces.PieceCodec(pieces.default_vocabulary())
    streamed, codec.stream = codec.stream, None
    for word in [" hills", "aaaaaaaaaaaaa", " Unausgeschlafenheit", "z\u00e9bre\U0001f600\u4e2d", "\ud800", " "]:
        assert codec.encode(word).tolist() == list(streamed(word))


def test_blocks_shared_within_a_bucket_are_the_same_in_any_number_of_turns(monkeypatch):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 60, 20).astype(np.uint64) for _ in range(8)]
    bucket = pd.DataFrame({"bucket": [3], "sets": [np.arange(8).tobytes()], "terms": [np.full(8, 5).tobytes()],
                           "counts": [np.full(8, 20, dtype=np.int32).tobytes()], "blocks": [jaccard._short(np.concatenate(blocks))]})
    found = []
    for turns in (1, 4):
        monkeypatch.setattr(jaccard, "TURNS", turns)
        found.append({(r.fingerprint, k) for r in jaccard._shared(bucket).itertuples() for k in r.keys})
    shared = sum(any(x in other for j, other in enumerate(blocks) if j != i) for i, own in enumerate(blocks) for x in np.unique(own))
    assert found[0] == found[1] and len(found[0]) == shared
