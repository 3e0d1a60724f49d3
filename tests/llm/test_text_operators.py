import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from hybridrec.llm import class_model, line_quality, near_copies, packing, repeats, token_ids, toxicity
from hybridrec.llm.words import split_words
from tests.llm.texts import SCHEMA, corpus, documents, lower, words


def _by_id(rows, *names):
    return {r["doc_id"]: tuple(r[n] for n in names) for r in rows.collect()}


def _shingles(text):
    w = words(lower(text))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_copies_match_all_pairs(spark):
    rows = corpus()
    sets = {r[0]: _shingles(r[1]) for r in rows}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    want = {i: (len(s), top(i)) for i, s in sets.items()}
    assert len({c for _, c in want.values()}) < len(want) - 3
    assert _by_id(near_copies.group_near_copies(documents(spark, rows)), "n_shingles", "component_id") == want


def test_split_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_DOCUMENTS", 3)
    base = [f"v{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :]), "en", "s", 0, "", 0) for i in range(20)]
    got = _by_id(near_copies.group_near_copies(documents(spark, rows)), "component_id")
    assert set(got.values()) == {(0,)}


def test_every_row_without_an_id_is_grouped_by_its_text(spark):
    base = [f"v{i}" for i in range(100)]
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(6)] + ["another text of some six words"] * 3
    rows = [(None, text, "en", "s", 0, "", 0) for text in texts] + [(7, " ".join(base), "en", "s", 0, "", 0)]
    got = near_copies.group_near_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0)] * 3 + [(0, 96, 7)] * 6 + [(7, 96, 7)]


@pytest.mark.parametrize("counters", [1 << 20, 64], ids=["sparse_sketch", "full_sketch"])
def test_repeats_match_a_scan_of_all_windows(spark, counters):
    rows, seen, want = corpus(2), set(), {}
    for i, text, *_ in rows:
        w = words(text)
        gone = set()
        for at in range(len(w) - 19):
            window = tuple(w[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        want[i] = (" ".join(x for at, x in enumerate(w) if at not in gone), len(w), len(gone))
    assert sum(n for *_, n in want.values()) > 1000
    out = repeats.remove_repeats(documents(spark, rows), counters=counters)
    assert _by_id(out, "text", "n_words", "n_removed") == want and set(out.columns) == {c.split()[0] for c in SCHEMA.split(", ")} | {"n_removed"}


def test_text_statistics_match_plain_counting(spark):
    rows, want = corpus(3), {}
    for i, text, *_ in rows:
        w, seen, dup = words(text), set(), 0
        for line in (text or "").split("\n"):
            dup += bool(words(line)) and line in seen
            seen.add(line)
        counts = Counter(tuple(w[a : a + 3]) for a in range(len(w) - 2))
        covered = {a + k for a in range(len(w) - 2) if counts[tuple(w[a : a + 3])] > 1 for k in range(3)}
        want[i] = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert _by_id(line_quality.judge_quality(documents(spark, rows)), *line_quality.STATISTICS, "base_failed") == want


def test_documents_of_boilerplate_go_and_copies_stay(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    notice = text("notice", 60)
    rows = [(i, f"{notice}\n{text(f'a{i}x', 20)}", "en", "host", 0, "", 0) for i in range(30)]  # little else
    rows += [(100 + i, f"{notice}\n{text(f'b{i}x', 100)}", "en", "host", 0, "", 0) for i in range(5)]
    rows += [(200 + i, f"{text('copy', 70)}\n{text('same', 70)}", "en", "host", 0, "", 0) for i in range(40)]
    kept = _by_id(line_quality.clean_documents(documents(spark, rows)), "text")
    assert set(kept) == {*range(100, 105), *range(200, 240)}
    assert kept[100] == (text("b0x", 100),) and kept[200] == (rows[-1][1],)


def test_pages_of_one_template_count_each_and_near_copies_once(spark):
    # made-up pages and copies: a template of ten lines with five own ones, and two articles with one line edited in each copy
    line = lambda name: " ".join(f"{name}{i}" for i in range(12))
    rows = [(i, "\n".join([line(f"menu{k}x") for k in range(10)] + [line(f"p{i}x{k}x") for k in range(5)]), "en", "shop", 0, "", 0) for i in range(40)]
    for i in range(1000):
        article = [line("header")] + [line(f"news{i % 2}x{k}x") for k in range(6)]
        article[1 + i // 2 % 6] = line(f"edit{i}x")
        rows.append((1000 + i, "\n".join(article), "en", "paper", 0, "", 0))
    got = _by_id(line_quality.judge_quality(documents(spark, rows)), "kept", "n_boilerplate")
    assert {got[i] for i in range(40)} == {(False, 120)}
    assert {got[i] for i in range(1000, 2000)} == {(True, 0)}


def test_maximal_segments_match_their_definition():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxicity_separates_held_out_documents(spark):
    rows = [(i, " ".join(f"w{(i * 7 + k) % 90}" for k in range(80)) + (f" vile{i % 9} vile{i % 5}" if i % 4 == 0 else ""), "en", "s", 0, "", 0) for i in range(400)]
    rows += [(900, None, None, None, None, None, None), (901, "", "en", "s", 0, "", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].score >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(200, 400))
    assert got[900].score == got[901].score == 0
    span = got[204].passages[0]
    assert "vile" in rows[204][1][span.start : span.end]
    assert {r.doc_id for r in toxicity.keep_clean(docs, model).collect()} == {i for i in got if i >= 900 or i % 4}
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 1"))
    assert toxicity.score_toxicity(docs, none).where("score > 0").isEmpty()


def test_class_model_counts_exactly_and_beats_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(class_model, "TABLE_WORDS", 40)  # so that most words go the way of rare ones
    tongues = [[f"{t}{i}" for i in range(60)] for t in ("ab", "cd", "ef")]
    rows = [(i, " ".join(tongues[i % 3][(i * i + k * k) % 60] for k in range(50)), "", "s", 0, "", 0) for i in range(240)]
    rows += [(500, None, None, None, None, None, None), (501, "never seen", "", "s", 0, "", 0)]
    docs = documents(spark, rows)
    train = docs.where("doc_id < 200")
    model, counts = class_model.fit_classes(train)
    got = _by_id(class_model.score_texts(docs, model, counts), "n_tokens", "n_known", "base_score", "score")
    seen = Counter(t for i, text, *_ in rows if i < 200 for t in [*words(text), None])
    total = sum(seen.values()) + len(seen) + 1
    for i, text, *_ in rows:
        tokens = [*words(text), None]
        assert got[i][:2] == (len(tokens), sum(t in seen for t in tokens))
        assert got[i][2] == pytest.approx(sum(math.log10((seen[t] + 1) / total) for t in tokens))
    assert sum(got[i][3] - got[i][2] for i in range(200, 240)) > 0


def test_exchange_steps_raise_the_likelihood_most():
    rng = np.random.default_rng(4)
    classes, size = np.arange(12) % 3, class_model.CLASSES
    text = rng.integers(0, 12, 3000)

    def likelihood(classes):
        pairs = Counter(zip(classes[text[:-1]].tolist(), classes[text[1:]].tolist(), strict=True))
        # the first word has nothing before it, the last one nothing after it
        ones = Counter(classes[text[:-1]].tolist()), Counter(classes[text[1:]].tolist())
        return sum(n * math.log(n) for n in pairs.values()) - sum(n * math.log(n) for side in ones for n in side.values())

    company = np.zeros((2, 12, size))
    np.add.at(company[0], (text[:-1], classes[text[1:]]), 1)
    np.add.at(company[1], (text[1:], classes[text[:-1]]), 1)
    pairs = np.zeros((2, size, size))
    for side in range(2):
        np.add.at(pairs[side], classes, company[side])
    # a word by itself goes where its neighbours are likeliest
    share = (pairs.sum(1) + 1) / (pairs.sum((1, 2))[:, None] + size)
    chance = lambda side, own, other: math.log((pairs[side, own, other] + class_model.SMOOTHING * share[side, other]) / (pairs[side, own].sum() + class_model.SMOOTHING))
    best = [max(range(class_model.LEARNED_CLASSES), key=lambda c: sum(company[side, w, o] * chance(side, c, o) for side in range(2) for o in range(3))) for w in range(12)]
    assert class_model.likeliest_classes(np.concatenate(company, axis=1), pairs).tolist() == best
    moved = classes
    for _ in range(4):
        company = np.zeros((2, 12, size))
        np.add.at(company[0], (text[:-1], moved[text[1:]]), 1)
        np.add.at(company[1], (text[1:], moved[text[:-1]]), 1)
        moved = class_model.exchange(company, moved, np.arange(12))
    assert likelihood(moved) > likelihood(classes)


def test_all_words_above_the_least_count_have_learned_classes(spark, monkeypatch):
    # two made-up tongues; words alternate between two kinds, and only a few are moved in turn
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 40)
    rng = random.Random(6)
    kinds = [[f"{kind}{i}" for i in range(100)] for kind in ("noun", "verb")]
    rows = [(i, " ".join(kinds[k % 2][min(int(rng.expovariate(0.05)), 99)] for k in range(200)), "", "s", 0, "", 0) for i in range(100)]
    model, _ = class_model.fit_classes(documents(spark, rows))
    known = model.counts >= class_model.MIN_COUNT
    assert known.sum() > 120 and (model.classes[known] <= class_model.END_CLASS).all() and (model.classes[~known] > class_model.END_CLASS).all()
    of = dict(zip(model.ids[known].tolist(), model.classes[known].tolist(), strict=True))
    nouns, verbs = ({of[i] for i in class_model.token_ids(pa.array([" ".join(kind)]))[0].tolist() if i in of} - {class_model.END_CLASS} for kind in kinds)
    assert len(nouns & verbs) <= 0.1 * len(nouns | verbs)


def test_the_sketch_grows_with_the_corpus_and_passes_little_else(spark):
    rng = random.Random(2)
    passed = []
    for n in (400, 4000):  # made-up texts without repeats, but for one in ten
        texts = [" ".join(f"{rng.randrange(10**6):x}" for _ in range(200)) for _ in range(n)]
        texts += texts[: n // 10]
        docs = documents(spark, [(i, text, "", "", 0, "", 0) for i, text in enumerate(texts)])
        sketch = repeats.build_sketch(docs, repeats.WINDOW, repeats.sketch_size(docs))
        told = [repeats.maybe_repeated(sketch, split_words(pa.array([text])).hashes(), repeats.WINDOW).mean() for text in texts[n // 10 : n : 7]]
        passed.append(np.mean(told))
    assert max(passed) < 0.1 and repeats.sketch_size(docs.where("false")) == 1 << 16


def test_token_ids_round_trip_and_equal_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_ids, "PIECE_CHARS", 50)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE)
    encoding = token_ids._encoding(open(ranks, "rb").read(), token_ids.SPLIT_PATTERN)
    assert isinstance(encoding, tiktoken.Encoding)
    rows = corpus(4, 20)
    for _, text, *_ in rows:
        pieces = [piece for piece, _ in token_ids.safe_pieces(text or "", 50)]
        assert "".join(pieces) == (text or "")
        assert [t for p in pieces for t in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text or "")
    got = _by_id(token_ids.decode_documents(token_ids.encode_documents(documents(spark, rows), ranks), ranks), "decoded")
    assert got == {i: ((text or "").encode(),) for i, text, *_ in rows}


@pytest.mark.parametrize("run", [" ", "\n", "\u3000 \t", "7", "#", "a"])
def test_long_runs_of_one_kind_encode_like_short_ones(run, monkeypatch):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE), "rb").read()
    plain, whole = (token_ids._encoding(ranks, pattern) for pattern in (token_ids.SPLIT_PATTERN, token_ids._ONE_PIECE))
    long = run * 2_000_000
    for text in (long, f"{long}word", f"word{long}", f"word {long} word"):
        assert whole.decode_bytes(token_ids.encode_text(plain, whole, text).tolist()) == text.encode()
    monkeypatch.setattr(token_ids, "_LONG_GAP", re.compile(r"\s{3,}"))
    for n in (2, 3, 4, 900):
        for text in (run * n, f"{run * n}word", f"word{run * n}", f"a{run * n}'s {run * n}\n1", f"{run * n}é{run * n}"):
            assert token_ids.encode_text(plain, whole, text).tolist() == plain.encode_ordinary(text)


def test_no_texts_give_no_ids(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE)
    assert token_ids.decode_documents(token_ids.encode_documents(documents(spark, []), ranks), ranks).isEmpty()


def test_packing_keeps_every_word_once_and_copies_apart(spark):
    rows = corpus(5)
    items = packing.measure(documents(spark, rows))
    placed = packing.pack_documents(items, capacity=100, block_documents=30).collect()
    size, room, places = {r[0]: len(words(r[1])) for r in rows}, defaultdict(int), defaultdict(list)
    for p in placed:
        room[p.sequence] += p.length
        places[p.doc_id].append((p.start, p.length))
    assert max(room.values()) <= 100 and set(places) == set(size)
    for i, parts in places.items():
        assert sum(n for _, n in parts) == size[i] and [s for s, _ in sorted(parts)] == list(range(0, max(size[i], 1), 100))
    assert len({p.sequence for p in placed if p.doc_id in (63, 64)}) == 2


def test_near_copies_never_share_a_sequence(spark):
    # made-up texts: one word differs, and two rows have the same id
    text = [f"c{k}" for k in range(60)]
    rows = [(max(i, 1), " ".join([*text[:30], f"new{i}", *text[31:]]), "en", f"s{i}", 0, "", i) for i in range(20)]
    rows += [(100, None, "en", "s", 0, "", 100)]
    items = packing.measure_near_copies(documents(spark, rows), F.col("row").cast("long"))
    placed = packing.pack_documents(items).where("length > 0").collect()
    assert len(placed) == len({p.sequence for p in placed}) == 20


def _stored(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_one_row_of_each_group_of_near_copies_stays(spark, tmp_path):
    # made-up texts: rows delivered twice, without an id, and different texts under one id
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    texts = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (6, text("c")), (6, text("d")), (7, ""), (7, "")]
    rows = [(i, t, "en", "s", 0, "", 0) for i, t in texts]
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, _stored(spark, tmp_path, rows), "").collect()]
    assert Counter(got) == Counter([texts[0], texts[2], texts[4], texts[6], texts[7], texts[8]])


def test_best_fit_takes_the_tightest_compatible_bin():
    # the bins of 7 and 6 have 3 and 4 left; the item of 3 shares a cluster with the first
    assert packing.pack([7, 6, 3], [-1, -1, -1], [0, -1, 0], 10) == [0, 1, 1]
    assert packing.pack([7, 6, 3], [-1, -1, -1], [-1, -1, -1], 10) == [0, 1, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model, counts = class_model.fit_classes(none)
    for out in (near_copies.group_near_copies(none), repeats.remove_repeats(none, counters=64), line_quality.judge_quality(none),
                line_quality.clean_documents(none), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
                class_model.score_texts(none, model, counts), packing.pack_documents(packing.measure(none))):
        assert out.select(F.count("*")).first()[0] == 0


def test_digests_are_of_the_kept_text(spark):
    text = " ".join(f"k{i}" for i in range(25))
    out = repeats.remove_repeats(documents(spark, [(1, text, "", "", 0, "", 0), (2, "new " + text, "", "", 0, "", 0)]), counters=64)
    assert _by_id(out.select("doc_id", F.sha2("text", 256).alias("h")), "h")[2] == (hashlib.sha256(b"new").hexdigest(),)


def test_the_whole_pipeline_on_odd_rows(spark, tmp_path):
    # made-up words and labels
    rng = random.Random(8)
    draw = lambda n: [f"word{rng.randrange(4000)}" for _ in range(n)]
    texts = {i: " ".join(draw(120)) + f"\n{' '.join(draw(60))}" for i in range(120)}
    passage = " ".join(draw(40))
    for i in range(0, 120, 4):  # a quarter is abusive
        texts[i] += " " + " ".join(rng.choice(["vile", "nasty"]) for _ in range(12))
    texts[1] += " " + passage
    texts[2] += " " + passage
    texts[200] = texts[3].replace(texts[3].split()[50], "changed", 1)
    rows = [(i, text, "en", f"s{i % 3}", len(text), "clash", i) for i, text in texts.items()]
    rows += [rows[5], (300, None, None, None, None, None, None), (301, "", "en", "s0", 0, "", 0), (None, " ".join(draw(200)), "en", "s0", 0, "", 0)]
    _stored(spark, tmp_path, rows)
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    placed = Counter(row["doc_id"] for row in packed if row["piece"] == 0)
    assert placed == Counter([None, *(i for i in range(120) if i % 4)])
    length = {row["doc_id"]: row["length"] for row in packed}
    assert length[1] == 220 and length[2] == 180
