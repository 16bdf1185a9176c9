"""Document operators against plain restatements of what they compute, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revenue_signals.llm import (language, lattice, mixing, near_duplicates, order_minhash, pieces, repeats,
                                 sentencepieces, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, spans string"


def made_up(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sol"]) for _ in range(rng.randint(1, 4)))
    base = [" ".join(word() for _ in range(rng.choice([3, 8, 70, 160]))) for _ in range(30)]
    shared = " ".join(word() for _ in range(60))
    texts = base + [base[5], base[5].upper(), base[7] + " tail", shared + " " + base[9], base[11] + "\n" + shared,
                    None, "", "  ", "\t7 8", "x" * 30_000, "\u00e9\u6f22 \u2581 <|x|>", shared]
    return [(i * 3, t, ["aa", "bb", None][i % 3], ["s", "t", None][i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = {}
    for i, text, *_ in made_up():
        w = [x.lower() for x in words(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_unevenly_edited_copies_link_as_all_pairs_do(spark):
    rng = random.Random(7)
    text = [f"w{i}" for i in range(400)]
    copies = []
    for i in range(500):  # made-up copies of one text, from lightly to heavily edited
        w = list(text)
        for k in rng.sample(range(400), rng.randint(2, 26)):
            w[k] = f"x{i}_{k}"
        copies.append(w)
    sets = [{tuple(w[k : k + 5]) for k in range(396)} for w in copies]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            both = len(x & sets[b])
            if group[a] != group[b] and 100 * both >= 75 * (len(x) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert 50 < sum(g == max(set(group), key=group.count) for g in group) < 450
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(copies)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()} == dict(enumerate(group))


def test_repeats_equal_every_window_looked_up(docs, nothing):
    rows, seen, want = made_up(), {}, {}
    for i, text, *_ in rows:
        w = words(text)
        for s in range(len(w) - 49):
            seen.setdefault(tuple(w[s : s + 50]), i)
    for i, text, *_ in rows:
        w = words(text)
        gone = {k for s in range(len(w) - 49) if seen[tuple(w[s : s + 50])] < i for k in range(s, s + 50)}
        want[i] = (len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    got = repeats.without_repeats(docs)
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got.collect()} == want
    assert sum(n for n, _ in want.values()) > 150
    assert {r.spans for r in got.collect()} == {"clash"}
    assert repeats.without_repeats(nothing).count() == 0


def test_rows_with_one_key_lose_only_their_own_repeats(spark):
    text = lambda start, count: " ".join(f"w{start + k}" for k in range(count))
    rows = [(1, text(0, 200)), (2, text(1000, 200)), (2, text(0, 120)), (2, "short"), (2, text(0, 120)), (3, text(1100, 60) + " end"), (None, text(0, 99))]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    wanted = [0, 0, 120, 0, 120, 60, 0]
    assert sorted((str(r.doc_id), r.text, r.n_removed) for r in got) == sorted((str(i), t, n) for (i, t), n in zip(rows, wanted, strict=True))


def test_blocks_of_a_text_with_more_words_than_places(monkeypatch):
    monkeypatch.setattr(repeats, "_PLACE", np.uint64(127))
    codes, starts = np.random.default_rng(8).integers(0, 1 << 63, 1000).astype(np.uint64), np.array([0, 30, 700, 1000])
    grams, seen = repeats.runs(codes, 12), []
    for document, first, last, anchor, _ in zip(*repeats._blocks(codes, starts, 50, 12), strict=True):
        seen += [(document, k) for k in range(first, last + 1)]
        assert anchor in grams[starts[document] + last : starts[document] + first + 39]
    assert sorted(seen) == [(1, k) for k in range(621)] + [(2, k) for k in range(251)]


def test_fingerprints_follow_order_and_edits(docs, nothing):
    rng = random.Random(2)
    text = " ".join(rng.choice("alpha beta gamma delta epsilon zeta".split()) + str(rng.randint(0, 99)) for _ in range(300))
    half = text.split()
    swapped = " ".join(half[150:] + half[:150])
    shuffled = " ".join(sorted(half, key=lambda w: w[::-1]))
    sign = order_minhash.signature
    assert order_minhash.likeness(sign(text), sign(text)) == 1
    near = order_minhash.likeness(sign(text), sign(text.replace("alpha1", "beta1")))
    assert near > order_minhash.likeness(sign(text), sign(swapped)) > order_minhash.likeness(sign(text), sign(shuffled))
    assert len(sign(None)) == len(sign("")) == 0 and len(sign("ab")) == order_minhash.HASHES
    rows = sorted(made_up(), reverse=True)
    got = {r.doc_id: r for r in order_minhash.compare_edited(docs).collect()}
    for (i, text, *_), (_, other, *_) in zip(rows, rows[1:] + rows[:1]):
        old, new = text or "", other or ""
        edited = old[: len(old) - len(old) // 2] + new[: len(old) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(old)
    assert order_minhash.compare_edited(nothing).count() == 0
    assert order_minhash.with_fingerprints(docs).where("text = '' or text is null").select("fingerprint").distinct().count() == 1


def test_pieces_restore_every_text_and_score_best(docs, nothing):
    vocabulary = pieces.load(pieces.model_path())
    coded = sentencepieces.decoded(sentencepieces.encoded(docs, vocabulary), vocabulary).collect()
    assert all(r.decoded == (r.text or "") for r in coded)
    assert sentencepieces.encoded(nothing, vocabulary).count() == 0
    for word, found in sentencepieces.best_pieces([" solren", " there", " the", "lolo"], vocabulary):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[s] + vocabulary.weights[vocabulary.ids[word[s:end]]] for s in range(end) if word[s:end] in vocabulary.ids))
        assert abs(sum(vocabulary.weights[i] for i in found) - best[-1]) < 1e-9


def test_lattice_sums_all_segmentations_and_counts_training_words(docs, nothing):
    vocabulary = pieces.load(pieces.model_path())
    model = lattice.fit(vocabulary, ["kalo", "miren"], rounds=1)

    def total(word: str) -> float:
        if not word:
            return 1.0
        return sum(np.exp(model.weights[vocabulary.ids[word[:k]]]) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in vocabulary.ids)

    assert np.exp(next(model.log_chances(["kalo"])) - model.end) == pytest.approx(total(" kalo"))
    counts, tokens = {}, {}
    for i, text, *_ in made_up():
        tokens[i] = [x.lower() for x in words(text)] + [None]
        for t in tokens[i] if zlib.crc32(str(i).encode()) % 5 != 1 else []:
            counts[t] = counts.get(t, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in lattice.scored(docs, vocabulary, language.held_out(F.col("doc_id"), 5, 1)).collect():
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * (v + 1))) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens[r.doc_id]), n, sum(t in counts for t in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert lattice.scored(nothing, vocabulary, F.lit(False)).count() == 0


def test_pieces_are_fitted_on_every_word_of_a_table(spark):
    vocabulary, rng = pieces.load(pieces.model_path()), random.Random(6)
    distinct = sorted({"".join(rng.choice("abdeiklmnorstu\u6f22") for _ in range(rng.randint(1, 7))) for _ in range(3000)})
    table = spark.createDataFrame([(w,) for w in distinct], "word string").repartition(3)
    spread, alone = lattice.fit_table(vocabulary, table, len(distinct), rounds=2), lattice.fit(vocabulary, distinct, rounds=2)
    assert np.allclose(spread.weights, alone.weights) and (spread.byte, spread.end) == pytest.approx((alone.byte, alone.end))


def test_language_of_held_out_texts(spark, data_root, nothing):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    out = language.held_out(F.col("doc_id"), 4, 2)
    network = language.learn(docs.where(~out), steps=150)
    held = language.with_language(docs.where(out), network).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.9 and all(0 <= r.score <= 1 for r in held)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.with_language(odd, network).collect()} == {("und", 0.0)}
    assert language.with_language(odd, language.learn(nothing)).count() == 3


def test_only_recognised_languages_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rng = random.Random(3)
    noise = [" ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(7)) for _ in range(80)) for _ in range(60)]  # made up for the test
    odd = spark.createDataFrame([(-1 - i, x) for i, x in enumerate([*noise, None, "12 %"])], "doc_id long, text string")
    out = language.held_out(F.col("doc_id"), 4, 2)
    clean = docs.where(out & F.col("text").rlike(r"\p{L}")).select("doc_id", "text")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.where(~out).unionByName(odd, allowMissingColumns=True), "").select("doc_id").collect()}
    assert not [i for i in kept if i < 0]
    scored = language.recognised(clean.withColumn("score", F.lit("own")), language.learn(docs.where(~out), noise=True))
    assert scored.where("score = 'own'").count() == clean.count()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_few_uneven_documents_still_come_near_the_target(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * int(rng.paretovariate(0.9) * 20 % 900), "abcdef"[i % 6]) for i in range(300)], "doc_id long, text string, source string")
    sources = mixing.with_copies(docs).groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sources) == 6 and all(abs(r.taken - r.target) < 0.05 * r.target for r in sources)


def test_mix_meets_targets_and_reruns_agree(spark, nothing):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 40), None, "abc"[min(2, i % 7)] if i % 11 else None, "") for i in range(3000)], SCHEMA)
    rows = mixing.with_copies(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken: dict = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken.setdefault(source[r.doc_id], [0, r.target, r.source_size])[0] += r["size"] * r.copies
    assert sum(t[1] for t in taken.values()) == pytest.approx(sum(t[2] for t in taken.values()))
    for words_, target, size in taken.values():
        assert abs(words_ - target) < 0.03 * target + 80 and target <= 3 * size
    assert sorted(rows) == sorted(mixing.with_copies(docs.repartition(7)).collect())
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)
    assert mixing.with_copies(nothing).count() == 0


def test_token_files_give_back_every_document(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer, start, want = Tokenizer.from_file(file), 0, {}
    for i, text, *_ in made_up():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_shards(docs, str(tmp_path / "shards"), file)
    read = lambda df: {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in df.collect()}
    assert read(token_files.read_all(spark, str(tmp_path / "shards"))) == want
    assert read(token_files.find(spark, str(tmp_path / "shards"), [6, 7, 9, -1])) == {k: want[k] for k in (6, 9)}
    token_files.write_shards(nothing, str(tmp_path / "none"), file)
    assert token_files.read_all(spark, str(tmp_path / "none")).count() == 0
