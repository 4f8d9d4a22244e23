"""Jobs on documents, against brute force over small tables made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimbench.llm import exact_copies, language, markov, mixing, near_copies, packing, token_files, tokens
from claimbench.llm.tokens import default_tokenizer, text_encoder

SCHEMA = "doc_id long, text string, source string, node string, ids string, row string"


def made_up_texts(n=120, seed=1):
    """Prose of invented words, with copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "el", "ou", "té", "ri", "ka"]) for _ in range(rng.randint(1, 3)))
    prose = lambda k: " ".join(word() + rng.choice(["", "", "", ",", ".\n"]) for _ in range(k))
    passage = prose(60)
    texts = [prose(rng.choice([3, 30, 90, 400])) for _ in range(n)]
    for i in range(0, n, 4):
        words = texts[i + 1].split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    for i in range(2, n, 9):
        texts[i] = f"{texts[i]} {passage}"
    return texts + [None, "", " \n ", "one", "One", "a b c d e", "a b c d e f", None, "<|endoftext|>  x", "\x1c!\x1c a", texts[0], texts[0], "1 2 ² 中文 aβ it's"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    # Two rows without an id, and one row twice.
    return [*((i, x) for i, x in enumerate(texts)), (None, texts[0]), (None, "no id"), (5, texts[5])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, x, None if n % 5 == 4 else f"s{n % 5 if n % 3 else 0}", "x", "y", "z") for n, (i, x) in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(text):
    return text_encoder(default_tokenizer()).whole(text or "") + b"\0\0\0\0"


def words_of(text):
    data = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", data)


def test_pieces_give_the_ids_of_the_whole_text(rows):
    encoder = text_encoder(default_tokenizer())
    for _, text in rows:
        assert encoder.encode(text) == encoder.whole(text or "")


def test_token_files_round_trip(docs, rows, empty, tmp_path):
    read = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "a"), default_tokenizer())).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in read) == Counter((i, encoded(x)) for i, x in rows)
    assert [r["start"] for r in read] == [0, *np.cumsum([r["n_tokens"] for r in read])[:-1]]
    assert token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "b"), default_tokenizer())).count() == 0


def test_elias_fano_returns_every_value():
    for values in ([0], [5], [0, 0, 0, 7], np.cumsum(np.random.default_rng(0).integers(0, 3000, 5000)), [1 << 40]):
        assert token_files.EliasFano.encode(np.array(values)).select(np.arange(len(values))).tolist() == list(values)


def test_packing_places_every_id_once(docs, rows, empty):
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), default_tokenizer(), capacity=64).collect()
    texts = defaultdict(dict)
    used = defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]][p["start"]] = bytes(p["ids"])
        used[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {i: b"".join(x[k] for k in sorted(x)) for i, x in texts.items()} == {i: encoded(x) for i, x in rows if i is not None}
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(n for places in used.values() for _, n in places) > 0.9 * 64 * len(used)
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_best_fill_finds_the_closest_sum():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randint(1, 12) for _ in range(rng.randint(1, 7)))
        sums = {0}
        for x in counts.elements():
            sums |= {s + x for s in sums}
        picked = packing.best_fill(counts, 20)
        assert sum(x * n for x, n in picked.items()) == max(s for s in sums if s <= 20)
        assert all(n <= counts[x] for x, n in picked.items())


def test_exact_copies(docs, rows, empty, tmp_path):
    found = exact_copies.mark_copies(docs, str(tmp_path / "a")).collect()
    groups = defaultdict(list)
    for i, x in rows:
        groups[x or ""].append(i)
    by_digest = {hashlib.sha256(x.encode()).hexdigest(): ids for x, ids in groups.items()}
    assert len(found) == len(rows)
    for r in found:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter(by_digest.keys())
    assert exact_copies.mark_copies(empty, str(tmp_path / "b")).count() == 0


def test_chunks_make_up_the_text(docs):
    from pyspark.sql import functions as F

    assert docs.where(F.array_join(exact_copies.chunks(F.col("text")), "") != F.col("text")).count() == 0


@pytest.mark.parametrize("tile_rows, group_shingles, common", [(4096, 2_000_000, 100_000), (3, 900, 40), (3, 900, 0)])
def test_near_copies_match_all_pairs(spark, docs, rows, empty, tmp_path, monkeypatch, tile_rows, group_shingles, common):
    monkeypatch.setattr(near_copies, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", group_shingles)
    monkeypatch.setattr(near_copies, "COMMON", common)
    sets, root = [], {}
    for i, x in rows:
        words = words_of(x)
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
        root[i] = i
    find = lambda i: i if root[i] == i else find(root[i])
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = near_copies.mark_near_copies(docs, str(tmp_path / "a")).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == Counter((i, len(a), find(i)) for i, a in sets)
    assert near_copies.mark_near_copies(empty, str(tmp_path / "b")).count() == 0


def test_a_shared_passage_brings_no_texts_together(spark):
    # Made up: 300 texts of 100 words of their own, with the same 80 words in their midst.
    passage = " ".join(f"p{i}" for i in range(80))
    texts = [" ".join(f"w{n}x{i}" for i in range(50)) + f" {passage} " + " ".join(f"w{n}y{i}" for i in range(50)) for n in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    common = near_copies.common_shingles(docs)
    assert len(common) == 76
    assert near_copies.tiles(near_copies.features(docs, common)).count() == 0
    assert near_copies.tiles(near_copies.features(docs, common[:0])).count() > 0


def test_most_frequent_keeps_what_is_common():
    rng = np.random.default_rng(5)
    keys, counts, seen = np.empty(0, np.uint64), np.empty(0, np.int64), Counter()
    for _ in range(20):
        new = np.concatenate([np.repeat(np.arange(5), 40), rng.integers(5, 1 << 40, 300)]).astype(np.uint64)
        seen.update(new.tolist())
        keys, counts = near_copies.most_frequent(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]), 50)
        assert len(keys) <= 50
    found = dict(zip(keys.tolist(), counts.tolist()))
    assert all(0 <= seen[k] - found[k] <= seen.total() / 50 for k in range(5))


def test_mixing_keeps_all_documents_and_meets_the_limit(docs, rows, empty, tmp_path):
    plan = mixing.plan_mix(docs, str(tmp_path / "a"), max_passes=1.5)
    shares = {r["source"]: r for r in plan.collect()}
    used = mixing.apply_mix(docs, plan).collect()
    assert len(used) == len(rows) and min(r["copies"] for r in used) == 1
    size, all_size = Counter(), Counter()
    for r in used:
        n = len((r["text"] or "").encode())
        size[r["source"]] += n * r["copies"]
        all_size[r["source"]] += n
    passes = {s: size[s] / all_size[s] for s in size}
    assert {s: r["size"] for s, r in shares.items()} == dict(all_size)
    assert max(passes.values()) <= 1.5 + 3000 / min(all_size.values()) and sum(r["weight"] for r in shares.values()) == pytest.approx(1)
    for s, r in shares.items():
        assert size[s] / sum(size.values()) == pytest.approx(r["weight"], abs=0.06)
    assert mixing.apply_mix(empty, mixing.plan_mix(empty, str(tmp_path / "b"))).count() == 0


@pytest.mark.parametrize("at_hand, passes", [(250_000, 1), (3, 2)])
def test_markov_scores(spark, docs, rows, empty, tmp_path, monkeypatch, at_hand, passes):
    monkeypatch.setattr(markov, "AT_HAND", at_hand)
    monkeypatch.setattr(markov, "GROUP_WORDS", 5000)
    counts = markov.count_words(docs)
    counts.write.parquet(str(tmp_path / "counts"))
    counts = spark.read.parquet(str(tmp_path / "counts"))
    words = markov.vocabulary(counts)
    model = markov.train(docs, words, str(tmp_path / "a"), sample=50, rounds=5, passes=passes)
    found = markov.score_texts(docs, model).collect()
    tokens = [(i, [*words_of(x), None]) for i, x in rows]
    n = Counter(w for _, x in tokens for w in x)
    total = sum(n.values())
    base = lambda x: sum(np.log10((n[w] + 0.1) / (total + 0.1 * (len(n) + 1))) for w in x)
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == sorted((i or -1, len(x), len(x), round(base(x), 6)) for i, x in tokens)
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert markov.score_texts(empty, model).count() == 0


def test_rare_words_tell_states_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(markov, "SYMBOLS", 10)
    monkeypatch.setattr(markov, "AT_HAND", 12)
    # Two made-up languages; their rare words end alike, so only the words themselves tell them apart.
    rng = random.Random(3)
    text = lambda x: " ".join(rng.choice([f"{x}{rng.randrange(5)}", f"{x}{rng.randrange(60)}xx"]) for _ in range(40))
    docs = spark.createDataFrame([(i, text("ab"[i % 2])) for i in range(400)], "doc_id long, text string")
    model = markov.train(docs, markov.vocabulary(markov.count_words(docs)), str(tmp_path / "a"))
    rare = [" ".join(f"{x}{i}xx" for i in range(40)) for x in "ab"]
    mixed = " ".join(f"{'ab'[i % 2]}{i}xx" for i in range(40))
    pure, other, both = (r["score"] - r["base_score"] for r in markov.score_texts(spark.createDataFrame(enumerate([*rare, mixed]), "doc_id long, text string"), model).orderBy("doc_id").collect())
    assert min(pure, other) > both + 5


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    draw = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = markov.MarkovModel(draw(2), draw(2, 2), draw(2, 3).T)
    symbols, bounds = np.array([0, 2, 1, 1, 0]), np.array([0, 3, 5])
    for (a, b), found in zip([(0, 3), (3, 5)], markov.log10_likelihood(model, symbols, bounds)):
        total = 0
        for path in np.ndindex(*[2] * (b - a)):
            p = model.start[path[0]] * model.emit[symbols[a], path[0]]
            for t in range(1, b - a):
                p *= model.move[path[t - 1], path[t]] * model.emit[symbols[a + t], path[t]]
            total += p
        assert found == pytest.approx(np.log10(total))
    start, moves, pairs = markov.expected_counts(model, symbols, bounds)
    assert start.sum() == pytest.approx(2) and moves.sum() == pytest.approx(3) and pairs.sum(axis=1) == pytest.approx([2, 2, 1])


def test_long_texts_count_as_if_uncut(monkeypatch):
    rng = np.random.default_rng(1)
    draw = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = markov.MarkovModel(draw(3), draw(3, 3), draw(3, 9).T)
    bounds = np.array([0, 40, 41, 48, 90, 94])
    symbols = rng.integers(0, 9, bounds[-1])
    whole = markov.expected_counts(model, symbols, bounds)
    monkeypatch.setattr(markov, "PIECE", 7)
    for batch in (1, 20, 1000):
        monkeypatch.setattr(markov, "BATCH_WORDS", batch)
        for found, wanted in zip(markov.add_up(model, symbols, bounds), whole):
            assert found == pytest.approx(wanted)


def test_languages_of_unseen_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.identified_languages(spark, small_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(found) > 20 and np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95


def test_languages_of_odd_rows(spark, small_dir, docs, rows, empty):
    model = language.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    found = language.identify(docs, model).collect()
    assert len(found) == len(rows)
    for r in found:
        known = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in model.languages) == known and 0 <= r["score"] <= 1 and (known or not r["accepted"])
    assert language.identify(empty, model).count() == 0
    assert language.train(empty, lang="source") is None
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in language.identify(docs, None).collect()} == {("und", 0.0, False)}


def test_a_language_that_training_did_not_see_is_rejected(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train(documents)
    # Sentences made up for the test, in a language without labels and in one with.
    said = ["Gli uccelli volano verso il mare quando il vento soffia dalla montagna e i ragazzi giocano nella piazza", "The children play in the market square when the wind comes down from the mountains towards the sea"]
    found = language.identify(spark.createDataFrame(enumerate(said), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["accepted"] for r in found] == [False, True]
    kept = language.identify(documents.where("lang IS NOT NULL"), model)
    assert kept.where("NOT accepted").count() < 0.02 * kept.count()


def test_sources_of_equal_size_get_equal_weight_in_any_script(spark, tmp_path):
    said = [(i, "市场上的孩子们在玩耍" * 10 if i % 2 else "the children play in one square " * 10, "ab"[i % 2]) for i in range(40)]
    size = {s: sum(len(x.encode()) for _, x, of in said if of == s) for s in "ab"}
    said.append((40, "x" * abs(size["a"] - size["b"]), min(size, key=size.get)))
    plan = mixing.plan_mix(spark.createDataFrame(said, "doc_id long, text string, source string"), str(tmp_path / "out"))
    assert [r["weight"] for r in plan.collect()] == [0.5, 0.5]


def test_selection_matches_a_plain_one(spark, docs, tmp_path):
    plan = mixing.plan_mix(docs, str(tmp_path / "out"), max_passes=1.7)
    found = mixing.apply_mix(docs, plan).select("doc_id", "text", "source", "copies", mixing.place(F.col("doc_id"), 0).alias("place")).collect()
    plan = {r["source"]: r for r in plan.collect()}
    least = min(r["weight"] / r["share"] for r in plan.values())
    for source, r in plan.items():
        use, so_far = r["weight"] / r["share"] / least, 0
        of_source = sorted((x for x in found if x["source"] == source), key=lambda x: x["place"])
        for x in of_source:
            # A partial pass takes documents until its budget is used up; rows with one id go together.
            before = sum(len((y["text"] or "").encode()) for y in of_source if y["place"] < x["place"])
            assert x["copies"] == int(use + 1e-9) + (before < (use - int(use + 1e-9)) * r["size"] - 1e-6), (source, x)


def test_texts_without_blanks_do_not_fill_memory(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1 << 16)
    encoder = tokens.TextEncoder(default_tokenizer())
    rng = random.Random(2)
    for _ in range(400):
        encoder.encode("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)))
    assert not encoder and not encoder.older
    for i in range(2000):
        assert encoder.encode(f" word{i}x") == encoder.whole(f" word{i}x")
    assert len(encoder) + len(encoder.older) < 2 * (1 << 16) / tokens.PIECE_BYTES + 2
