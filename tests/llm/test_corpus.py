"""Corpus operators against brute force and round trips, on rows made up for
the tests."""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm import (boilerplate, byte_pairs, common, hidden_markov, packing, quality, sharding, simhash,
                           token_files, toxicity, vector_graph)
from lakeforge.llm.tokens import IDS, TextEncoder
from lakeforge.session import new_work_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LONG = "the river runs along an old stone wall and under the bridge " * 700
TEXTS = [None, "", " ", "one", "Two words", "a b c d e f g h", "a b c d e f g h", "A\tb  c\n\n d   e f\r\ng h ", LONG, LONG + "x",
         "l'été déjà  vu, 12 345.  ok", "漢字かな交じり文 🙂 <|endoftext|> it's", "x\x00y \x1cz", "tail  ", "!!!! ???"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null in every column, and columns named
    like those that the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1, "x", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (99, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(1000 + i, 1001 + i) for i in range(60)]
    root = {x: x for p in pairs for x in p}
    for _ in range(400):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["id"]: r["component"] for r in common.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert {k: found.get(k, k) for k in root} == root
    assert common.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(docs, empty):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(docs))
    prints = {i: plain(t) for i, t in [*enumerate(TEXTS), (99, None)]}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    near = {i: min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == near
    assert simhash.near_duplicates(empty).count() == 0
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(near.values()))


def test_texts_that_share_an_id_are_all_kept(spark):
    rows = [(1, "a stone wall by the old river"), (1, "seven ships sail north at dawn"), (1, "a stone wall by the old river"),
            (2, "seven ships sail north at dawn"), (None, "nobody named this one yet"), (None, "nobody named this one yet")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], rows[1], rows[4]}, key=str)


def test_close_links_cover_large_groups(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(1 << 62))
    prints = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (600, 2))}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    groups = common.components(links)
    assert groups.count() == len(prints) - 1 and groups.select("component").distinct().count() == 1


def test_byte_pairs_match_tiktoken(docs, empty):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    reference = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == reference.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]).decode() == (text or "")
    assert byte_pairs.encode_texts(empty, RANKS).count() == 0


def test_prefix_table_appends_and_edits():
    encoder = byte_pairs.pattern_encoder(RANKS, byte_pairs.PATTERN).prefixes
    data = b"internationalisation"
    table = encoder.extend(data, [])
    assert all(encoder.read(table, k) == encoder.encode(data[:k]) for k in range(len(data) + 1))
    edited = data[:9] + b"xyz"
    assert encoder.read(encoder.extend(edited, table, 9)) == encoder.encode(edited)


def test_encoding_whole_parts_looks_up_less_than_a_table():
    class Counted(dict):
        looked = 0

        def get(self, *key):
            self.looked += 1
            return super().get(*key)

    ranks = Counted(byte_pairs.pattern_encoder(RANKS, byte_pairs.PATTERN).prefixes.ranks)
    encoder, rng = byte_pairs.PrefixEncoder(ranks), np.random.default_rng(3)
    # made-up words of syllables and of single letters, the latter full of dead ends
    words = ["".join(rng.choice(["in", "ter", "na", "tion", "al", "qu", "zx", *"aeinorst"], rng.integers(1, 12))).encode() for _ in range(500)]
    tables = [encoder.read(encoder.extend(word, [])) for word in words]
    ranks.looked, by_table = 0, ranks.looked
    assert [encoder.encode(word) for word in words] == tables
    assert ranks.looked < 0.7 * by_table


def test_token_files_round_trip(spark, docs, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    folder = new_work_path(spark, "tokens")
    token_files.write_token_files(docs, folder, VOCABULARY)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([*range(len(TEXTS)), 5, 99])
    start = 0
    for row in rows:
        text = TEXTS[row["doc_id"]] if row["doc_id"] < 99 else None
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and row["start"] == start
        start += len(ids)
    token_files.write_token_files(empty, none := new_work_path(spark, "tokens"), VOCABULARY)
    assert token_files.read_token_files(spark, none).count() == 0


def test_token_files_hold_documents_without_id(spark):
    rows = [(None, "one"), (3, "two"), (None, "three words here"), (-(1 << 63), "four")]
    folder = new_work_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, VOCABULARY)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, None, -(1 << 63), 3]
    assert all(len(r["ids"]) > 4 for r in found)


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, VOCABULARY, length=64).collect()
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]] and len(row["ids"]) == 4 * row["length"]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) == 64
    long = sorted((r for r in rows if r["doc_id"] == TEXTS.index(LONG)), key=lambda r: r["piece"])
    assert [r["start"] for r in long] == np.cumsum([0] + [r["length"] for r in long])[:-1].tolist()
    assert all(r["length"] == 64 for r in long[1:])
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_open_sequences_close_the_fullest():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # closes the third, the fullest
    assert sequences.place(2) == (1, 7) and sequences.place(4) == (0, 6)


def test_shards_are_balanced_and_keep_copies_together(spark, empty):
    rng = np.random.default_rng(2)
    rows = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 400, 3000))]
    found = sharding.balance_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    sizes, places = Counter(), {}
    for r in found:
        sizes[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) <= 400
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len({(r["size"], r["shard"]) for r in found}) == len({r["size"] for r in found})
    assert sharding.balance_shards(empty).count() == 0


def test_boilerplate_lines(spark, docs, empty):
    # made-up pages: a footer on all of site a, copies of one page on site b
    rows = [(i, f"page {i}\nAll rights reserved \n", "a") for i in range(20)] + [(50 + i, "copy\nof a page", "b") for i in range(20)]
    found = by_id(boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[3]["text"] == "page 3\n" and found[3]["dropped_lines"] == 1
    assert found[55]["text"] == "copy\nof a page"
    kept = by_id(boilerplate.drop_boilerplate(docs))
    assert [kept[i]["text"] for i in range(len(TEXTS))] == TEXTS
    assert boilerplate.drop_boilerplate(empty).count() == 0


def test_lines_of_near_copies_are_not_boilerplate(spark):
    # made-up pages: a third are copies of one document, each with some words changed; all end with a footer
    rng = np.random.default_rng(9)
    write = lambda: [[f"w{k}" for k in rng.integers(0, 5000, 15)] for _ in range(12)]
    base, texts = write(), []
    for i in range(300):
        page = [list(line) for line in base] if i % 3 == 0 else write()
        for k in rng.integers(0, 12, 1 + i % 4):
            page[k][rng.integers(15)] = f"new{i}"
        texts.append("\n".join(map(" ".join, page)))
    rows = [(i, f"{t}\nAll rights reserved", "a") for i, t in enumerate(texts)]
    found = by_id(boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [found[i]["text"] for i in range(300)] == texts


def test_quality_counts(docs, empty):
    found = by_id(quality.judge_quality(docs))
    assert found[5]["n_words"] == 8 and found[5]["base_failed"] and found[0]["n_words"] == 0
    assert found[TEXTS.index(LONG)]["n_repeat_words"] == len(LONG.split())
    assert quality.repeated_words(b"a b c d e x a b c d e y".split()) == 10
    assert quality.measure("É#x é|\nÉ#x é|\n\n".encode())[:4] == (4, 10, 4, 1)
    assert quality.judge_quality(empty).count() == 0
    assert quality.drop_low_quality(docs).columns == docs.columns


def test_toxicity_learns_disguised_words(spark, docs, empty):
    # made-up labelled texts; zorgle stands for an insult
    clean = [(i, f"a calm and pleasant day number {i} in the garden", 0) for i in range(60)]
    toxic = [(100 + i, f"you zorgle{'s' * (i % 3)}, what a zorgle thing number {i}", 1) for i in range(60)]
    rows = spark.createDataFrame(clean + toxic, "id long, text string, label int")
    lexicon = toxicity.learn_lexicon(rows.select("id", "text"), rows.select("id", "label"))
    new = spark.createDataFrame([(1, "such a z0rg1e and a ZОRGLE!"), (2, "a calm garden"), (3, None)], "doc_id long, text string")
    assert {k: r["predicted"] for k, r in by_id(toxicity.score_toxicity(new, lexicon)).items()} == {1: 1, 2: 0, 3: 0}
    assert toxicity.drop_toxic(new, lexicon).count() == 2
    assert toxicity.score_toxicity(docs, lexicon).count() == docs.count()
    nothing = toxicity.learn_lexicon(empty.select(F.col("doc_id").alias("id"), "text"), rows.select("id", "label"))
    assert not nothing.weights and toxicity.score_toxicity(empty, nothing).count() == 0


def test_language_model(docs, empty):
    found = by_id(hidden_markov.score_texts(docs, F.col("doc_id") % 2 == 0, rounds=2))
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in [*hidden_markov.words_of((t or "").encode()), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in enumerate(TEXTS):
        tokens = [*hidden_markov.words_of((text or "").encode()), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in tokens) and found[i]["base_score"] == pytest.approx(base)
        assert found[i]["score"] < 0
    assert hidden_markov.score_texts(empty, F.lit(True), rounds=1).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.Model.untrained(np.full(hidden_markov.SYMBOLS, 1 / hidden_markov.SYMBOLS), 2)
    text = np.array([5, 9, 0])
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    total = sum(model.start[a] * model.emit[a, 5] * model.move[a, b] * model.emit[b, 9] * model.move[b, c] * model.emit[c, 0]
                for a, b, c in paths)
    found = hidden_markov.log_likelihoods(model, np.zeros(hidden_markov.SYMBOLS), [text[:1], text])
    assert found[1] == pytest.approx(np.log10(total))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    vectors = [(base[i % 40] + rng.normal(size=8) * 0.25).tolist() for i in range(500)] + [[1.0] * 8] * 3 + [[2.0] * 8]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0] * 8, None), (904, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    found = {r["vec_id"]: r for r in vector_graph.link_vectors(table).collect()}
    links = sum(found[i]["n_links"] for i in range(len(x)))
    assert 0.95 * (near.sum() - len(x)) <= links <= near.sum() - len(x)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in odd)
    assert vector_graph.link_vectors(table.limit(0)).count() == 0


def test_dense_groups_do_not_hide_lost_links(spark):
    """A dense group found whole beside pairs of which no link was found."""
    rng = np.random.default_rng(6)
    dense, pairs = rng.normal(size=32) + rng.normal(size=(300, 32)) * 0.02, np.repeat(rng.normal(size=(150, 32)), 2, axis=0)
    x = np.vstack([dense, pairs + rng.normal(size=pairs.shape) * 0.02])
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, 0, v.tobytes(), 1) for i, v in enumerate(x)], "id long, label long, unit binary, copies long")
    found = spark.createDataFrame([(i, 299) for i in range(300)], "id long, links long")
    assert vector_graph.audit_recall(vectors, found, 0.93) == 0


def test_vector_links_are_complete_if_the_graph_is_not_enough(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "_build", lambda frame: frame[["id"]].assign(to=frame["id"]))
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(300, 32)), 2, axis=0)
    x += rng.normal(size=x.shape) * 0.1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = {r["vec_id"]: r["n_links"] for r in vector_graph.link_vectors(table).collect()}
    assert [found[i] for i in range(len(x))] == ((x @ x.T >= 0.93).sum(1) - 1).tolist()


def test_part_encoder_gives_the_ids_of_whole_texts():
    """Line breaks, signs, accents and blanks in odd places (texts made up for the test)."""
    texts = ["a.\nb", "a\n\nb. c", "x\n.b d", "a b\n", "\n a\nb", "y \nq \nr", "a b\r\nc d\n\te f\x85\ng h\n1.,", " a\n b",
             "z a.\n.b,\nc!", "für über\nélan, naïve.\nÀ la", "it's  'll x's. don't 1,000", "a　 b", "", " "]
    encoder = TextEncoder(VOCABULARY)
    for text in texts * 2:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), IDS).tolist() == whole


def test_batches_encode_each_different_word_once():
    """Words met with other signs, or in an earlier batch, aren't encoded again
    (texts made up for the test)."""
    encoder, calls = TextEncoder(VOCABULARY), Counter()
    tokenize = encoder.tokenize
    encoder.tokenize = lambda word: calls.update([word]) or tokenize(word)
    texts = ["so alpha, beta. alpha", None, "", "so beta, alpha.\nbeta! " + "one\n" * 3000 + "two"]
    for _ in range(2):
        found = encoder.encode_all(pa.array(texts))
        assert [np.frombuffer(x, IDS).tolist() for x in found] == [
            encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(calls) == 7 and set(calls.values()) == {1}


def test_known_parts_stay_within_their_bytes():
    encoder = TextEncoder(VOCABULARY, keep=2000)
    for k in range(20):
        text = " ".join(f"word{chr(97 + k)}{chr(97 + i)}" for i in range(20)) + " " + "x1" * 50 * k
        assert np.frombuffer(encoder.encode(text), IDS).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert all(known.parts.nbytes + known.ids.nbytes <= 2000 for known in (encoder.parts, encoder.pieces))


def test_packing_leaves_no_parts_in_the_worker(monkeypatch):
    """A worker lives on after its task, so what it holds weighs on later steps."""
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    batch = pa.record_batch([pa.array([1]), pa.array(["some words to hold"])], names=["id", "text"])
    assert sum(b.num_rows for b in packing._pack(VOCABULARY, 2, 64, 8, iter([batch]))) == 1
    encoder = packing.text_encoder(VOCABULARY)
    assert len(encoder.parts.parts) == len(encoder.pieces.parts) == 0


def test_few_links_are_found_by_the_graph(spark, monkeypatch):
    """Twenty near copies among vectors without any: planted queries show that
    the graph finds them, so nothing is compared exactly."""
    searches, search = [], vector_graph._search_links
    monkeypatch.setattr(vector_graph, "_search_links", lambda *a: searches.append(len(a) > 5 and a[5]) or search(*a))
    monkeypatch.setattr(vector_graph, "AUDITED", 256)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(6000, 24))
    x[-20:] = x[:20] + rng.normal(size=(20, 24)) * 0.1
    monkeypatch.setattr(vector_graph, "ENOUGH", 3000)
    monkeypatch.setattr(vector_graph, "audit_recall", lambda *a, audit=vector_graph.audit_recall: audit(*a[:3], 256))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1)[:, None]
    true = (x @ x.T >= 0.93).sum(1) - 1
    found = {r["vec_id"]: r["n_links"] for r in vector_graph.link_vectors(table).collect()}
    assert len(searches) > 1 and not any(searches)
    assert sum(found.values()) >= 0.95 * true.sum() and all(found[i] <= n for i, n in enumerate(true.tolist()))


def test_vectors_of_different_length_do_not_link(spark):
    rows = [(i, [1.0 + i % 2] * (2 + i % 3), 0) for i in range(12)]
    found = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["vec_id"] % 3, r["component_id"], r["n_links"]) for r in found} == {(0, 0, 3), (1, 1, 3), (2, 2, 3)}


def test_filters_keep_columns_named_like_their_own(spark):
    names = ["_text", "folded", "H1", "h2", "first_id", "_folded", "_h1", "_repeated", "_part", "host", "line", "mark"]
    text = "the people of the town went to the market and bought bread for all of their friends there"
    rows = [(i, f"{text} {w}", "en", "s", 1, *[i] * len(names)) for i, w in enumerate(["today", "again", "today"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in names))
    lexicon = toxicity.Lexicon({"zorgle": 1.0})
    for kept in (quality.drop_low_quality(docs), toxicity.drop_toxic(docs, lexicon), simhash.drop_near_duplicates(docs),
                 boilerplate.drop_boilerplate(docs)):
        assert set(docs.columns) <= set(kept.columns) and kept.count() > 0
        assert all(r[n] == r["doc_id"] for r in kept.collect() for n in names)


def test_exceptions_excuse_the_terms_inside_them():
    """Against every pair of a hit and an exception, on texts made up for the test."""
    lexicon = toxicity.Lexicon({"tras": 1.0, "clow": 2.0, "can": 0.5}, ["trash can", "clown fish", "fish can", "can"])
    machine, words = lexicon.automaton(), ["trash", "can", "clown", "fish", "canal"]
    rng = np.random.default_rng(2)
    for _ in range(200):
        text = " ".join(rng.choice(words, 8))
        spans = [(m, m + len(e)) for e in lexicon.exceptions for m in range(len(text))
                 if f" {text} "[m:m + len(e) + 2] == f" {e} "]
        hits = {m: w for t, w in lexicon.weights.items() for m in range(len(text)) if f" {text}"[m:m + len(t) + 1] == f" {t}"}
        want = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spans))
        assert toxicity.density(machine, text) * (1 + np.log10(1 + len(text) / 1000)) == pytest.approx(want)
