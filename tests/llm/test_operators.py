"""The language-model operators against plain versions, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from flightmart.llm import language_id
from flightmart.llm.edited_counts import CountedText, segments
from flightmart.llm.encoding import read_tokenizer, word_encoder
from flightmart.llm.language_id import LIMIT_FACTOR, UNKNOWN, build_trees, count_contexts, identify_languages, learn_languages, learn_limits
from flightmart.llm.line_rules import clean_lines
from flightmart.llm.near_duplicates import near_duplicates
from flightmart.llm.packing import pack_documents, plan_sequences
from flightmart.llm.piece_transducer import PieceTransducer
from flightmart.llm.quality_model import learn_quality, score_quality
from flightmart.llm.queries import tokenizer_file
from flightmart.llm.token_files import Codes, add_starts, code_lengths, store_documents
from flightmart.llm.vector_search import deal, quantise, top_k
from flightmart.llm.web_archive import read_archive, write_archive
from flightmart.session import new_output_dir

ODD = [None, "", " \n\t", "one", "one", "two words", "é́ ́x ΟΔΥΣΣΕΥΣ", "<|endoftext|> it's  they'll\n\n x ", "a\x1cb c\x00d",
       "日本語 🙂🙂", "### $$$ !!!", "word " * 3000, "x" * 20000]
SCHEMA = "doc_id long, text string, score string, start long"


def _table(spark, texts):
    """Documents with two extra columns whose names the results use too."""
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], SCHEMA)


def _random_texts(n, seed=5):
    rng = random.Random(seed)
    words = ["the", "of", "Runway", "gate", "late", "early", "pilot", "cloud", "and", "sky", "x", "wing,"]
    found = []
    for _ in range(n):
        if found and rng.random() < 0.5:
            copy = rng.choice(found).split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy))
        else:
            found.append(" ".join(rng.choice(words) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, 60))))
    return found


def test_line_counts_match_a_plain_count(spark):
    texts = [*ODD, *_random_texts(40), "a b c a b c\na b c\na b c", "Home | About | Help\n" + " ".join(f"word{i}" for i in range(60)) + "."]
    for r in clean_lines(_table(spark, texts)).where("kept or not kept").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert r.kept and r.n_bad_lines == 1 and "Home" not in r.clean_text


def test_menus_and_notices_in_four_languages_fail(spark):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(12))
    menu = "\n".join(f"Item{i} page{i}" for i in range(40))
    notices = ["Tous droits réservés.", "Wir verwenden Cookies.", "POLÍTICA DE PRIVACIDAD.", "All rights reserved."]
    texts = [menu, "Home\n\nAbout us\n Contact \n" + prose, "A title\nby someone\n" + prose + "\nThe end", "\n".join([prose, *notices]),
             "Yes.\nNo.\nWhy?\n" + prose]
    found = clean_lines(_table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.kept, r.n_bad_lines) for r in found] == [(False, 40), (True, 3), (True, 0), (True, 4), (True, 0)]
    assert [found[i].clean_text for i in (1, 2, 3, 4)] == [prose, texts[2], prose, texts[4]]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, width):
    texts = [*ODD, *_random_texts(150)]
    sets = []
    for t in texts:
        w = [x.encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
             for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)} - {()})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    for r in near_duplicates(_table(spark, texts), width).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_texts_with_spaced_changes_are_no_near_duplicates_by_default(spark):
    words = [f"word{i}" for i in range(100)]
    changed = [f"other{i}" if i in (20, 40, 60, 80) else w for i, w in enumerate(words)]
    table = _table(spark, [" ".join(words), " ".join(changed), " ".join(words[:99])])
    assert [r.component_id for r in near_duplicates(table).orderBy("doc_id").collect()] == [0, 1, 0]
    assert [r.component_id for r in near_duplicates(table, width=2).orderBy("doc_id").collect()] == [0, 0, 0]


def test_missing_and_repeated_ids_lose_no_text(spark, sf001):
    long, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "other"))
    rows = [(None, long), (5, long), (3, long), (7, other), (7, other), (8, "short text"), (8, long + " end"), (None, other + " alone " * 90), (None, None)]
    table = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(table).collect())
    assert found == Counter([(None, None, True)] * 3 + [(5, 3, False), (3, 3, True)] + [(7, 7, True)] * 2 + [(8, 3, False)] * 2)
    kept = [r.text for r in corpus_pipeline.deduplicate(spark, table, "").collect()]
    assert len(kept) == 4 and {t and t.split()[0] for t in kept} == {"word0", "other0", "short", None} and sum(t in (long, long + " end") for t in kept) == 1


def test_the_whole_pipeline_keeps_one_of_each_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    folder = new_output_dir(spark, "tables")
    again = docs.where("doc_id % 3 = 0")
    docs.union(again).union(again.withColumn("doc_id", F.lit(None).cast("long"))).write.parquet(f"{folder}/documents.parquet")
    docs.write.parquet(f"{folder}-once/documents.parquet")
    tokens = [corpus_pipeline.run(spark, f).agg(F.sum("length")).first()[0] for f in (folder, f"{folder}-once")]
    assert tokens[0] == pytest.approx(tokens[1], rel=0.01) and tokens[1] > 0


def test_packing_places_every_token_once(spark):
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([7, 16, 50])
        counts = {n: rng.randint(1, 6) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 7))}
        used = Counter()
        for pattern, times in plan_sequences(counts, capacity):
            assert times > 0 and sum(n * k for n, k in pattern.items()) <= capacity
            used.update({n: k * times for n, k in pattern.items()})
        assert used == Counter(counts)
    path = tokenizer_file("word_bpe_49k.json")
    texts, plain = [*ODD, *_random_texts(60)], Tokenizer.from_file(path)
    ends, taken = Counter(), Counter()
    for r in pack_documents(_table(spark, texts), read_tokenizer(path), 1, capacity=64).collect():
        ids = np.array(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert bytes(r.ids) == ids[64 * r.piece:64 * r.piece + 64].tobytes() and r.start == 64 * r.piece
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        ends[r.sequence_id] = max(ends[r.sequence_id], r.offset + r.length)
        taken[r.sequence_id] += r.length
    assert ends == taken and max(taken.values()) <= 64


def test_token_files_round_trip(spark):
    lengths = code_lengths(np.array([0, 1, 1, 2, 4, 8, 16, 1000, 5000]), max_bits=5)
    assert lengths.max() <= 5 and lengths[0] == 0 and (2.0 ** -lengths[lengths > 0]).sum() <= 1
    codes, ids = Codes(lengths), np.random.default_rng(1).integers(1, 9, 1300)
    coded, checkpoints = codes.encode(ids)
    assert (codes.decode([coded], [checkpoints], np.array([1300]))[0] == ids).all()
    path, texts = tokenizer_file("byte_bpe_50k.json"), [*ODD, *_random_texts(30)]
    plain, start = Tokenizer.from_file(path), 0
    found = add_starts(store_documents(_table(spark, texts), new_output_dir(spark, "tokens"), read_tokenizer(path), 2))
    for r in found.orderBy("doc_id").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.start == start
        start += r.n_tokens


def test_pieces_match_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        pieces = PieceTransducer(f.read())
    library = SentencePieceProcessor(model_file=path)
    for text in [t or "" for t in ODD] + _random_texts(50) + ["  a   b ", "internationalisation aaaa 1234"]:
        ids = pieces.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text) and pieces.decode(ids) == text


def test_pieces_of_unknown_words_match_the_library(monkeypatch):
    monkeypatch.setattr("flightmart.llm.piece_transducer.REMEMBERED", 200)
    path, rng = tokenizer_file("piece_bpe_32k.model"), random.Random(5)
    with open(path, "rb") as f:
        pieces = PieceTransducer(f.read())
    library = SentencePieceProcessor(model_file=path)
    for _ in range(3000):
        text = "".join(rng.choices("aeinrstdhloucg'.,- \n\u00e9\u00df\u65e5\U0001f600019", k=rng.randint(1, 30)))
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text)
        assert max(map(len, (pieces.words, pieces.parts))) <= 200 + 30


def test_edited_counts_match_encoding_anew(monkeypatch):
    monkeypatch.setattr("flightmart.llm.edited_counts.SEGMENT", 12)
    monkeypatch.setattr("flightmart.llm.edited_counts.LARGEST_SEGMENT", 60)
    encoder = word_encoder(read_tokenizer(tokenizer_file("byte_bpe_50k.json")), True, plain_special=True)
    count, rng = lambda x: len(encoder.encode(x)) // 4, random.Random(3)
    make = lambda n: "".join(rng.choice(["the", " ", "  ", "\n", "'s", "1", " word", "é"]) for _ in range(n))
    for _ in range(200):
        text = make(rng.randint(0, 60))
        leaves = segments(text)
        tree = CountedText(leaves, [count(x) for x in leaves], count)
        for _ in range(5):
            at, remove, insert = rng.randint(0, len(text)), rng.choice([0, 3, 30]), make(rng.choice([0, 2, 20]))
            text = text[:at] + insert + text[at + remove:]
            tree.edit(at, remove, insert)
            assert (tree.text, tree.n_tokens) == (text, count(text))


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.3, 8).tolist() for i in range(120)} | {i: [0.5] * 8 for i in range(120, 140)}
    rows = [*vectors.items(), (200, None), (201, [float("nan")] * 8), (202, [None] * 8), (203, [])]
    table = quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    ids, x = np.array(list(vectors)), np.floor(np.array(list(vectors.values()), np.float32).astype(float) * 256).astype(int)
    found = {}
    for r in top_k(table.where("vec_id % 20 = 0"), table, shard_rows=50, block_rows=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, best in found.items():
        scores = x @ x[ids == query][0]
        assert best == [(ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]


def test_search_tasks_are_bounded_on_both_sides(spark):
    table = spark.range(600).selectExpr("id as vec_id", "array(id, 1L) as impacts")
    asked, rows = deal(table.where("vec_id < 400"), table, shard_rows=100, block_rows=50)
    for side, total, most in ((asked, 400 * 6, 100), (rows, 600 * 8, 200)):
        sizes = [r["count"] for r in side.groupBy("shard", "block", "dims").count().collect()]
        assert (len(sizes), sum(sizes)) == (6 * 8, total) and max(sizes) <= most


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 200
    pages = {1: long, 2: "short", 3: long, 4: "short", 5: None, 6: long + "!", 9: long}
    folder = new_output_dir(spark, "archive")
    write_archive(spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\nX: y", h) for i, h in pages.items()],
                                        "page_id long, url string, html string"), folder)
    for r in read_archive(spark, folder).collect():
        payload = (pages[r.page_id] or "").encode()
        assert (r.payload, r.payload_bytes, r.payload_digest) == (payload, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (1, 3) else ("response", None))
        assert r.record.endswith((payload if r.record_type == "response" else b"\r\n") + b"\r\n\r\n") and "\r\nX: y" not in r.header


def test_archive_spreads_a_payload_that_a_third_of_all_pages_share(spark):
    same = "<p>gone</p>" * 100
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("http://x/").alias("url"), F.when(F.col("id") % 3 == 0, same).when(
        F.col("id") % 3 == 1, F.lit(None)).otherwise(F.repeat(F.col("id").cast("string"), 300)).alias("html"))
    folder = new_output_dir(spark, "archive")
    write_archive(pages, folder)
    kinds = read_archive(spark, folder).groupBy(F.col("page_id") % 3, "record_type", "refers_to").count().collect()
    assert {tuple(r) for r in kinds} == {(0, "revisit", 5997, 1999), (0, "response", None, 1), (1, "response", None, 2000), (2, "response", None, 2000)}
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        in_task = read_archive(spark, folder).where("payload_bytes = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[1])
    assert max(r["count"] for r in in_task) < 1000


def _plain_bits(data, taught):
    """The code length of ``data`` under PPM with method C, byte by byte."""
    seen = {}
    for t in taught:
        t = b"   " + t
        for i in range(3, len(t)):
            for order in range(4):
                seen.setdefault(t[i - order:i], Counter())[t[i]] += 1
    bits, data = 0.0, b"   " + data
    for i in range(3, len(data)):
        p = 1.0
        for order in (3, 2, 1, 0):
            found = seen.get(data[i - order:i])
            if found:
                whole = found.total() + len(found)
                if data[i] in found:
                    p *= found[data[i]] / whole
                    break
                p *= len(found) / whole
        else:
            p /= 256
        bits -= math.log2(p)
    return bits


def test_language_code_lengths_equal_a_plain_model(spark, monkeypatch):
    # All texts are made up for the test.
    taught = {"a": ["the gate is open", "the late gate", "x"], "b": ["das Tor ist zu", "spät und früh"], "c": ["日本語の空"]}
    rows = [(lang, t) for lang, texts in taught.items() for t in texts]
    counts = count_contexts(spark.createDataFrame(rows, "lang string, text string")).toPandas()
    asked = [t.encode() for t in ["the", "", "früh the gate", "日本", "\x00?", "gate " * 40, "x"]]
    want = np.array([[_plain_bits(t, [x.encode() for x in taught[lang]]) for lang in "abc"] for t in asked])
    for chunk in (1 << 18, 7):  # small chunks cut texts anywhere
        monkeypatch.setattr(language_id, "CHUNK", chunk)
        assert np.allclose(build_trees(counts).code_lengths(asked), want, rtol=1e-5)
    fewer = build_trees(counts[counts["lang"] != "c"]).code_lengths(asked)
    assert (fewer == build_trees(counts).code_lengths(asked)[:, :2]).all()


def test_learned_models_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    trees = learn_languages(docs.where("doc_id % 4 != 2"))
    found = identify_languages(docs.where("doc_id % 4 = 2"), trees).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    odd = identify_languages(_table(spark, ODD), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == [UNKNOWN] * 3 and all(0 <= r.score <= 1 for r in odd)
    model = learn_quality(docs.where("doc_id % 5 != 0"), labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(_table(spark, ODD), model).collect())


def test_languages_and_limits_are_learned_from_every_labelled_text(spark):
    rows = [(i, f"{i * i} words", "a") for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    (learned,), (whole,) = learn_languages(docs).trees, build_trees(count_contexts(docs).toPandas()).trees
    assert np.array_equal(learned.bits, whole.bits) and np.array_equal(learned.node, whole.node)
    halves = [[r for r in rows if zlib.crc32(str(r[0]).encode()) % 2 == half] for half in (0, 1)]
    needed = []
    for half, other in zip(halves, reversed(halves)):
        texts = [t.encode() for _, t, _ in half]
        bits = build_trees(count_contexts(spark.createDataFrame(other, docs.schema)).toPandas()).code_lengths(texts)
        needed += [b / len(t) for b, t in zip(bits[:, 0], texts)]
    assert abs(learn_limits(docs)["a"] / LIMIT_FACTOR - np.median(needed)) < 0.001


def test_learning_languages_sends_only_small_trees_to_the_driver(spark):
    # Random letters made up for the test, so that nearly every run of four bytes is new.
    rng = random.Random(1)
    rows = [(i, "".join(map(chr, rng.choices(range(33, 127), k=1000))), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        trees = learn_languages(docs).trees
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    runs = count_contexts(docs).count()
    assert sum(part.nbytes for tree in trees for part in vars(tree).values()) < 60 * runs
    assert most < 200 * runs


def test_few_labels_among_many_texts_still_teach(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    few = labels.where("pmod(xxhash64(doc_id), 1000000) >= 200000")
    scored = score_quality(docs, learn_quality(docs, few, sample=200)).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.8


def test_texts_in_unlabelled_languages_leave_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    folder = new_output_dir(spark, "tables")
    docs.withColumn("lang", F.expr("nullif(lang, 'de')")).write.parquet(f"{folder}/documents.parquet")
    # Encoded bytes made up for the test.
    junk = spark.createDataFrame([(-1, base64.b64encode(random.Random(3).randbytes(900)).decode(), None, "made up", 1200)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.identify(spark, docs.union(junk), folder).collect()}
    rows = docs.collect()
    assert not any(r.doc_id in kept for r in rows if r.lang == "de" and r.n_chars > 300)
    assert np.mean([r.doc_id in kept for r in rows if r.lang != "de"]) > 0.99
    assert -1 not in kept


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    assert clean_lines(none).count() == near_duplicates(none).count() == pack_documents(none, tokenizer, 1).count() == 0
    assert store_documents(none, new_output_dir(spark, "tokens"), tokenizer, 2).count() == 0
    trees = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(_table(spark, ["words"]), trees).first().lang_pred == UNKNOWN
    assert top_k(*[quantise(spark.createDataFrame([], "vec_id long, embedding array<float>"))] * 2).count() == 0


def test_quality_is_learned_from_good_texts_alone(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    only_good = labels.where("quality = 1 and doc_id % 5 != 0")
    model = learn_quality(docs.where("doc_id % 5 != 0"), only_good)
    scored = score_quality(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([np.mean(np.array(good) > x) for x in bad]) > 0.95
    assert np.mean(np.array(bad) >= 0.3) < 0.5 < 0.9 < np.mean(np.array(good) >= 0.3)


@pytest.mark.parametrize(("name", "spaces_join"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
@pytest.mark.parametrize("plain_special", [False, True])
def test_texts_encoded_by_parts_get_the_ids_of_the_library(name, spaces_join, plain_special, monkeypatch):
    monkeypatch.setattr("flightmart.llm.encoding.CACHED_PARTS", 20)
    monkeypatch.setattr("flightmart.llm.encoding.CACHED_WORDS", 20)
    encoder = word_encoder(read_tokenizer(tokenizer_file(name)), spaces_join, plain_special)
    pieces = ["a", "B", "é", "e\u0301", "ß", "µ", "½", "İ", "日本", "—", "…", "😀", "1", "#", "$$", "'s", "'LL", "don't", "<|endoftext|>",
              " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "\x7f", "\xad"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert encoder.ids(text) == encoder.encode(text), text
