"""Packing under several limits, hard negatives and token alignment against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightmart.llm.encoding import read_tokenizer
from flightmart.llm.hard_negatives import Tree, mine_negatives, whole_vectors
from flightmart.llm.queries import tokenizer_file
from flightmart.llm.tables import keep
from flightmart.llm.token_alignment import PairHash, _tree_sum, align_documents, count_links
from flightmart.llm.vector_packing import Example, Limits, encode_examples, pack, pack_examples
from tests.llm.test_operators import ODD, SCHEMA, _random_texts, _table


def _examples(rng, n, longest):
    sizes = [rng.choice([1, 2, rng.randint(1, longest), longest]) for _ in range(n)]
    return [Example(i, np.arange(s, dtype="<u4").tobytes(), rng.randint(0, s)) for i, s in enumerate(sizes)]


@pytest.mark.parametrize("cut", [False, True])
def test_sequences_keep_all_limits(cut):
    for seed in range(60):
        rng = random.Random(seed)
        limits = Limits(32, rng.choice([2, 5, 32]), rng.choice([9, 20, 32]))
        examples = _examples(rng, rng.randint(0, 120), rng.choice([6, 40, 90]))
        wanted = {e.doc_id: e.size for e in examples}
        placed = defaultdict(list)
        for pieces in pack(iter(examples), limits, cut):
            tokens = sum(n for _, _, n in pieces)
            loss = sum(max(at + n - max(at, e.loss_from), 0) for e, at, n in pieces)
            assert 0 < tokens <= 32 and len(pieces) <= limits.segments and loss <= limits.loss_tokens
            assert not cut or tokens.bit_count() == 1
            for e, at, n in pieces:
                placed[e.doc_id].append((at, n))
        for doc_id, size in wanted.items():
            parts = sorted(placed[doc_id])
            assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
            assert sum(n for _, n in parts) == size
            e = examples[doc_id]
            assert cut or len(parts) == 1 or size > 32 or size - e.loss_from > limits.loss_tokens


def test_mixed_needs_pack_close_to_the_bound():
    rng = random.Random(1)
    # Long prompts with short answers beside short prompts with long ones: only together do they fill a sequence.
    examples = [Example(i, bytes(4 * 30), 28 if i % 2 else 2) for i in range(400)]
    rng.shuffle(examples)
    found = list(pack(iter(examples), Limits(64, 8, 32), cut=False))
    assert len(found) <= 1.05 * 200


def test_packed_rows_hold_every_token(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts, plain = [*ODD, *_random_texts(60)], Tokenizer.from_file(path)
    rows = pack_examples(encode_examples(_table(spark, texts), read_tokenizer(path), 2), Limits(64, 64, 64), cut=True).collect()
    ids, taken, ends = defaultdict(dict), Counter(), Counter()
    for r in rows:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        ids[r.doc_id][r.start] = r.ids, r.doc_tokens
        taken[r.sequence_id] += r.length
        ends[r.sequence_id] = max(ends[r.sequence_id], r.offset + r.length)
    assert taken == ends and all(n <= 64 and n.bit_count() == 1 for n in taken.values())
    for i, text in enumerate(texts):
        whole = b"".join(part for _, (part, _) in sorted(ids[i].items()))
        assert np.frombuffer(whole, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert {n for _, n in ids[i].values()} == {len(whole) // 4}
    prompted = spark.createDataFrame([(1, "A question?", "An answer."), (None, None, None)], "doc_id long, prompt string, text string")
    first, second = encode_examples(prompted, read_tokenizer(path), 2).collect()
    assert first.loss_from == len(plain.encode("A question?", add_special_tokens=False).ids) and (second.loss_from, len(second.ids)) == (0, 4)


def _plain_negatives(rows, anchors):
    found = []
    first = lambda fit, score: sorted(fit, key=lambda v: (-score[v], v))[:5]
    for a in anchors:
        label, vector = rows[a]
        score = {v: int(np.dot(vector, x)) for v, (_, x) in rows.items() if v != a}
        for p in first([v for v in score if rows[v][0] == label], score):
            fit = [v for v in score if rows[v][0] != label and 80 * score[p] <= 100 * score[v] <= 100 * score[p]]
            found += [(a, p, i, v, score[p], score[v]) for i, v in enumerate(first(fit, score), 1)]
    return sorted(found)


def test_negatives_match_all_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.4, (6, 5))
    vectors = [(i, (centres[i % 6] + rng.normal(0, 0.2, 5)).tolist(), int(rng.integers(3))) for i in range(250)]
    vectors += [(i, [0.25] * 5, i % 2) for i in range(250, 300)]
    odd = [(400, None, 1), (410, [None] * 5, 1), (420, [float("nan")] * 5, 1), (430, [0.1] * 5, None), (None, [0.1] * 5, 1), (440, [], 0)]
    table = spark.createDataFrame([*vectors, *vectors[:40], *odd], "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as score", "2 as tree")
    whole = keep(whole_vectors(table), "vectors")
    rows = {i: (label, np.floor(np.array(x, np.float32).astype(float) * 256).astype(int)) for i, x, label in vectors}
    found = mine_negatives(whole.where("vec_id % 10 = 0"), whole, tree_rows=90).collect()
    assert sorted(map(tuple, found)) == _plain_negatives(rows, [i for i in rows if i % 10 == 0])
    assert mine_negatives(whole.limit(0), whole.limit(0)).count() == 0


def test_trees_leave_out_distant_siblings():
    rng = np.random.default_rng(5)
    centres = rng.integers(-400, 400, (20, 16))
    vectors = centres[rng.integers(0, 20, 20_000)] + rng.integers(-9, 10, (20_000, 16))
    ids, labels = np.arange(20_000), rng.integers(0, 2, 20_000)
    tree, asked = Tree(ids, labels, vectors), np.arange(0, 20_000, 200)
    place, found, scores = tree.search(ids[asked], labels[asked], vectors[asked], np.full(100, -2**62), np.full(100, 2**62), 5, True)
    assert tree.visited < 0.3 * 100 * 20_000
    for i, a in enumerate(asked):
        score = np.where((labels == labels[a]) & (ids != a), vectors @ vectors[a], -2**62)
        best = np.lexsort((ids, -score))[:5]
        assert (found[place == i] == best).all() and (scores[place == i] == score[best]).all()
    high = np.array([scores[place == i][-1] for i in range(100)])
    place, found, _ = tree.search(ids[asked], labels[asked], vectors[asked], high * 8 // 10, high, 5, False)
    for i, a in enumerate(asked):
        score = vectors @ vectors[a]
        fit = np.flatnonzero((labels != labels[a]) & (score >= high[i] * 8 // 10) & (score <= high[i]))
        assert (found[place == i] == fit[np.lexsort((fit, -score[fit]))][:5]).all()


def test_pair_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        found = PairHash(some)
        assert sorted(found.find(some)) == list(range(len(some))) and (found.find(some + np.uint64(1)) == -1).all()


def test_vectors_are_summed_over_many_tasks(spark):
    rows = [(chunk, task, np.full(3, task + chunk).tobytes()) for chunk in (0, 3) for task in range(70)]
    assert _tree_sum(spark.createDataFrame(rows, "chunk long, task long, counts binary"), 70).tolist() == [2415] * 3 + [2415 + 210] * 3


@pytest.mark.parametrize("at_once", [1 << 21, 40])
def test_alignment_matches_a_plain_version(spark, at_once):
    texts = [*ODD, *_random_texts(60), "a ▁ b", "  double  spaces ", "x y ", "Zürich–Genève 🙂"]
    tokenizer, path = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=path)
    first.encode_special_tokens = True
    documents, counts = {}, Counter()
    for doc_id, text in enumerate(texts):
        groups, links = [], []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            # Bytes behind each token, counted by decoding ever longer parts.
            shown = [first.id_to_token(i) for i in a]
            ends_a = np.cumsum([len(x) for x in shown]).tolist()
            b = second.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
            if b"".join(pieces) == b" " + text.encode():
                ends_b, from_a, from_b = np.cumsum([len(p) for p in pieces]).tolist(), 0, 0
                for end in sorted({*ends_a} & {*ends_b}):
                    i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                    links.append((a[i - 1], b[j - 1]))
                    from_a, from_b = i, j
                documents[doc_id] = len(a), len(b), groups, links
        documents.setdefault(doc_id, (0, 0, groups, links))
        counts.update(links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    with open(path, "rb") as f:
        model = f.read()
    aligned = keep(align_documents(_table(spark, texts), read_tokenizer(tokenizer), model), "aligned")
    found = count_links(aligned, read_tokenizer(tokenizer), model, at_once).collect()
    assert len(found) == len(texts)
    for r in found:
        n_a, n_b, groups, links = documents[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == highest[x[1]] for x in links)
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer, path = read_tokenizer(tokenizer_file("byte_bpe_50k.json")), tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    assert pack_examples(encode_examples(none, tokenizer, 2)).count() == 0
    assert count_links(keep(align_documents(none, tokenizer, model), "aligned"), tokenizer, model).count() == 0
