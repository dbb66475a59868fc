"""Resampling, vector codes and byte-pair tokens against plain Python."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import resampling, vector_codes
from ledgerline.llm.byte_pairs import PIECES, BytePairs, decode_texts, encode_changed_texts, encode_texts
from ledgerline.llm.resampling import find_cutoff, resample
from ledgerline.llm.vector_codes import compress_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
chance = random.Random(11)


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def invented(count):
    return " ".join(chance.choice(["alpha", "Beta", "gamma1", "é", "ÉA", "the", "of", "x" * 60]) for _ in range(count))


# Invented texts: copies, a null, no words, odd separators, one very long text.
TEXTS = [None, "", " .,;\n", "one-two_three", *[invented(chance.randrange(5, 60)) for _ in range(60)], *["same " * 30] * 20, invented(90_000)]
TARGET = ["the alpha of the alpha", None, "ÉA " * 5, ""]


def expected_draw(texts, target, percent, longest, buckets):
    def features(text):
        w = words(text)
        runs = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus, sought = (Counter(b for t in side for b in features(t)) for side in (texts, target))
    total, wanted = sum(corpus.values()), sum(sought.values())
    gain = [
        math.floor(1000 * math.log((sought[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (wanted + buckets))))
        for b in range(buckets)
    ]
    rows = {}
    for i, text in enumerate(texts):
        found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((-rows[i][2], i) for i, text in enumerate(texts) if len(words(text)) >= 20)
    for rank, (_, i) in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 50)])
def test_resampling_equals_a_plain_version(spark, monkeypatch, longest, percent):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 3)
    schema = "doc_id long, text string, id string, score string, rank string"
    documents = spark.createDataFrame([(i, t, "clash", "clash", None) for i, t in enumerate(TEXTS)], schema).repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    drawn = resample(documents, target, percent=percent, longest=longest, buckets=997)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in drawn.collect()} == expected_draw(TEXTS, TARGET, percent, longest, 997)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string"
    nothing = spark.createDataFrame([], schema)
    assert resample(nothing, nothing).count() == 0
    repeated = spark.createDataFrame([(None if i % 2 else 7, "same words " * 15) for i in range(40)], schema)
    ranks = [r.rank for r in resample(repeated, nothing, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 21)) and len(ranks) == 40


def test_cutoff_is_exact_at_every_rank(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 2)
    values = [(chance.randrange(6), None if i % 9 == 0 else i % 5, i) for i in range(70)]
    keys = spark.createDataFrame(values, "score long, id long, row long").repartition(4).checkpoint()
    order = sorted(values, key=lambda v: (-v[0], v[1] is None, v[1] or 0, v[2]))
    for count in (1, 2, 35, 69, 70):
        assert tuple(find_cutoff(keys, count)) == order[count - 1]


def expected_codes(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, _ in kept}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, held in members.items():
                books[p][k] = [sum(c) // len(held) for c in zip(*held, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = Counter()
    for i, _, label in kept:
        by_label[label] += error[i]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), error[i], by_label[label], digest) for i, _, label in kept}


@pytest.mark.parametrize(("count", "entries"), [(400, 16), (400, 40), (5, 16), (1, 4)])
def test_vector_codes_equal_a_plain_version(spark, count, entries):
    values = np.random.default_rng(count + entries)
    centres = values.normal(size=(12, 8))
    rows = [(i * 3, (centres[i % 12] + values.normal(size=8) / 4).tolist(), None if i % 5 == 0 else i % 4) for i in range(count)]
    if count > 5:
        rows[7] = (rows[7][0], rows[9][1], 1)  # a copy
        rows += [(9001, None, 1), (9002, [None] * 8, 1), (9003, [math.nan] * 8, 2), (9004, [math.inf] * 8, None)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    found = compress_vectors(frame.repartition(3), parts=4, entries=entries)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected_codes(rows, 4, entries, 6)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [0.5] * 8, 1), (None, [0.5] * 8, 1), (1, [3e38] * 8, 1), (2, [1.0], None), (3, [], None)]
    found = compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted((r.vec_id or 0, r.code is None) for r in found.collect()) == [(0, False), (1, False), (1, False), (2, True), (3, True)]


def test_bounds_rule_out_most_distances(spark, monkeypatch):
    """Once the entries rest, hardly any part needs all distances again."""
    values = np.random.default_rng(3)
    parts = values.integers(-4000, 4000, (500, 1, 4)) // 1
    books = parts[:16, 0].astype(np.int64)
    near, bounds, _ = vector_codes._nearest(parts[:, 0], books, 4)
    moves = np.ones(16, np.int64)
    again = vector_codes._update(parts[:, 0], books, moves, near, bounds, 4)
    assert (again[0][:, 0] == near[:, 0]).all() and (again[3] == 0).mean() > 0.9


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def any_text(size):
    return "".join(chance.choice("aeinorst thé中文ก1'  \n　\U0001f600") for _ in range(size))


def packed(library, text):
    return np.array(library.encode_ordinary(text), "<u4").tobytes()


def test_tokens_equal_the_library_s_and_give_the_text_back(spark, rank_file, library):
    texts = [None, "", " ", "<|endoftext|>", "a" * 3000, *[any_text(n) for n in (1, 7, 80, 900)], *[any_text(50) for _ in range(80)], any_text(600_000)]
    rows = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id long, text string, tokens string, decoded int")
    found = decode_texts(encode_texts(rows.repartition(3), rank_file), rank_file).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.tokens == packed(library, texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "").encode()
    assert encode_texts(rows.limit(0), rank_file).count() == 0


def test_changed_texts_keep_the_tokens_around_the_change(spark, rank_file, library):
    rows = []
    for i in range(300):
        before = any_text(chance.randrange(60))
        at = chance.randrange(len(before) + 1)
        rows.append((i, before, packed(library, before), before[:at] + any_text(chance.randrange(4)) + before[at + chance.randrange(4) :]))
    versions = spark.createDataFrame([*rows, (300, None, None, "new"), (301, "old", packed(library, "old"), None)], "id long, old string, tokens binary, new string")
    for row in encode_changed_texts(versions, rank_file, "old", "new").collect():
        assert row.tokens == packed(library, row.new or "")


def test_a_longer_piece_continues_what_is_known(rank_file):
    with open(rank_file, "rb") as file:
        pairs = BytePairs(file.read())
    piece = "therethereonandinternationalisation" * 3
    whole = pairs.last_tokens(piece)
    for end in (0, 1, 20, 60, len(piece)):
        assert pairs.last_tokens(piece, whole[: end + 1]) == whole


def test_jobs_read_whole_tables(spark, folder_odd):
    from ledgerline.llm import jobs

    documents = spark.read.parquet(f"{folder_odd}/documents.parquet")
    assert jobs.benchmark_like_documents(spark, folder_odd).count() == documents.count()
    tokens = jobs.document_tokens(spark, folder_odd)
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    assert tokens.select("decoded_sha256").exceptAll(documents.select(text)).count() == 0
    usable = spark.read.parquet(f"{folder_odd}/embeddings.parquet").where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x))")
    assert jobs.embedding_codes(spark, folder_odd).count() == usable.count()
