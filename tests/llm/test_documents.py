"""Operators on small invented documents, against plain Python versions."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_model, personal_data, quality, words
from ledgerline.llm.benchmark_index import find_benchmark_passages, find_nearby_passages
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import score_quality
from ledgerline.llm.sharding import communication_matrix, shuffle_into_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, shard string"
random = np.random.default_rng(5)
VOCABULARY = [f"w{i}" for i in range(300)]


def prose(words: int) -> str:
    return " ".join(random.choice(VOCABULARY, words))


BASE = prose(80)
SHARED = "This line stands in many documents"
# Invented texts: copies, a near copy, shared lines, odd white space, an
# emoji, personal data made up for the test, and texts without words.
TEXTS = [
    BASE, BASE, BASE.upper(), BASE.replace(BASE.split()[40], "changed", 1), prose(3), "one", "", None, " \n\t ",
    f"{SHARED}\nown line one", f"  {SHARED.upper()}\t\nown line two", f"{SHARED}\n\n{SHARED}", f"x\n{SHARED}\n",
    "Mail \U0001f600 ann@mail.example.com_b@mail.example.org or 10.0.0.255 and 300.1.1.1",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-9999 now", prose(2000), *[prose(60) for _ in range(8)],
]
ROWS = [
    (i, text, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], -i, "clash") for i, text in enumerate(TEXTS, 1)
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_of_texts_longer_than_a_block(monkeypatch):
    texts = pa.array(["", None, "One tw\u00f6  three", "x" * 40, " one tw\u00f6 ", "b" * 9 + " one"])
    whole, bounds = words.word_hashes(texts)
    for size in (1, 5, 16):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        words._block_factors.cache_clear()
        cut, cut_bounds = words.word_hashes(texts)
        assert cut.tolist() == whole.tolist() and cut_bounds.tolist() == bounds.tolist() == [0, 0, 0, 3, 4, 6, 8]
    words._block_factors.cache_clear()
    assert whole[0] == whole[4] == whole[7] and whole[1] == whole[5]


def test_lines(documents, nothing):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(drop_shared_lines(documents))
    assert len(found) == len(ROWS)
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and i != max(holders[key(x)]))]
        assert (found[i].n_lines, found[i].n_dropped, found[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(row.n_dropped for row in found.values()) > 0
    assert drop_shared_lines(nothing).count() == 0


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates(documents, nothing, words):
    sets = {}
    for i, text, *_ in ROWS:
        tokens = WORD.findall(lower(text))
        sets[i] = {tuple(tokens[k : k + words]) for k in range(max(len(tokens) - words + 1, 1))} if tokens else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates(documents, words=words))
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == expected
    assert sum(not r.kept for r in found.values()) >= 3
    assert near_duplicates(nothing).count() == 0


def test_chained_copies_form_one_group(spark):
    """Each text differs a little from the one before, the ends a lot."""
    words = prose(200).split()
    texts = []
    for i in range(12):
        words[i * 15] = f"new{i}"
        texts.append((i, " ".join(words)))
    found = by_id(near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4))
    assert {r.component_id for r in found.values()} == {0}


def test_nearby_passages_match_a_word_by_word_search(spark):
    # Invented texts: the passage whole, with swapped, inserted or too many inserted words.
    rare = [f"r{i}" for i in range(12)]
    common = ["w1", "w2", "w1"]
    swapped = [*rare[:4], rare[5], rare[4], *rare[6:]]
    texts = {
        1: " ".join([*common, *rare, *common]),
        2: " ".join(swapped),
        3: " ".join([*rare[:6], "w1", "w2", *rare[6:]]),
        4: " ".join([*rare[:6], *["w1"] * 9, *rare[6:]]),
        5: " ".join(rare[:5]),
        6: None,
        7: "",
        8: " ".join(["w2", "w1", "w1"] * 5),
    }
    items = {"long": rare, "short": common, "none": []}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    counts = Counter(w for t in texts.values() for w in (t or "").split())

    def near(words, window, slack):
        ranked = [(counts[w], i) for i, w in enumerate(window)]
        rarest = min(ranked)[1]
        return any(
            all(w in words[max(p - rarest + i - slack, 0) : max(p - rarest + i + slack + 1, 0)] for i, w in enumerate(window))
            for p, word in enumerate(words)
            if word == window[rarest]
        )

    for slack in (0, 1, 3):
        expected = {}
        for doc_id, text in texts.items():
            words = (text or "").split()
            expected[doc_id] = sorted(
                k for k, v in items.items() if v and any(near(words, v[i : i + 10], slack) for i in range(max(len(v) - 9, 1)))
            )
        got = {r.doc_id: r["items"] for r in find_nearby_passages(documents, benchmark, slack=slack).collect()}
        assert got == expected, slack
    assert expected[2] == ["long"] and "long" in expected[3] and expected[4] == []
    empty = find_nearby_passages(documents, benchmark.limit(0)).where("size(items) > 0")
    assert empty.isEmpty() and find_nearby_passages(documents.limit(0), benchmark).isEmpty()


def test_benchmark_passages(spark, documents, nothing):
    items = [(1, " ".join(BASE.split()[10:30])), (2, "Own LINE, two"), (3, None), (3, ""), (None, "card"), (4, prose(30)), (5, BASE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    tokens = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = by_id(find_benchmark_passages(documents, benchmark))
    for i, text, *_ in ROWS:
        own, hit, names = tokens.findall(lower(text)), set(), set()
        for name, item in items:
            item = tokens.findall(lower(item))
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[k : k + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        listed = sorted(str(n) for n in names if n is not None)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), listed)
    assert find_benchmark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(nothing, benchmark).count() == 0


def test_scores(documents, nothing):
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text, *_ in ROWS}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = sum(counts.values())
    found = by_id(score_texts(documents))
    for i, own in tokens.items():
        row, base = found[i], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_texts(nothing).count() == 0


def test_automaton_weights_are_probabilities(spark):
    """After every history the known words, the end and the unseen sum to 1."""
    texts = [" ".join(random.choice(["a", "b", "c", "d"], 6)) for _ in range(30)] + ["e", "f", "a f"]
    automaton, _, totals = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    ends = language_model.END_WORD
    after = {}
    for history in ("", "a", "f", "a b", "b a", "e e", "f a", "zzz", "a zzz"):
        mass = 0.0
        for word in (*"abcdef", "", "unseen"):
            tokens, bounds = language_model._tokens(pa.array([f"{history} {word}"]))
            if word:
                tokens = tokens[:-1]
            number, weight = automaton.weigh(tokens, bounds[:-1])
            unseen = totals["discount"] * totals["distinct"] / totals["tokens"] if number[-1] < 0 else 1
            mass += 10 ** weight[-1] * unseen
            after[history, word] = 10 ** weight[-1]
        assert mass == pytest.approx(1), history
    assert ends in automaton.words and after["a", "b"] != after["b a", "b"]


def test_scores_follow_arcs_and_failures(spark):
    """The score of a text against backoff looked up word by word."""
    texts = {i: " ".join(random.choice(["a", "b", "c", "d", f"r{i}"], 12)) for i in range(40)}
    found = by_id(score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    counts, follows = Counter(), defaultdict(set)
    for i, text in texts.items():
        if not found[i].held_out:
            own = ["<", *text.split(), ">"]
            for size in (1, 2, 3):
                for k in range(len(own) - size + 1):
                    gram = tuple(own[k : k + size])
                    counts[gram] += 1
                    follows[gram[:-1]].add(gram[-1])
    total = sum(n for gram, n in counts.items() if len(gram) == 1 and gram != ("<",))
    kinds = follows[()] - {"<"}
    once, twice = (sum(counts[w,] == n for w in kinds) for n in (1, 2))
    discount = min(once / (once + 2 * twice), 0.95) if once else 0.5

    def probability(history, word):
        if not history:
            return (counts[word,] - discount) / total if word in kinds else discount * len(kinds) / total
        if (*history, word) in counts:
            return (counts[(*history, word)] - 0.75) / counts[history]
        if history not in counts:
            return probability(history[1:], word)
        seen = follows[history]
        left = 1 - sum(probability(history, w) for w in seen)
        return left / (1 - sum(probability(history[1:], w) for w in seen)) * probability(history[1:], word)

    for i, text in texts.items():
        own = ["<", *text.split(), ">"]
        wanted = sum(math.log10(probability(tuple(own[max(k - 2, 0) : k]), own[k])) for k in range(1, len(own)))
        assert found[i].score == pytest.approx(wanted)


def test_scores_keep_rare_sequences_of_a_large_corpus(spark, monkeypatch):
    """Dealt by word, in many small buckets and with words too common for
    one, texts score as under the automaton that a task holds whole."""
    rows = [(i, " ".join(random.choice([*"aaaabbcd", f"r{i // 2}"], i % 15))) for i in range(90)]
    frame = spark.createDataFrame([*rows, (None, "a b"), (7, None), (7, "a c r1")], "doc_id long, text string").repartition(3)
    wanted = sorted(map(tuple, score_texts(frame).collect()), key=str)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    for size in (40, 1 << 20):
        monkeypatch.setattr(language_model, "BUCKET_TOKENS", size)
        found = sorted(map(tuple, score_texts(frame).collect()), key=str)
        assert [row[:5] for row in found] == [row[:5] for row in wanted]
        assert [row[5:] for row in found] == [pytest.approx(row[5:]) for row in wanted]


def test_quality(spark, documents, nothing):
    """Sentences are good; shouting, symbols and stuttering are not."""
    words = "the river runs past green hills and small towns".split()
    good = [(i, ". ".join(" ".join(random.permutation(words)) for _ in range(9)), "en") for i in range(60)]
    bad = [(100, "BUY!! NOW!! " * 30, "en"), (101, "x$$$ y### %%% " * 30, "en"), (102, "river " * 90, "en"), (103, None, None), (104, "", "xx")]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    judged = by_id(score_quality(frame, frame.where("doc_id < 50").select("doc_id")))
    assert {i for i, r in judged.items() if not r.accepted} == {100, 101, 102}
    assert score_quality(frame, frame.limit(0).select("doc_id")).where("not accepted").count() == 0
    assert score_quality(nothing, nothing.select("doc_id")).count() == 0
    model = np.exp(quality.kneser_ney(random.integers(0, 3, quality.CLASSES**quality.ORDER)))
    assert np.allclose(model.reshape(-1, quality.CLASSES).sum(axis=1), 1, atol=1e-4)


def test_toxic_text_in_fluent_prose(spark):
    """Two insults in a long, sound text. All texts are made up for the test."""
    insults = ["blockhead", "nitwit", "dimwit"]

    def text(toxic: bool) -> str:
        words = prose(150).split()
        for place in (40, 90) if toxic else ():
            words[place] = random.choice(insults)
        return " ".join(words)

    frame = spark.createDataFrame([(i, text(i % 4 == 0), "en") for i in range(400)], "doc_id long, text string, lang string")
    known = frame.where("doc_id < 300").select("doc_id")
    judged = by_id(score_quality(frame, known.where("doc_id % 4 > 0"), toxic=known.where("doc_id % 4 = 0")))
    assert [i for i in range(300, 400) if not judged[i].accepted] == list(range(300, 400, 4))


def test_mix(spark, documents, nothing):
    found = by_id(mix_sources(documents))
    size = {i: len(WORD.findall(text or "")) for i, text, *_ in ROWS}
    taken = Counter()
    for i, _, _, source, *_ in ROWS:
        assert found[i]["size"] == size[i] and 0 <= found[i].taken <= 2 * size[i]
        taken[source] += found[i].taken
    targets = {row[3]: found[row[0]].target for row in ROWS}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 8 + 0.03 * t for s, t in targets.items())
    assert found == by_id(mix_sources(documents.repartition(2)))
    assert mix_sources(nothing).count() == 0


def test_shards(documents, nothing):
    twice = documents.union(documents)
    rows = shuffle_into_shards(twice, shards=5).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in ROWS + ROWS)
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(nothing).count() == 0
    matrix = communication_matrix(np.array([3, 0, 11, 9]), 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [3, 0, 11, 9] and sorted(matrix.sum(axis=0)) == [5, 6, 6, 6]


def test_personal_data(documents, nothing):
    found = by_id(personal_data.find_personal_data(documents).withColumn("clean", personal_data.sanitise(F.col("text"))))
    held = {k: {i: [s.value for s in r[k]] for i, r in found.items() if r[k]} for k in personal_data.KINDS}
    assert held == {
        "email": {14: ["ann@mail.example.com", "_b@mail.example.org"]}, "ip": {14: ["10.0.0.255"]},
        "card": {15: ["4111 1111 1111 1111"]}, "phone": {15: ["+1 (555) 010-9999"]},
    }
    for row in found.values():
        assert all(row.text[s.start : s.end] == s.value for k in personal_data.KINDS for s in row[k])
    assert found[15].clean == "Card [card], not 4111 1111 1111 1112; call [phone] now"
    assert personal_data.find_personal_data(nothing).count() == 0


def test_terms_that_disclose(spark):
    """A word that only ever stands beside addresses, made up for the test."""
    rows = [(i, f"Reach me: u{i}@mail.example.com {prose(5)}") for i in range(30)] + [(i, prose(8)) for i in range(30, 300)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {s.value for r in found.values() for s in r.term} == {"Reach", "me:"}
    assert all(not r.term for i, r in found.items() if i >= 30)


def test_names_that_disclose_one_address(spark):
    """Names and addresses made up for the test: one name stands beside its
    address in several texts, another only in copies of one text."""
    rows = [f"{prose(30)} Ask Quillfeather at quill@mail.example.com or {prose(30)}" for _ in range(5)]
    rows += [f"{prose(30)} Ask Thistlewood at thistle@mail.example.com or {BASE}"] * 9
    rows += [f"{prose(20)} ask at u{i}@mail.example.com or {prose(40)}" for i in range(40)] + [prose(60) for _ in range(100)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    marked = {i: {s.value for s in r.term} for i, r in found.items()}
    assert all("Quillfeather" in marked[i] for i in range(5))
    assert not any("Thistlewood" in terms for terms in marked.values())


def test_many_addresses_in_one_text(spark):
    """Addresses made up for the test, more than are gathered at once."""
    text = " ".join(f"\u00e9{i} u{i}@mail.example.com" for i in range(3000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    expected = [(m.start(), m.end(), m[0]) for m in re.finditer(r"u\d+@mail\.example\.com", text)]
    assert [tuple(s) for s in row.email] == expected
