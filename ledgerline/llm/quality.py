"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of four characters.
Characters are read as a few classes (lower-case letters each their own;
capitals, digits, kinds of punctuation and other letters together), so its
count tables have at most CLASSES ** 4 rows however large the corpus is. Tasks
count their share of the trusted text, the counts are joined and summed by
n-gram, and the finished table joins each document where it is read.

Toxic text can be written as well as any other. It is told from trusted text by
models of words, see :mod:`ledgerline.llm.toxicity`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.toxicity import PairModel, pair_model, worst_stretch
from ledgerline.llm.words import blocks, text_bytes

ORDER = 4
CLASSES = 38
SPACE, NEW_LINE, CAPITAL, DIGIT, STOP, COMMA, MARK, SYMBOL, LETTER, FOLLOWING, REPEAT = range(26, 37)
_CLASS = np.full(256, SYMBOL, dtype=np.int64)
_CLASS[97:123] = np.arange(26)
_CLASS[[9, 11, 12, 13, 32]] = SPACE
_CLASS[10] = NEW_LINE
_CLASS[65:91] = CAPITAL
_CLASS[48:58] = DIGIT
_CLASS[46] = STOP
_CLASS[[44, 58, 59]] = COMMA
_CLASS[[33, 63]] = MARK
_CLASS[192:] = LETTER  # first byte of a character beyond ASCII
_CLASS[128:192] = FOLLOWING


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of every byte, and where texts begin. The first letter of a
    word that repeats the word before it has a class of its own, since text
    that stutters looks sound to a model of four characters otherwise."""
    data, offsets = text_bytes(texts)
    classes = _CLASS[data]
    inside = (classes != SPACE) & (classes != NEW_LINE)
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    last = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    if len(first) > 1:
        size = last - first
        sums = np.concatenate([[0], np.cumsum(data.astype(np.int64) * (np.arange(len(data)) % 251 + 1))])
        plain = np.concatenate([[0], np.cumsum(data.astype(np.int64))])
        total = plain[last] - plain[first]
        same = (size[1:] == size[:-1]) & (total[1:] == total[:-1]) & (data[first[1:]] == data[first[:-1]])
        # Equal sums are confirmed letter by letter, for as long as words last.
        same = np.flatnonzero(same) + 1
        for step in range(int(size[same].max()) if len(same) else 0):
            on = size[same] > step
            equal = np.ones(len(same), dtype=bool)
            equal[on] = data[first[same[on]] + step] == data[first[same[on] - 1] + step]
            same = same[equal]
            if not len(same):
                break
        classes[first[same]] = REPEAT
    return classes, offsets


def _codes(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each character with the three before it, as one number. A text begins
    as if after a new line."""
    padded = np.concatenate([np.full(ORDER - 1, NEW_LINE), classes])
    code = np.zeros(len(classes), np.int64)
    position = np.arange(len(classes)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(ORDER - 1, -1, -1):
        shifted = padded[ORDER - 1 - back : ORDER - 1 - back + len(classes)]
        code = code * CLASSES + np.where(position >= back, shifted, NEW_LINE)
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES**ORDER, np.int64)
    for batch in batches:
        texts = batch.column("text")
        for first, last in blocks(texts):
            counts += np.bincount(_codes(*_characters(texts.slice(first, last - first))), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["code", "n"])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last character of every n-gram, from the
    n-gram counts: each order interpolates discounted counts with the order
    below, whose counts are numbers of different predecessors."""
    tables = [counts.reshape((CLASSES,) * ORDER)]
    while tables[0].ndim > 1:
        tables.insert(0, (tables[0] > 0).sum(axis=0))
    lower = np.full(CLASSES, 1 / CLASSES, dtype=np.float32)
    for table in tables:
        n1, n2, n3, n4 = (int((table == n).sum()) for n in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        steps = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
        steps = [min(max(d, 0.1), 0.9 * (i + 1)) for i, d in enumerate(steps)]
        discount = np.array([0.0, *steps], dtype=np.float32)[np.minimum(table, 3)]
        total = table.sum(axis=-1, keepdims=True)
        whole = np.maximum(total, 1).astype(np.float32)
        given_up = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / whole, np.float32(1))
        np.subtract(table, discount, out=discount, casting="unsafe")
        discount /= whole
        discount += given_up * lower
        lower = discount
    return np.log(lower, out=lower).ravel()


def _score(model: np.ndarray, usual: float, prior: int, ratio: tuple[PairModel, PairModel] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out, toxicity = batch.column("text"), [], [np.zeros(0)]
            for first, last in blocks(texts):
                part = texts.slice(first, last - first)
                toxicity.append(worst_stretch(*ratio, part) if ratio else np.zeros(len(part)))
                classes, offsets = _characters(part)
                sums = np.concatenate([[0.0], np.cumsum(model[_codes(classes, offsets)], dtype=float)])
                size = np.diff(offsets)
                out.append((prior * usual - (sums[offsets[1:]] - sums[offsets[:-1]])) / (size + prior))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in batch.schema.names if c != "text"),
                    pa.array(np.exp(np.concatenate(out or [[]]))),
                    pa.array(np.concatenate(toxicity)),
                ],
                [*(c for c in batch.schema.names if c != "text"), "perplexity", "toxicity"],
            )

    return run


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training_rows: int = 20_000,
    quantile: float = 0.995,
    margin: float = 1.1,
    prior: int = 60,
    toxic: DataFrame | None = None,
    toxic_training_rows: int = 2_000,
) -> DataFrame:
    """Perplexity of every document and whether it is ``accepted``.

    ``trusted`` holds the ids of documents known to be good. The model is
    fitted on at most ``training_rows`` of them, those whose hashed ids are
    smallest. A document is accepted up to ``margin`` times the perplexity
    that the share ``quantile`` of all trusted documents in its language
    stays within. Perplexities count ``prior`` more characters of usual text,
    so that a few odd words don't decide on a short document.

    ``toxic`` holds the ids of documents known to be toxic. ``toxicity`` is the
    log-likelihood ratio of toxic to trusted text in a document's worst stretch.
    Both models are fitted on at most ``toxic_training_rows`` documents, out of
    two thirds of the known ones. The share ``quantile`` of the other trusted
    documents stays within ``toxicity_limit``; beyond it a document is rejected.

    Returns the id, the language, ``perplexity``, ``limit``, ``toxicity``,
    ``toxicity_limit`` and ``accepted``.
    Texts that are NULL or empty have the usual perplexity and are accepted.
    A language without trusted documents, NULL included, has the limit of all
    trusted documents together; without any, everything is accepted. Rows that
    repeat an id are judged separately.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    good = trusted.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    sample = good.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    counted = (
        rows.join(F.broadcast(sample), "id", "left_semi")  # training_rows ids at most
        .select("text")
        .mapInArrow(_count, "code long, n long")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(CLASSES**ORDER, np.int64)
    counts[counted.column("code").to_numpy()] = counted.column("n").to_numpy()
    model = kneser_ney(counts)
    usual = float(-(counts * model).sum() / max(counts.sum(), 1))
    kind = documents.schema[id_column].dataType.simpleString()
    training = F.pmod(F.xxhash64(F.lit("toxicity"), "id"), F.lit(3)) > 0

    def known_texts(ids: DataFrame) -> DataFrame:
        chosen = ids.where(training).orderBy(F.xxhash64("id"), "id").limit(toxic_training_rows)
        return rows.join(F.broadcast(chosen), "id", "left_semi")  # toxic_training_rows ids at most

    ratio = None
    if toxic is not None:
        harmless = pair_model(known_texts(good))
        ratio = pair_model(known_texts(toxic.select(F.col(id_column).alias("id")).where("id is not null").distinct()), harmless), harmless
        if not len(ratio[0].histories) or not len(harmless.histories):
            ratio = None
    scored = rows.mapInArrow(
        _score(model, usual, prior, ratio), f"id {kind}, lang string, perplexity double, toxicity double"
    ).checkpoint()
    known = scored.join(good, "id", "left_semi")
    limits = known.groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("own"))
    overall = known.agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("all")).first()[0]
    overall = float("inf") if overall is None else overall
    toxicity_limit = known.where(~training).agg(F.percentile_approx("toxicity", quantile, 10_000)).first()[0] if ratio else None
    # Less than 20 to 1 is no evidence, however alike the trusted documents are.
    toxicity_limit = float("inf") if toxicity_limit is None else max(toxicity_limit, float(np.log(20)))
    limits = limits.withColumnRenamed("lang", "known_lang").where("known_lang is not null")
    return (
        scored.join(limits, F.col("lang") == F.col("known_lang"), "left")
        .withColumn("limit", F.coalesce("own", F.lit(overall)))
        .select(
            F.col("id").alias(id_column), F.col("lang").alias(language_column), "perplexity", "limit",
            "toxicity", F.lit(toxicity_limit).alias("toxicity_limit"),
            ((F.col("perplexity") <= F.col("limit")) & (F.col("toxicity") <= toxicity_limit)).alias("accepted"),
        )
    )
