"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fingerprint(line: Column, min_length: int) -> Column:
    """96 bits that stand for a line without outer white space and case;
    NULL for a line too short to count."""
    key = F.translate(F.trim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    return F.when(F.char_length(key) >= min_length, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def drop_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
) -> DataFrame:
    """Drop every line found in ``min_documents`` or more documents, except
    in the document with the largest id among those that hold it.

    Lines are compared without outer ASCII white space and with A-Z as a-z;
    lines under ``min_length`` characters never go. The lines that stay are
    joined in their order. Returns the id, ``n_lines`` before dropping,
    ``n_dropped`` and the remaining ``text``.

    A NULL or empty text is one empty line. Rows that share an id count
    as so many documents but keep or lose a line together. Rows without an id count as one document with the smallest
    id. An empty table gives an empty result.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fingerprints = F.array_distinct(F.transform(lines, lambda line: _fingerprint(line, min_length)))
    held = (
        rows.select("id", F.explode(fingerprints).alias("key"))
        .where(F.col("key").isNotNull())
        .select("id", F.col("key.a").alias("a"), F.col("key.b").alias("b"))
        .checkpoint()  # read twice below; cutting the texts costs far more
    )
    shared = (
        held.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("a", "b", "keeper")
    )
    drops = (
        held.join(shared, ["a", "b"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id")
        .agg(F.collect_set(F.struct("a", "b")).alias("drops"))
        .withColumnRenamed("id", "drop_id")
    )
    kept = F.filter(
        F.col("lines"),
        lambda line: ~F.coalesce(
            F.array_contains(F.col("drops"), _fingerprint(line, min_length)), F.lit(False)
        ),
    )
    return (
        rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")), "left")
        .withColumn("lines", lines)
        .withColumn("kept", F.when(F.col("drops").isNull(), F.col("lines")).otherwise(kept))
        .select(
            F.col("id").alias(id_column),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
