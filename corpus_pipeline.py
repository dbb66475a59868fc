"""Preparing a training corpus: from all documents to shuffled shards.

Run ``run(spark, folder)`` on a folder with ``documents``, ``labels`` and
``benchmark`` as Parquet. Each stage's result is written to the shared folder
and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_index import find_benchmark_passages
from ledgerline.llm.jobs import toxic_documents, trusted_documents
from ledgerline.llm.mixing import mix_whole_documents
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import score_quality
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.session import fresh_path
from ledgerline.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, whatever their ids, and the
    name of its column, which no other column has.

    The number joins a 31-bit hash of the stored file and the place in it, so a
    document keeps it each time it is read, also when a lost task runs again.
    The hash is chosen so that no two files share one. Documents that are not
    just a stored table, or lie in too many files, are stored with numbers.
    """
    row = "row"
    while row in {c.lower() for c in docs.columns}:
        row += "_"
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        files = docs.select(F.col("_metadata.file_path").alias("path")).distinct().checkpoint()
        for seed in range(8):

            def number(path: Column, seed: int = seed) -> Column:
                return F.shiftrightunsigned(F.xxhash64(F.lit(seed), path), 33)

            if files.select(number(F.col("path"))).distinct().count() == files.count():
                place = F.shiftleft(number(F.col("_metadata.file_path")), 32) + F.col("_metadata.row_index")
                return docs.select(*docs.columns, place.alias(row)), row
    path = fresh_path(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, toxic ones included.
    Documents without text stay; no documents give none."""
    rows, row = _numbered(spark, docs)
    trusted, toxic = (
        rows.join(known(spark, folder), "doc_id", "left_semi").select(row) for known in (trusted_documents, toxic_documents)
    )
    judged = score_quality(rows, trusted, id_column=row, toxic=toxic)
    return rows.join(judged.where("not accepted"), row, "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest
    id, and the first of those that share it. Documents without text have no
    duplicates and stay; no documents give none."""
    rows, row = _numbered(spark, docs)
    groups = near_duplicates(rows, id_column=row, words=5, threshold=0.8).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark. Documents without
    text stay; no documents give none."""
    rows, row = _numbered(spark, docs)
    found = find_benchmark_passages(rows, read_table(spark, folder, "benchmark"), id_column=row)
    return rows.join(found.where("n_hit > 0"), row, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their targets."""
    return mix_whole_documents(docs)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal size."""
    return shuffle_into_shards(docs, shards=8)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_weights),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    target = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
