"""Stages of the corpus pipeline on small invented documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.mixing import mix_sources, mix_whole_documents

CLASHING = ["Row", "row_", "file", "place", "file_path", "id", "component_id", "n_hit"]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("documents", [60, 900])
def test_mixed_sources_meet_their_targets(spark, documents):
    """Also with about one document in each part of a source."""
    sources = [None, "a", "b", "b", "b", "c"]
    rows = [(i if i % 9 else None, f"t{i} " * (5 + i % 40), "en", sources[i % 6]) for i in range(documents)]
    frame = spark.createDataFrame([*rows, (-1, None, "en", "a"), (-2, " ", None, "d")], SCHEMA)
    targets = {r.source: r.target for r in mix_sources(frame).join(frame, "doc_id").select("source", "target").collect()}
    kept = corpus_pipeline.mix_to_weights(spark, frame, "").collect()
    words = Counter()
    for row in kept:
        words[row.source] += len(row.text.split())
    assert all(abs(words[source] - target) <= 23 for source, target in targets.items())
    assert max(Counter(kept).values()) == 2 and set(map(tuple, kept)) <= set(rows)
    assert Counter(kept) == Counter(corpus_pipeline.mix_to_weights(spark, frame.repartition(3), "").collect())


def test_each_shard_of_a_source_gives_its_blocks(spark):
    """Half of the words are due, so half of every shard is taken."""
    frame = spark.range(4000).selectExpr("id AS doc_id", "repeat('word ', 10) AS text", "'a' AS source")
    part = F.pmod(F.xxhash64(F.lit(17), "doc_id", "text"), F.lit(1024))

    def sizes(docs) -> dict[int, int]:
        return dict(docs.groupBy(F.floor(part * 4 / 1024)).count().collect())

    taken, whole = sizes(mix_whole_documents(frame, total_share=0.5)), sizes(frame)
    assert len(whole) == 4 and all(abs(taken.get(shard, 0) - n / 2) <= 2 for shard, n in whole.items())


def test_filters_judge_each_row_on_its_own(spark, tmp_path):
    """Rows without an id, or with the id of a rejected one, stay if they are
    sound; of rows that repeat each other one stays. All texts are made up."""
    draw = random.Random(3)
    words = "the river runs past green hills and small towns where people meet".split()

    def prose() -> str:
        return " ".join(draw.choice(words) for _ in range(60))

    good = [(i, prose(), "en", "a") for i in range(50)]
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    leaked = prose()
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sound = [(None, prose(), "en", "a"), (None, prose(), "en", "a"), (70, prose(), "en", "a"), (71, prose(), None, None)]

    def left(stage, rows) -> list[tuple]:
        frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
        made = stage(spark, frame, str(tmp_path))
        frame.write.parquet(path := f"{tmp_path}/{stage.__name__}")
        stored = stage(spark, spark.read.parquet(path), str(tmp_path))
        assert made.columns == stored.columns == frame.columns
        assert Counter(made.collect()) == Counter(stored.collect())
        more = stage(spark, frame.select("*", *[F.lit("x").alias(c) for c in CLASHING]), str(tmp_path))
        assert more.columns == [*frame.columns, *CLASHING] and more.count() == stored.count()
        assert stage(spark, frame.limit(0), str(tmp_path)).count() == 0
        return Counter(map(tuple, stored.collect()))

    junk = [(i, "x$$$ y### %%% " * 30, "en", "a") for i in (None, 70)]
    assert left(corpus_pipeline.keep_good_text, good + sound + junk) == Counter(good + sound)
    leaks = [(i, f"{prose()} {leaked}", "en", "a") for i in (None, 70)]
    assert left(corpus_pipeline.drop_benchmark_text, sound + leaks) == Counter(sound)
    copies = [*sound, *sound, (5, sound[0][1], "en", "a")]
    assert left(corpus_pipeline.keep_one_of_each_group, copies) == Counter([*sound[1:], copies[-1]])
