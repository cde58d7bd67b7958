"""Intermediate tables leave nothing behind that nobody reads."""

import os

from orderlens.llm.similarity_join import link_similar
from orderlens.llm.workspace import SHUFFLE_CLEANUP, removed, shared_folder, written


def size(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_tables_are_removed_with_their_shuffle_files(spark):
    folder = shared_folder(spark).removeprefix("file://")
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]
    before = size(local)
    table = written(spark.range(300_000).selectExpr("id", "uuid() as text").repartition(4, "id"), "trial")
    assert table.count() == 300_000 and size(table.written_to.removeprefix("file://")) > 5_000_000
    assert size(local) - before < 1_000_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    removed(table)
    assert not any(name.startswith("trial") for name in os.listdir(folder))


def test_join_keeps_only_what_its_result_reads(spark, documents):
    folder = shared_folder(spark).removeprefix("file://")
    before = set(os.listdir(folder))
    # Invented texts that differ in one word each.
    linked = link_similar(documents([(i, " ".join(f"w{j}" for j in range(60)) + f" end{i}") for i in range(40)]))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left <= {"sets", "links"}
    assert {r.component_id for r in linked.collect()} == {0}
