"""Groups of members that are connected through keys they share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.files import hadoop_fs


class _Rounds:
    """The table of each round, written to ``folder``; the one before is removed once nothing reads it."""

    def __init__(self, folder: str):
        self.folder, self.made = folder, []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/round-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.made.append(path)
        for old in self.made[:-1]:
            fs, target = hadoop_fs(df.sparkSession, old)
            fs.delete(target, True)
        self.made = [path]
        return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_members(uses: DataFrame, folder: str) -> DataFrame:
    """``member`` and ``group_id``, the smallest member it is connected with.

    ``uses`` has one row for each ``member`` (a whole number) and ``key``; two
    members with a common key belong together, also through others. Members that
    share no key are left out.

    Every member starts as its own label. In each round a key takes the least
    label of its members, and members, and the labels they had, take the least of their
    keys; then labels are replaced by their own labels, which halves the way that is
    left. Only minima are shuffled, so a key that very many members share costs
    little more than any other. Tables between rounds go to ``folder``.
    """
    least, most = F.min("member").alias("least"), F.max("member").alias("most")
    shared = uses.groupBy("key").agg(least, most).where("least < most").select("key")
    links = _Rounds(folder).keep(uses.select("member", "key").distinct().join(shared, "key"))
    rounds, label = _Rounds(folder), F.col("member").alias("label")
    labels, before = rounds.keep(links.select("member").distinct().select("member", label)), None
    while True:
        # Labels only fall, so an equal sum means that none did.
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.select("member", F.col("label").alias("group_id"))
        before = total
        known = links.join(labels, "member")
        best = known.groupBy("key").agg(F.min("label").alias("best"))
        found = known.join(best, "key").where("best < label")
        lower = found.select("member", F.col("best").alias("label")).unionByName(found.select(F.col("label").alias("member"), F.col("best").alias("label")))
        fallen = labels.unionByName(lower).groupBy("member").agg(F.min("label").alias("label"))
        onward = fallen.select(F.col("member").alias("label"), F.col("label").alias("next"))
        labels = rounds.keep(fallen.join(onward, "label", "left").select("member", F.coalesce("next", "label").alias("label")))
