"""The local mirror as a store of unpacked packages that follows the remote listing.

``loads/`` holds package members as they came in, one folder per group and sync, and ``lists``
says which packages the mirror holds.  What no list names is not part of the mirror.  For each licence
group a sync writes the members of missing packages first.  Then one new version of the lists drops
what they replace and records them.  So readers keep the old files until all new ones are in, and
a sync that stopped anywhere is carried on by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.functions import paths
from litmill.operators import mirror
from litmill.sources.sinks import is_complete, publish_snapshot, read_snapshot


class MirrorStore:
    """The mirror in folder ``path``, which need not exist yet.  One sync may run at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def lists(self) -> DataFrame:
        """``grp, filelist_name, archive_name, load``: the packages held, and the load that has their members."""
        if not is_complete(self.spark, f"{self.path}/lists/_latest"):
            return self.spark.createDataFrame([], "grp string, filelist_name string, archive_name string, load string")
        return read_snapshot(self.spark, f"{self.path}/lists")

    def _load(self, packages: DataFrame, members: DataFrame) -> DataFrame:
        """Write the members of ``packages`` and return their rows for the lists."""
        load = f"load-{uuid.uuid4().hex}"
        members.join(packages.select("archive_name"), "archive_name", "left_semi").write.parquet(f"{self.path}/loads/{load}")
        return packages.select("grp", "filelist_name", "archive_name", F.lit(load).alias("load"))

    def adopt(self, local_files: DataFrame, members: DataFrame) -> None:
        """Take over a mirror that is there already, by its files and unpacked members; does nothing for a store in use."""
        if not is_complete(self.spark, f"{self.path}/lists/_latest"):
            names = mirror.local_names(local_files).withColumn("archive_name", paths.archive_for_list("filelist_name"))
            publish_snapshot(self._load(names, members), f"{self.path}/lists")

    def plan(self, listings: DataFrame) -> DataFrame:
        """What to load, keep and drop to follow ``listings``; see :func:`litmill.operators.mirror.sync_plan`."""
        return mirror.sync_plan(listings, self.lists().select(F.concat(F.lit("/"), "filelist_name").alias("path")))

    def sync(self, listings: DataFrame, members: DataFrame) -> DataFrame:
        """Make the mirror hold what ``listings`` name, taking missing packages from ``members``; return the plan.

        The plan is written before anything is loaded.  If the mirror is up to date, no file changes.
        """
        plan = self.plan(listings)
        if plan.filter("action != 'keep'").isEmpty():
            return plan
        written = f"{self.path}/plans/plan-{uuid.uuid4().hex}"
        plan.write.parquet(written)
        plan = self.spark.read.parquet(written)
        changed = plan.filter("action != 'keep'").select("grp").distinct().sort("grp")
        for (grp,) in changed.collect():  # licence groups are few
            of_group = plan.filter(F.col("grp") == grp)
            loaded = self._load(of_group.filter("action = 'load'"), members)
            kept = self.lists().join(of_group.filter("action != 'keep'"), ["grp", "filelist_name"], "left_anti")
            publish_snapshot(kept.unionByName(loaded), f"{self.path}/lists")
        return plan

    def members(self) -> DataFrame:
        """All members of the packages held."""
        lists = self.lists()
        loads = [r[0] for r in lists.select("load").distinct().collect()]
        if not loads:
            raise ValueError(f"the mirror in {self.path} holds no package yet")
        # Only the latest load of a package counts; earlier ones may share a folder with packages still held.
        parts = self.spark.read.parquet(*(f"{self.path}/loads/{load}" for load in loads))
        load = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return parts.withColumn("load", load).join(lists.select("archive_name", "load"), ["archive_name", "load"], "left_semi").drop("load")

    def article_files(self) -> DataFrame:
        """The newest copy of every article file in the packages held."""
        return mirror.archive_unpack(self.members())

    def holdings(self, plan: DataFrame) -> DataFrame:
        """Per package held: what ``plan`` did with it, its members, and the files whose newest copy it has."""
        members = mirror.with_package_keys(self.members().select("archive_name", "member_path"))
        sizes = members.groupBy("archive_name").agg(F.count(F.lit(1)).alias("members"))
        newest = members.groupBy("grp", "member_path").agg(F.max_by("archive_name", "package_date").alias("archive_name"))
        current = newest.groupBy("archive_name").agg(F.count(F.lit(1)).alias("current_files"))
        held = self.lists().select("grp", "filelist_name", "archive_name").join(plan.select("grp", "filelist_name", "action"), ["grp", "filelist_name"])
        return held.join(sizes, "archive_name", "left").join(current, "archive_name", "left").select(
            "grp", "filelist_name", "archive_name", "action", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("members", "current_files")))
