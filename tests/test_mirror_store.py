"""Carrying out the mirror sync, stopped at any step and started again."""

from __future__ import annotations

import re

import pytest

from litmill.operators import mirror, mirror_store
from litmill.operators.mirror_store import MirrorStore
from litmill.plans import jobs
from litmill.sources.tables import read_table

from support import data_dir

MEMBER = "archive_name string, member_path string, member_bytes long, modified_at timestamp, content string"


def package(grp, day):
    return f"oa_{grp}_xml.incr.2026-01-0{day}.tar.gz"


@pytest.fixture
def tables(spark):
    """Made-up listings: ``comm`` has a new baseline, ``other`` a new day, ``noncomm`` nothing new."""
    def listing(grp, base, days):
        names = [f"oa_{grp}_xml.PMC001xxxxxx.baseline.{base}.filelist.csv", *(package(grp, d).replace("tar.gz", "filelist.csv") for d in days)]
        return grp, " ".join(f'<a href="{n}">{n}</a>' for n in names)

    listings = spark.createDataFrame([listing("comm", "2026-01-01", [2, 3]), listing("other", "2025-01-01", [1, 2]), listing("noncomm", "2025-01-01", [1])], "grp string, html string")
    old = [listing("comm", "2025-01-01", [1, 2]), listing("other", "2025-01-01", [1]), listing("noncomm", "2025-01-01", [1])]
    local = spark.createDataFrame([(f"/m/oa_{g}/xml/{n}",) for g, html in old for n in re.findall('"(.*?)"', html)], "path string")
    rows = [(package(g, d), f"PMC/{p}.xml", 1, None, f"{g}{d}{p}") for g in ("comm", "other", "noncomm") for d in (1, 2, 3) for p in "abc"[:d]]
    return listings, local, spark.createDataFrame([*rows, rows[-1]], MEMBER)


def state(store):
    lists = {tuple(r) for r in store.lists().select("grp", "filelist_name").collect()}
    files = {(r["grp"], r["member_path"][4]): r["content"] for r in store.article_files().collect()}
    return lists, files


def test_new_files_replace_old_ones(spark, tables, tmp_path):
    listings, local, members = tables
    store = MirrorStore(spark, str(tmp_path))
    store.adopt(local, members)
    assert state(store)[1] == {("comm", "a"): "comm2a", ("comm", "b"): "comm2b", ("other", "a"): "other1a", ("noncomm", "a"): "noncomm1a"}
    plan = store.sync(listings, members)
    lists, files = state(store)
    assert lists == {tuple(r) for r in mirror.remote_names(listings).select("grp", "filelist_name").collect()}
    assert files == {("comm", "a"): "comm3a", ("comm", "b"): "comm3b", ("comm", "c"): "comm3c", ("other", "a"): "other2a", ("other", "b"): "other2b", ("noncomm", "a"): "noncomm1a"}
    held = {(r["grp"], r["archive_name"][-6 - 2:-7] if "incr" in r["archive_name"] else "base"): tuple(r)[3:] for r in store.holdings(plan).collect()}
    assert held == {("comm", "base"): ("load", 0, 0), ("comm", "2"): ("load", 2, 0), ("comm", "3"): ("load", 3, 3), ("other", "base"): ("keep", 0, 0),
                    ("other", "1"): ("keep", 1, 0), ("other", "2"): ("load", 2, 2), ("noncomm", "base"): ("keep", 0, 0), ("noncomm", "1"): ("keep", 1, 1)}
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    store.adopt(local, members)
    assert {r["action"] for r in store.sync(listings, members).collect()} == {"keep"}
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")} == before


def test_a_stopped_sync_is_carried_on(spark, tables, tmp_path, monkeypatch):
    listings, local, members = tables
    whole = MirrorStore(spark, str(tmp_path / "whole"))
    whole.adopt(local, members)
    old = state(whole)
    whole.sync(listings, members)
    want, publish, load = state(whole), mirror_store.publish_snapshot, MirrorStore._load

    for stop in range(5):  # before and after each group's load, and after the first group is done
        steps = iter(range(100))

        def step(run):
            def counted(*args):
                if next(steps) == stop:
                    raise KeyboardInterrupt
                return run(*args)
            return counted

        store = MirrorStore(spark, str(tmp_path / f"stop{stop}"))
        store.adopt(local, members)
        with monkeypatch.context() as m:
            m.setattr(mirror_store, "publish_snapshot", step(publish))
            m.setattr(MirrorStore, "_load", step(load))
            if stop < 4:
                with pytest.raises(KeyboardInterrupt):
                    store.sync(listings, members)
        lists, files = state(store)
        if stop < 2:
            assert (lists, files) == old
        store.sync(listings, members)
        assert state(store) == want
        assert store.plan(listings).filter("action = 'load'").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdings_of_whole_tables(spark, folder):
    root = str(data_dir() / folder)
    got = jobs.mirror_sync_apply(spark, root).collect()
    plan = {(r["grp"], r["filelist_name"]): r for r in jobs.mirror_sync_plan(spark, root).collect() if r["action"] != "drop"}
    assert {(r["grp"], r["filelist_name"]): r["action"] for r in got} == {k: r["action"] for k, r in plan.items()}
    held = {r["archive_name"]: k[0] for k, r in plan.items()}
    sizes, newest = dict.fromkeys(held, 0), {}
    for r in sorted(read_table(spark, root, "archive_members").select("archive_name", "member_path").collect()):
        if r["archive_name"] in held:  # names of one group sort by date
            sizes[r["archive_name"]] += 1
            newest[held[r["archive_name"]], r["member_path"]] = r["archive_name"]
    current = list(newest.values())
    assert {r["archive_name"]: (r["members"], r["current_files"]) for r in got} == {a: (n, current.count(a)) for a, n in sizes.items()}
