"""Published facts after one load at a time against one publication of all loads."""
from feedhouse.plans.serving import Published, merge_publication
from feedhouse.sources.storage import ChangedTable, VersionedTable

LOADS = [1, 11, 16]  # a review of load 11 is edited in load 16


def test_review_texts_are_exchanged_once(spark, small):
    plan = Published(spark, small).reviews_fact()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_load_writes_only_what_it_changes(spark, tmp_path):
    schema = "id int, value string, created_ts int"
    table = ChangedTable(spark, str(tmp_path / "t"), ["id"])
    table.commit(spark.range(1000).selectExpr("cast(id as int) id", "'old' value", "1 created_ts"), 1)
    for load, rows in ((2, [(5, "new", 2), (1000, "new", 2)]), (3, [(5, "newer", 3)]), (4, [])):
        table.commit_changes(spark.createDataFrame(rows, schema), load, merge_publication, ["created_ts"])
    stored = {r.id: (r.value, r.created_ts) for r in table.read().collect()}
    assert stored == {i: ("old", 1) for i in range(1000)} | {5: ("newer", 1), 1000: ("new", 2)} and table.read().count() == 1001
    assert {r.id: r.value for r in table.read(2).where("id = 5").collect()} == {5: "new"}
    assert spark.read.parquet(str(tmp_path / "t" / "v*")).count() == 1003


def test_a_run_keeps_only_its_last_two_versions(spark, tmp_path):
    other = VersionedTable(spark, str(tmp_path))
    other.commit(spark.range(1), 1)
    table = VersionedTable(spark, str(tmp_path), keep_all=False)
    for load in (2, 3, 4, 5):
        table.commit(spark.range(load), load)
    assert [number for number, _ in table._committed()] == [1, 4, 5] and table.read().count() == 5


def test_an_older_version_changes_nothing(spark):
    schema = "id string, stars int, created_ts int, upd_ts int, version_order struct<time: int, load: int>"
    published = spark.createDataFrame([("a", 5, 1, 1, (30, 1)), ("b", 4, 1, 1, (10, 1)), ("c", 3, 1, 1, (None, 1))], schema)
    changes = spark.createDataFrame([("a", 1, 2, 2, (20, 2)), ("b", 2, 2, 2, (10, 2)), ("c", 2, 2, 2, (5, 2)), ("d", 1, 2, 2, (None, 2))], schema)
    found = merge_publication(published, changes, ["id"]).orderBy("id").collect()
    assert [r[:4] for r in found] == [("a", 5, 1, 1), ("b", 2, 1, 2), ("c", 2, 1, 2), ("d", 1, 2, 2)]
