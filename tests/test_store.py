"""The table store: appends, non-destructive replacement and interrupted commits."""

import pytest

from vaultline.plans.store import CommitInterrupted
from vaultline.plans.vault import scratch_store


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_append_replace_append(spark):
    store = scratch_store(spark, "store-test")
    assert store.read("t") is None
    assert store.append(ints(spark, [1, 2]), "t") == 2
    assert store.append(ints(spark, [3]), "t") == 1
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    assert store.replace(ints(spark, [9]), "t") == 1
    assert [r.x for r in store.read("t").collect()] == [9]
    store.append(ints(spark, [10]), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [9, 10]
    assert sorted(r.x for r in store.read_last_batch("t").collect()) == [10]


def test_interrupted_commit_leaves_nothing_visible(spark):
    store = scratch_store(spark, "store-crash")
    store.append(ints(spark, [1]), "t")

    def crash(name):
        raise CommitInterrupted(name)

    with pytest.raises(CommitInterrupted):
        store.append(ints(spark, [2]), "t", before_commit=crash)
    assert [r.x for r in store.read("t").collect()] == [1]


def test_empty_first_append_creates_the_table(spark):
    store = scratch_store(spark, "store-empty")
    assert store.append(spark.createDataFrame([], "x int"), "t") == 0
    assert store.exists("t") and store.read("t").count() == 0


def test_replacing_can_drop_the_batch_written_before(spark):
    store = scratch_store(spark, "drop-earlier")
    store.replace(spark.range(3), "t")
    first = store.last_batch["t"]
    store.replace(spark.range(5), "t", drop_earlier=True)
    assert store.count("t") == 5 and not store._fs(first).exists(store._path(first))
