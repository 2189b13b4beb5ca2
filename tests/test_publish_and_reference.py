"""Published views and reference tables."""
from vaultline.plans.load import load_reference
from vaultline.plans.vault import scratch_store
from vaultline.sources.landing import read_table


def test_reference_tables_are_replaced_not_appended(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = scratch_store(spark, "reference-test")
    nation, region = read_table(spark, folder, "nation_feed"), read_table(spark, folder, "region_feed")
    load_reference(store, nation, region, "2026-01-05 00:00:00")
    load_reference(store, nation, region, "2026-01-06 00:00:00")
    ref = store.read("ref_nation")
    assert ref.count() == nation.count() == 25
    assert {str(r.LOAD_DATETIME) for r in ref.collect()} == {"2026-01-06 00:00:00"}
    assert {r.RECORD_SOURCE for r in store.read("ref_region").collect()} == {"STATIC_REFERENCE"}
