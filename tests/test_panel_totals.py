"""Tests that the panel's monthly totals are sorted by item within each file."""

from millrace.plans.retail import dimensions, histories, levels


def test_totals_are_sorted_by_item_within_files(spark, small_dir):
    catalog = dimensions.read_catalog(spark, small_dir)
    totals_df = histories.materialise_totals(
        levels.read_pair_totals(spark, small_dir), catalog
    )
    assert totals_df.inputFiles()
    for file in totals_df.inputFiles():
        rows = (
            spark.read.parquet(file)
            .select("item_id", "date_block_num", "shop_id")
            .collect()
        )
        assert rows == sorted(rows)
