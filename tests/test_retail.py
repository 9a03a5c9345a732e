import gzip
import re
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.operators import joins
from millrace.plans.retail import (
    audit,
    cleaning,
    dimensions,
    duplicates,
    histories,
    ingest,
    levels,
    panel,
    sql,
)
from millrace.sources import mapped_csv
from millrace.sources.csv_files import write_csv
from millrace.sources.tables import SCHEMAS, read_table
from tests import awkward
from tests.comparing import assert_same_rows, plan_of, run_sql

SALES_HEADER = "sale_date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n"


def model_panel(spark, data_dir):
    totals = levels.read_pair_totals(spark, data_dir)
    keys = cleaning.read_scoring_keys(spark, data_dir)
    return panel.build_model_panel(
        totals, keys, dimensions.read_catalog(spark, data_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = plan_of(levels.read_pair_units(spark, awkward_dir), "formatted")
    assert (
        "LessThan(item_price,100000.0)" in plan
        and "LessThan(item_cnt_day,1200.0)" in plan
    )
    assert "sale_date" not in plan


def test_mean_encodings_match_sql_without_broadcasting_histories(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(histories, "BROADCAST_HISTORIES", 0)
    expected = run_sql(sql.LAGGED_MEAN_ENCODINGS, awkward_dir)
    assert_same_rows(panel.lagged_mean_encodings(spark, awkward_dir), expected)


def test_jobs_accept_csv_input(spark, awkward_dir, tmp_path):
    write_csv(
        read_table(spark, awkward_dir, "daily_sales"),
        f"{tmp_path}/daily_sales.csv.gz",
        True,
    )
    expected = run_sql(sql.CLEAN_DAILY_SALES, awkward_dir)
    assert_same_rows(cleaning.clean_daily_sales(spark, tmp_path), expected)
    with pytest.raises(FileNotFoundError, match="no table shops"):
        dimensions.shop_city_codes(spark, tmp_path)


def test_salting_hot_item_preserves_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    salted_df = model_panel(spark, awkward_dir)
    assert "xxhash64(id" in plan_of(salted_df)
    assert_same_rows(salted_df, run_sql(sql.FEATURE_PANEL, awkward_dir))


def count_scanned_rows(df):
    """Execute a single-scan plan and return the number of rows output by its Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_panel_explodes_last_and_codegen_stays_under_jit_limit(
    spark, awkward_dir, configure
):
    configure("spark.sql.codegen.maxFields", "100")
    panel_df = model_panel(spark, awkward_dir)
    plan = plan_of(panel_df)
    assert not re.search("Exchange|Sort|Window", plan[: plan.index("Generate")])
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    panel_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(panel_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


def test_shop_name_matching_is_token_based_and_not_transitive(spark, tmp_path):
    names = [
        "!Юг ТЦ-5",
        "юг, тц 5",
        "Юг ТЦ 5 фран",
        "Юг ТЦ 5 фран 2",
        "ТЦ Юг 5",
        "?",
        "!",
        None,
    ]
    sales = [
        (None, month, shop, 1, None, None)
        for shop, month in [(0, 1), (0, 1), (0, 2), (1, 2)]
    ]
    input_dir = awkward.write_tables(
        tmp_path, shops=list(enumerate(names)), daily_sales=sales
    )
    assert sorted(duplicates.duplicate_shop_candidates(spark, input_dir).collect()) == [
        (0, 1, "same_words", 3, 2, 1, 1, 1),
        (0, 2, "extra_word", 3, 2, 0, 0, 0),
        (1, 2, "extra_word", 1, 1, 0, 0, 0),
        (2, 3, "extra_word", 0, 0, 0, 0, 0),
    ]


def test_salting_hot_shop_name_preserves_all_matches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    names = ["Юг ТЦ"] * 3 + [f"Юг ТЦ {i}" for i in range(40)] + ["Север"]
    sales = [(None, shop % 3, shop % 7, 1, None, None) for shop in range(30)]
    input_dir = awkward.write_tables(
        tmp_path, shops=list(enumerate(names)), daily_sales=sales
    )
    candidates_df = duplicates.duplicate_shop_candidates(spark, input_dir)
    matches_df = duplicates.match_shop_names(read_table(spark, input_dir, "shops"))
    assert "_salt" in plan_of(matches_df) and "_salt" in plan_of(candidates_df)
    assert candidates_df.count() == 3 + 3 * 40
    assert_same_rows(candidates_df, run_sql(sql.DUPLICATE_SHOP_CANDIDATES, input_dir))


def test_sales_files_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    landing_dir.mkdir()
    first_csv = f"{SALES_HEADER}02.01.2013,0,5,7,1.5,2\n31.02.2013,1,5,7,,1\n"
    (landing_dir / "first.csv.gz").write_bytes(gzip.compress(first_csv.encode()))
    assert ingest.load_sales_files(spark, landing_dir, output_dir).count() == 2
    second_csv = f"{SALES_HEADER}02.01.2013,0,5,7,NaN,1\n02.01.2013,0,,7,1,1\n"
    (landing_dir / "second.csv").write_text(second_csv)
    ingest.load_sales_files(spark, landing_dir, output_dir)
    rows = ingest.load_sales_files(spark, landing_dir, output_dir).collect()
    assert sorted(row.status for row in rows) == [
        "bad_date",
        "no_key",
        "no_measure",
        "ok",
    ]
    assert (date(2013, 1, 2), 0, 5, 7, 1.5, 2, "ok", None) in rows
    quarantined = (
        spark.read.parquet(f"{output_dir}/sales")
        .where("verdict = 'quarantine'")
        .collect()
    )
    assert "31.02.2013" in [row.sale_date for row in quarantined]


def test_uncompressed_sales_file_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    (tmp_path / "daily_sales.csv").write_text(
        SALES_HEADER + "02.01.2013,0,5,7,1.5,2\n" * 900
    )
    configure("spark.sql.files.maxPartitionBytes", "5000")
    assert read_table(spark, tmp_path, "daily_sales").rdd.getNumPartitions() > 3
    validate = ingest._checked
    partition_id = F.spark_partition_id().cast("bigint")
    monkeypatch.setattr(
        ingest, "_checked", lambda df: validate(df.withColumn("shop_id", partition_id))
    )
    rows = ingest.load_sales_files(spark, tmp_path).where("status = 'ok'").collect()
    assert len(rows) == 900 and len({row.shop_id for row in rows}) > 3


# Deliberately malformed lines, plus two well-formed lines with quoted fields.
EXPECTED_STATUS_BY_LINE = {
    "02.01.2013,0,5,7,1,299.00,2": "too_many_fields",
    "02.01.2013,0,5,7,1.5,2,": "too_many_fields",
    "02.01.2013,x,5,7,1.5,2,3": "too_many_fields",
    "02.01.2013,0,5,7,1.5": "too_few_fields",
    '02.01.2013,0,5,7,"1,5"': "too_few_fields",
    " just some words ": "too_few_fields",
    "02.01.2013,0,5,7,12x,": "bad_number",
    '02.01.2013,0,5,7,"1,""5"",",2': "bad_number",
    "02.01.2013,0.5,5,7,1.5,2": "bad_number",
    "02.01.2013,0,5,99999999999999999999,1.5,2": "bad_number",
    '"2, Jan",0,5,7,1.5,2': "bad_date",
    '"02.01.2013",0,5,7,"1.5e0",2': "ok",
}


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path, multi_line):
    content = "\r\n".join(
        [SALES_HEADER.strip(), *EXPECTED_STATUS_BY_LINE, "", ""]
    ).encode()
    (tmp_path / "first.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "second.csv").write_text(
        SALES_HEADER + "\n".join(reversed(EXPECTED_STATUS_BY_LINE))
    )
    layouts = {"own": {name: name for name in SALES_HEADER.strip().split(",")}}
    parsed_dates = {"ok": date(2013, 1, 2), "bad_date": None}
    expected = {
        (
            (parsed_dates[status], 0, 5, 7, 1.5, 2, status, None)
            if status in parsed_dates
            else (*[None] * 6, status, line)
        ): 2
        for line, status in EXPECTED_STATUS_BY_LINE.items()
    }
    unmapped_df = ingest.load_sales_files(spark, tmp_path, multi_line=multi_line)
    mapped_df = ingest.load_mapped_sales_files(
        spark, tmp_path, layouts, multi_line=multi_line
    )
    for df in (unmapped_df, mapped_df.drop("layout")):
        assert Counter(map(tuple, df.collect())) == expected


def test_mapped_csv_plan_has_single_scan_and_no_file_names(spark, tmp_path):
    columns = SALES_HEADER.strip().split(",")
    for name, header in {"one": columns, "other": columns[::-1]}.items():
        (tmp_path / f"{name}.csv").write_text(",".join(header) + "\n1,2,3,4,5,6\n")
    layouts = {"own": dict(zip(columns, columns))}
    df = mapped_csv.read_mapped_csv(
        spark, str(tmp_path), SCHEMAS["daily_sales"], layouts
    )
    plan = plan_of(df, "formatted")
    assert plan.count(") Scan text") == 1 and ".csv" not in plan
    assert sorted(row.shop_id for row in df.select("shop_id").collect()) == [3, 4]


def test_mapped_columns_are_resolved_by_name_in_any_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "a folder").mkdir(parents=True)
    (landing_dir / "first [1].csv").write_text(
        '\ufeffd,m,s,i,p,"n"\n02.01.2013,0,5,7,1.5,2\n'
    )
    reordered_csv = b"note,n,p,i,s,m,d,note\nx,2,,7,6,0,02.01.2013,y\n"
    (landing_dir / "a folder/second.csv.gz").write_bytes(gzip.compress(reordered_csv))
    (landing_dir / "third.csv").write_text(f"{SALES_HEADER}1.1.13,0,8,7,1.5,2\n")
    columns = SALES_HEADER.strip().split(",")
    layouts = {
        "short": dict(zip("dmsipn", columns)),
        "own": dict(zip(columns, columns)),
    }
    df = ingest.load_mapped_sales_files(spark, landing_dir, layouts, f"{tmp_path}/out")
    assert df.drop("raw_line").orderBy("shop_id").collect() == [
        ("short", date(2013, 1, 2), 0, 5, 7, 1.5, 2, "ok"),
        ("short", date(2013, 1, 2), 0, 6, 7, None, 2, "no_measure"),
        ("own", None, 0, 8, 7, 1.5, 2, "bad_date"),
    ]
    for header in ("d,m,s,i,p", "d,m,s,i,p,n,n"):
        (landing_dir / "fourth.csv").write_text(f"{header}\n")
        with pytest.raises(
            ValueError, match="fourth.csv lacks or repeats n of layout short"
        ):
            ingest.load_mapped_sales_files(
                spark, landing_dir, layouts, f"{tmp_path}/refused"
            )
    assert not (tmp_path / "refused").exists()


def test_load_sales_files_rejects_header_mismatch(spark, tmp_path):
    swapped_header = SALES_HEADER.replace("shop_id,item_id", "item_id,shop_id")
    (tmp_path / "sales.csv").write_text(f"{swapped_header}02.01.2013,0,5,7,1.5,2\n")
    with pytest.raises(Exception, match="header"):
        ingest.load_sales_files(spark, tmp_path)


@pytest.mark.parametrize(
    ("shops", "fault"),
    [("1,x\n2,y", None), ("1,x\n1,y", "id 1 twice"), (",x", "without id")],
)
def test_catalog_ids_must_be_non_null_and_unique(spark, tmp_path, shops, fault):
    (tmp_path / "shops.csv").write_text(f"shop_id,shop_name\n{shops}\n")
    (tmp_path / "catalog_items.csv").write_text(
        "item_id,item_name,item_category_id\n1,NA,4\n"
    )
    (tmp_path / "item_categories.csv").write_text(
        "item_category_id,item_category_name\n"
    )
    (tmp_path / "scoring_keys.csv.gz").write_bytes(
        gzip.compress(b"ID,shop_id,item_id\n1,2,3\n")
    )
    if fault:
        with pytest.raises(ValueError, match=fault):
            ingest.load_catalog_files(spark, tmp_path, f"{tmp_path}/out")
        assert not (tmp_path / "out").exists()
    else:
        assert (
            ingest.load_catalog_files(spark, tmp_path, f"{tmp_path}/out").count() == 4
        )
        assert read_table(spark, f"{tmp_path}/out", "catalog_items").collect() == [
            (1, "NA", 4)
        ]


def test_approx_grid_size_is_within_tolerance(spark, data_dir):
    exact_query = f"""
        SELECT date_block_num, count(*), count(DISTINCT shop_id), count(DISTINCT item_id),
               count(DISTINCT (shop_id, item_id))
        FROM ({sql.CLEAN_DAILY_SALES}) WHERE date_block_num BETWEEN 0 AND 33
        GROUP BY 1 ORDER BY 1"""
    expected = run_sql(exact_query, data_dir).to_pandas().to_numpy()
    actual = np.array(sorted(audit.approx_grid_size(spark, data_dir).collect()))
    np.testing.assert_array_equal(actual[:, :2], expected[:, :2])
    np.testing.assert_allclose(actual[:, 2:5], expected[:, 2:], rtol=0.03)
    np.testing.assert_array_equal(actual[:, 5], actual[:, 2] * actual[:, 3])


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sales = run_sql("FROM daily_sales", data_dir).to_pandas()
    rows = audit.approx_sales_quantiles(spark, data_dir).collect()
    assert len(rows) == 18
    for measure, per_mille, count, estimate in rows:
        values = sales[measure][np.isfinite(sales[measure])]
        rank = per_mille / 1000 * count
        tolerance = (0.0005 * count + 1) * (0 < per_mille < 1000)
        assert count == len(values) and estimate in set(values)
        assert (values < estimate).sum() <= rank + tolerance
        assert (values <= estimate).sum() >= rank - tolerance
