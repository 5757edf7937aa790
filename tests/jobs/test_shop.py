from datetime import date

import pytest

from millrace.operators.integrity import IntegrityError
from millrace.plans import shop
from millrace.plans.shop.ledger import read_ledger_slice
from millrace.sources.outputs import Outputs
from tests.support import assert_same_rows, collect_tuples, write_tables

EXTRACT_CSV = """\
transaction_id,product_id,customer_id,transaction_date,online_order,order_status,brand,product_line,product_class,\
product_size,list_price,standard_cost
1,7,3,05.04.2017,True,Approved," Two, ""Wheels"" ",,,,120.50,
1,7,3,05.04.2017,True,Approved," Two, ""Wheels"" ",,,,120.50,
2,7,3,31.04.2017,True,Approved,"",,,,,
3,,,"",,,,,,,,
"""


def test_loading_extract_twice_adds_no_duplicates(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(EXTRACT_CSV)
    for _ in range(2):
        loaded_df = shop.load_transactions(
            spark, str(tmp_path / "extract.csv"), str(tmp_path / "output")
        )
        assert_same_rows(
            collect_tuples(
                loaded_df.select(
                    "transaction_id",
                    "transaction_date",
                    "brand",
                    "raw_date",
                    "load_status",
                )
            ),
            [
                (1, date(2017, 4, 5), ' Two, "Wheels" ', "05.04.2017", "loaded"),
                (2, None, None, "31.04.2017", "bad_date"),
                (3, None, None, None, "bad_date"),
            ],
        )


def test_rerunning_normalisation_overwrites_output_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    shop.shop_normalize(spark, small_dir, str(tmp_path))
    result_df = shop.shop_normalize(spark, awkward_dir, str(tmp_path))
    get_table = Outputs(spark, str(tmp_path)).table
    customers_df = get_table("customers").read()
    transactions_df = get_table("transactions").read()
    assert customers_df.count() + get_table("quarantine/customers").read().count() == 60
    assert (
        transactions_df.count() + get_table("quarantine/transactions").read().count()
        == result_df.count()
        == 501
    )
    assert {("dob", "date"), ("postcode", "int")} <= set(customers_df.dtypes)
    assert not set(transactions_df.columns) & set(
        get_table("products").read().columns
    ) - {"custom_product_id"}


def test_constraint_violation_writes_no_output(spark, tmp_path):
    duplicate_id_customers = [
        {"customer_id": 1, "first_name": name, "last_name": name} for name in "AB"
    ]
    data_dir = write_tables(
        tmp_path / "data", shop_customers=duplicate_id_customers, shop_transactions=[]
    )
    with pytest.raises(IntegrityError):
        shop.shop_normalize(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_spending_shares_match_customer_totals(spark, awkward_dir):
    shares_df = shop.shop_spending_shares(spark, awkward_dir).select(
        "customer_id", "customer_total", "customer_count"
    )
    totals_df = shop.shop_customer_totals(spark, awkward_dir).select(
        "customer_id", "total_sum", "transaction_count"
    )
    assert_same_rows(
        collect_tuples(shares_df.distinct()),
        collect_tuples(totals_df.dropna(subset="customer_id")),
    )


def test_ledger_can_be_previewed_and_sliced(spark, small_dir, tmp_path):
    ids = [
        row.transaction_id
        for row in shop.shop_ordered_ledger(spark, small_dir, str(tmp_path))
        .orderBy("row_position")
        .collect()
    ]
    preview = Outputs(spark, str(tmp_path)).load("ledger_preview")
    assert (
        preview["row_count"] == len(ids)
        and preview["column_types"]["transaction_date"] == "date"
    )
    assert [row["transaction_id"] for row in preview["first"] + preview["last"]] == ids[
        :5
    ] + ids[-5:]
    assert {
        row.transaction_id
        for row in read_ledger_slice(spark, str(tmp_path), 155, 158).collect()
    } == set(ids[155:158])
