"""Check every shop report against hand-computed results. All customers and transactions are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from millrace.plans import shop
from tests.support import assert_same_rows, write_tables

KORVANE = "Korvane Cycles"
FINANCE = "Financial Services"

CUSTOMER_FIELDS = (
    "customer_id",
    "gender",
    "dob",
    "job_title",
    "job_industry_category",
    "wealth_segment",
    "state_name",
)
CUSTOMERS = [
    (1, "F", "1990-05-01", "Senior Analyst", "IT", "Basic", "North"),
    (2, "F", "1988-01-01", "Clerk", FINANCE, "Premium", "North"),
    (3, "M", "1970-01-01", "Senior Nurse", "Health", "Comfort", "South"),
    (4, "M", None, None, "IT", "Basic", "South"),
]

ROAD = (KORVANE, "Road", "high", "large")
CITY = ("Alto", "City", "low", "small")
SALES = [
    (1, 10, 1, "03.04.2017", "True", "Approved", *ROAD, Decimal(100), Decimal(60)),
    (2, 10, 1, "03.04.2017", "False", "Approved", *ROAD, Decimal(100), Decimal(60)),
    (3, 20, 1, "10.07.2017", "True", "Approved", *CITY, Decimal(400), Decimal(100)),
    *[
        (
            4,
            30,
            2,
            "05.04.2017",
            "True",
            "Cancelled",
            *ROAD,
            Decimal(1600),
            Decimal(1550),
        )
    ]
    * 2,
    (5, 20, 3, "08.07.2017", "False", "Approved", *CITY, Decimal(400), Decimal(100)),
]

# Maps each report to (columns to compare, all expected rows). Monetary amounts are written as integers.
EXPECTED = {
    "shop_age_segment_pivot": (
        "gender age_band transaction_count median_price basic_mean premium_mean segment_gap",
        [
            ("F", 25, 5, 400.0, 200.0, 1600.0, 1500.0),
            ("M", 45, 1, 400.0, None, None, None),
        ],
    ),
    "shop_approved_in_period": ("transaction_id", [(1,), (2,)]),
    "shop_attribute_codes": (
        "attribute_value label_code appearance_code",
        [("Alto", 0, 1), (KORVANE, 1, 0), ("City", 0, 1), ("Road", 1, 0)]
        + [("high", 0, 0), ("low", 1, 1), ("large", 0, 0), ("small", 1, 1)],
    ),
    "shop_brand_head_to_head": (
        "brand score wins is_winner",
        [(KORVANE, 1, 1, True), ("Alto", -1, 0, False)],
    ),
    "shop_brand_price_summary": (
        "brand transaction_count revenue geometric_mean mean_price median_value iqr",
        [
            (KORVANE, 4, 3400, 400.0, 850.0, 850.0, 1500.0),
            ("Alto", 2, 800, 400.0, 400.0, 400.0, 0.0),
        ],
    ),
    "shop_brand_report": (
        "brand has_costly_product bought_by_finance it_online_orders",
        [(KORVANE, True, True, 1), ("Alto", False, False, 1)],
    ),
    "shop_channel_overlap": (
        "customer_id all_brands shared_brands online_only_brands",
        [(1, ["Alto", KORVANE], [KORVANE], ["Alto"])],
    ),
    "shop_channel_price_gap": (
        "brand online_count price_gap",
        [(KORVANE, 3, 1000.0), ("Alto", 1, 0.0)],
    ),
    "shop_copurchase_matrix": (
        "product_a product_b weight",
        [(10, 10, 4), (10, 20, 2), (20, 10, 2), (20, 20, 2), (30, 30, 4)],
    ),
    "shop_customer_selections": (
        "selection customer_id",
        [
            ("online_brands", 1),
            ("online_brands", 2),
            ("active_in_period", 1),
            ("active_in_period", 3),
        ],
    ),
    "shop_customer_totals": (
        "customer_id total_sum max_price min_price transaction_count sort_position",
        [
            (2, 3200, 1600, 1600, 2, 1),
            (1, 600, 400, 100, 3, 2),
            (3, 400, 400, 400, 1, 3),
        ],
    ),
    "shop_customers_without_orders": ("customer_id", [(4,)]),
    "shop_daily_state_income": (
        "state_name transaction_date gross_income",
        [("North", date(2017, 4, 3), 80), ("North", date(2017, 4, 5), 100)]
        + [("North", date(2017, 7, 10), 300), ("South", date(2017, 7, 8), 300)],
    ),
    "shop_extreme_spenders": (
        "extreme customer_id total_sum",
        [("min", 3, 400), ("max", 2, 3200)],
    ),
    "shop_first_transactions": ("customer_id transaction_id", [(1, 1), (2, 4), (3, 5)]),
    "shop_industry_profile": (
        "job_industry_category customer_count customer_share senior_titles",
        [
            ("IT", 2, 0.5, ["Senior Analyst"]),
            (FINANCE, 1, 0.25, []),
            ("Health", 1, 0.25, []),
        ],
    ),
    "shop_longest_gap": ("customer_id max_interval_in_days", [(1, 98)]),
    "shop_monthly_industry_revenue": (
        "transaction_month job_industry_category total_transaction",
        [(4, "IT", 200), (7, "IT", 400), (4, FINANCE, 3200), (7, "Health", 400)],
    ),
    "shop_normalize": (
        "transaction_id custom_product_id",
        [
            (1, "id_10_list_price_100.00"),
            (2, "id_10_list_price_100.00"),
            (4, "id_30_list_price_1600.00"),
        ]
        + [(3, "id_20_list_price_400.00"), (5, "id_20_list_price_400.00")],
    ),
    "shop_ordered_ledger": (
        "row_position transaction_id",
        list(enumerate([1, 2, 4, 5, 3])),
    ),
    "shop_product_pareto": (
        "product_id revenue revenue_rank cumulative_share",
        [(30, 3200, 1, 32 / 42), (20, 800, 2, 40 / 42), (10, 200, 3, 1.0)],
    ),
    "shop_spending_shares": (
        "transaction_id customer_total customer_count spending_share",
        [
            (1, 600, 3, 1 / 6),
            (2, 600, 3, 1 / 6),
            (3, 600, 3, 2 / 3),
            *[(4, 3200, 2, 0.5)] * 2,
            (5, 400, 1, 1.0),
        ],
    ),
    "shop_weekly_income": (
        "state_name iso_week transaction_count gross_income mean_price is_peak",
        [
            ("North", 14, 4, 180, 850.0, False),
            ("South", 27, 1, 300, 400.0, True),
            ("North", 28, 1, 300, 400.0, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    customers = [
        {"first_name": "A", "last_name": "B", **dict(zip(CUSTOMER_FIELDS, row))}
        for row in CUSTOMERS
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        shop_customers=customers,
        shop_transactions=SALES,
    )


@pytest.mark.parametrize(
    "name", [name for name in shop.__all__ if name.startswith("shop_")]
)
def test_report_matches_hand_computed_rows(spark, data_dir, name):
    columns, expected = EXPECTED[name]
    actual_df = getattr(shop, name)(spark, data_dir).select(columns.split())
    bigint_casts = {
        column: actual_df[column].cast("bigint")
        for column, dtype in actual_df.dtypes
        if "decimal" in dtype
    }
    assert_same_rows(
        map(tuple, actual_df.withColumns(bigint_casts).collect()), expected
    )
