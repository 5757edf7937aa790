"""Load, normalise and report on a shop's customers and transactions."""

from millrace.plans.shop.customers import (
    shop_channel_overlap,
    shop_customer_selections,
    shop_customer_totals,
    shop_customers_without_orders,
    shop_extreme_spenders,
    shop_first_transactions,
    shop_industry_profile,
    shop_longest_gap,
)
from millrace.plans.shop.ledger import (
    shop_approved_in_period,
    shop_ordered_ledger,
    shop_spending_shares,
)
from millrace.plans.shop.loading import load_transactions, shop_normalize
from millrace.plans.shop.products import (
    shop_attribute_codes,
    shop_brand_head_to_head,
    shop_brand_price_summary,
    shop_brand_report,
    shop_channel_price_gap,
    shop_copurchase_matrix,
    shop_product_pareto,
)
from millrace.plans.shop.revenue import (
    shop_age_segment_pivot,
    shop_daily_state_income,
    shop_monthly_industry_revenue,
    shop_weekly_income,
)

__all__ = [
    "load_transactions",
    "shop_age_segment_pivot",
    "shop_approved_in_period",
    "shop_attribute_codes",
    "shop_brand_head_to_head",
    "shop_brand_price_summary",
    "shop_brand_report",
    "shop_channel_overlap",
    "shop_channel_price_gap",
    "shop_copurchase_matrix",
    "shop_customer_selections",
    "shop_customer_totals",
    "shop_customers_without_orders",
    "shop_daily_state_income",
    "shop_extreme_spenders",
    "shop_first_transactions",
    "shop_industry_profile",
    "shop_longest_gap",
    "shop_monthly_industry_revenue",
    "shop_normalize",
    "shop_ordered_ledger",
    "shop_product_pareto",
    "shop_spending_shares",
    "shop_weekly_income",
]
