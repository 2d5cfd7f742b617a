"""Revenue reconciliation across reports and against payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import sum_or_zero
from tillwright.functions.frames import (
    explode_structs,
    named_struct,
    roll_up,
    union_labelled,
)
from tillwright.operators import categories, dashboard, revenue, rfm, sales
from tillwright.sources.tables import Tables

# Maps each revenue report to its builder function and revenue column.
REVENUE_REPORTS = {
    "monthly_revenue": (revenue.monthly_revenue, "total_revenue"),
    "rfm_base": (rfm.rfm_base, "monetary"),
    "orders_master": (dashboard.orders_master, "revenue"),
    "category_summary": (categories.category_summary, "total_revenue"),
    "customer_summary": (dashboard.customer_summary, "total_spent"),
}


def _compute_unattributed_revenue(star: Tables) -> DataFrame:
    """Return total delivered revenue and the amounts each report cannot attribute."""
    products = star["dim_products"].select(
        "product_id", F.lit(True).alias("has_product")
    )
    accounts = star["dim_customers"].select(
        "customer_id", F.lit(True).alias("has_account")
    )
    line_items = star["fact_order_items"].join(products, "product_id", "left")
    orders = (
        line_items.groupBy("order_id")
        .agg(
            F.sum("price").alias("revenue"),
            F.sum(F.when(F.isnull("has_product"), F.col("price"))).alias("no_product"),
        )
        .join(sales.delivered_orders(star), "order_id")
        .withColumn(
            "no_date", F.when(F.isnull("purchase_date"), F.col("revenue")).otherwise(0)
        )
    )
    aggregations = dict.fromkeys(["revenue", "no_product", "no_date"], F.sum)
    is_missing_account = F.isnull("has_account")
    totals = (
        roll_up(orders, ["customer_id"], aggregations)
        .join(accounts, "customer_id", "left")
        .agg(
            sum_or_zero("revenue").alias("delivered_revenue"),
            sum_or_zero("no_product").alias("unlisted"),
            sum_or_zero("no_date").alias("undated"),
            sum_or_zero(F.when(is_missing_account, F.col("revenue"))).alias(
                "anonymous"
            ),
            sum_or_zero(F.when(is_missing_account, F.col("no_date"))).alias(
                "anonymous_undated"
            ),
        )
    )
    undated = F.col("undated")
    anonymous = F.col("anonymous")
    unlisted = F.col("unlisted")
    excluded_revenue = {
        "monthly_revenue": (undated, 0, 0),
        "rfm_base": (0, anonymous, 0),
        "orders_master": (undated, anonymous - F.col("anonymous_undated"), 0),
        "category_summary": (0, 0, unlisted),
        "customer_summary": (0, anonymous, 0),
    }
    report_structs = (
        named_struct(
            report=name, no_date=no_date, no_customer=no_customer, no_product=no_product
        )
        for name, (no_date, no_customer, no_product) in excluded_revenue.items()
    )
    return totals.select("delivered_revenue", explode_structs(report_structs))


def revenue_reconciliation(star: Tables) -> DataFrame:
    """Return each report's revenue and the amounts excluded for a missing date, account or product.

    Each report is executed and its exclusions are computed independently, so a row whose four
    components do not sum to ``delivered_revenue`` indicates a bug in that report.
    """
    report_totals = {
        name: build_report(star).agg(sum_or_zero(column).alias("report_revenue"))
        for name, (build_report, column) in REVENUE_REPORTS.items()
    }
    return (
        _compute_unattributed_revenue(star)
        .join(union_labelled(report_totals, "report"), "report")
        .select(
            "report",
            "delivered_revenue",
            "report_revenue",
            "no_date",
            "no_customer",
            "no_product",
        )
    )


def payment_reconciliation(star: Tables, payments: DataFrame) -> DataFrame:
    """Return orders of any status whose payments differ from the billed price plus freight."""
    charge_totals = (
        star["fact_order_items"]
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.zeroifnull("freight")).alias("charged"))
    )
    payment_totals = payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("received")
    )
    billed = F.zeroifnull("charged")
    paid = F.zeroifnull("received")
    amounts = {"billed": billed, "paid": paid, "difference": paid - billed}
    mismatch_type = (
        F.when(F.isnull("received"), "no_payment")
        .when(F.isnull("charged"), "no_lines")
        .when(paid < billed, "underpaid")
        .otherwise("overpaid")
    )
    orders = (
        star["fact_orders"]
        .join(charge_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
    )
    return orders.filter(paid != billed).select(
        "order_id",
        "order_status",
        *(amount.cast("decimal(18,2)").alias(name) for name, amount in amounts.items()),
        mismatch_type.alias("problem"),
    )
