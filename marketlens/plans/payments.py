"""Payment reports. Duplicate payment rows and payments without a matching order are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.lookup import map_values
from marketlens.functions.numbers import money_sum, percent, ratio
from marketlens.operators.joins import lookup_join, join_group_summary
from marketlens.operators.quantiles import box_stats
from marketlens.operators.ranking import group_total, sort_into_single_partition
from marketlens.plans.facts import Facts

# Display label for each payment type.
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "boleto": "Ticket",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
    "not_defined": "Not Defined",
}


def payment_type_share(facts: Facts, strict: bool = False) -> DataFrame:
    """Return the count and percentage of payments per type.

    An unmapped type gets a null label, or fails the job if `strict` is set.
    """
    counts = (
        facts.tables.payments.dropna(subset="payment_type")
        .groupBy("payment_type")
        .count()
    )
    return sort_into_single_partition(counts, F.desc("count"), "payment_type").select(
        "payment_type",
        map_values(F.col("payment_type"), PAYMENT_LABELS, strict).alias("label"),
        F.col("count").alias("n_payments"),
        percent(F.col("count"), group_total("count")).alias("pct"),
    )


def order_payment_matrix(facts: Facts) -> DataFrame:
    """Pivot payments to one row per order: mean value per type (0 if none), max sequence number and total paid."""
    value = F.col("payment_value").cast("double")
    means_by_type = [
        F.zeroifnull(F.avg(F.when(F.col("payment_type") == payment_type, value))).alias(
            payment_type
        )
        for payment_type in sorted(PAYMENT_LABELS)
    ]
    return facts.tables.payments.groupBy("order_id").agg(
        *means_by_type,
        F.max("payment_sequential").cast("int").alias("max_sequential"),
        money_sum("payment_value").alias("total_value"),
    )


def payments_analysis(facts: Facts) -> DataFrame:
    """Return one row of summary statistics for payment values, order totals and payments per order."""
    payments = facts.tables.payments
    moments = payments.agg(
        ratio(F.sum("payment_value"), F.count("payment_value")).alias("mean_value"),
        F.stddev_pop("payment_value").alias("std_value"),
    )
    value_stats = box_stats(payments, [], "payment_value", count="n_payments")
    order_stats = order_payment_matrix(facts).agg(
        ratio(F.sum("total_value"), F.count("*")).alias("mean_order_total"),
        F.avg("max_sequential").alias("mean_max_sequential"),
        F.count_if(F.col("max_sequential") > 1).alias("split_orders"),
    )
    count_col, *distribution_cols = value_stats.columns
    return join_group_summary(
        join_group_summary(value_stats, moments), order_stats
    ).select(count_col, *moments.columns, *distribution_cols, *order_stats.columns)


def split_payment_detail(facts: Facts) -> DataFrame:
    """Return all payments of orders that have a payment with a sequence number above 1."""
    payments = facts.tables.payments
    split_orders = (
        payments.where(F.col("payment_sequential") > 1).select("order_id").distinct()
    )
    return lookup_join(payments, split_orders, "order_id", "left_semi")
