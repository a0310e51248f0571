"""Delivery times and lateness labels.

Slack is the number of days remaining before a deadline. Negative slack is late; null slack is treated as on time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.calendar import days_between

# Display labels used in reports.
ON_TIME = "on time deliver"
LATE = "late deliver"
LATE_UNDER_5 = "late under 5 days"
LATE_5_TO_10 = "late from 5 days to 10 days"
LATE_OVER_10 = "late over 10 days"
HANDOVER_ON_TIME = "in time deliver to carrier"
HANDOVER_LATE = "late deliver to carrier"


def delivery_days() -> Column:
    """Return the days from purchase to customer delivery."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


def delivery_slack_days() -> Column:
    """Return the days from actual delivery to the estimated delivery date."""
    return days_between(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )


def handover_slack_days(shipping_limit: Column | str = "shipping_limit_date") -> Column:
    """Return the days from carrier handover to the seller's shipping deadline."""
    return days_between("order_delivered_carrier_date", shipping_limit)


def delivery_status(slack: Column) -> Column:
    """Label a delivery as on time or late relative to the estimated delivery date."""
    return F.when(slack < 0, LATE).otherwise(ON_TIME)


def handover_status(slack: Column) -> Column:
    """Label a carrier handover as on time or late relative to the shipping deadline."""
    return F.when(slack < 0, HANDOVER_LATE).otherwise(HANDOVER_ON_TIME)


def lateness_band(slack: Column) -> Column:
    """Bucket a delivery by lateness: on time, 1 to 4 days, 5 to 10 days, or over 10 days."""
    return (
        F.when(slack.between(-4, -1), LATE_UNDER_5)
        .when(slack.between(-10, -5), LATE_5_TO_10)
        .when(slack < -10, LATE_OVER_10)
        .otherwise(ON_TIME)
    )
