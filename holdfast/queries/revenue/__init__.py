"""Monthly recurring revenue (MRR) queries: movements, customer and cohort breakdowns, and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import engagement, ledger, subscriptions
from holdfast.plans.models import Models, Source
from holdfast.sources.exports import PRICE_LISTS
from holdfast.sources.scratch import materialize


def mrr_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's change in MRR into new business, expansion, contraction and churn loss."""
    return ledger.aggregate_mrr_movements(Models.of(spark, source).ledger_entries)


def mrr_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Build the monthly MRR waterfall, with one column per movement type and a running total."""
    return ledger.mrr_waterfall(Models.of(spark, source).ledger_entries)


def mrr_waterfall_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Build the MRR waterfall with normalized plan casing, and report the error caused by miscased plans."""
    models = Models.of(spark, source)
    return ledger.build_normalized_waterfall(models.booked_moves, models.settings)


def mrr_price_scenarios(spark: SparkSession, source: Source) -> DataFrame:
    """Build the MRR waterfall for each alternative price list."""
    models = Models.of(spark, source)
    return ledger.build_price_scenarios(
        materialize(ledger.aggregate_monthly_movements(models.booked_moves)),
        models.read(PRICE_LISTS),
    )


def mrr_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers whose ledger total does not match the price of their current plan."""
    models = Models.of(spark, source)
    return ledger.find_reconciliation_mismatches(
        models.ledger_entries, models.int_customer_lifecycle, models.settings
    )


def plan_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods that each customer spent on each plan."""
    return subscriptions.select_plan_history(Models.of(spark, source).plan_periods)


def customer_month_mrr(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's month-end plan and MRR, and whether they logged in that month."""
    return subscriptions.customer_month_mrr(Models.of(spark, source).billed_activity)


def net_revenue_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute year-over-year net revenue retention by month and channel."""
    models = Models.of(spark, source)
    return subscriptions.net_revenue_retention(
        models.billing_spans, models.customers, models.settings
    )


def cohort_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the revenue to date of each monthly signup cohort by cohort age."""
    models = Models.of(spark, source)
    return subscriptions.cohort_revenue(
        models.billing_spans, models.customers, models.settings
    )


def mrr_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Build the MRR waterfall from actual month-end plans, with the quick ratio (MRR gained / MRR lost)."""
    models = Models.of(spark, source)
    return subscriptions.compute_growth_accounting(
        models.billing_spans, models.settings
    )


def plan_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Find upsell candidates and downgrade risks: customers whose user count suits a higher or lower plan."""
    models = Models.of(spark, source)
    peak_seats_df = materialize(
        engagement.get_recent_peak_seats(
            models.int_customer_lifecycle, models.readings, models.settings
        )
    )
    return engagement.assess_plan_fit(peak_seats_df, models.settings)
