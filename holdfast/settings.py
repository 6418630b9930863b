"""Business assumptions shared by all models."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


class Plan(NamedTuple):
    name: str
    monthly_price: int


@dataclass(frozen=True)
class Settings:
    """Prices, reporting period, score weights and alert thresholds.

    Attributes:
        plans: Plans from lowest to highest tier. Billing exports contain no amounts, so prices are assumed.
        as_of_date: Cutoff date for computing the lifetime of non-churned customers.
        calendar_start: First day of the first reporting month.
        calendar_end: First day of the last reporting month.
        baseline_ages: First and last month after signup that define a customer's baseline usage.
        trend_readings: Number of monthly readings in the login trend window.
        login_weight: Weight of logins in the health score.
        seat_weight: Weight of active users in the health score.
        support_weight: Weight of a low support burden in the health score.
        ticket_penalty: Amount subtracted from the support component for each ticket per user.
        high_risk_below: Health score below which a customer is high risk.
        watch_below: Health score below which a customer is on the watch list.
        declining_below: Login slope below which a customer is on the watch list regardless of score.
        silent_after_months: Months of inactivity after which a non-churned customer counts as silent churn.
        repair_plan_casing: Whether to normalize plan casing in staging, so that 'PRO' is priced as 'Pro'.
        trend_skips_gaps: Whether to exclude tracking gaps when fitting the login trend.
    """

    plans: tuple[Plan, ...] = (
        Plan("Starter", 29),
        Plan("Growth", 99),
        Plan("Pro", 249),
        Plan("Enterprise", 999),
    )
    as_of_date: date = date(2025, 6, 30)
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2025, 6, 1)
    baseline_ages: tuple[int, int] = (1, 3)
    trend_readings: int = 3
    login_weight: float = 0.5
    seat_weight: float = 0.3
    support_weight: float = 0.2
    ticket_penalty: float = 0.2
    high_risk_below: float = 60.0
    watch_below: float = 80.0
    declining_below: float = -1.0
    silent_after_months: int = 3
    repair_plan_casing: bool = False
    trend_skips_gaps: bool = False

    def __post_init__(self) -> None:
        if self.calendar_start.day != 1 or self.calendar_end.day != 1:
            raise ValueError("Calendar bounds must be first days of a month.")
        if self.calendar_start > self.calendar_end:
            raise ValueError("The calendar ends before it starts.")
        if not self.plans or len({plan.name.lower() for plan in self.plans}) < len(
            self.plans
        ):
            raise ValueError(
                "There must be plans, and their names must differ in more than case."
            )
        if self.trend_readings < 2:
            raise ValueError("A trend needs at least two readings.")

    @property
    def prices(self) -> dict[str, int]:
        """Monthly price by plan name, from the lowest tier to the highest."""
        return dict(self.plans)

    @property
    def calendar_length(self) -> int:
        """Number of months in the calendar, inclusive of both bounds."""
        start = self.calendar_start
        end = self.calendar_end
        return (end.year - start.year) * 12 + end.month - start.month + 1

    def months_before_end(self, months: int) -> date:
        """Return the first day of the month that is ``months`` months before ``calendar_end``."""
        year, month = divmod(
            self.calendar_end.year * 12 + self.calendar_end.month - 1 - months, 12
        )
        return date(year, month + 1, 1)


DEFAULT_SETTINGS = Settings()
