"""Observation (feature) and prediction (label) periods for customer revenue prediction."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from patronage.functions.sql import case_when, literal
from patronage.settings import Settings


@dataclass(frozen=True)
class DateRange:
    """A range of calendar days, inclusive at both ends."""

    first_day: datetime.date
    last_day: datetime.date

    @classmethod
    def named(cls, name: str, settings: Settings) -> DateRange:
        """Load the 'observation' or 'prediction' period from the settings."""
        return cls(settings(f"{name}.firstDay"), settings(f"{name}.lastDay"))

    @property
    def not_over(self) -> str:
        """SQL predicate for lines dated on or before the last day, written to allow predicate pushdown."""
        return f"invoice_date < TIMESTAMP'{self.last_day + datetime.timedelta(days=1)}'"

    @property
    def holds(self) -> str:
        """SQL predicate for lines dated within the period."""
        return f"(invoice_date >= TIMESTAMP'{self.first_day}' AND {self.not_over})"

    def days_since(self, timestamp_expr: str) -> str:
        """Build a SQL expression for the calendar days from a timestamp to the period's last day."""
        return f"datediff({literal(self.last_day)}, {timestamp_expr})"


def get_value_periods(settings: Settings) -> tuple[DateRange, DateRange]:
    """Load both periods and validate their order, since an overlap would leak labels into the features."""
    observation = DateRange.named("observation", settings)
    prediction = DateRange.named("prediction", settings)
    if (
        not observation.first_day
        <= observation.last_day
        < prediction.first_day
        <= prediction.last_day
    ):
        raise ValueError(
            f"the prediction period must follow the observation period: {observation}, {prediction}"
        )
    return observation, prediction


def period_name(observation: DateRange, prediction: DateRange) -> str:
    """Build a SQL expression that labels a line as 'observation', 'prediction' or 'outside'."""
    return case_when(
        {"observation": observation.holds, "prediction": prediction.holds}, "outside"
    )
