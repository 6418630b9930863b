"""User-defined data quality rules for any published model."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from holdfast.functions.numbers import null_to_zero
from holdfast.operators import checks
from holdfast.operators.frames import union_all
from holdfast.operators.marts import ORDER_DEPENDENT_COLUMNS
from holdfast.plans.models import MODEL_INPUTS, Models
from holdfast.plans.suite import CheckOutcome, has_failures
from holdfast.sources.store import Store

RULE_REPORT = "rule_report"

# Maps a rule's severity to the status reported when it is violated.
STATUS_IF_VIOLATED = {"error": "fail", "warn": "warn"}


@dataclass(frozen=True)
class Rule(ABC):
    kind: ClassVar[str]
    model: str
    severity: str = field(default="error", kw_only=True)

    def __post_init__(self) -> None:
        if self.model not in MODEL_INPUTS or self.severity not in STATUS_IF_VIOLATED:
            raise ValueError(f"{self} names an unknown model or severity.")

    @abstractmethod
    def count(self, models: Models) -> DataFrame:
        """Return the violation count as a single-row, single-column DataFrame."""


@dataclass(frozen=True)
class Unique(Rule):
    """Counts one violation per duplicated non-null value."""

    kind = "unique"
    column: str

    def count(self, models: Models) -> DataFrame:
        return _count_rows(
            checks.repeated_values(
                _select_column_values(models, self.model, self.column), "value"
            )
        )


@dataclass(frozen=True)
class NotNull(Rule):
    """Counts one violation per row in which the column is null."""

    kind = "not_null"
    column: str

    def count(self, models: Models) -> DataFrame:
        return _count_rows(
            _select_column_values(models, self.model, self.column).filter(
                isnull("value")
            )
        )


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Counts one violation per distinct non-null value that is not in ``values``."""

    kind = "accepted_values"
    column: str
    values: Sequence[Any]

    def count(self, models: Models) -> DataFrame:
        return _count_rows(
            checks.find_invalid_values(
                _select_column_values(models, self.model, self.column).dropna(),
                "value",
                self.values,
            )
        )


@dataclass(frozen=True)
class Relationship(Rule):
    """Counts one violation per row whose non-null foreign key is missing from the parent column."""

    kind = "relationships"
    column: str
    parent: str
    parent_column: str

    def count(self, models: Models) -> DataFrame:
        child = _select_column_values(models, self.model, self.column)
        parent = _select_column_values(models, self.parent, self.parent_column)
        return checks.find_orphan_keys(child, parent.distinct(), "value").agg(
            null_to_zero(F.sum("n_rows"))
        )


@dataclass(frozen=True)
class Sql(Rule):
    """Counts one violation per row returned by a SQL query over the models."""

    kind = "sql"
    query: str

    def count(self, models: Models) -> DataFrame:
        return _count_rows(models.sql(self.query))


def parse_rule(rule_config: Mapping[str, Any]) -> Rule:
    """Build a rule from its ``kind`` and fields, as read from a JSON file."""
    rule_classes = {rule_class.kind: rule_class for rule_class in Rule.__subclasses__()}
    fields = dict(rule_config)
    if (kind := fields.pop("kind", None)) not in rule_classes:
        raise ValueError(
            f"The kind of a rule must be one of {', '.join(rule_classes)}, not {kind!r}."
        )
    return rule_classes[kind](**fields)


def run_rules(models: Models, rules: Sequence[Rule], store: Store) -> CheckOutcome:
    """Run one or more rules, write the report, and return it with whether any rule of severity 'error' failed."""
    if not rules:
        raise ValueError("There are no rules to run.")
    results = [
        rule.count(models)
        .toDF("n_violations")
        .select(
            lit(rule_number).alias("rule_no"),
            *(
                lit(getattr(rule, name)).alias(name)
                for name in ("model", "kind", "severity")
            ),
            "n_violations",
            when(col("n_violations") > 0, STATUS_IF_VIOLATED[rule.severity])
            .otherwise("pass")
            .alias("status"),
        )
        for rule_number, rule in enumerate(rules, 1)
    ]
    report = store.write(RULE_REPORT, union_all(results))
    return CheckOutcome(report, has_failures(report))


def _select_column_values(models: Models, model: str, column: str) -> DataFrame:
    return models.for_reading(model, column in ORDER_DEPENDENT_COLUMNS).select(
        col(column).alias("value")
    )


def _count_rows(violations: DataFrame) -> DataFrame:
    return violations.agg(F.count("*"))
