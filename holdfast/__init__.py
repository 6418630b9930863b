"""Subscription, retention and churn analytics on Apache Spark."""

from holdfast.plans.models import Models
from holdfast.plans.warehouse import Warehouse
from holdfast.settings import Plan, Settings
from holdfast.sources.store import Store

__all__ = ["Models", "Plan", "Settings", "Store", "Warehouse"]
