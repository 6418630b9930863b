"""Discover the built-in queries and run them by name."""

import inspect
from collections.abc import Callable, Mapping
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from holdfast import queries
from holdfast.functions.numbers import null_to_zero
from holdfast.operators.frames import union_all
from holdfast.plans.models import Models, Source
from holdfast.sources.store import Store

Query = Callable[[SparkSession, Source], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return the public functions of every topic package, keyed by name."""
    modules = iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    packages = [import_module(module.name) for module in modules if module.ispkg]
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def publish_analyses(
    models: Models, analyses: Mapping[str, str | None], store: Store
) -> DataFrame:
    """Write the results of the named queries and return each one's row count and the sum of its control column."""
    catalog = get_query_catalog()
    with models.sized():
        results = store.write_all(
            {name: catalog[name](models.spark, models) for name in analyses}
        )
    return union_all(
        df.agg(
            lit(name).alias("analysis"),
            count("*").alias("n_rows"),
            null_to_zero(F.sum(control_column or lit(0))).alias("control_total"),
        )
        for (name, control_column), df in zip(analyses.items(), results)
    )
