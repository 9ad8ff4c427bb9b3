"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from martlet.analytics import queries as analytics
from martlet.changes import queries as changes
from martlet.ingest import queries as ingest
from martlet.marts import queries as marts
from martlet.models import queries as models
from martlet.plans import queries as plans
from martlet.quality import queries as quality
from martlet.reports import queries as reports
from martlet.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingest,
        marts,
        quality,
        reports,
        plans,
        analytics,
        changes,
        streaming,
        models,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
