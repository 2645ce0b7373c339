"""Query registry, with helpers to run a query by name using string parameters."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from adgauge.audits import queries as audit_queries
from adgauge.jobs import queries as job_queries
from adgauge.learning import queries as learning_queries
from adgauge.planning import queries as planning_queries
from adgauge.plans import queries as plan_queries
from adgauge.reports import queries as report_queries
from adgauge.sources import queries as source_queries

QUERY_MODULES = (
    job_queries,
    plan_queries,
    planning_queries,
    report_queries,
    audit_queries,
    learning_queries,
    source_queries,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
PARAMETER_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
}


def get_parameter_parsers(name: str) -> dict[str, Callable[[str], object]]:
    """Return a parser for each optional query parameter that can be passed as a string."""
    parsers = {}
    for parameter in list(inspect.signature(QUERIES[name]).parameters.values())[2:]:
        annotation = parameter.annotation
        if annotation in PARAMETER_PARSERS:
            parsers[parameter.name] = PARAMETER_PARSERS[annotation]
        elif get_origin(annotation) is Sequence and (
            item_parser := PARAMETER_PARSERS.get(get_args(annotation)[0])
        ):
            parsers[parameter.name] = lambda text, item_parser=item_parser: [
                item_parser(item) for item in text.split(",")
            ]
    return parsers


def run_query(
    spark: SparkSession, name: str, data_dir: str, parameters: Mapping[str, str]
) -> DataFrame:
    """Run the query ``name``. List parameters are comma-separated, and datetimes use ISO format."""
    parsers = get_parameter_parsers(name)
    if unknown := sorted(parameters.keys() - parsers.keys()):
        raise ValueError(f"{name} has no parameter {unknown}; it takes {list(parsers)}")
    return QUERIES[name](
        spark, data_dir, **{key: parsers[key](text) for key, text in parameters.items()}
    )
