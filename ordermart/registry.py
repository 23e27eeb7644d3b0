"""Query registry and option parsing for the command line."""

import inspect
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from ordermart.analytics import queries as analytics
from ordermart.jobs import queries as jobs
from ordermart.models import queries as models
from ordermart.plans import queries as plans
from ordermart.quality import queries as quality

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, plans, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: lambda value: {"true": True, "false": False}[value.lower()],
    date: date.fromisoformat,
}


def options(query: Query) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, after the session and location, that have a string parser."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {
        option.name: option for option in parameters if option.annotation in PARSERS
    }


def parse_options(query: Query, assignments: list[str]) -> dict[str, Any]:
    """Parse `name=value` strings into keyword arguments for a query."""
    parameters, kwargs = options(query), {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        try:
            kwargs[name] = PARSERS[parameters[name].annotation](value)
        except (KeyError, ValueError):
            expected = ", ".join(map(str, parameters.values())) or "no options"
            raise ValueError(
                f"cannot use {assignment!r}; the query takes {expected}"
            ) from None
    return kwargs
