"""Registry of runnable queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from marketmesh.plans import (
    algorithms,
    graph,
    graph_store,
    landing,
    live,
    models,
    products,
    quality,
    sellers,
    shoppers,
    streams,
    viewer,
    windows,
)

_MODULES = (
    live,
    landing,
    streams,
    graph,
    graph_store,
    viewer,
    windows,
    quality,
    shoppers,
    sellers,
    products,
    algorithms,
    models,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTION_PARSERS = {datetime: _instant, date: date.fromisoformat, int: int, float: float}


@dataclass(frozen=True)
class Query:
    run: Callable[..., DataFrame]
    summary: str
    sql: str | None

    def defaults(self) -> dict[str, Any]:
        """Return the query's optional parameters with their default values."""
        parameters = inspect.signature(self.run).parameters.values()
        return {p.name: p.default for p in parameters if p.default is not p.empty}

    def read_option(self, name: str, text: str) -> Any:
        """Parse ``text`` as the value of an optional parameter. Naive timestamps default to UTC."""
        defaults = self.defaults()
        if name not in defaults:
            raise ValueError(
                f"unknown parameter {name!r}; this query takes {sorted(defaults)}"
            )
        return _OPTION_PARSERS.get(type(defaults[name]), str)(text)


def build_catalogue() -> dict[str, Query]:
    """Collect every public function of the plan modules, with its equivalent SQL, if any."""
    return {
        name: Query(
            member,
            inspect.getdoc(member).splitlines()[0],
            vars(module).get(f"{name.upper()}_SQL"),
        )
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
