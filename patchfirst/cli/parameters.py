"""Parse named query parameters from command-line strings."""

import inspect
import json
from collections.abc import Callable, Mapping
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

_PARSERS_BY_TYPE: dict[type, Callable[[str], Any]] = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def get_query_parameters(
    query: Callable[..., DataFrame],
) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def parse_parameters(
    query: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, Any]:
    """Convert string parameter values to the types annotated in the query's signature."""
    declared_params = get_query_parameters(query)
    parsed_params = {}
    for name, raw_value in raw_params.items():
        if name not in declared_params:
            raise SystemExit(
                f"{query.__name__} takes {sorted(declared_params)}, not {name!r}"
            )
        param_type = declared_params[name].annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        try:
            parsed_params[name] = _PARSERS_BY_TYPE[
                get_origin(param_type) or param_type
            ](raw_value)
        except ValueError as error:
            raise SystemExit(f"Cannot read {name}={raw_value}: {error}") from error
    return parsed_params
