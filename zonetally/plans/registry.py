"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonetally.plans import (
    audit,
    deliveries,
    estimates,
    failures,
    losses,
    streams,
    warehouse,
)

_PLAN_MODULES = (deliveries, losses, failures, warehouse, audit, estimates, streams)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
