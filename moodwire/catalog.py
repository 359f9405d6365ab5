"""Look up built-in queries and stored tables by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from moodwire import models, plans, streaming
from moodwire.plans.stores import Store
from moodwire.storage.keyed_table import TableSpec

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        member.__name__: member
        for member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def stored_tables() -> dict[str, TableSpec]:
    """Return the specs of all tables maintained by streaming or incremental jobs, keyed by name."""
    members = (m.table if isinstance(m, Store) else m for m in _iter_public_members())
    return {member.name: member for member in members if isinstance(member, TableSpec)}


def _iter_public_members() -> Iterator[object]:
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            yield from (
                member for name, member in members.items() if not name.startswith("_")
            )
