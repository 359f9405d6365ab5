"""Autouse fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch) -> None:
    """Fail if a pickled task references library code that is not shipped to the executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler: cloudpickle.Pickler, obj: object) -> object:
        module_parts = str(getattr(obj, "__module__", "")).split(".")
        assert (
            module_parts[0] != "moodwire" or module_parts[1] == "llm"
        ), f"executors would lack {obj}"
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)
