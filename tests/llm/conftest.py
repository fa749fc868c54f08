"""A guard that applies to every test of the text operators."""

from types import ModuleType

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a task refers to code that is not sent with it. Local workers could import it, a cluster's cannot."""
    reduce = cloudpickle.Pickler.reducer_override

    def checked(pickler, value):
        module = (
            value.__name__
            if isinstance(value, ModuleType)
            else str(getattr(value, "__module__", ""))
        )
        is_sent = module.startswith(tuple(cloudpickle.list_registry_pickle_by_value()))
        assert is_sent or not module.startswith("roadtally"), f"A task needs {module}."
        return reduce(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked)
