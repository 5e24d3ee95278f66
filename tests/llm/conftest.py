"""Fixtures applied to every corpus test."""

import re

import pytest
from pyspark.cloudpickle import CloudPickler


@pytest.fixture(scope="package", autouse=True)
def executors_lack_the_library():
    """Fail any test that serializes code requiring executors to import the library."""
    original_reducer = CloudPickler.reducer_override

    def validating_reducer(pickler, obj):
        name = f"{getattr(obj, '__module__', '')}.{getattr(obj, '__qualname__', '')}"
        assert "<locals>" in name or not re.match(r"shelfscope\.(?!llm\.)", name), name
        return original_reducer(pickler, obj)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickler, "reducer_override", validating_reducer)
        yield
