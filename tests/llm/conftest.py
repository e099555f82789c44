"""Fixtures applied to all corpus operator tests."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class IsolatedUnpickler(pickle.Unpickler):
    """Unpickles a task as if on an executor that does not have the package installed."""

    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "tiffinhouse"
        ), f"a task would have to import {module}.{name}"
        # Stub out broadcast variables, which can only be resolved on a worker.
        return int if name == "_from_id" else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task) -> bytes:
        payload = original_dumps(serializer, task)
        IsolatedUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
