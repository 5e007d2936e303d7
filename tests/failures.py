"""Fault injection for simulating a process crash at a given step of a job."""

from contextlib import contextmanager

import pytest

from starmart import Warehouse
from starmart.tables import Table


@contextmanager
def stopped_at(method: str, table: Table, *, after: bool, skip: int = 0):
    """Inject a failure just before or after a `Warehouse` write to `table`.

    The first `skip` matching writes succeed. Asserts that the job raises the injected error.
    """
    original_write = getattr(Warehouse, method)
    calls = []

    def failing_write(self, target, *args, **kwargs):
        calls.append(str(target))
        should_fail = str(target) == str(table) and calls.count(str(table)) > skip
        if after or not should_fail:
            original_write(self, target, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, method, failing_write)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
