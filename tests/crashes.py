"""Fault injection for crash recovery tests."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException


@contextmanager
def crash_after_writing(module, path_end, writer="write_table"):
    """Inject a failure after a write to a path ending in ``path_end``, before the batch commits."""
    original_write = getattr(module, writer)

    def write_and_crash(df, path, *args):
        result = original_write(df, path, *args)
        if path.endswith(path_end):
            raise OSError("power cut")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, writer, write_and_crash)
        with pytest.raises((StreamingQueryException, OSError), match="power cut"):
            yield
