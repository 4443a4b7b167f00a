"""Fault injection that fails a job immediately before or after it publishes a version."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from wardline.sources.files import HadoopPath

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping(after_versions: int, once_published: bool = False) -> Iterator[None]:
    """Inject a failure after `after_versions` successful commits and assert that the block raises it.

    The next commit fails after its data is written but before it is published, or just after if `once_published` is set.
    """
    original_create_text = HadoopPath.create_text
    attempts = count()

    def create_text_with_failure(path: HadoopPath, text: str) -> bool:
        attempt = next(attempts)
        if attempt < after_versions:
            return original_create_text(path, text)
        if once_published and attempt == after_versions:
            original_create_text(path, text)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(
        HadoopPath, "create_text", create_text_with_failure
    ), pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        yield
