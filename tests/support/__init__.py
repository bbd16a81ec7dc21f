"""Test data, single-node reference implementations of the statistics, and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.frames")
