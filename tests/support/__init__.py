"""Shared test data, assertion helpers and simple, unoptimised reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
