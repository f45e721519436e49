"""Tests for the library. All workspaces, people and responses are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
