"""Tests for the corpus operators. All texts, people and conversations are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")
