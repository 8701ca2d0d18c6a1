"""Tests for the quayside library."""

import pytest

pytest.register_assert_rewrite("tests.support")
