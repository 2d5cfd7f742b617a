"""Library test suite. ``TEST_DATA_DIR`` must point to the directory of sample shop datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
