"""Shared fixture for the realistic sample corpus."""

import pytest


@pytest.fixture(scope="session")
def sample_dir(data_dirs: dict[str, str]) -> str:
    return data_dirs["sample"]
