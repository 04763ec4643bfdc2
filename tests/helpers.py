"""Locations of the test tables."""

import os


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)
