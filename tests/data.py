"""Where the test tables are: the folder named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import inspect
import os
from functools import partial

DATA_DIR = os.environ["TEST_DATA_DIR"]


def source(name: str) -> str:
    """Path of one test data folder, such as ``sf0.01`` or ``odd``."""
    return os.path.join(DATA_DIR, name)


#: The days that the test tables cover, and the moment of their last report.
DATES = {
    "as_of": "2026-06-30 08:00:00",
    "run_date": "2026-06-30",
    "start": "2026-05-01",
    "end": "2026-06-30",
    "lo": "2026-05-01",
    "hi": "2026-07-01",
}


def dated(job):
    """``job`` with those of ``DATES`` that it has parameters for."""
    known = inspect.signature(job).parameters
    return partial(job, **{name: value for name, value in DATES.items() if name in known})
