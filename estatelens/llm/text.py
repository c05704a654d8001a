"""Column expressions shared by the text operators."""

from __future__ import annotations

import ctypes
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_ascii(text: Column) -> Column:
    """Lower-case A to Z only, so the result doesn't depend on language rules."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and what they hold back is missing to the workers of
    later stages on the same executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
