"""Splitting labelled documents into those to learn from and those to test on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is set aside from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
