"""Deterministic train/test split for evaluating model accuracy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
HOLDOUT_MODULUS = 5


def assign_split(key: Column, label: Column, unlabelled: str) -> Column:
    """Assign a row to train or test by its integer key, or to ``unlabelled`` if it has no label."""
    is_held_out = key % HOLDOUT_MODULUS == 0
    return F.when(label.isNull(), unlabelled).when(is_held_out, TEST).otherwise(TRAIN)
