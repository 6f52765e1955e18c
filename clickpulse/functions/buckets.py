"""The sex buckets the dashboard counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two bucket labels as the user store writes them: male, then female.
MALE = "男"
FEMALE = "女"


def sex_bucket(sex: Column) -> Column:
    """Exactly '男' is male, any other non-null text female, null unknown."""
    return F.when(sex == MALE, F.lit(MALE)).when(sex.isNotNull(), F.lit(FEMALE))
