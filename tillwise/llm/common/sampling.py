"""Size-limited sampling for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.hashing import uniform


def take_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows of a materialized table, ordered by `lot`, a deterministic row hash between 0 and 1.

    A plain top-k would send `max_rows` rows from every partition to a single task, so a map-side filter first
    reduces the table to about twice the sample size.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    hashed = df.withColumn("lot", uniform(seed, "sample", *df.columns))
    return hashed.where(col("lot") < fraction).orderBy("lot").limit(max_rows)
