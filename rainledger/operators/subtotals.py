"""Add a grand total to aggregated rows without computing them twice."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, when


def group_with_grand_total(df: DataFrame, key: str) -> GroupedData:
    """Group by ``is_total`` and ``key``, including each row in its own group and in the grand total.

    Unlike ``rollup``, this produces a total row even for empty input; its sums are then null.
    """
    duplicated = df.withColumn("is_total", explode(lit([False, True])))
    total_placeholder = df.sparkSession.sql("select true as is_total")
    return duplicated.unionByName(total_placeholder, allowMissingColumns=True).groupBy(
        "is_total", when(~col("is_total"), col(key)).alias(key)
    )
