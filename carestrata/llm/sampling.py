"""Size-limited, class-balanced sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

# Floor on the label frequency used for weighting, so that many very rare labels cannot dominate a sample.
MIN_LABEL_FRACTION = 0.01


def balanced_sample(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled rows, with roughly the same number for each label.

    A label with too few rows keeps all of them, and the other labels fill the remainder. The added `share`
    column is the label's fraction of all labelled rows, floored at `MIN_LABEL_FRACTION`. Rows are selected
    and ordered by a hash of `key_col`, so the sample does not depend on partitioning.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    label_counts = materialize(labelled_df.groupBy(label_col).count())
    total = label_counts.agg(F.sum("count")).first()[0] or 1
    shares = label_counts.select(
        label_col,
        greatest(col("count") / total, lit(MIN_LABEL_FRACTION)).alias("share"),
    )
    sort_key = pmod(xxhash64(key_col), lit(2**52)) * col("share")
    # Materialize first so that the per-task top-k results are merged on an executor, not collected to the driver.
    sample_df = materialize(
        lookup_join(labelled_df, shares, [label_col])
        .orderBy(sort_key, *df.columns)
        .limit(limit)
    )
    return sample_df.orderBy(sort_key, *df.columns).select(*df.columns, "share")
