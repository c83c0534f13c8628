"""Whole texts reach Python tasks in batches of limited size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from strata.session import apply_defaults


def test_batches_of_long_texts_stay_small(spark):
    apply_defaults(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    found = [r.size for r in texts.mapInPandas(sizes, "size long").toPandas().itertuples(index=False)]
    assert sum(found) == 3000 * 10_000 and max(found) < 6_000_000
