"""Quantiles of many columns, found through sketches, against NumPy's and against the number of values ranked."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators import ranking


@pytest.mark.parametrize("whole", [10_000, 0])
def test_column_percentiles(spark, monkeypatch, whole):
    monkeypatch.setattr(ranking, "RANKED_WHOLE", whole)
    ranked = []
    prefix_sums = ranking.prefix_sums
    monkeypatch.setattr(ranking, "prefix_sums", lambda df, *args, **named: ranked.append(df.count()) or prefix_sums(df, *args, **named))
    rows = spark.range(60_000).select(
        (F.col("id") % 2).alias("side"), (F.xxhash64("id") / 1e15).alias("spread"), (F.col("id") % 7).cast("double").alias("few"),
        F.when(F.col("id") % 5 > 0, F.exp(F.col("id") % 977 / 50.0)).alias("gaps"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") % 10 < 4, float("nan")).otherwise(F.col("id") * -1.0).alias("nan"))
    names = ["spread", "few", "gaps", "none", "nan"]
    wanted = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    found = {(r["side"], r["at"]): r for r in ranking.exact_column_percentiles(rows, ["side"], names, wanted).collect()}
    table = rows.toPandas()
    for side in (0, 1):
        assert (side, 3) not in found
        for at in (0, 1, 2, 4):
            own = table[table["side"] == side][names[at]].to_numpy(dtype=float)
            own = np.sort(own[~np.isnan(own)] if names[at] == "gaps" else own)    # in `nan`, NaN is a value, the largest
            for name, q in wanted.items():
                place = q * (len(own) - 1)
                low, high = own[int(np.floor(place))], own[int(np.ceil(place))]
                assert np.isclose(found[side, at][name], low + (place % 1) * (high - low), rtol=1e-12, equal_nan=True), (side, names[at], name)
    assert whole or ranked[0] < 6_000    # of about 97,000 distinct values
