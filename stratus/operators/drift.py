"""Watch how loaded readings drift: one small summary per load date, compared with those of the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import times

METRICS = ["temperature_2m", "relative_humidity_2m"]
SKETCH_SIZE = 1600  # ranks are off by about 0.2 % at most, also after merging
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def load_summaries(raw: DataFrame) -> DataFrame:
    """Per load date and metric, the number of values and a quantile sketch of them."""
    day = times.utc_date("ingested_at").alias("load_date")
    values = raw.select(day, F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS))))
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    return values.where("value is not null").groupBy("load_date", "metric").agg(F.count("*").alias("value_count"), sketch)


def _quantiles(sketch: str, prefix: str = "") -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(q)).alias(prefix + name) for name, q in QUANTILES.items()]


def reading_drift(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Each load date's quantiles beside those of all values loaded in the days before it."""
    later = F.explode(F.sequence(F.date_add("load_date", 1), F.date_add("load_date", days))).alias("load_date")
    handed_on = summaries.select(later, "metric", "value_count", "sketch")
    before = handed_on.join(summaries.select("load_date", "metric"), ["load_date", "metric"], "left_semi").groupBy("load_date", "metric")
    merged = before.agg(F.sum("value_count").alias("trailing_count"), F.kll_merge_agg_double("sketch").alias("merged"))
    trailing = merged.select("load_date", "metric", "trailing_count", *_quantiles("merged", "trailing_"))
    own = summaries.select("load_date", "metric", "value_count", *_quantiles("sketch"))
    found = own.join(trailing, ["load_date", "metric"], "left").withColumn("trailing_count", F.coalesce("trailing_count", F.lit(0)))
    return found.withColumn("median_shift", F.col("p50") - F.col("trailing_p50"))
