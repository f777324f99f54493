"""What a property should cost: a regression on past sales, saved for later valuations.

The logarithm of the price is explained by where the property is, what it is used for, how
it is zoned, its area and the time of the contract. The fit is robust, as the records hold
prices that are twelve times too high or next to nothing. Attributes are hashed into a fixed
number of features, so the model does not grow with the number of localities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.calendar import as_date

FEATURES = 4096
#: Attributes that set the price level, each value with an effect of its own.
ATTRIBUTES = ["locality", "primary_purpose", "zoning", "nature_of_property", "area_type"]
#: The price trend may bend at these ages before the valuations start, in years.
BENDS = (2, 5, 10, 20)


def _inputs(sales: DataFrame, split: dt.date) -> DataFrame:
    """``sales`` with the model's input columns, none of them null."""
    years = F.datediff("contract_date", F.lit(split)) / 365.25
    area = F.when((F.col("area") > 0) & (F.col("area") < float("inf")), F.log("area"))
    inputs: dict[str, Column] = {f"_{name}": F.coalesce(name, F.lit("none")) for name in ATTRIBUTES}
    inputs |= {f"_before_{bend}": F.least(years + bend, F.lit(0.0)) for bend in BENDS}
    # beyond the split the trend of the last years goes on for one more year
    inputs |= {"_years": F.least(years, F.lit(1.0)), "_area": F.coalesce(area, F.lit(6.0)), "_no_area": area.isNull().cast("double")}
    return sales.withColumns(inputs)


def fit_price_model(sales: DataFrame, split: dt.date | str, strength: float = 0.05) -> PipelineModel | None:
    """Learn from the sales contracted before ``split`` at a price above zero; None without any."""
    split = as_date(split)
    past = sales.where((F.col("contract_date") < F.lit(split)) & (F.col("purchase_price") > 0))
    if past.isEmpty():
        return None
    numbers = [f"_before_{bend}" for bend in BENDS] + ["_years", "_area", "_no_area"]
    return Pipeline(stages=[
        FeatureHasher(inputCols=[f"_{name}" for name in ATTRIBUTES], outputCol="_attributes", numFeatures=FEATURES),
        VectorAssembler(inputCols=[*numbers, "_attributes"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_estimate", loss="huber",
                         regParam=strength, maxIter=60),
    ]).fit(_inputs(past, split).withColumn("_target", F.log("purchase_price")))


def estimate_prices(sales: DataFrame, model: PipelineModel | None, split: dt.date | str) -> DataFrame:
    """The sales contracted on or after ``split``, each with the price that was to be expected.

    ``estimated_price`` rests on the model and the row's own attributes, never on its price,
    and is always above zero; without a model it is 1. Repeated rows are kept.
    """
    split = as_date(split)
    new = sales.where(F.col("contract_date") >= F.lit(split))
    if model is None:
        return new.withColumn("estimated_price", F.lit(1.0))
    estimate = F.exp(F.least(F.greatest("_estimate", F.lit(-50.0)), F.lit(50.0)))
    return model.transform(_inputs(new, split)).select(*sales.columns, estimate.alias("estimated_price"))


def valuation_error(estimated: DataFrame) -> DataFrame:
    """How far the estimates lie from the prices paid, per year of contract.

    ``mean_log_error`` is the mean distance of the logarithms, so 0.1 stands for about a tenth
    of the price; ``median_ratio`` tells whether estimates are too low (below 1) or too high.
    """
    ratio = F.col("estimated_price") / F.col("purchase_price")
    return estimated.where("purchase_price > 0").groupBy(F.year("contract_date").alias("contract_year")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg(F.abs(F.log(ratio))).alias("mean_log_error"),
        F.percentile_approx(ratio, 0.5).alias("median_ratio"))
