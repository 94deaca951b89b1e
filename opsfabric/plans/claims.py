"""Prediction of claim amounts from the categories of a claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.functions.codes import CLAIM_CASE_TYPES
from opsfabric.operators.categories import add_effects, fit_effects
from opsfabric.operators.regression import error_summary, is_test_row
from opsfabric.sinks.warehouse import CatalogWarehouse, JdbcWarehouse
from opsfabric.sources.tables import read_table

CLAIM_FEATURES = ("caseorigincode", "statecode", "casetypecode", "_jub_disposition_value", "_jub_businessline_value")
PREDICTION_TABLE, ERROR_TABLE = "Predicted_Claim_Amounts", "Claim_Prediction_Errors"


def predict_claims(incidents: DataFrame, test_percent: int = 30, seed: int = 42) -> DataFrame:
    """Predicted and actual amounts of the claims held out by a hash of their id.

    The other claims give an intercept and an effect of each category.  A
    claim with a category that they lack has no prediction.
    """
    claims = incidents.where(F.col("casetypecode").isin(*CLAIM_CASE_TYPES) & F.col("jub_claimamount").isNotNull() & ~F.isnan("jub_claimamount"))
    is_test = is_test_row("incidentid", seed, test_percent)
    effects = fit_effects(claims.where(~is_test), CLAIM_FEATURES, "jub_claimamount")
    return add_effects(claims.where(is_test), effects, CLAIM_FEATURES, "predicted_amount").select(
        "incidentid", "predicted_amount", F.col("jub_claimamount").alias("actual_amount"))


def claim_amount_prediction(spark: SparkSession, folder: str, warehouse: CatalogWarehouse | JdbcWarehouse | None = None) -> DataFrame:
    """Replace the table of predicted claim amounts and return it; the test errors go to a table beside it."""
    warehouse = warehouse if warehouse is not None else CatalogWarehouse(spark)
    incidents = read_table(spark, folder, "incidents", ["incidentid", "jub_claimamount", *CLAIM_FEATURES])
    stored = warehouse.replace(predict_claims(incidents), PREDICTION_TABLE)
    warehouse.replace(error_summary(stored.where("predicted_amount IS NOT NULL"), "actual_amount", "predicted_amount"), ERROR_TABLE)
    return stored
