"""Models for customer segmentation, offers, spend forecasting and transaction classification."""

from tillbook.models.classifiers import (
    predict_missing_category,
    predict_payment_failure,
)
from tillbook.models.forecast import forecast_monthly_spend
from tillbook.models.offers import recommend_product_offers
from tillbook.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "forecast_monthly_spend",
    "predict_missing_category",
    "predict_payment_failure",
    "recommend_product_offers",
]
