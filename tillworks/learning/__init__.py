"""Models trained on order history: recommendations, segmentation, risk scoring and forecasting."""
