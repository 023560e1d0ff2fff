"""Models trained on bookings: cancellation prediction, segmentation, recommendations and demand forecasting."""
