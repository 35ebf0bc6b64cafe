"""DataFrame-in, DataFrame-out operators: deliveries, labels, shapes, clusters, forecasts, models."""
