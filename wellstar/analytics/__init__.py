"""Analytics beyond the standard reports: forecasts, graphs, approximate aggregations and ad hoc analyses."""
