"""Jobs that fit a statistical model: adjustments, forecasts, imputation and clustering."""
