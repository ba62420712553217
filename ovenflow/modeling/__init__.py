"""Time folds, outlier fences, regressors and backtests on the hourly feature table."""
