"""Building blocks over DataFrames: routing, series, holidays, model features and fit,
roll-up and report shaping, backtests. Each takes and returns DataFrames."""
