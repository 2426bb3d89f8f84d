"""fundcast: payout liquidity planning on Apache Spark.

Routes a cash-out ledger to funding routes, forecasts every route's daily need
in one job and publishes a 14-day funding plan; also backtests the forecasts and
loads funding-sheet exports. See the README for the jobs.
"""
