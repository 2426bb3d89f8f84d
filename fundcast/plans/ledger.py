"""Ledger jobs: the cash-out extract, route fan-out, daily series and volume checks.

Every job takes the Spark session and the folder holding the planner's tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over those tables
(registered as views under their names); tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import routing, series
from fundcast.sources import ledger as ledger_source
from fundcast.sources import tables

# ---------------------------------------------------------------------------
# The same results in DuckDB SQL (shared fragments first)
# ---------------------------------------------------------------------------

EXTRACT_SQL = f"""
SELECT id_transaction,
       timezone('UTC', dat_transaction) AS dat_transaction,
       CAST(timezone('UTC', dat_transaction) AS DATE) AS ds,
       -amt_transaction AS amount_trx,
       cod_provider, des_dest_ent_country, des_transaction_type, des_pay_flow, cod_dest_acc_currency,
       dat_loaded
FROM wallet_transaction
WHERE is_cashout = '1'
  AND dat_transaction >= TIMESTAMPTZ '{config.DEFAULT_START} 00:00:00+00'
  AND dat_transaction <  TIMESTAMPTZ '{config.DEFAULT_AS_OF} 00:00:00+00'
"""


def _eq(col: str, value: str) -> str:
    return f"coalesce({col} = '{value}', false)"


def _in(col: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"coalesce({col} IN ({listed}), false)"


# Route predicates in SQL, one per registry key.
ROUTE_PREDICATES_SQL = {
    "bamboo_cobre_col_mex": f"{_in('cod_provider', ['BAMBOO', 'COBRE'])} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_in('des_dest_ent_country', ['COLOMBIA', 'MEXICO'])}",
    "bamboo_brasil": f"{_eq('cod_provider', 'BAMBOO')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_eq('des_dest_ent_country', 'BRAZIL')}",
    "bamboo_peru_uru_usd": f"{_eq('cod_provider', 'BAMBOO')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_in('des_dest_ent_country', ['PERU', 'URUGUAY'])} AND {_eq('cod_dest_acc_currency', 'USD')}",
    "bamboo_peru_local": f"{_in('cod_provider', ['BAMBOO', 'MANUAL'])} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_in('des_dest_ent_country', ['PERU', 'PARAGUAY', 'NICARAGUA'])} AND {_in('cod_dest_acc_currency', ['PEN', 'PYG', 'NIO'])}",
    "zamp": f"{_eq('cod_provider', 'ZAMP')} AND {_eq('des_transaction_type', 'SENT_TO_CRYPTO')}",
    "bvnk": f"{_eq('cod_provider', 'BVNK')} AND {_eq('des_transaction_type', 'SENT_TO_CRYPTO')}",
    "zinli": _eq("des_transaction_type", "SENT_TO_ZINLI"),
    "payoneer": _eq("des_transaction_type", "SENT_TO_PAYONEER"),
    "paysend": _eq("des_transaction_type", "SENT_TO_EXTERNAL_CARD"),
    "astropay_usd": _eq("des_transaction_type", "SENT_TO_ASTROPAY"),
    "local_payment": f"({_eq('cod_provider', 'LOCAL_PAYMENTS')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')}) OR ({_eq('cod_provider', 'MANUAL')} AND {_eq('des_dest_ent_country', 'GUATEMALA')} AND {_eq('cod_dest_acc_currency', 'GTQ')})",
    "thunes": f"({_eq('cod_provider', 'THUNES')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')}) OR ({_eq('cod_provider', 'MANUAL')} AND {_eq('des_pay_flow', 'THUNES')})",
    "wise": f"{_eq('cod_provider', 'MANUAL')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_eq('des_pay_flow', 'WISE')}",
    "dlocal": f"({_eq('cod_provider', 'DLOCAL')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')}) OR ({_eq('cod_provider', 'MANUAL')} AND {_eq('des_pay_flow', 'DLOCAL')} AND NOT ({_eq('des_dest_ent_country', 'GUATEMALA')} AND {_eq('cod_dest_acc_currency', 'GTQ')}))",
    "transfermate": f"{_eq('cod_provider', 'MANUAL')} AND {_eq('des_transaction_type', 'SENT_TO_BANK')} AND {_eq('des_pay_flow', 'TRANSFERMATE')}",
}

EXTRACT_COLUMNS_SQL = (
    "id_transaction, dat_transaction, ds, amount_trx, cod_provider, des_dest_ent_country, "
    "des_transaction_type, des_pay_flow, cod_dest_acc_currency"
)

FANOUT_CTE_SQL = (
    f"extract AS ({EXTRACT_SQL}),\nfanout AS (\n"
    + "\nUNION ALL\n".join(
        f"  SELECT '{key}' AS route, e.* FROM extract e WHERE {pred}" for key, pred in ROUTE_PREDICATES_SQL.items()
    )
    + "\n),\nrouted AS (SELECT f.* FROM fanout f WHERE f.route IN (SELECT route_key FROM route_registry))"
)

MONTH_EDGE_SQL = "CAST(CASE WHEN day(ds) <= 3 OR day(ds) >= day(last_day(ds)) - 2 THEN 1 ELSE 0 END AS INTEGER)"

LEDGER_SCAN_SQL = f"WITH extract AS ({EXTRACT_SQL}) SELECT {EXTRACT_COLUMNS_SQL} FROM extract"

ROUTE_ROWS_SQL = {
    key: f"WITH extract AS ({EXTRACT_SQL}) SELECT {EXTRACT_COLUMNS_SQL} FROM extract WHERE {pred}"
    for key, pred in ROUTE_PREDICATES_SQL.items()
}

ROUTE_FANOUT_SQL = f"WITH {FANOUT_CTE_SQL} SELECT route, id_transaction, ds, amount_trx FROM routed"

ROUTE_DAILY_SERIES_SQL = f"""WITH {FANOUT_CTE_SQL}
SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS y, {MONTH_EDGE_SQL} AS fin_mes
FROM routed GROUP BY route, ds"""

ROUTE_SUMMARY_SQL = f"""WITH {FANOUT_CTE_SQL}
SELECT route, count(*) AS rows, count(DISTINCT ds) AS days, max(ds) AS last_day,
       CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS total
FROM routed GROUP BY route"""

RUN_SUMMARY_SQL = f"""WITH {FANOUT_CTE_SQL},
days AS (SELECT route, count(DISTINCT ds) AS days FROM routed GROUP BY route)
SELECT r.route_key AS route, r.route_name, r.position, CAST(coalesce(d.days, 0) AS BIGINT) AS days,
       CASE WHEN coalesce(d.days, 0) = 0 THEN 'no_data'
            WHEN d.days < {config.MIN_OBSERVED_DAYS} THEN 'too_short' ELSE 'ok' END AS status
FROM route_registry r LEFT JOIN days d ON d.route = r.route_key"""

UNROUTED_PAYOUTS_SQL = f"""WITH extract AS ({EXTRACT_SQL})
SELECT cod_provider, des_transaction_type, des_dest_ent_country, cod_dest_acc_currency, des_pay_flow,
       count(*) AS rows, CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS total
FROM extract
WHERE NOT ({' OR '.join(f'({p})' for p in ROUTE_PREDICATES_SQL.values())})
GROUP BY ALL"""

MULTI_ROUTE_ROWS_SQL = f"""WITH {FANOUT_CTE_SQL},
tagged AS (SELECT DISTINCT f.id_transaction, f.ds, f.amount_trx, f.route, r.position
           FROM routed f JOIN route_registry r ON r.route_key = f.route)
SELECT id_transaction, any_value(ds) AS ds, any_value(amount_trx) AS amount_trx,
       list(route ORDER BY position) AS routes, CAST(count(*) AS INTEGER) AS n_routes
FROM tagged GROUP BY id_transaction HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {FANOUT_CTE_SQL},
x AS (SELECT route, ds, amount_trx, CAST(timezone('UTC', dat_loaded) AS DATE) AS load_day FROM routed)
SELECT route, count(*) AS rows,
       count(*) FILTER (WHERE load_day > ds) AS late_rows,
       CAST(coalesce(sum(amount_trx) FILTER (WHERE load_day > ds), 0) AS DECIMAL(28,2)) AS late_amount,
       CAST(coalesce(max(date_diff('day', ds, load_day)) FILTER (WHERE load_day > ds), 0) AS INTEGER) AS max_delay_days
FROM x GROUP BY route"""

REPORT_ROW_BUDGET_SQL = f"""WITH {FANOUT_CTE_SQL},
s AS (SELECT route, count(DISTINCT ds) AS days, max(ds) AS last_day FROM routed GROUP BY route)
SELECT route, last_day, CAST(date_diff('day', last_day, DATE '{config.DEFAULT_AS_OF}') AS INTEGER) AS gap,
       CAST(least({config.REPORT_DAYS}, greatest(0, {config.HORIZON_DAYS + 1} - date_diff('day', last_day, DATE '{config.DEFAULT_AS_OF}'))) AS INTEGER) AS report_rows
FROM s WHERE days >= {config.MIN_OBSERVED_DAYS}"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def extract(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
            extra_columns: tuple[str, ...] = ()) -> DataFrame:
    session.configure(spark)
    return ledger_source.cashout_extract(tables.ledger(spark, data_dir), params.start, params.as_of, extra_columns)


def routed(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Route fan-out of the extract, restricted to the registered routes."""
    return routing.fanout(extract(spark, data_dir, params, keep), tables.route_registry(spark, data_dir), keep)


def route_series(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams()) -> DataFrame:
    """Daily series of every registered route (with contributing row counts)."""
    totals = routing.routed_day_totals(extract(spark, data_dir, params), tables.route_registry(spark, data_dir))
    return series.series_from_totals(totals)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-out extract of the ledger: payouts in the window, sign flipped, UTC day."""
    return extract(spark, data_dir).select(*ledger_source.EXTRACT_COLUMNS)


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cash-out and matching route."""
    return routed(spark, data_dir)


def route_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total per route on observed days, with the month-edge flag."""
    return route_series(spark, data_dir).select("route", "ds", "y", "fin_mes")


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route extract rows, observed days, last day and total."""
    return series.route_summary(route_series(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every registered route: ok, no_data or too_short."""
    return series.run_summary(route_series(spark, data_dir), tables.route_registry(spark, data_dir))


def unrouted_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-outs no route covers, grouped by routing attributes."""
    return routing.unrouted_combinations(extract(spark, data_dir))


def multi_route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions counted in more than one route."""
    return routing.multi_route_rows(extract(spark, data_dir), tables.route_registry(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, rows that reached the ledger after their day had closed."""
    ext = extract(spark, data_dir, extra_columns=("dat_loaded",)).withColumn("load_day", F.to_date("dat_loaded"))
    totals = routing.routed_day_totals(ext, tables.route_registry(spark, data_dir), ("load_day",))
    return series.late_arrivals(totals)


def report_row_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows each forecast route can yield given its last active day."""
    params = config.PlanParams()
    daily = session.materialize(route_series(spark, data_dir, params))
    summary = series.run_summary(daily, tables.route_registry(spark, data_dir), params.min_days)
    return series.report_row_budget(summary, daily, params.as_of, params.horizon, params.report_days)


def route_extract(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Extract rows of one route."""
    return routing.route_rows(extract(spark, data_dir), key).select(*ledger_source.EXTRACT_COLUMNS)


def route_bamboo_cobre_col_mex(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "bamboo_cobre_col_mex")


def route_bamboo_brasil(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "bamboo_brasil")


def route_bamboo_peru_uru_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "bamboo_peru_uru_usd")


def route_bamboo_peru_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "bamboo_peru_local")


def route_zamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "zamp")


def route_bvnk(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "bvnk")


def route_zinli(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "zinli")


def route_payoneer(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "payoneer")


def route_paysend(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "paysend")


def route_astropay_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "astropay_usd")


def route_local_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "local_payment")


def route_thunes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "thunes")


def route_wise(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "wise")


def route_dlocal(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "dlocal")


def route_transfermate(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_extract(spark, data_dir, "transfermate")



def route_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and weekday (Monday 0): observed days, total, mean day and share of volume.

    Shows treasury how much of a route's volume falls on each weekday, which is
    what the Friday roll-up moves into Friday's funding.
    """
    daily = route_series(spark, data_dir)
    per_day = daily.groupBy("route", F.weekday("ds").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("y").alias("total"),
        F.avg(F.col("y").cast("double")).alias("mean_y"),
    )
    route_total = F.sum(F.col("total").cast("double")).over(Window.partitionBy("route"))
    share = F.when(route_total != 0, F.col("total").cast("double") / route_total)
    return per_day.select("route", "weekday", "days", "total", "mean_y", share.alias("share"))


ROUTE_WEEKDAY_PROFILE_SQL = f"""WITH {FANOUT_CTE_SQL},
daily AS (SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS y FROM routed GROUP BY route, ds),
per_day AS (SELECT route, CAST(isodow(ds) - 1 AS INTEGER) AS weekday, count(*) AS days, sum(y) AS total,
                   avg(CAST(y AS DOUBLE)) AS mean_y
            FROM daily GROUP BY ALL)
SELECT route, weekday, days, total, mean_y,
       CASE WHEN sum(CAST(total AS DOUBLE)) OVER (PARTITION BY route) <> 0
            THEN CAST(total AS DOUBLE) / sum(CAST(total AS DOUBLE)) OVER (PARTITION BY route) END AS share
FROM per_day"""


def route_amount_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: payout rows with a missing, zero or inflow (negative) amount, and the largest payout.

    A check a planner runs before trusting a route's daily totals: missing amounts
    count as 0, inflows (refund-like signs on payout rows) lower the day's need,
    and a single huge payout dominates the noise estimate of the forecast.
    The extract is aggregated per routing-attribute combination before routing.
    """
    ext = extract(spark, data_dir)
    amount = F.col("amount_trx")
    combos = ext.groupBy(*routing.ROUTING_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(amount.isNull(), 1)).alias("null_amount_rows"),
        F.count(F.when(amount == 0, 1)).alias("zero_amount_rows"),
        F.count(F.when(amount < 0, 1)).alias("inflow_rows"),
        F.sum(F.when(amount < 0, amount)).alias("inflow_total"),
        F.max(amount).alias("largest_payout"),
    )
    rules = routing.registered_rules(tables.route_registry(spark, data_dir))
    routed_combos = combos.select(F.explode(routing.matched_routes(rules)).alias("route"), *combos.columns[5:])
    return routed_combos.groupBy("route").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_amount_rows").alias("null_amount_rows"),
        F.sum("zero_amount_rows").alias("zero_amount_rows"),
        F.sum("inflow_rows").alias("inflow_rows"),
        F.coalesce(F.sum("inflow_total"), F.lit(0)).cast("decimal(28,2)").alias("inflow_total"),
        F.max("largest_payout").alias("largest_payout"),
    )


ROUTE_AMOUNT_QUALITY_SQL = f"""WITH {FANOUT_CTE_SQL}
SELECT route, count(*) AS rows,
       count(*) FILTER (WHERE amount_trx IS NULL) AS null_amount_rows,
       count(*) FILTER (WHERE amount_trx = 0) AS zero_amount_rows,
       count(*) FILTER (WHERE amount_trx < 0) AS inflow_rows,
       CAST(coalesce(sum(amount_trx) FILTER (WHERE amount_trx < 0), 0) AS DECIMAL(28,2)) AS inflow_total,
       max(amount_trx) AS largest_payout
FROM routed GROUP BY route"""
