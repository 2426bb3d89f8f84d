"""What is wrong with a route's history before it is forecast: extreme days, new levels, codes spelt differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config
from fundcast.functions import unaccented
from fundcast.operators import breaks, outliers, routing
from fundcast.operators.series import MONEY
from fundcast.plans import ledger
from fundcast.plans.ledger import EXTRACT_SQL, FANOUT_CTE_SQL, ROUTE_PREDICATES_SQL
from fundcast.sources import tables

SPELT = ["cod_provider", "des_dest_ent_country", "des_transaction_type", "des_pay_flow", "cod_dest_acc_currency"]


def route_series_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route's daily series with extreme days marked and replaced by a typical day."""
    return outliers.mark_extremes(ledger.route_series(spark, data_dir), ["route"])


def route_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a route's payouts moved to a new level or stopped."""
    params = config.PlanParams()
    return breaks.level_breaks(ledger.route_series(spark, data_dir, params), ["route"], params.start, params.as_of)


def missed_by_spelling(extract: DataFrame, rules: list[routing.RouteRule]) -> DataFrame:
    """Payouts that meet a route's rule only once their codes are trimmed, upper-cased and freed of accents.

    One row per route and combination of codes as they are spelt. The rules run on distinct combinations, not on ledger rows.
    """
    combos = extract.groupBy(*SPELT).agg(F.count("*").alias("rows"), F.sum("amount_trx").alias("total"))
    combos = combos.select(F.struct(*SPELT).alias("spelt"), "rows", "total", routing.route_candidates(rules).alias("exact"),
                           *(unaccented(F.col(c)).alias(c) for c in SPELT))
    only_cleaned = F.zip_with(routing.route_candidates(rules), "exact", lambda cleaned, exact: F.when(exact.isNull(), cleaned))
    routed = combos.select(F.explode(only_cleaned).alias("route"), "spelt.*", "rows", "total").where("route is not null")
    return routed.withColumn("total", F.coalesce(F.col("total"), F.lit(0)).cast(MONEY))


def payouts_missed_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payouts that a route lacks only because a code is spelt differently."""
    rules = routing.registered_rules(tables.route_registry(spark, data_dir))
    return missed_by_spelling(ledger.extract(spark, data_dir), rules)


_DAILY_CTE_SQL = f"""{FANOUT_CTE_SQL},
daily AS (SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS y FROM routed GROUP BY route, ds)"""

ROUTE_SERIES_CLEANED_SQL = f"""WITH {_DAILY_CTE_SQL},
pairs AS (SELECT d.route, d.ds, d.y, CAST(p.y AS DOUBLE) AS peer
          FROM daily d JOIN daily p ON p.route = d.route AND abs(date_diff('day', d.ds, p.ds)) <= {outliers.NEAR_DAYS}
                                   AND (isodow(p.ds) > 5) = (isodow(d.ds) > 5)),
typical AS (SELECT route, ds, median(peer) AS typical, count(*) AS peers FROM pairs GROUP BY ALL),
spread AS (SELECT route, ds, {outliers.TO_DEVIATION} * median(abs(peer - typical)) AS spread FROM pairs JOIN typical USING (route, ds) GROUP BY ALL),
marked AS (SELECT route, ds, y, typical, spread > 0 AND peers >= {outliers.LEAST_PEERS}
                  AND abs(CAST(y AS DOUBLE) - typical) > {outliers.LIMIT} * spread AS extreme
           FROM daily JOIN typical USING (route, ds) JOIN spread USING (route, ds))
SELECT *, CASE WHEN extreme THEN typical ELSE CAST(y AS DOUBLE) END AS y_clean FROM marked"""

_EDGES_SQL = r"'^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$'"


def _missed_sql(key: str, rule: str) -> str:
    exact = rule
    for column in SPELT:
        exact = exact.replace(column, f"raw.{column}")
    return f"SELECT '{key}' AS route, raw.*, amount_trx FROM cleaned WHERE ({rule}) AND NOT ({exact})"


PAYOUTS_MISSED_BY_SPELLING_SQL = f"""WITH extract AS ({EXTRACT_SQL}),
cleaned AS (SELECT amount_trx, {{{', '.join(f"'{c}': {c}" for c in SPELT)}}} AS raw,
                   {', '.join(f"upper(strip_accents(regexp_replace({c}, {_EDGES_SQL}, '', 'g'))) AS {c}" for c in SPELT)} FROM extract),
missed AS ({' UNION ALL '.join(_missed_sql(k, p) for k, p in ROUTE_PREDICATES_SQL.items())})
SELECT route, {', '.join(SPELT)}, count(*) AS rows, CAST(coalesce(sum(amount_trx), 0) AS DECIMAL(28,2)) AS total
FROM missed WHERE route IN (SELECT route_key FROM route_registry) GROUP BY ALL"""
