"""Plans for payout providers that aren't in the route registry yet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import holidays, routing, series
from fundcast.operators.routing import PROV, TYPE, eq
from fundcast.plans import funding, ledger
from fundcast.sources import schemas


@dataclass(frozen=True)
class NewRoute:
    """A route with its own rule and holiday calendars; without calendars it uses the Colombian one."""

    key: str
    rule: Callable[[], Column] | None
    countries: tuple[str, ...] | None = None


def _paid_by(provider: str, kind: str) -> Callable[[], Column]:
    return lambda: eq(PROV, provider) & eq(TYPE, kind)


#: Providers that pay out but have no funding route.
CANDIDATES = [
    NewRoute("rapyd", _paid_by("RAPYD", "SENT_TO_BANK")),
    NewRoute("monnet", _paid_by("MONNET", "SENT_TO_BANK"), ("US", "PE")),
    NewRoute("tapi", _paid_by("TAPI", "SENT_TO_BANK")),
    NewRoute("killb", _paid_by("KILLB", "SENT_TO_CRYPTO"), ("US",)),
]


def plan_routes(spark: SparkSession, data_dir: str, routes: Sequence[NewRoute],
                params: config.PlanParams = config.PlanParams()) -> DataFrame:
    """The funding plan of the given routes, with the holiday calendar that takes effect for each."""
    session.configure(spark)
    rows = [(r.key, r.key, i, list(r.countries) if r.countries else None) for i, r in enumerate(routes, 1)]
    registry = spark.createDataFrame(rows, schemas.ROUTE_REGISTRY)
    rules = [routing.RouteRule(r.key, r.rule) for r in routes if r.rule]
    totals = routing.routed_day_totals(ledger.extract(spark, data_dir, params), registry, rules=rules)
    daily = series.require_unique_days(session.materialize(series.series_from_totals(totals)))
    report = funding.plan_report(spark, data_dir, params, daily, registry)
    country = holidays.route_countries(registry).select("route", F.col("country").alias("holiday_country"))
    return report.join(F.broadcast(country), "route").select(
        "route", "holiday_country", *[c for c in funding.REPORT_COLUMNS if c != "route"]
    )


def new_route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day plan of the providers in CANDIDATES."""
    return plan_routes(spark, data_dir, CANDIDATES)
