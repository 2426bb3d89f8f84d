"""Provider routing: which funding route pays for each cash-out.

Each route is a predicate over the extract's routing columns. Routes may overlap
(a row can feed several routes) and some rows feed none. Every comparison is
exact and case-sensitive, and a comparison with a missing value is false, also
under a negation, so a null country never excludes a row from a route.

All routes are evaluated in one pass: each row gets the array of route keys it
matches and is exploded once per key, so the ledger is scanned once whatever the
number of routes. Daily totals go further (:func:`routed_day_totals`): rows are
first summed per day and routing attributes, so the predicates and the fan-out
run on a few thousand attribute combinations instead of every ledger row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def eq(column: str, value: str) -> Column:
    """Null-safe equality: a missing value compares as false."""
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def one_of(column: str, values: Sequence[str]) -> Column:
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


PROV, TYPE, CTRY, CUR, FLOW = (
    "cod_provider",
    "des_transaction_type",
    "des_dest_ent_country",
    "cod_dest_acc_currency",
    "des_pay_flow",
)
ROUTING_ATTRIBUTES = [PROV, TYPE, CTRY, CUR, FLOW]


@dataclass(frozen=True)
class RouteRule:
    key: str
    predicate: Callable[[], Column]


# Route predicates, in registry order.
ROUTE_RULES: list[RouteRule] = [
    RouteRule(
        "bamboo_cobre_col_mex",
        lambda: one_of(PROV, ["BAMBOO", "COBRE"]) & eq(TYPE, "SENT_TO_BANK") & one_of(CTRY, ["COLOMBIA", "MEXICO"]),
    ),
    RouteRule(
        "bamboo_brasil",
        lambda: eq(PROV, "BAMBOO") & eq(TYPE, "SENT_TO_BANK") & eq(CTRY, "BRAZIL"),
    ),
    RouteRule(
        "bamboo_peru_uru_usd",
        lambda: eq(PROV, "BAMBOO") & eq(TYPE, "SENT_TO_BANK") & one_of(CTRY, ["PERU", "URUGUAY"]) & eq(CUR, "USD"),
    ),
    RouteRule(
        "bamboo_peru_local",
        lambda: one_of(PROV, ["BAMBOO", "MANUAL"])
        & eq(TYPE, "SENT_TO_BANK")
        & one_of(CTRY, ["PERU", "PARAGUAY", "NICARAGUA"])
        & one_of(CUR, ["PEN", "PYG", "NIO"]),
    ),
    RouteRule("zamp", lambda: eq(PROV, "ZAMP") & eq(TYPE, "SENT_TO_CRYPTO")),
    RouteRule("bvnk", lambda: eq(PROV, "BVNK") & eq(TYPE, "SENT_TO_CRYPTO")),
    RouteRule("zinli", lambda: eq(TYPE, "SENT_TO_ZINLI")),
    RouteRule("payoneer", lambda: eq(TYPE, "SENT_TO_PAYONEER")),
    RouteRule("paysend", lambda: eq(TYPE, "SENT_TO_EXTERNAL_CARD")),
    RouteRule("astropay_usd", lambda: eq(TYPE, "SENT_TO_ASTROPAY")),
    RouteRule(
        "local_payment",
        lambda: (eq(PROV, "LOCAL_PAYMENTS") & eq(TYPE, "SENT_TO_BANK"))
        | (eq(PROV, "MANUAL") & eq(CTRY, "GUATEMALA") & eq(CUR, "GTQ")),
    ),
    RouteRule(
        "thunes",
        lambda: (eq(PROV, "THUNES") & eq(TYPE, "SENT_TO_BANK")) | (eq(PROV, "MANUAL") & eq(FLOW, "THUNES")),
    ),
    RouteRule("wise", lambda: eq(PROV, "MANUAL") & eq(TYPE, "SENT_TO_BANK") & eq(FLOW, "WISE")),
    RouteRule(
        "dlocal",
        lambda: (eq(PROV, "DLOCAL") & eq(TYPE, "SENT_TO_BANK"))
        | (eq(PROV, "MANUAL") & eq(FLOW, "DLOCAL") & ~(eq(CTRY, "GUATEMALA") & eq(CUR, "GTQ"))),
    ),
    RouteRule(
        "transfermate",
        lambda: eq(PROV, "MANUAL") & eq(TYPE, "SENT_TO_BANK") & eq(FLOW, "TRANSFERMATE"),
    ),
]

RULES_BY_KEY = {rule.key: rule for rule in ROUTE_RULES}


def route_predicate(key: str) -> Column:
    return RULES_BY_KEY[key].predicate()


def route_candidates(rules: Sequence[RouteRule] = ROUTE_RULES) -> Column:
    """Array with each route's key where the row meets its rule and null elsewhere.

    Exploding this plain array and dropping the nulls stays inside whole-stage
    code generation, unlike filtering the array with a lambda.
    """
    return F.array(*[F.when(rule.predicate(), F.lit(rule.key)) for rule in rules]).cast("array<string>")


def matched_routes(rules: Sequence[RouteRule] = ROUTE_RULES) -> Column:
    """Array of the keys of every route the row meets, in rule order."""
    return F.filter(route_candidates(rules), lambda k: k.isNotNull())


def route_rows(extract: DataFrame, key: str) -> DataFrame:
    """Extract rows of one route, with the extract's columns."""
    return extract.where(route_predicate(key))


def registered_rules(registry: DataFrame, rules: Sequence[RouteRule] = ROUTE_RULES) -> list[RouteRule]:
    """The rules of the registered routes, in registry order; a route without a rule is an error.

    The registry is configuration, one row per route, so its keys are read by the driver.
    """
    by_key = {rule.key: rule for rule in rules}
    keys = [r["route_key"] for r in registry.select("position", "route_key").distinct().orderBy("position", "route_key").collect()]
    if missing := [key for key in keys if key not in by_key]:
        raise ValueError(f"no rule for route {', '.join(map(str, missing))}")
    return [by_key[key] for key in keys]


def fanout(extract: DataFrame, registry: DataFrame | None = None, keep: Sequence[str] = (),
           rules: Sequence[RouteRule] = ROUTE_RULES) -> DataFrame:
    """One row per (extract row, matching route); unmatched rows vanish.

    When a registry is given, only its routes are kept.
    """
    if registry is not None:
        rules = registered_rules(registry, rules)
    return extract.select(
        F.explode(route_candidates(rules)).alias("route"), "id_transaction", "ds", "amount_trx", *keep,
    ).where(F.col("route").isNotNull())


def unrouted_combinations(extract: DataFrame) -> DataFrame:
    """Routing-attribute combinations no route covers, with their row count and total.

    The extract is aggregated by the routing attributes first (null is a group
    value), so the predicates run once per combination.
    """
    combos = extract.groupBy(*ROUTING_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_trx").alias("total")
    )
    return combos.where(F.size(matched_routes()) == 0).select(
        PROV, TYPE, CTRY, CUR, FLOW, "rows", F.coalesce(F.col("total").cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")).alias("total")
    )


def multi_route_rows(extract: DataFrame, registry: DataFrame, rules: Sequence[RouteRule] = ROUTE_RULES) -> DataFrame:
    """Transactions that feed two or more routes, with those routes in registry order.

    Matching rules are counted while the ledger is scanned, so only rows of several routes
    are shuffled by transaction id, where exact copies of a transaction collapse into one row.
    """
    rules = registered_rules(registry, rules)
    matches = reduce(Column.__add__, [rule.predicate().cast("int") for rule in rules], F.lit(0))
    rows = extract.where(matches >= 2).select(
        "id_transaction", "ds", "amount_trx", matched_routes(rules).alias("routes"), matches.cast("int").alias("n_routes")
    )
    first = [F.first(c).alias(c) for c in ("ds", "amount_trx", "routes", "n_routes")]
    return rows.groupBy("id_transaction").agg(*first)


def routed_day_totals(extract: DataFrame, registry: DataFrame | None = None, extra_keys: Sequence[str] = (),
                      rules: Sequence[RouteRule] = ROUTE_RULES) -> DataFrame:
    """Per (route, day, extra keys): amount sum and row count, routing aggregated rows.

    Rows are first summed per day and routing attributes (map-side partial
    aggregation, so hot wallets or providers collapse before any shuffle); the
    route predicates then run once per distinct attribute combination instead of
    once per ledger row, and the combinations are fanned out to their routes.
    ``y`` is null when every amount of the group is null.
    """
    if registry is not None:
        rules = registered_rules(registry, rules)
    combos = extract.groupBy("ds", *extra_keys, *ROUTING_ATTRIBUTES).agg(
        F.sum("amount_trx").alias("y"), F.count(F.lit(1)).alias("rows")
    )
    routed_combos = combos.select(F.explode(route_candidates(rules)).alias("route"), "ds", *extra_keys, "y", "rows").where(
        F.col("route").isNotNull()
    )
    return routed_combos.groupBy("route", "ds", *extra_keys).agg(
        F.sum("y").cast("decimal(28,2)").alias("y"), F.sum("rows").alias("rows")
    )
