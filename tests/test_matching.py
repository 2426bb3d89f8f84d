"""One-to-one matching against the largest matching found by augmenting paths."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from fundcast.operators import matching
from fundcast.plans import export_match

T = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
KEYS = ["provider", "country"]


def most_pairs(left: list[tuple], right: list[tuple]) -> int:
    """The greatest number of disjoint pairs with equal keys and amounts and times within an hour."""
    near = {i: [j for j, r in enumerate(right) if l[:3] == r[:3] and l[2] is not None and abs(l[3] - r[3]) <= dt.timedelta(hours=1)] for i, l in enumerate(left)}
    partner: dict[int, int] = {}

    def place(i: int, tried: set[int]) -> bool:
        for j in near[i]:
            if j not in tried:
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in near)


def test_as_many_pairs_as_possible(spark):
    dice = random.Random(3)
    row = lambda: (dice.choice(["A", None]), dice.choice(["X", "Y", None]), dice.choice([1.5, 2.25, None, 0.0]), T + dt.timedelta(minutes=dice.randrange(0, 900, 10)))
    left, right = [row() for _ in range(400)], [row() for _ in range(300)]
    types = "provider string, country string, amount double, at timestamp"
    copies = [(*r, i) for i, r in enumerate(right)] + [(*r, i) for i, r in enumerate(right) if i % 5 == 0]
    found = matching.match(spark.createDataFrame(left, types), spark.createDataFrame(copies, types + ", id long"), KEYS).collect()
    pairs = [r for r in found if r["left_at"] and r["right_at"]]
    assert len(pairs) == most_pairs(left, right) > 150
    assert all(abs(r["left_at"] - r["right_at"]) <= dt.timedelta(hours=1) and r["amount"] is not None for r in pairs)
    count = lambda rows: {k: rows.count(k) for k in set(rows)}
    assert sorted(r["right_id"] for r in found if r["right_at"]) == list(range(300))
    assert count([(r["provider"], r["country"], r["amount"], r["left_at"].timestamp()) for r in found if r["left_at"]]) == \
        count([(*r[:3], r[3].timestamp()) for r in left])


def test_summary_counts_and_sums(spark):
    columns = "cod_provider string, des_dest_ent_country string, des_transaction_type string, amount double, left_at timestamp, right_at timestamp, right_id long"
    rows = [("A", None, "B", 2.5, T, T, 1), ("A", None, "B", 4.0, T, None, None), ("A", None, "B", None, T, None, None), ("A", None, "B", 0.1, None, T, 2),
            ("A", None, "B", 0.2, None, T, 3), ("C", "D", "E", 1.0, None, T, 4)]
    got = export_match.match_summary(spark.createDataFrame(rows, columns)).collect()
    assert {tuple(r) for r in got} == {("A", None, "B", 3, 3, 1, -4.0, Decimal("0.30")), ("C", "D", "E", 0, 1, 0, 0.0, Decimal("1.00"))}


def test_every_payout_of_both_sides_is_counted(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = export_match.export_ledger_match(spark, folder).collect()
        ledger = spark.read.parquet(f"{folder}/wallet_transaction.parquet").where(
            "is_cashout = '1' and des_transaction_type in ('SENT_TO_BANK', 'SENT_TO_CRYPTO') and dat_transaction >= '2025-01-01' and dat_transaction < '2026-02-16'")
        assert sum(r["ledger_rows"] for r in rows) == ledger.select("id_transaction").distinct().count() > 0
        keys = defaultdict(int)
        for r in rows:
            keys[r[0], r[1], r[2]] += 1
            assert r["pairs"] <= min(r["export_rows"], r["ledger_rows"])
        assert set(keys.values()) == {1}
