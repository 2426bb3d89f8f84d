"""Declared schemas of the planner's input tables.

Reading with a declared schema (never inference) makes the scan prune to the
listed columns and fails loudly when an upstream extract changes type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("id_transaction", T.LongType()),
        T.StructField("id_wallet", T.LongType()),
        T.StructField("dat_transaction", T.TimestampType()),
        T.StructField("amt_transaction", T.DecimalType(18, 2)),
        T.StructField("is_cashout", T.StringType()),
        T.StructField("cod_provider", T.StringType()),
        T.StructField("des_dest_ent_country", T.StringType()),
        T.StructField("des_transaction_type", T.StringType()),
        T.StructField("des_pay_flow", T.StringType()),
        T.StructField("cod_dest_acc_currency", T.StringType()),
        T.StructField("des_reference", T.StringType()),
        T.StructField("dat_loaded", T.TimestampType()),
    ]
)

CASHOUT_EXPORT = T.StructType(
    [
        T.StructField("dat_transaction", T.StringType()),
        T.StructField("amount_trx", T.StringType()),
        T.StructField("cod_provider", T.StringType()),
        T.StructField("des_dest_ent_country", T.StringType()),
        T.StructField("des_transaction_type", T.StringType()),
    ]
)

SHEET_EXPORT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

ROUTE_REGISTRY = T.StructType(
    [
        T.StructField("route_key", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("holiday_countries", T.ArrayType(T.StringType())),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("holiday", T.StringType()),
    ]
)

# Funding-sheet header names and the target column each one fills, in sheet order.
SHEET_COLUMNS = [
    ("Date/Platform", "date"),
    ("Total", "total"),
    ("Bamboo CO", "bamboo_co"),
    ("Bamboo BR", "bamboo_br"),
    ("Zamp/Killb", "zamp_killb"),
    ("Dlocal", "dlocal"),
    ("Local Payment", "local_payment"),
    ("Monnet Payment", "monnet_payment"),
    ("Paysend", "paysend"),
    ("Thunes", "thunes"),
    ("Rapyd", "rapyd"),
    ("Payoneer", "payoneer"),
    ("Convera", "convera"),
    ("Wise", "wise"),
    ("More", "more"),
    ("Bamboo PE + UR", "bamboo_pe_ur"),
    ("ZAMP KBI", "zamp_kbi"),
    ("AstroPay", "astropay"),
    ("Bamboo MX", "bamboo_mx"),
    ("Bamboo PE", "bamboo_pe"),
    ("BVNK", "bvnk"),
    ("Transfermate", "transfermate"),
    ("Cobre", "cobre"),
    ("BVNK Stablecoin", "bvnk_stablecoin"),
    ("Tapi", "tapi"),
    ("Zinli", "zinli"),
    ("DePayments (PIX)", "depayments_pix"),
]

AMOUNT_COLUMNS = [col for _, col in SHEET_COLUMNS[1:]]

FUNDING_SHEET = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("date", T.StringType())]
    + [T.StructField(col, T.DoubleType()) for col in AMOUNT_COLUMNS]
)

ROUTE_SHEET_COLUMN = T.StructType([T.StructField("sheet_column", T.StringType()), T.StructField("route_key", T.StringType())])

TABLES = {
    "wallet_transaction": LEDGER,
    "cashout_export": CASHOUT_EXPORT,
    "sheet_export": SHEET_EXPORT,
    "route_registry": ROUTE_REGISTRY,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "funding_sheet": FUNDING_SHEET,
    "route_sheet_column": ROUTE_SHEET_COLUMN,
}
