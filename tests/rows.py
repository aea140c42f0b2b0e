"""Builders of small hand-written extract rows for tests.

All names, passports and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from cardwatch.schemas import TRANSACTION_EXTRACT_SCHEMA

SUCCESS = "Успешно"
DECLINED = "Отказ"

_DEFAULTS = dict(
    card="C1", account="A1", account_valid_to=dt.date(2030, 1, 1), client="K1",
    last_name="Ivanov", first_name="Ivan", patronymic="Ivanovich", date_of_birth=dt.date(1980, 1, 1),
    passport="1111 222222", passport_valid_to=dt.date(2030, 1, 1), phone="+70000000000",
    oper_type="Оплата", amount=decimal.Decimal("100.00"), oper_result=SUCCESS,
    terminal="T1", terminal_type="POS", city="Moscow", address="addr 1",
)


def ts(day: int, hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    return dt.datetime(2020, 5, day, hh, mm, ss)


def extract(spark, rows: list[dict]):
    """Extract rows; each dict gives ``trans_id``, ``date`` and ``day`` (the
    batch day in May 2020) and overrides any default column."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        day = r.pop("day", 1)
        full = {**_DEFAULTS, "trans_id": f"{i:013d}", **r}
        if isinstance(full.get("amount"), (int, float, str)):
            full["amount"] = decimal.Decimal(str(full["amount"])).quantize(decimal.Decimal("0.01"))
        values = [full.get(f.name) for f in TRANSACTION_EXTRACT_SCHEMA.fields]
        out.append((*values, dt.date(2020, 5, day), f"transactions_{day:02d}052020.xlsx"))
    schema = T.StructType(
        [*TRANSACTION_EXTRACT_SCHEMA.fields, T.StructField("batch_date", T.DateType()), T.StructField("source_file", T.StringType())]
    )
    return spark.createDataFrame(out, schema)
