"""Tiny warehouses written by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools

from pyspark.sql import SparkSession

from reptier.sources.warehouse import SCHEMAS, Warehouse

_ids = itertools.count(1)

DEFAULTS = {
    "semester_dim": [
        {"gk_semester": 330, "Category": "Biblical Related"},
        {"gk_semester": 327, "Category": "Hebrew Related"},
        {"gk_semester": -1, "Category": None},
        {"gk_semester": 500, "Category": "Biblical Related"},
        {"gk_semester": 900, "Category": "Kids Program"},
        {"gk_semester": 901, "Category": "Biblical related"},
        {"gk_semester": 902, "Category": None},
    ],
    "lead_status_dim": [
        {"LeadStatusID": 1, "IsQualityLead": "Quality Lead", "LeadType": "Quality"},
        {"LeadStatusID": 2, "IsQualityLead": "Not Quality", "LeadType": "Other"},
    ],
    "order_type_dim": [
        {"SubOrderTypeID": 0, "OrderTypeName": "Renewal"},
        {"SubOrderTypeID": 1, "OrderTypeName": "New"},
    ],
    "language_dim": [{"LanguageID": 1, "LanguageName": "English"},
                     {"LanguageID": 2, "LanguageName": "Spanish"}],
}


def ts(day: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def call(rep: int, day: dt.date, sem: int = 330, lang: int = 1, counter: int | None = 1) -> dict:
    return {"CallID": next(_ids), "Date": ts(day), "gk_semester": sem, "MainLanguageID": lang,
            "EmployeeID": rep, "CallCounter": counter, "LoadedAt": ts(day, 20)}


def lead(rep: int, day: dt.date, sem: int = 330, lang: int = 1, action: int = 3,
         status: int = 1, counter: int | None = 1) -> dict:
    return {"LeadID": next(_ids), "Date": ts(day), "gk_semester": sem, "MainLanguageID": lang,
            "SalePersonID": rep, "LeadActionID": action, "LeadStatusID": status,
            "LeadCounter": counter, "LoadedAt": ts(day, 20)}


def order(rep: int, day: dt.date, sem: int = 330, lang: int = 1, type_id: int = 1,
          counter: int | None = 1, sov: str = "10.00") -> dict:
    money = decimal.Decimal(sov)
    return {"OrderID": next(_ids), "Date": ts(day), "gk_semester": sem, "MainLanguageID": lang,
            "EmployeeID": rep, "SubOrderTypeID": type_id, "OrderCounter": counter,
            "ActualStatCRMCourseSOV": money, "StatSOVCRM": money, "LoadedAt": ts(day, 20)}


def rep(rep_id: int, start: dt.date | None = dt.date(2022, 1, 1)) -> dict:
    return {"EmployeeID": rep_id, "EmployeeName": f"Rep {rep_id}", "StartWorkingDate": start}


def roster(rep_ids, sundays) -> list[dict]:
    return [{"EmployeeID": r, "Date": s} for r in rep_ids for s in sundays]


def build(spark: SparkSession, folder, **rows) -> Warehouse:
    """Write every warehouse table (defaults for the small dimensions, empty otherwise)."""
    root = str(folder)
    for name, schema in SCHEMAS.items():
        data = rows.get(name, DEFAULTS.get(name, []))
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        spark.createDataFrame(tuples, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return Warehouse(spark, root)
