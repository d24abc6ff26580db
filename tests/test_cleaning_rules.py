"""Cleaning rules on hand-built lines: rule order, normalisation, features and edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from cropcast.operators.features import enrich_quotes
from cropcast.sources import landing

# Made-up landed lines covering each rule, in the order the rules apply.
DIRTY = [
    (" tamilnadu ", "salem", "attur  (uzhavar)", "ONION", "Red", "FAQ", "1/1/2024", "900", "1100", "1000"),
    ("Tamil Nadu", "Salem", "Attur (Uzhavar)", "Onion", "Red", "FAQ", "2024-01-01", "900", "1100", "1000"),
    ("Tamil Nadu", "Salem", "Attur (Uzhavar)", "Onion", None, "", "2024-01-01", "1900", "2100", "2000"),
    ("Tamil Nadu", "Salem", "Attur (Uzhavar)", "Onion", "Red", "FAQ", "1/30/2024", "2900", "3100", "3000"),
    ("Tamil Nadu", "Salem", "Attur (Uzhavar)", "Onion", "Red", "FAQ", "31/01/2024", "900", "1100", "1200"),
    ("Orissa", "Bargarh", "Sohela", "Garlic", "Local", "FAQ", "2024-07-01", "400", "500", "450"),
    ("Orissa", "Bargarh", "Sohela", "Potato", "Red", "FAQ", "junk", "400", "500", "450"),
    ("Punjab", "Ludhiana", "  ", "Potato", "Red", "FAQ", "2024-07-01", "400", "500", "450"),
    ("Punjab", "Ludhiana", "Raikot", "Potato", "Red", "FAQ", "2024-07-01", "0", "500", "400"),
    ("Punjab", "Ludhiana", "Raikot", "Potato", "Red", "FAQ", "2024-07-01", "600", "500", "550"),
    ("Punjab", "Ludhiana", "Raikot", "Potato", "Red", "FAQ", "2024-07-01", "1,200", "1500", "1300"),
    ("jammu & kashmir", "jammu", "narwal(f&v)", "wheat", "Dara", "FAQ", "05/06/2024", "2000", "2000", "2000"),
]


def test_header_checks(spark):
    files = spark.createDataFrame(
        [
            ("a", "State,District Name,Market Name,Commodity,Variety,Grade,Price Date,Min Price,Max Price,Modal Price"),
            ("b", "State,District,Market,Commodity,Variety,Grade,Date,Price Date,Min Price,Max Price,Modal Price"),
            ("c", "State,District,Market,Commodity,Variety,Arrival Date,Min Price,Max Price,Modal Price"),
            ("d", " STATE , District_Name,Market_Name,Commodity,Variety,Grade,Arrival_Date,Minimum Price,Maximum Price,Mode Price,Code"),
            ("e", None),
        ],
        "source_file string, header_line string",
    ).withColumn("landed_at", F.current_timestamp())
    got = {r["source_file"]: r["reason"] for r in landing.classify_files(files).collect()}
    assert got == {"a": None, "b": "duplicate column", "c": "missing column", "d": None, "e": "missing column"}


def test_unusable_files_are_listed_with_reasons(spark):
    files = spark.createDataFrame(
        [
            ("ok.csv", "state,district,market,commodity,variety,grade,arrival_date,min_price,max_price,modal_price"),
            ("two_dates.csv", "State,District,Market,Commodity,Variety,Grade,Date,Price Date,Min Price,Max Price,Modal Price"),
            ("no_grade.csv", "State,District,Market,Commodity,Variety,Arrival Date,Min Price,Max Price,Modal Price"),
        ],
        "source_file string, header_line string",
    ).withColumn("landed_at", F.current_timestamp())
    got = {r["source_file"]: r["reason"] for r in landing.unusable_files(files).collect()}
    assert got == {"two_dates.csv": "duplicate column", "no_grade.csv": "missing column"}
    assert [r["source_file"] for r in landing.usable_files(files).collect()] == ["ok.csv"]


def test_usable_headers_are_standardised_once(spark, capsys):
    files = spark.createDataFrame([("a.csv", None, "State,Market")], "source_file string, landed_at timestamp, header_line string")
    landing.usable_files(files).explain()
    assert capsys.readouterr().out.count("split(header_line") == 1
