"""Landed CSV parsing against a brute-force reading with Python's csv module."""

import csv
import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal

from tarmac.sources.csv_drops import CSV_FIELDS, accepted_rows, file_audit, parse_landed_lines, read_csv_drops, rejected_lines

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def real_date(text):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def brute_force(lines):
    """(accepted rows, rejected (file, line_no, reason)) by reading each file line by line."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    accepted, rejected = [], []
    for f, numbered in by_file.items():
        header_line = numbered[1].lstrip("\ufeff")
        header_line = header_line[:-1] if header_line.endswith("\r") else header_line
        header = next(csv.reader([header_line]))
        for n in sorted(numbered):
            if n == 1:
                continue
            text = numbered[n][:-1] if numbered[n].endswith("\r") else numbered[n]
            if text == "" or text == header_line:
                continue
            fields = [v if v != "" else None for v in next(csv.reader([text]))]
            if len(fields) != len(header):
                rejected.append((f, n, "field_count"))
                continue
            named = dict(zip(header, fields))
            if not real_date(named.get("FlightDate")):
                rejected.append((f, n, "bad_date"))
                continue
            typed, bad = [f, n], False
            for name, typ in CSV_FIELDS:
                v = named.get(name)
                if typ != "string" and v is not None:
                    v = v.strip(" ")
                    if v == "":
                        v = None
                    elif not NUMBER.match(v):
                        bad = True
                    else:
                        v = int(Decimal(v)) if typ == "bigint" else float(v)
                typed.append(v)
            if bad:
                rejected.append((f, n, "bad_number"))
            else:
                accepted.append(tuple(typed))
    return accepted, rejected


def test_parsing_matches_brute_force_on_odd_files(spark, data_root):
    lines_df = read_csv_drops(spark, os.path.join(data_root, "odd"))
    lines = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
    want_ok, want_bad = brute_force(lines)
    parsed = parse_landed_lines(lines_df)
    got_ok = [tuple(r) for r in accepted_rows(parsed).collect()]
    got_bad = [(r.file_name, r.line_no, r.reason) for r in rejected_lines(parsed).collect()]
    assert Counter(got_ok) == Counter(want_ok)
    assert Counter(got_bad) == Counter(want_bad)
    audit = file_audit(parsed).collect()
    for a in audit:
        assert a.lines == 1 + a.blank_lines + a.header_repeats + a.accepted + a.rejected


def test_made_up_lines_cover_each_rule(spark):
    # Invented lines: a byte-order mark and CRLF header, quoted commas and quotes, a repeated header,
    # a blank line, a short line, an impossible date and a non-numeric delay.
    header = "\ufeffYear,FlightDate,Origin,OriginCityName,ArrDelayMinutes\r"
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, '2024,2024-03-01,"AB","Town, ST",  5.00 \r'),
        ("f.csv", 3, '2024,2024-03-02,"A""B","Big ""Intl"", XY",\r'),
        ("f.csv", 4, "Year,FlightDate,Origin,OriginCityName,ArrDelayMinutes\r"),
        ("f.csv", 5, "\r"),
        ("f.csv", 6, "2024,2024-03-03,AB\r"),
        ("f.csv", 7, "2024,2024-02-30,AB,X,1\r"),
        ("f.csv", 8, "2024,2024-03-04,AB,X,NA\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_landed_lines(df)
    ok = {r.line_no: r for r in accepted_rows(parsed).collect()}
    assert set(ok) == {2, 3}
    assert ok[2].OriginCityName == "Town, ST" and ok[2].ArrDelayMinutes == 5.0
    assert ok[3].Origin == 'A"B' and ok[3].OriginCityName == 'Big "Intl", XY' and ok[3].ArrDelayMinutes is None
    bad = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert bad == {6: "field_count", 7: "bad_date", 8: "bad_number"}
    a = file_audit(parsed).first()
    assert (a.header_columns, a.has_bom, a.crlf, a.lines, a.blank_lines, a.header_repeats) == (5, True, True, 8, 1, 1)


def test_integers_keep_every_digit(spark):
    # Invented lines: a flight number beyond 2^53, one with a fraction and one beyond 64 bits.
    numbers = ["9007199254740993", " 12.50", "99999999999999999999"]
    lines = [("f.csv", 1, "FlightDate,Flight_Number_Marketing_Airline")] + [("f.csv", i, f"2024-03-01,{n}") for i, n in enumerate(numbers, 2)]
    parsed = parse_landed_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    got = {r.line_no: r.Flight_Number_Marketing_Airline for r in accepted_rows(parsed).collect()}
    assert got == {2: 9007199254740993, 3: 12, 4: None}
