"""Landing real CSV files: name filter, header alignment, dedup and the inner join.

The files are small hand-written fixtures with planted duplicates, a null, a
reordered header, an impossible date, unmatched and coordinate-less codes, and
decoy files that must not be read.
"""

import itertools
import os

from pyspark.sql import functions as F

from tarmac.operators.cleaning import dedup_rows, drop_null_rows
from tarmac.plans.silver import silver_flights, stage_row_counts
from tarmac.sources import landing
from tarmac.sources.lookup import read_country_csv

FIELDS = ["passenger_id", "first_name", "last_name", "country_code", "departure_date", "flight_status"]

MAIN = """Passenger ID,First Name,Last Name,Airport Country Code,Departure Date,Flight Status
P1,Ada,Lind,US,6/28/2022,On Time
P2,Bo,Kern,FR,06-08-2022,Delayed
P3,Cy,Moyo,NA,1/15/2022,Cancelled
P4,,Diaz,US,2/14/2022,Delayed
P5,Eli,Deng,SS,3/20/2022,On Time
"""
EXTRA = """Flight Status,Passenger ID,First Name,Last Name,Airport Country Code,Departure Date
Delayed,P2,Bo,Kern,FR,6/8/2022
Cancelled,P6,Fay,Ito,UM,4/18/2022
Diverted,P7,Gus,Roy,FR,2/30/2022
"""
COUNTRIES = """\ufeffcountry,latitude,longitude,name
US,37.0,-96.0,United States
FR,46.0,2.0,France
NA,-23.0,18.0,Namibia
UM,,,Outlying Islands
"""
DECOY = "Passenger ID,First Name\nX1,Decoy\n"


def _landing(root):
    files = {
        "Airline Dataset.csv": MAIN,
        "Airline Extra.csv": EXTRA,
        "Raw_Airline_data.csv": DECOY,
        "airline_lower.csv": DECOY,
        "Airline.CSV": DECOY,
        "Airline Dataset.csv.bak": DECOY,
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    os.makedirs(os.path.join(root, "nested"))
    with open(os.path.join(root, "nested", "Airline Nested.csv"), "w") as fh:
        fh.write(DECOY)
    with open(os.path.join(root, "countries.csv"), "w", encoding="utf-8") as fh:
        fh.write(COUNTRIES)
    return root


def test_wanted_names():
    wanted = ["Airline Dataset.csv", "Airline Extra.csv", "Airline_2022_H2.csv"]
    unwanted = ["Raw_Airline_data.csv", "airline_lower.csv", "Airline.CSV", "Airline Dataset.csv.bak", "countries.csv"]
    assert all(landing.is_wanted_name(n) for n in wanted)
    assert not any(landing.is_wanted_name(n) for n in unwanted)


def test_scan_aligns_reordered_headers(spark, scratch):
    root = _landing(scratch)
    df = landing.scan_landing_folder(spark, root)
    assert sorted(df.columns) == sorted(["source_file"] + FIELDS)
    rows = {(r.source_file, r.passenger_id): r for r in df.collect()}
    assert set(r.source_file for r in rows.values()) == {"Airline Dataset.csv", "Airline Extra.csv"}
    p6 = rows[("Airline Extra.csv", "P6")]
    assert (p6.flight_status, p6.country_code, p6.departure_date) == ("Cancelled", "UM", "4/18/2022")
    assert rows[("Airline Dataset.csv", "P4")].first_name is None


def test_golden_counts(spark, scratch):
    root = _landing(scratch)
    bronze = landing.land_folder(spark, root)
    dim = read_country_csv(spark, os.path.join(root, "countries.csv"))
    assert dim.columns == ["country", "latitude", "longitude", "name"]
    assert bronze.count() == 13
    distinct = dedup_rows(bronze.select(*FIELDS))
    assert distinct.count() == 8
    assert drop_null_rows(distinct).count() == 7
    silver = silver_flights(bronze, dim, FIELDS)
    assert sorted(r.passenger_id for r in silver.collect()) == ["P1", "P2", "P2", "P3", "P6", "P7"]
    p7 = silver.where("passenger_id = 'P7'").first()
    assert p7.departure_date is None
    p6 = silver.where("passenger_id = 'P6'").first()
    assert p6.latitude is None and p6.longitude is None
    counts = {r.stage: r.n for r in stage_row_counts_6(bronze, dim).collect()}
    assert counts == {"raw": 13, "deduplicated": 8, "complete": 7, "silver": 6}


def stage_row_counts_6(bronze, dim):
    # stage_row_counts over the six fixture columns: pad the other record fields.
    from tarmac import schemas

    padded = bronze.select("*", *[F.lit("x").alias(f) for f in schemas.RECORD_FIELDS if f not in FIELDS])
    return stage_row_counts(padded, dim)


def test_null_tokens_drop_namibia(spark, scratch):
    root = _landing(scratch)
    bronze = landing.replace_null_tokens(landing.land_folder(spark, root), FIELDS)
    dim = read_country_csv(spark, os.path.join(root, "countries.csv"))
    silver = silver_flights(bronze, dim, FIELDS)
    assert sorted(r.passenger_id for r in silver.collect()) == ["P1", "P2", "P2", "P6", "P7"]


def test_schema_report_of_inferred_scan(spark, scratch):
    root = _landing(scratch)
    report = landing.schema_report(landing.scan_csv_inferred(spark, os.path.join(root, "Airline Dataset.csv")))
    names = [r.column_name for r in report.orderBy("position").collect()]
    assert names[:2] == ["Passenger ID", "First Name"]
    assert {r.data_type for r in report.collect()} <= {"string", "int", "date", "timestamp", "double"}


def test_unknown_columns_pass_through(spark, scratch):
    root = scratch
    with open(os.path.join(root, "Airline Seats.csv"), "w", encoding="utf-8") as fh:
        fh.write("Passenger ID,Seat,Flight Status\nS1,12A,On Time\n")
    with open(os.path.join(root, "Airline Dataset.csv"), "w", encoding="utf-8") as fh:
        fh.write("Flight Status,Passenger ID\nDelayed,S2\n")
    rows = {r.passenger_id: r for r in landing.scan_landing_folder(spark, root).collect()}
    assert rows["S1"]["Seat"] == "12A" and rows["S2"]["Seat"] is None
    assert rows["S2"].flight_status == "Delayed"


def test_quoted_line_breaks_with_multiline(spark, scratch):
    with open(os.path.join(scratch, "Airline Notes.csv"), "w", encoding="utf-8") as fh:
        fh.write('Passenger ID,Pilot Name,Flight Status\nM1,"Ann\nLee",On Time\nM2,"Say ""hi""",Delayed\n')
    rows = {r.passenger_id: r for r in landing.scan_landing_folder(spark, scratch, multiline=True).collect()}
    assert rows["M1"].pilot_name == "Ann\nLee" and rows["M2"].pilot_name == 'Say "hi"'
    assert len(rows) == 2


def test_file_names_with_pattern_characters(spark, scratch):
    from tarmac.sources.landing import scan_landing_folder

    for name in ["Airline [2022].csv", "Airline {a,b}.csv", "Airline 2.csv"]:
        with open(os.path.join(scratch, name), "w") as file:
            file.write("Passenger ID,Age\nABCDEF,30\n")
    rows = scan_landing_folder(spark, scratch).select("source_file", "passenger_id").collect()
    assert sorted(map(tuple, rows)) == [
        ("Airline 2.csv", "ABCDEF"), ("Airline [2022].csv", "ABCDEF"), ("Airline {a,b}.csv", "ABCDEF")]


def test_many_headers_take_one_scan(spark, scratch):
    # Made-up files, each with its columns in an order of its own and some with a column that the others lack.
    columns = ["Passenger ID", "First Name", "Last Name", "Age", "Flight Status"]
    expected = set()
    for i, order in enumerate(list(itertools.permutations(columns))[:40]):
        name = f"Airline 50%25+{i} é.csv"
        line = {c: f"{c} {i}" for c in columns}
        extra = [f"Seat {i % 2}"] if i % 3 == 0 else []
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(",".join([*order, *extra]) + "\n" + ",".join([*(line[c] for c in order), *("12A" for _ in extra)]) + ",surplus\n")
        expected.add((name, *line.values(), *("12A" if f"Seat {k}" in extra else None for k in (0, 1))))
    rows = landing.scan_landing_folder(spark, scratch)
    found = rows.select("source_file", "passenger_id", "first_name", "last_name", "age", "flight_status", "Seat 0", "Seat 1")
    assert set(map(tuple, found.collect())) == expected
    assert rows.rdd.getNumPartitions() < 20
