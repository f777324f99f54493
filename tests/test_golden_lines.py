"""Hand-written release lines with their expected clean rows and audit counts."""

from __future__ import annotations

import datetime as dt

import pytest

from deedflow.operators import records
from deedflow.plans import extract
from deedflow.schema import RELEASE_LINES

AS_OF = dt.date(2024, 6, 12)
EARLIEST = dt.date(1990, 1, 1)

# Made-up release lines covering the parsing and cleaning rules.
GOLDEN = [
    "A;HEADER;216;20240108 01:00",
    "B;216;1001;1;20240108 01:00;;;12;O'CONNOR ST;LAWSON;2783;650.5;M;20231102;20231214;800000;R2;R;RESIDENCE;;;;;AT100;",
    "C;216;1001;1;20240108 01:00;1/DP111;",
    "C;216;1001;1;20240108 01:00; 2/DP222 ;",
    "B;216; 1002 ;2;20240108 01:00;ST MARY'S FARM;;5;3RD AVE;VALLEY HEIGHTS;2777;1.5;H;20231120;20231399;POA;;V;VACANT LAND;;;;;AT101;",
    "C;216; 1002;2;20240108 01:00;9/DP999;",
    "B;216;1003;3;20240108 01:00;;;1;HIGH ST;LAWSON;2783;500;M;20240613;;500000;R2;R;RESIDENCE;;;;;AT102;",
    "B;216;1004;4;20240108 01:00;;;2;HIGH ST;LAWSON;2783;500;M;;;500000;R2;R;RESIDENCE;;;;;AT103;",
    "B;216;1005;5;20240108 01:00;;;3;HIGH ST;LAWSON;2783;500;M;19891231;;500000;R2;R;RESIDENCE;;;;;AT104;",
    "B;216;1006;6;20240108 01:00;;;4;HIGH ST;LAWSON;2783;500;M;20231102;;500000;R2;R;RESIDENCE;;;;;AT105",
    "B;216;ARCHIVE;V1;2001;;7;HIGH ST;SPRINGWOOD;2777;5/3/1995;150000;LOT 3 DP 33;800;M;;;A",
    "B;216;ARCHIVE;V2;2002;;8;PARK RD;LINDEN;2778;19900101;90000;LOT 4 DP 44;2;H;;;A",
    "B;216;VALNET1;V3;2003;;9;PARK RD;LINDEN;2778;01/02/1999;120000;LOT 5 DP 55;700;M;;;A",
    "B;216;1001;1;20240108 01:00;;;12;O'CONNOR ST;LAWSON;2783;650.5;M;20231102;20231214;800000;R2;R;RESIDENCE;;;;;AT100;",
    "D;216;1001;1;20240108 01:00;P;",
    "Z;16",
]


@pytest.fixture(scope="module")
def lines(spark):
    landed = dt.datetime(2024, 1, 9, 6, 0)
    rows = [("20240108.zip", "a.DAT", i + 1, line, landed) for i, line in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, RELEASE_LINES)


def test_clean_rows(lines):
    out = extract.clean_sales(lines, AS_OF, EARLIEST)
    got = sorted(
        (r.property_id, r.street_name, r.area, r.contract_date, r.settlement_date,
         r.purchase_price, r.legal_description)
        for r in out.collect()
    )
    want = sorted([
        ("1001", "O'Connor St", 650.5, dt.date(2023, 11, 2), dt.date(2023, 12, 14), 800000.0, "2/DP222"),
        ("1001", "O'Connor St", 650.5, dt.date(2023, 11, 2), dt.date(2023, 12, 14), 800000.0, "2/DP222"),
        ("1002", "3Rd Ave", 15000.0, dt.date(2023, 11, 20), None, None, None),
        ("2001", "High St", 800.0, dt.date(1995, 3, 5), None, 150000.0, "LOT 3 DP 33"),
        ("2002", "Park Rd", 20000.0, dt.date(1990, 1, 1), None, 90000.0, "LOT 4 DP 44"),
    ])
    assert got == want
    names = {r.property_id: r.property_name for r in out.collect()}
    assert names["1002"] == "St Mary'S Farm"


def test_audit(lines):
    audit = extract.cleaning_audit(lines, AS_OF, EARLIEST).collect()[0]
    assert tuple(audit) == (16, 8, 2, 1, 5)


def test_future_filter_off_keeps_undated_and_future(lines):
    out = extract.clean_sales(lines, AS_OF, EARLIEST, filter_future=False)
    ids = sorted(r.property_id for r in out.collect())
    assert ids == ["1001", "1001", "1002", "1003", "1004", "2001", "2002"]


def test_wider_archived_pattern_recovers_valnet(lines):
    out = extract.clean_sales(lines, AS_OF, EARLIEST, archived_pattern=records.LETTERS_AND_DIGITS)
    assert "2003" in {r.property_id for r in out.collect()}
    recovered = extract.recover_valnet_sales(lines, AS_OF, EARLIEST).collect()
    assert [(r.property_id, r.contract_date) for r in recovered] == [("2003", dt.date(1999, 2, 1))]


def test_rejections(lines):
    got = sorted(
        (r.line_no, r.reason) for r in extract.rejected_sale_lines(lines, AS_OF, EARLIEST).collect()
    )
    assert got == [
        (7, "after_as_of"), (8, "no_valid_contract_date"), (9, "before_earliest"),
        (10, "too_few_fields"), (13, "too_few_fields"),
    ]


def test_legal_lookup_keeps_untrimmed_keys(lines):
    lookup = {
        (r.district_code, r.property_id, r.sale_counter): r.legal_description
        for r in extract_lookup(lines)
    }
    assert lookup[("216", "1001", "1")] == "2/DP222"
    assert lookup[("216", " 1002", "2")] == "9/DP999"


def extract_lookup(lines):
    from deedflow.operators import legal

    return legal.last_legal_description(records.legal_records(lines)).collect()
