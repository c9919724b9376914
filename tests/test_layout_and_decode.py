"""Decoding positional lines: the layout, a known record and malformed lines."""

import datetime as dt
import os

import duckdb
from pyspark.sql import types as T

from stationlab.layout import OBSERVATION_LAYOUT, OBSERVATION_SCHEMA
from stationlab.operators.decode import decode, layout_from_table, with_reason
from stationlab.operators.archive import quarantine

# The example record of the archive format (122 characters, two spaces after SAO).
SAMPLE = "0088999999949101950123114005+42550-092400SAO  +026599999V02015859008850609649N012800599-00504-00785999999EQDN01 00000JPWTH"


def lines_df(spark, texts):
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(texts)], schema)


def test_layout_matches_the_layout_table(spark, sf001):
    table = duckdb.sql(
        f"SELECT name, start_pos, width, kind, divisor, missing_value FROM "
        f"'{os.path.join(sf001, 'record_layout.parquet')}' ORDER BY field_no"
    ).fetchall()
    ours = [(f.name, f.start, f.width, f.kind, f.divisor, f.missing) for f in OBSERVATION_LAYOUT]
    assert ours == [tuple(r) for r in table]


def test_layout_from_table_reproduces_the_layout(spark, sf001):
    layout = layout_from_table(spark.read.parquet(os.path.join(sf001, "record_layout.parquet")))
    assert layout == OBSERVATION_LAYOUT


def test_sample_record(spark):
    row = decode(lines_df(spark, [SAMPLE])).collect()[0]
    assert row.asDict() == {
        "WeatherStation": "999999", "WBAN": "94910", "ObservationDate": dt.date(1950, 12, 31),
        "ObservationHour": 1400, "Latitude": 42.55, "Longitude": -92.4, "Elevation": 265,
        "WindDirection": 158, "WDQualityCode": 5, "SkyCeilingHeight": 6096, "SCQualityCode": 4,
        "VisibilityDistance": 12800, "VDQualityCode": 9, "AirTemperature": -5.0, "ATQualityCode": 4,
        "DewPoint": -78.0, "DPQualityCode": 5, "AtmosphericPressure": 9999.9, "APQualityCode": 9,
    }
    assert decode(lines_df(spark, [SAMPLE])).schema == OBSERVATION_SCHEMA


def edit(pos, text, line=SAMPLE):
    """The sample with ``text`` written over it from 1-based position ``pos``."""
    return line[: pos - 1] + text + line[pos - 1 + len(text):]


def test_malformed_lines_keep_their_rows(spark):
    # Made-up variants of the sample line, each broken in one way.
    texts = [
        edit(24, "14a0"),            # letter in the hour
        edit(88, "  12 "),           # blanks around a temperature
        edit(16, "19990230"),        # impossible date
        SAMPLE[:87],                 # cut after position 87
        SAMPLE[:91],                 # cut inside the temperature
        SAMPLE[:4],                  # four characters
        "",                          # blank
        "      ",                    # spaces only
        edit(42, "S,O") + ",tail,with,commas",  # commas in filler and after 105
        edit(85, "3"),               # different digit at 85 than the code at 86
        edit(48, "-"),               # a second sign inside the number
    ]
    rows = decode(lines_df(spark, texts), keep=("line_no",)).orderBy("line_no").collect()
    by_no = {r.line_no: r for r in rows}
    assert sorted(by_no) == [1, 2, 3, 4, 5, 6, 9, 10, 11]
    assert by_no[1].ObservationHour is None and by_no[1].Latitude == 42.55
    assert by_no[2].AirTemperature == 1.2
    assert by_no[3].ObservationDate is None and by_no[3].ObservationHour == 1400
    cut = by_no[4].asDict()
    assert cut["VDQualityCode"] == 9
    assert all(cut[c] is None for c in ["AirTemperature", "ATQualityCode", "DewPoint", "DPQualityCode",
                                        "AtmosphericPressure", "APQualityCode"])
    assert by_no[5].AirTemperature == -0.5 and by_no[5].ATQualityCode is None
    four = by_no[6].asDict()
    assert four["WeatherStation"] == "" and four["WBAN"] == ""
    assert all(v is None for k, v in four.items() if k not in ("WeatherStation", "WBAN", "line_no"))
    same = {k: v for k, v in by_no[9].asDict().items() if k != "line_no"}
    assert same == {k: v for k, v in by_no[10].asDict().items() if k != "line_no"}
    assert by_no[10].VDQualityCode == 9
    assert by_no[11].Elevation is None


def test_quarantine_reasons(spark):
    # Made-up variants of the sample line.
    texts = [SAMPLE, SAMPLE[:100], edit(16, "19990230"), edit(16, "1999023x"), edit(79, "01a800"),
             edit(93, "A"), edit(64, "x"), "   ", edit(16, "19990230", SAMPLE[:104])]
    got = {(r.line_no, r.reason) for r in quarantine(lines_df(spark, texts)).collect()}
    assert got == {(2, "short"), (3, "bad_date"), (4, "bad_date"), (5, "bad_number"), (9, "short")}
    reasons = with_reason(lines_df(spark, texts), keep=("line_no",))
    assert reasons.count() == 8


def test_decoding_does_not_depend_on_file_split(spark):
    one = decode(lines_df(spark, [SAMPLE, edit(16, "19990230")]))
    two = decode(lines_df(spark, [SAMPLE]).union(lines_df(spark, [edit(16, "19990230")])).repartition(2))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)


def test_decode_projection_needs_no_shuffle(spark):
    plan = decode(lines_df(spark, [SAMPLE]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_layout_table_with_an_unknown_kind_is_refused(spark):
    import pytest

    # Made-up layout rows: the second names a kind the decoder does not know.
    layout = spark.createDataFrame(
        [(1, "Station", 5, 6, "string", None, None), (2, "When", 16, 8, "timestamp", None, None)],
        "field_no long, name string, start_pos int, width int, kind string, divisor int, missing_value double",
    )
    with pytest.raises(ValueError, match="unknown kind"):
        layout_from_table(layout)


def test_a_layout_as_data_decodes_any_fixed_width_feed(spark):
    from stationlab.layout import FieldSpec

    # A made-up two-field feed: a code and a value in hundredths.
    feed = (FieldSpec("Code", 1, 3, "string"), FieldSpec("Value", 4, 5, "double", 100))
    rows = decode(lines_df(spark, ["AB1-0150", "XYZ 12  ", "QQ"]), feed).collect()
    assert [(r.Code, r.Value) for r in rows] == [("AB1", -1.5), ("XYZ", 0.12), ("QQ", None)]
