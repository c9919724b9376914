"""Line ends inside strings survive every text layout."""

import pytest

from stationlab.sources.files import read_records, read_table, write_table

# Made-up texts with line ends, the escape character and quotes in odd places.
TEXTS = ["a\rb", "a\nb", "\r\n", "abc\r", "\n", 'x"\r\n",y', "\x1bn", "\x1b\x1be\n", "\x1b", "", None, " plain ", "back\\slash\\n"]


@pytest.mark.parametrize("compression", [None, "lz4"])
def test_csv(spark, tmp_path, compression):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    write_table(rows, f"{tmp_path}/csv", "csv", compression=compression)
    assert sorted(map(tuple, read_table(spark, f"{tmp_path}/csv", "csv", schema=rows.schema).collect())) == list(enumerate(TEXTS))


def test_records_end_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"0123\r4567\nabc\r\n\n  \nlast, one")
    assert [r.line for r in read_records(spark, str(tmp_path / "lines.txt")).collect()] == ["0123\r4567", "abc\r", "last, one"]
