"""JDBC options without a database: credentials from the environment, and a clean failure with no driver."""

import pytest

from stationlab.sources import jdbc


def test_credentials_come_from_named_environment_variables(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("TEST_DB_USER", "reader")
    monkeypatch.setenv("TEST_DB_PASSWORD", "not-a-real-secret")
    assert jdbc._credentials("TEST_DB_USER", "TEST_DB_PASSWORD") == {"user": "reader", "password": "not-a-real-secret"}
    monkeypatch.delenv("TEST_DB_PASSWORD")
    assert jdbc._credentials("TEST_DB_USER", "TEST_DB_PASSWORD") == {"user": "reader"}


def test_unknown_database_url_fails_before_writing(spark):
    df = spark.createDataFrame([("line",)], "line string")
    with pytest.raises(Exception, match="(?i)suitable driver|driver"):
        jdbc.write_jdbc(df, "jdbc:stationlab-none://nowhere/db", "raw_lines")
