from unittest.mock import Mock, call

from millrace.sources.database import read_database_table

# Dummy JDBC URL and credentials; no connection is opened.
URL = "jdbc:postgresql://db.invalid/bot"
ACCOUNT = {"user": "reader"}


def capture_jdbc_call(key_range):
    spark = Mock()
    spark.read.jdbc.return_value.first.return_value = key_range
    read_database_table(spark, URL, "user_actions", "id", 16, ACCOUNT)
    return spark.read.jdbc.call_args


def test_jdbc_read_is_partitioned_by_key_range():
    assert capture_jdbc_call((3, 900)) == call(
        URL, "user_actions", "id", 3, 900, 16, properties=ACCOUNT
    )


def test_jdbc_read_is_unpartitioned_for_empty_table():
    assert capture_jdbc_call((None, None)) == call(
        URL, "user_actions", properties=ACCOUNT
    )
