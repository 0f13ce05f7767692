"""Temporary overrides of Spark and library query planning settings."""

from contextlib import contextmanager
from unittest.mock import patch

from rainledger.operators import joins
from rainledger.session import session_settings


@contextmanager
def large_table_plans(spark):
    """Force large-table plans on small inputs by disabling broadcast joins and salting hot keys."""
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(joins, PROBE_FRACTION=1.0, HOT_KEY_ROWS=10, ROWS_PER_PIECE=5),
    ):
        yield
