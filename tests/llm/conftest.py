from __future__ import annotations

import pytest

from tests.support import create_session_with_options


@pytest.fixture(scope="session")
def spreading_spark(spark):
    """Return a session without auto-broadcast or partition coalescing, so a hot key shows as a skewed partition."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session_with_options(spark, options)
