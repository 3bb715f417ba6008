from __future__ import annotations

import pytest

from tests.settings import overridden


@pytest.fixture(scope="module")
def spark(spark):
    """Use fewer shuffle partitions, since the tables are tiny and each task incurs Python startup overhead."""
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
