import pytest

from herdflow.llm import secret_ledger
from herdflow.operators import layout


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins so that small tables use the same query plans as large ones."""
    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(secret_ledger, "FEW_BLOBS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
