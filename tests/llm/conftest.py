import pytest

from wellstar.llm import frames
from wellstar.operators import skew


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, configure):
    """Disable size-based broadcasts to force the shuffle joins that a large corpus would use."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits_a_broadcast")
