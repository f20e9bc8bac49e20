import pytest

from stayscope.sources import storage


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both broadcast and salted joins, since lookups on a real corpus are too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
