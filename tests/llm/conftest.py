import pytest

from wearline.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default broadcast threshold, then with one that forces shuffle joins on nearly all tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 3)
