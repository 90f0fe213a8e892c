import pytest

from connsift.llm.subwords import PieceModel


@pytest.fixture(scope="session")
def vocabulary():
    return PieceModel.load()
