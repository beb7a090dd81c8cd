import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Return the table directory for the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def given_texts(tables) -> dict[int, str]:
    columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
