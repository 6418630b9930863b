import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
