from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

# Disable Hypothesis timing checks: Spark runs on the same machine, so example timings are unreliable.
settings.register_profile(
    "beside spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }
