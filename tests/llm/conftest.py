import pytest
from pyspark.sql import DataFrame

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@pytest.fixture
def table(spark):
    """Builds one of the tables from rows; missing columns at the end are null."""

    def build(name: str, rows: list[tuple]) -> DataFrame:
        width = TABLES[name].count(",") + 1
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], TABLES[name])

    return build
