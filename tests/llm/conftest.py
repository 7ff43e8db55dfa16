import pytest

DOCUMENTS_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory for two-partition DataFrames; ``extra`` names literal columns to add."""

    def create_df(rows, schema: str = DOCUMENTS_SCHEMA, extra: str = ""):
        df = spark.createDataFrame(list(rows), schema).coalesce(2)
        return df.selectExpr(
            "*", *[f"'{name}' AS {name}" for name in extra.split()]
        ).checkpoint()

    return create_df
