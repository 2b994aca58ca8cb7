"""Fixture for running a named corpus query against test tables."""

import pytest

from tests.llm.corpus import with_conflicting_columns


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Write DataFrames as Parquet tables with extra conflicting columns, and run a query on them."""

    def run(query, **tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            with_conflicting_columns(df).coalesce(3).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        return query(spark, str(data_dir))

    return run
