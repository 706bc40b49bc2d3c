import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import WIDE_DOCS_SCHEMA, edge_case_documents, add_extra_columns


@pytest.fixture(scope="session")
def awkward_docs(table):
    """``edge_case_documents`` plus columns that collide with the operators' internal names."""
    return table(
        WIDE_DOCS_SCHEMA, add_extra_columns(edge_case_documents())
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(table):
    return table(WIDE_DOCS_SCHEMA, [])


@pytest.fixture(scope="session")
def stored_rows():
    """Return a function that reads selected columns of a Parquet table as tuples."""

    def read_rows(directory, table_name, *columns):
        arrow_table = pq.read_table(
            f"{directory}/{table_name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_rows
