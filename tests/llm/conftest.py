import re

import pytest

from cistern.llm import storage
from tests.support.compare import get_physical_plan


@pytest.fixture
def assert_stays_in_jvm(monkeypatch):
    """Assert that no result or intermediate table plan runs Python or a Cartesian product."""
    plans, write_table = [], storage.write_table

    def write_table_spy(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    def assert_jvm_only(result_df):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian",
            "".join([*plans, get_physical_plan(result_df)]),
        )

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    return assert_jvm_only
