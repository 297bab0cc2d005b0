"""The export's one-pass link lists equal the three list jobs built separately."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trackport.operators.links import association_lists, link_lists, predecessor_lists, successor_lists
from trackport.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_lists_equal_separate_lists(spark, folder):
    liaison = read_table(spark, data_dir(folder), "liaison")
    expected = {}
    for position, job in enumerate((successor_lists, predecessor_lists, association_lists)):
        for r in job(liaison).collect():
            expected.setdefault(r[0], [None, None, None])[position] = r[1]
    got = {r["id"]: [r["successors"], r["predecessors"], r["associations"]]
           for r in link_lists(liaison).collect()}
    assert got == expected
