"""A join gives the same rows whichever physical strategy is forced by a hint."""

from __future__ import annotations

import pytest

from strata.sources.tables import read_table
from tests.oracle import canonical

STRATEGIES = {
    "broadcast": "BroadcastHashJoin",
    "merge": "SortMergeJoin",
    "shuffle_hash": "ShuffledHashJoin",
    "shuffle_replicate_nl": "CartesianProduct",
}


@pytest.mark.parametrize("hint", sorted(STRATEGIES))
def test_hinted_join_same_rows(spark, tiny, hint):
    lines = read_table(spark, tiny, "purchase_lines", ["item_id", "product_id", "quantity"])
    prods = read_table(spark, tiny, "products", ["product_id", "category"])
    plain = lines.join(prods, "product_id").select("item_id", "category", "quantity")
    hinted = lines.join(prods.hint(hint), "product_id").select("item_id", "category", "quantity")
    plan = hinted._jdf.queryExecution().executedPlan().toString()
    assert STRATEGIES[hint] in plan
    assert canonical(hinted.collect()) == canonical(plain.collect())
