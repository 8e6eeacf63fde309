"""Tests for the per-row cost of Z-ordering facts and pruning scans by key range."""

from __future__ import annotations

import re

from chargemart.model import FOREIGN_KEYS
from chargemart.operators.pruning import key_ranges, prune_by_key_ranges
from chargemart.sources.layout import _with_z_order
from chargemart.sources.scratch import materialize
from tests.builders import collect_sorted

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_z_order_codegen_for_all_keys_stays_under_jit_limit(spark, capsys):
    key_exprs = [
        f"nullif(id * {7 + n} % 1009, 3) AS {key}" for n, key in enumerate(FOREIGN_KEYS)
    ]
    z_order_df = _with_z_order(
        materialize(spark.range(1000).selectExpr(*key_exprs)), FOREIGN_KEYS
    )
    z_order_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
    assert z_order_df.select("z_order").dropna().distinct().count() == 1000


def test_pruning_merges_consecutive_keys_and_keeps_only_rows_in_range(spark):
    keys_df = spark.range(-200, 900)
    selected_df = keys_df.filter("pmod(id, 100) < 30 AND id BETWEEN -100 AND 700")
    expected = [*((low, low + 29) for low in range(-100, 700, 100)), (700, 700)]
    assert key_ranges(selected_df, "id") == expected
    assert collect_sorted(
        prune_by_key_ranges(keys_df, selected_df, "id")
    ) == collect_sorted(selected_df)
