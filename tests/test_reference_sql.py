"""Every query with a reference statement matches it in DuckDB (as a multiset of rows).

The odd folder holds nulls, repeated rows and repeated keys; the sf0.001 folder is the
regular small scale.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from parcelrank.plans import catalog
from parcelrank.plans.reference_sql import REFERENCE_SQL

QUERY_FUNCTIONS = {
    "clean_zip": catalog.clean_zip_values,
    "canonical_key": catalog.canonical_key_values,
    "key_from_parts": catalog.key_from_parts_values,
    "to_number": catalog.to_number_values,
    "clean_text": catalog.clean_text_values,
    "normalize_name": catalog.normalize_name_values,
    "assign_region": catalog.assign_region_values,
    "mixed_use_flag": catalog.mixed_use_flag_values,
    "load_inputs": catalog.load_inputs_status,
}
CORE = ("building_detail", "manager_summary", "manager_scores", "run_log", "violation_rate_quantile")


def _fn(name):
    return QUERY_FUNCTIONS.get(name) or getattr(catalog, name)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connection(odd_dir)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_rows(spark, odd_dir, odd_con, name):
    assert diff(_fn(name)(spark, odd_dir), odd_con, REFERENCE_SQL[name]) is None


@pytest.mark.parametrize("name", CORE)
def test_small_scale(spark, small_dir, small_con, name):
    assert diff(_fn(name)(spark, small_dir), small_con, REFERENCE_SQL[name]) is None
