"""Every job with a SQL statement, on the small tables full of nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from logtable.plans import (
    audit,
    audit_sql,
    balances,
    balances_sql,
    colours,
    colours_sql,
    enrichment,
    enrichment_sql,
    words,
    words_sql,
)
from tests.oracle import assert_same, run_sql

PAIRS = [(words, words_sql), (colours, colours_sql), (balances, balances_sql),
         (enrichment, enrichment_sql), (audit, audit_sql)]
# Shared statement prefixes, not whole statements.
PREFIXES = {"parsed_votes", "accepted"}
CASES = [(job, sql, name) for job, sql in PAIRS for name in dir(job)
         if not name.startswith("_") and name not in PREFIXES
         and hasattr(sql, name.upper()) and callable(getattr(job, name))]


@pytest.mark.parametrize("module,statements,name", CASES, ids=[c[2] for c in CASES])
def test_odd_tables(spark, odd_dir, module, statements, name):
    want = run_sql(odd_dir, getattr(statements, name.upper()))
    assert_same(getattr(module, name)(spark, odd_dir), want, list(want.columns))
