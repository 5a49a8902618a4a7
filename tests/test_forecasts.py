"""Held-out quality and invariants of the renewal and loan models."""

import math

import pytest

from tessera.plans import loans, renewals


def test_incentives_follow_the_renewal_probability(spark, sf_dir):
    rows = renewals.customer_renewal_incentives(spark, sf_dir).orderBy("renewal").collect()
    assert len({r.c_custkey for r in rows}) == len(rows) == spark.read.parquet(f"{sf_dir}/customer.parquet").count()
    for r in rows:
        effort = 5 * math.log(20 * r.renewal / (21 * r.renewal - 1)) if r.renewal > 1 / 21 else 10
        assert r.incentives == (None if effort >= 10 else pytest.approx(400000 * math.log(10 / (10 - effort)), abs=1e-4))
    paid = [r.incentives for r in rows if r.incentives is not None]
    assert paid == sorted(paid, reverse=True)
