"""Rates against the other pool, realized gains and fee income, each against a plain
walk over all rows."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from conftest import data_dir
from swaplake.constants import SWAP_TOPIC
from swaplake.operators.volume import with_usd_volume
from swaplake.plans import jobs
from swaplake.sources.tables import Tables


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(y, float) else x == y
               for x, y in zip(a, b, strict=True))


def gains(swaps):
    """First in, first out, one swap after the other."""
    stock, out = defaultdict(deque), defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for r in sorted(swaps, key=lambda r: (r.block_time, r.tx_hash, r.log_index)):
        if r.usd is None or r.token0 == r.token1 or r.amount0 * r.amount1 >= 0:
            continue
        for token, amount in ((r.token0, int(r.amount0)), (r.token1, int(r.amount1))):
            key = r.trader.hex(), token.hex()
            row, own = out[key], stock[key]
            if amount > 0:
                row[0] += amount
                own.append([amount, amount, r.usd])
                continue
            left = -amount
            row[1] += left
            while left and own:
                part = min(left, own[0][0])
                row[3] += r.usd * float(Fraction(part, -amount))
                row[4] += own[0][2] * float(Fraction(part, own[0][1]))
                own[0][0] -= part
                left -= part
                if not own[0][0]:
                    own.popleft()
            row[2] += left
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_trader_gains_match_a_walk_over_all_swaps(spark, scale):
    t = Tables(spark, data_dir(scale))
    expected = gains(with_usd_volume(jobs.facts_of(t, gas=False, labels=False), t.tokens).collect())
    found = {(r.trader, r.token): r[2:] for r in jobs.trader_gains(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys() and len(found)
    assert not [(k, found[k], v) for k, v in expected.items() if not close(found[k], v)]
