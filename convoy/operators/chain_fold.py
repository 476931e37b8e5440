"""Which of a vehicle's latest bookings are cut because they end before they start.

The function is shipped to Python workers by value, so executors need only
pandas, not this package.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

CHAIN_END_SCHEMA = "vin string, driver_id string, start_s long, fold_key string, is_cut boolean, last_end_s double"


def find_chain_ends(bookings: pd.DataFrame) -> pd.DataFrame:
    """Follow the end of one vehicle's chain through its files, in ``fold_key`` order.

    Only a chain's last booking keeps its own end, so only that one can be cut
    for ending too early; the one before it then becomes the last and ends
    where the cut one started.  Returns every cut booking, and the final last
    one (``is_cut`` false) with its end in epoch seconds.
    """
    found, chain = [], {}
    for name, batch in sorted(bookings.groupby("fold_key"), key=lambda x: x[0]):
        for driver, start, end, rate in zip(batch["driver_id"], batch["start_s"], batch["end_s"], batch["daily_rate"]):
            chain[driver, start] = (start, rate, driver, None if pd.isna(end) else end, name)
        aligned = {}
        order = sorted(chain.values(), key=lambda b: b[:3])
        for (start, rate, driver, _, key), after in zip(order, order[1:]):
            if after[0] > start:
                aligned[driver, start] = (start, rate, driver, after[0], key)
        start, _, driver, end, key = order[-1]
        if end is not None and end <= start:
            found.append((driver, start, key, True, None))
        else:
            aligned[driver, start] = order[-1]
        chain = aligned
    if chain:
        start, _, driver, end, key = max(chain.values(), key=lambda b: b[:3])
        found.append((driver, start, key, False, end))
    out = pd.DataFrame(found, columns=["driver_id", "start_s", "fold_key", "is_cut", "last_end_s"])
    out.insert(0, "vin", bookings["vin"].iloc[0])
    return out.astype({"last_end_s": "float64"})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
