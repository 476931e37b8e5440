"""Fuel cleaning against a row-by-row computation on random invented transactions."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from convoy.plans import fuel

FUEL = "transaction_id string, vin string, fuel_liters string, odometer_reading string, timestamp string, " \
       "source_file string"
SENTINELS = {"", "null", "n/a", "nan", "none"}


def _clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t.lower() in SENTINELS else t


def _liters(v):
    if v is None:
        return None
    t = v.replace(",", ".")
    try:
        if not t.replace(".", "", 1).isdigit():
            return None
        return float(Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP))
    except ArithmeticError:
        return None


def _when(v):
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if v else None
    except ValueError:
        return None


def _key(values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def _expected(rows, registry):
    out, rejects = {}, []
    for name in sorted({r[5] for r in rows}):
        batch = []
        for raw in [r for r in rows if r[5] == name]:
            txn, vin, lit, odo, ts = (_clean(v) for v in raw[:5])
            vin_u = vin.upper() if vin else None
            liters = _liters(lit)
            odometer = float(odo) if odo is not None else None
            when = _when(ts)
            reasons = []
            if txn is None or not (len(txn) == 11 and txn.startswith("TXN_") and txn[4:].isdigit()):
                reasons.append("Invalid TXN_ID")
            if vin_u is None or len(vin_u) != 8:
                reasons.append("Invalid VIN")
            if when is None:
                reasons.append("Invalid Timestamp")
            if liters is None or liters < 1 or liters > 1000:
                reasons.append("Fuel out of range")
            if odometer is None or odometer <= 0 or odometer > 2_000_000:
                reasons.append("Odometer out of range")
            if liters is not None and odometer is not None and liters > 1000 and odometer < 1000:
                reasons.append("Potential Fuel/Odo Swap")
            batch.append({"raw": raw, "txn": txn, "vin": vin_u, "liters": liters, "odo": odometer, "ts": when,
                          "reasons": reasons})
        groups = {}
        for row in batch:
            groups.setdefault(row["txn"], []).append(row)
        kept = []
        for group in groups.values():
            group.sort(key=lambda r: (bool(r["reasons"]),) + _key([r["vin"], r["liters"], r["odo"], r["ts"]])
                       + _key(list(r["raw"][:5])))
            kept.append(group[0])
            for loser in group[1:]:
                rejects.append(loser["raw"] + ("Duplicate Transaction ID",))
        by_vin = {}
        for row in kept:
            if row["ts"] is not None:
                by_vin.setdefault(row["vin"], []).append(row)
        for seq in by_vin.values():
            seq.sort(key=lambda r: (r["ts"], r["txn"] or ""))
            for prev, row in zip(seq, seq[1:]):
                if (row["ts"] - prev["ts"]).total_seconds() < 3600:
                    row["reasons"].append("Refuel gap < 60min")
        for row in kept:
            if not row["reasons"] and row["vin"] not in registry:
                row["reasons"] = ["VIN Not Found in Vehicle Registry"]
            if row["reasons"]:
                rejects.append(row["raw"] + (" | ".join(row["reasons"]),))
            elif row["txn"] not in out:
                out[row["txn"]] = (row["txn"], row["vin"], row["liters"], row["odo"], row["ts"])
    return sorted(out.values()), sorted(rejects, key=str)


def test_fuel_cleaning_matches_row_by_row(spark):
    rng = random.Random(17)
    base = datetime(2024, 3, 4, 6, 0, 0)
    rows = []
    for i in range(400):
        txn = rng.choice(["TXN_{:07d}".format(rng.randrange(120)), " TXN_0000001 ", "TXN_12", None, "null"])
        vin = rng.choice(["AB12CD34", "ab12cd34", "XY12CD34", "ZZ99ZZ99", "SHORT", None])
        lit = rng.choice(["40", "40,5", "120.25", "0", "2000", "N/A", None])
        odo = rng.choice([str(1000 + rng.randrange(5000)), "500", "3000000", None])
        when = base + timedelta(minutes=rng.randrange(60 * 24 * 3))
        ts = rng.choice([when.strftime("%Y-%m-%d %H:%M:%S")] * 5 + [None, "junk"])
        rows.append((txn, vin, lit, odo, ts, rng.choice(["f1.csv", "f2.csv"])))
    registry = {"AB12CD34", "XY12CD34"}
    clean, rejects = fuel.clean_fuel(spark.createDataFrame(rows, FUEL),
                                     spark.createDataFrame([(v,) for v in registry], "vin string"))
    expected_clean, expected_rejects = _expected(rows, registry)
    got_clean = sorted(tuple(r)[:5] for r in clean.collect())
    assert got_clean == expected_clean
    assert sorted((tuple(r) for r in rejects.collect()), key=str) == expected_rejects
    assert len(got_clean) <= len(rows) - len(expected_rejects)
