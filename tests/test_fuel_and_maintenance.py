from convoy.plans import fuel

FUEL = "transaction_id string, vin string, fuel_liters string, odometer_reading string, timestamp string, " \
       "source_file string"
SERVICE = "vin string, service_date string, service_type string, source_file string"


def test_refuel_gap(spark):
    times = ["2024-01-02 08:00:00", "2024-01-02 08:59:00", "2024-01-02 09:30:00", "2024-01-02 10:30:00"]
    rows = [("TXN_000000" + str(i), "AB12CD34", "40", str(1000 + i), t, "f1.csv") for i, t in enumerate(times)]
    registry = spark.createDataFrame([("AB12CD34",)], "vin string")
    clean, rejects = fuel.clean_fuel(spark.createDataFrame(rows, FUEL), registry)
    assert sorted(r.transaction_id for r in clean.collect()) == ["TXN_0000000", "TXN_0000003"]
    assert {r.corruption_reason for r in rejects.collect()} == {"Refuel gap < 60min"}


def test_duplicate_ids_and_registry(spark):
    rows = [("TXN_0000001", "AB12CD34", "40", "1000", "2024-01-02 08:00:00", "f1.csv"),
            ("TXN_0000001", "AB12CD34", "4000", "1000", "2024-01-03 08:00:00", "f1.csv"),
            ("TXN_0000002", "ZZ12CD34", "40", "1000", "2024-01-05 08:00:00", "f1.csv")]
    registry = spark.createDataFrame([("AB12CD34",)], "vin string")
    clean, rejects = fuel.clean_fuel(spark.createDataFrame(rows, FUEL), registry)
    assert [r.fuel_liters for r in clean.collect()] == [40.0]
    assert sorted(r.corruption_reason for r in rejects.collect()) == [
        "Duplicate Transaction ID", "VIN Not Found in Vehicle Registry"]
