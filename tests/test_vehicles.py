from convoy.plans import vehicles

COLS = "vin string, model string, mfg_year string, fuel_type string, base_kmpl string, source_file string"


def test_mode_replaces_every_kmpl(spark):
    rows = [("AB12CD3" + str(i), "hauler", "2019", "Diesel", k, "v1.csv")
            for i, k in enumerate(["14", "14", "12.5", None])]
    reg, rej = vehicles.clean_vehicles(spark.createDataFrame(rows, COLS))
    assert sorted(r.base_kmpl for r in reg.collect()) == [14.0] * 4
    assert rej.count() == 0


def test_mode_ties_go_to_higher_value(spark):
    rows = [("AB12CD31", "tipper", "2019", "Diesel", "12", "v1.csv"),
            ("AB12CD32", "tipper", "2019", "Diesel", "14", "v1.csv")]
    reg, _ = vehicles.clean_vehicles(spark.createDataFrame(rows, COLS))
    assert {r.base_kmpl for r in reg.collect()} == {14.0}


def test_case_rules_and_spelling(spark):
    # Invented vehicle rows for the rule checks.
    rows = [("AB12CD34", "reefer", "2020", "cng", "10", "v1.csv"),
            ("AAAAAAAA", "reefer", "2020", "Diesel", "10", "v1.csv"),
            ("ab12cd35", "reefer", "2020", "Diesel", "10", "v1.csv"),
            ("XY12CD34", "reefer", "2020.0", "Diesel", "10", "v1.csv"),
            (None, "reefer", "2020", "Diesel", "10", "v1.csv")]
    reg, rej = vehicles.clean_vehicles(spark.createDataFrame(rows, COLS))
    assert [(r.vin, r.fuel_type, r.model) for r in reg.collect()] == [("AB12CD34", "CNG", "Reefer")]
    reasons = {r.vin: r.corruption_reason for r in rej.collect()}
    assert reasons["AAAAAAAA"] == "VIN all same characters | VIN must contain both letters and numbers"
    assert reasons["ab12cd35"] == "VIN must contain both letters and numbers"
    assert reasons["XY12CD34"] == "Year range error"
    assert reasons[None] == "VIN missing"


def test_duplicates_keep_valid_row_and_later_files_replace(spark):
    rows = [("AB12CD34", "reefer", "1990", "Diesel", "10", "v1.csv"),
            ("ab12cd34 ", "reefer", "2020", "Diesel", "10", "v1.csv"),
            ("AB12CD34", "reefer", "2020", "Diesel", "10", "v1.csv"),
            ("AB12CD34", "boxvan", "2021", "Petrol", "9", "v2.csv")]
    reg, rej = vehicles.clean_vehicles(spark.createDataFrame(rows, COLS))
    assert [(r.model, r.mfg_year) for r in reg.collect()] == [("Boxvan", 2021)]
    assert sorted(r.corruption_reason for r in rej.collect()) == ["Duplicate VIN in file", "Duplicate VIN in file"]
