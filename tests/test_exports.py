"""Season exports with quotes, commas, line breaks and accents. All rows are made up."""

import os

import pytest

from grouprisk.plans.exports import UnreadableRows, import_season_exports
from grouprisk.sources.tables import SchemaMismatch

ROSTER = '''district,client_id,season_name,site,group_name,total_credit,new_member,first_name,beans_kg,cycle_credit_2016a
North,1,Season 2016,"Hill, upper","The ""Best""",10.5,True,"Zoë
Ann\\",2.5,7
North,1,Season 2016,"Hill, upper","The ""Best""",10.5,True,"Zoë
Ann\\",2.5,7
South,2,Season 2016, Quay ,"O'Neil",0,False,,,
'''
LEDGER = '''amount,txn_id,client_id,season,repayment_date,txn_type,recorded_at
5.25,1,1,2016,2016-03-01,"Receipt, late",2016-03-02T08:00:00.123456Z
,2,1,2016,2016-03-01,Receipt,2016-03-02T08:00:00Z
1,3,1,2016,,Receipt,2016-03-02T08:00:00Z
5.25,1,1,2016,2016-03-01,"Receipt, late",2016-03-02T08:00:00.123456Z
'''


def exported(folder: str, roster: str = ROSTER, ledger: str = LEDGER) -> str:
    os.makedirs(f"{folder}/csv/2016")
    for name, text in (("roster", roster), ("ledger", ledger)):
        with open(f"{folder}/csv/2016/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    return f"{folder}/csv"


def test_text_survives_and_every_row_is_accounted_for(spark, scratch):
    totals = import_season_exports(spark, exported(scratch), f"{scratch}/out", [2016])
    assert sorted(map(tuple, totals.collect())) == [
        (2016, "ledger", 4, 2, 1, 1, 5.25), (2016, "roster", 3, 0, 1, 2, 10.5)]
    rows = {r.client_id: r for r in spark.read.parquet(f"{scratch}/out/roster").collect()}
    assert (rows[1].site, rows[1].group_name, rows[1].first_name) == ("Hill, upper", 'The "Best"', "Zoë\nAnn\\")
    assert (rows[1].beans_kg, rows[1].cycle_a_credit, rows[1].is_new, rows[1].phone) == (2.5, 7.0, 1, None)
    assert (rows[2].site, rows[2].first_name, rows[2].beans_kg) == ("Quay", None, None)
    paid = spark.read.parquet(f"{scratch}/out/ledger").first()
    assert (paid.txn_type, paid.recorded_at.microsecond) == ("Receipt, late", 123456)
    assert {r.txn_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {2, 3}


def test_unreadable_rows_stop_the_import(spark, scratch):
    folder = exported(scratch, ledger=LEDGER + "many,4,1,2016,2016-03-01,Receipt,2016-03-02T08:00:00Z\n")
    with pytest.raises(UnreadableRows, match="ledger: 1 rows of 2016"):
        import_season_exports(spark, folder, f"{scratch}/out", [2016])
    assert not os.path.exists(f"{scratch}/out")


def test_a_missing_column_stops_the_import(spark, scratch):
    folder = exported(scratch, roster=ROSTER.replace("total_credit", "credit"))
    with pytest.raises(SchemaMismatch, match="total_credit"):
        import_season_exports(spark, folder, f"{scratch}/out", [2016])
