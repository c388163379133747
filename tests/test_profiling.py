"""Roster profiling jobs against reference SQL, and the name rules on made-up names."""

import pytest

from grouprisk.config import Keywords
from grouprisk.operators import schema as S
from grouprisk.plans import profiling as pr
from tests.frames import assert_matches_sql

ROSTER_KEY = ["season", "client_id", "district", "site", "group_name"]
INGESTED = ["season", "client_id", "district", "site", "group_name", "first_name", "last_name",
            "phone", "total_credit", "reported_pct", "is_leader", "is_new", "insured",
            "seasons_enrolled", "cycle_a_credit", "cycle_b_credit"]

CASES = [
    (pr.boolean_text_columns, pr.BOOLEAN_TEXT_COLUMNS_SQL, ["column"]),
    (pr.column_null_profile, pr.COLUMN_NULL_PROFILE_SQL, ["season", "column"]),
    (pr.mostly_zero_columns, pr.MOSTLY_ZERO_COLUMNS_SQL, ["season", "column"]),
    (pr.season_column_names, pr.SEASON_COLUMN_NAMES_SQL, ["season", "column"]),
    (pr.season_schema_alignment, pr.SEASON_SCHEMA_ALIGNMENT_SQL, ["season", "column"]),
    (pr.district_levels, pr.DISTRICT_LEVELS_SQL, ["district"]),
    (pr.district_symmetric_difference, pr.DISTRICT_SYMMETRIC_DIFFERENCE_SQL, ["district"]),
    (pr.keyword_columns, pr.KEYWORD_COLUMNS_SQL, ["rule", "column"]),
    (pr.client_product_features, pr.CLIENT_PRODUCT_FEATURES_SQL, ROSTER_KEY),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_matches_sql(job(spark, sf_dir), duck, sql, key)


def test_ingest_roster_matches_sql(spark, sf_dir, duck):
    from grouprisk.plans.features import ingest_roster_job

    assert_matches_sql(ingest_roster_job(spark, sf_dir), duck, pr.INGEST_ROSTER_SQL, INGESTED)


def test_legal_names():
    # Made-up export headers covering each rule.
    names = ["% Repaid", "Total Credit", "2015A_Cycle", "ok_name", "Total.Credit", "ok_name"]
    assert S.legal_names(names) == ["X__Repaid", "Total_Credit", "X2015A_Cycle", "ok_name",
                                    "Total_Credit_1", "ok_name_1"]


def test_normalize_year_names():
    assert S.normalize_year("cycle_credit_2016a") == "cycle_credit_20xxa"
    assert S.normalize_year("X2015A_CycleCredit") == "X20xxA_CycleCredit"


def test_keyword_rules_match_case_insensitively():
    cols = ["Maize_Hybrid", "FERTILIZER_maize_kg", "fertilizer_acres", "SunKing", "beans"]
    got = set(S.keyword_matches(cols, Keywords()))
    assert ("maize", "FERTILIZER_maize_kg") in got
    assert ("fertiliser_gate", "FERTILIZER_maize_kg") in got
    assert ("fertiliser_sum", "fertilizer_acres") in got
    assert ("energy", "SunKing") in got
    assert not any(c == "beans" for _, c in got)


def test_season_outside_bounds_stops(spark):
    from grouprisk.sources.roster import typed_roster

    # Made-up roster row with a season label outside the programme's years.
    df = spark.createDataFrame(
        [(1, "Season 2019", "D", "S", "G", None, None, None, 10.0, None, None, "True", "False",
          1)],
        "client_id long, season_name string, district string, site string, group_name string, "
        "first_name string, last_name string, phone string, total_credit double, "
        "total_repaid double, pct_repaid double, facilitator string, new_member string, "
        "total_enrolled_seasons int")
    with pytest.raises(Exception, match="season outside"):
        typed_roster(df).collect()


def test_model_feature_sets(spark, sf_dir):
    rows = {r.column: r for r in pr.model_feature_sets(spark, sf_dir).collect()}
    assert rows["district"].in_full == 1 and rows["district"].in_cold_start == 0
    assert rows["default"].in_full == 0 and rows["final_pct"].in_full == 0
    assert rows["cutoff_pct"].in_cold_start == 1


def test_schema_alignment_and_union(spark):
    import pytest as _pytest

    from grouprisk.operators import schema as S

    # Made-up season tables: the later one lacks b and adds c.
    base = spark.createDataFrame([(1, 2.0)], "a int, b double")
    later = spark.createDataFrame([(3, "x")], "a int, c string")
    aligned, lacking = S.align_schema(later, base.columns)
    assert lacking == ["b"] and aligned.columns == ["a", "b"]
    with _pytest.raises(S.MissingColumns):
        S.align_schema(later, base.columns, required=["b"])
    rows = sorted(S.union_aligned(base, later).collect())
    assert [tuple(r) for r in rows] == [(1, 2.0), (3, None)]


def test_columns_missing_together(spark, sf_dir):
    """Every set of columns, tried one by one."""
    import random
    from itertools import combinations

    from grouprisk.operators.missing import missing_together

    # Made-up rows: a failed merge empties b, c and d together, besides stray nulls.
    rng, names = random.Random(8), "abcdef"
    rows = []
    for i in range(600):
        lost = rng.random() < 0.1
        rows.append((2015 + i % 2, *[None if rng.random() < 0.08 or lost and c in "bcd" or c == "f" and i % 2 else "" for c in names]))
    want = set()
    for season in (2015, 2016):
        own = [r[1:] for r in rows if r[0] == season]
        varying = [j for j in range(6) if any(r[j] is not None for r in own)]
        share = {j: sum(r[j] is None for r in own) / len(own) for j in varying}
        for size in range(2, 7):
            for some in combinations(varying, size):
                hit = [r for r in own if all(r[j] is None for j in some)]
                if len(hit) >= 0.01 * len(own) and all(any(r[j] is not None for r in hit) for j in varying if j not in some):
                    lift = len(hit) / len(own)
                    for j in some:
                        lift /= share[j]
                    want.add((season, ",".join(names[j] for j in some), size, len(hit), round(lift, 9)))
    df = spark.createDataFrame(rows, "season int, " + ", ".join(f"{c} string" for c in names)).repartition(4)
    got = missing_together(df, "season", list(reversed(names))).collect()
    assert {(*r[:4], round(r.lift, 9)) for r in got} == want and len(got) == len(want) > 10
    assert pr.columns_missing_together(spark, sf_dir).filter("column_set = 'pct_repaid,total_repaid'").count() == 4


def test_stacked_rosters_line_up(spark, sf_dir):
    rows = pr.stacked_season_rosters(spark, sf_dir)
    assert {r.season for r in rows.select("season").distinct().collect()} == {2014, 2015, 2016, 2017}
    assert rows.count() == spark.read.parquet(f"{sf_dir}/roster.parquet").distinct().count()
    kinds = dict(rows.dtypes)
    assert {c for c, t in kinds.items() if t == "string"} == {"district", "site", "group_name"}
    assert kinds["new_member"] == "int" and "cycle_credit_20xxa" in kinds and "total_repaid" not in kinds
