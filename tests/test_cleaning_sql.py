"""Cleaning and imputation jobs against DuckDB restatements of the same rules."""

import pytest

from aeroprism.plans import cleaning as c
from tests.oracle import assert_same

CASES = [
    (c.project_flights, c.PROJECT_FLIGHTS_SQL),
    (c.airport_code_mapping, c.AIRPORT_CODE_MAPPING_SQL),
    (c.resolve_code_conflicts, c.RESOLVED_CODES_SQL),
    (c.join_airline_names, c.AIRLINE_NAMES_SQL),
    (c.lookup_airport_names, c.AIRPORT_NAME_LOOKUP_SQL),
    (c.enrich_geodata, c.GEODATA_SQL),
    (c.clean_flights, c.CLEANED_FLIGHTS_SQL),
    (c.repair_airport_codes, c.REPAIRED_FLIGHTS_SQL),
    (c.impute_missing_values, c.IMPUTED_FLIGHTS_SQL),
    (c.impute_missing_values_leak_free, c.IMPUTED_LEAK_FREE_SQL),
    (c.imputation_report, c.IMPUTATION_REPORT_SQL),
    (c.column_stats, c.COLUMN_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[f.__name__ for f, _ in CASES[:9]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
