"""Test database load and reporting jobs against an embedded Derby database."""

import json

import pytest
from wagemill.sources.database import open_database

CLEAN_CSV = """fiscal_year,name,department,job_title,total_cash_compensation
2021,Al,Fire,Chief,100
2022,Al ,Fire,Chief,300
2022,Al,Fire,Chief,999
2021,Bo,Fire ,Chief ,
2021,Cy,fire,Chief,600000
20x1,Di,Parks,Ranger,5
"""
FACT_INSERT_TARGET = 'compensation ("id", "employee_id", "fiscal_year")'


@pytest.fixture(scope="module")
def clean_csv(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("clean") / "clean.csv"
    path.write_text(CLEAN_CSV)
    return str(path)


def test_user_and_password_override_connection_properties(spark):
    # These are dummy credentials.
    with open_database(
        spark, "jdbc:none", {"user": "jo", "ssl": "true"}, user="al", password="made-up"
    ) as database:
        assert database.properties == {
            "user": "al",
            "password": "made-up",
            "ssl": "true",
        }
