"""Test the command-line interface. All personal data is synthetic."""

import json

import pytest
from wagemill import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda settings: spark)


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["etl", "nowhere", "polish"], "Unknown steps"),
        (["etl", "nowhere", "load"], "is missing"),
    ],
)
def test_invalid_arguments_fail_with_error_message(capsys, arguments, message):
    assert cli.main(arguments) == 1
    assert message in capsys.readouterr().err
