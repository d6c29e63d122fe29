"""Tests that the documentation covers every query and command."""

import re
from pathlib import Path

from herdflow.commands import COMMANDS
from herdflow.queries.catalog import QUERIES


def extract_documented_names(doc_path: str) -> set[str]:
    return set(
        re.findall(r"`([\w-]+)`", (Path(__file__).parents[1] / doc_path).read_text())
    )


def test_every_query_is_documented():
    assert set(QUERIES) <= extract_documented_names("docs/queries.md")


def test_every_command_is_documented():
    assert {
        command.__name__.replace("_", "-") for command in COMMANDS
    } <= extract_documented_names("README.md")
