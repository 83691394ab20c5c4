"""Tests that invalid site configuration is rejected before any job starts."""

import json

import pytest

from serieslake.sources.lake import read_sites

SITE = {
    "site_id": 7,
    "base_url": "https://files.example/",
    "key_prefix": "",
    "data_key": "a.data.0",
    "api_url": "https://api.example/",
    "snapshot_key": "people.json",
}


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(*sites):
        (tmp_path / "sites.json").write_text(json.dumps(sites))
        return read_sites(spark, str(tmp_path / "sites.json"))

    return write_and_read


def test_accepts_empty_key_prefix(read):
    assert [site.asDict() for site in read(SITE).collect()] == [SITE]


def test_error_lists_missing_settings(read):
    with pytest.raises(ValueError, match="Site 8 .* lacks key_prefix, api_url"):
        read(SITE, {**SITE, "site_id": 8, "key_prefix": None, "api_url": None})


def test_rejects_duplicate_site_id(read):
    with pytest.raises(ValueError, match="Site 7 is listed more than once"):
        read(SITE, SITE)
