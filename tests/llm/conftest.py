"""Shared helpers of the tests in this folder."""

from __future__ import annotations

import re

import pytest


@pytest.fixture(scope="session")
def sf_docs(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def plain_words(text: str | None) -> list[str]:
    """Words by the plain definition: ASCII lower case, split at ASCII white space."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
