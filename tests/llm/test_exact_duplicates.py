"""Groups of equal texts, against plain comparison of normalised texts."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from wayfarer.llm.exact_duplicates import PREFIX, exact_duplicates

DOCS = "doc_id long, text string, length int, head string, row string, digest string"


def rows() -> list[tuple[int | None, str | None]]:
    start = "word " * PREFIX
    texts = [
        "a  b", "a b", "a\t\nb", " a b", "b a", "", None, " ", "a b",  # only ASCII white space is ignored
        f"{start}x", f"{start}y", f"{start}x", f"{start} x",  # alike in length and beginning
        *["copied"] * 40,
    ]
    return [(1000 - k, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("digest_all", [False, True])
def test_groups(spark, digest_all):
    plain = {key: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for key, text in rows()}
    groups = {text: [key for key in plain if plain[key] == text] for text in plain.values()}
    docs = spark.createDataFrame([(*r, 0, "", "", "") for r in rows()], DOCS).repartition(6)
    found = exact_duplicates(docs, digest_all=digest_all).collect()
    assert len(found) == len(plain)
    for row in found:
        group = groups[plain[row.doc_id]]
        assert (row.keep, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
        if digest_all or len(group) > 1:
            assert row.digest == sha256(plain[row.doc_id].encode()).hexdigest()


def test_one_row_of_each_group_stays(spark):
    """Rows without key, and equal rows."""
    odd = [(None, "x"), (7, "x"), (7, "x"), (None, "y"), (None, "y"), (8, "z"), (8, "other")]
    found = exact_duplicates(spark.createDataFrame([(*r, 0, "", "", "") for r in odd], DOCS)).collect()
    kept = [(r.doc_id, r.keep, r.group_size) for r in found if r.kept]
    assert sorted(kept, key=str) == [(7, 7, 3), (8, 8, 1), (8, 8, 1), (None, None, 2)]
    assert exact_duplicates(spark.createDataFrame([], DOCS)).collect() == []
