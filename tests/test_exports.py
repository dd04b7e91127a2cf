"""The catalog export reader: what it accepts, and that anything else fails the whole job."""

from __future__ import annotations

import json

import pytest

from mezze.sources import exports

# Made-up restaurants for the test.
PLACES = [{"id": 1, "name": "Saffron Yard", "rating": 4.5, "unknown": [1]}, {"id": 2, "name": None, "cuisine": "Thai, \"new\""}]


def _write(folder: str, text: str) -> str:
    path = f"{folder}/catalog.json"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("text", [json.dumps(PLACES, indent=1) + "\n", "\n".join(map(json.dumps, PLACES)) + "\n\n"])
def test_array_and_lines_give_the_same_catalog(spark, workdir, text):
    rows = exports.ingest_catalog(spark, _write(workdir, text), f"{workdir}/table").orderBy("id").collect()
    assert [(r.id, r.name, r.cuisine, r.rating) for r in rows] == [(1, "Saffron Yard", None, 4.5), (2, None, 'Thai, "new"', None)]


@pytest.mark.parametrize(
    "text",
    [
        '[{"id": 1, "name": "A"}] and more',
        '[{"id": 1, "name": "A"}] [{"id": 2}]',
        '{"id": 1, "name": "A"} and more',
        '{"id": 1, "name": "A"} {"id": 2}',
        '[{"id": 1, "name": 7}]',
        '[{"id": 1, "name": {"en": "A"}}]',
        '[{"id": "one", "name": "A"}]',
        '[{"id": 1, "name": "A"}',
    ],
)
def test_anything_else_fails(spark, workdir, text):
    with pytest.raises(Exception):
        exports.ingest_catalog(spark, _write(workdir, text), f"{workdir}/table")
