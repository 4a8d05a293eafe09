"""Nearest master names against a comparison of every pair. All names are made up for the tests."""

from __future__ import annotations

import random

import pytest

from shelfwise.plans import suggestions
from shelfwise.sources.tables import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(name: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in name.strip(" "))


def expected(names: list[tuple], masters: dict) -> list[tuple]:
    out = []
    for kind, name, rows in names:
        scored = [(distance(plain(name), plain(m)), m, i) for (k, m), i in masters.items() if k == kind]
        least = min((d for d, _, _ in scored), default=None)
        out += [(kind, name, m, i, d, rows) for d, m, i in scored if d == least]
    return sorted(out)


@pytest.mark.parametrize("compared", [300, 2_000_000])
def test_edited_names(spark, monkeypatch, compared):
    monkeypatch.setattr(suggestions, "COMPARED", compared)
    rng = random.Random(8)
    letters = "abÉc d"
    masters = {("items" if i % 2 else "vendors", "".join(rng.choices(letters, k=rng.choice([0, 1, 3, 6, 12, 25])))): str(i) for i in range(150)}
    masters |= {("items", " ACME Tab"): "x", ("items", "acme tab"): "y"}
    names = [("items", "Acme Tap ", 3), ("vendors", "", 1), ("vendors", "nothing like any of the others", 2), ("contacts", "no master", 1), ("taxes", "7", 1)]
    for (kind, name), _ in list(masters.items())[:60]:
        edited = list(name)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randint(0, len(edited)) :][:1] = []
            edited.insert(rng.randint(0, len(edited)), rng.choice(letters))
        names.append((kind, "".join(edited) + "z", 1))
    names = sorted(set(names))
    unmapped = spark.createDataFrame(names, "kind string, name string, rows long")
    table = spark.createDataFrame([(k, i, v, m) for i, ((k, m), v) in enumerate(masters.items())], "master_kind string, row_pos long, id string, name string")
    found = sorted(map(tuple, suggestions.suggestions_from(unmapped, table).collect()))
    assert found == expected([n for n in names if n[0] != "taxes"], masters)
