"""Names within reach of each other are all found, as a comparison of all pairs does."""

from __future__ import annotations

import random

from metroflow.operators.spelling import similar_names, station_spelling_matches
from metroflow.sources import tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def within_reach(typed: set[str], known: set[str]) -> set[tuple[str, str, int]]:
    pairs = {(t, k, edit_distance(t, k)) for t in typed for k in known}
    return {(t, k, d) for t, k, d in pairs if d <= min(2, len(k) // 3)}


def test_every_pair_in_reach_is_found(spark):
    """Invented names over few letters, so that many are close, with characters outside the basic plane."""
    rng = random.Random(5)
    name = lambda longest: "".join(rng.choice("가나역a𝒜") for _ in range(rng.randint(1, longest)))
    known = {name(12) for _ in range(150)} | {name(3) for _ in range(40)}
    typed = {name(12) for _ in range(150)} | set(list(known)[:30])
    for k in list(known)[:100]:
        at = rng.randrange(len(k) + 1)
        typed |= {k[:at] + "x" + k[at:], k[:at] + k[at + 1:] or "x", "xy" + k, k + "xy", k[2:] or "x"}
    got = similar_names(spark.createDataFrame([(t,) for t in typed], "typed_form string"), spark.createDataFrame([(k,) for k in known], "known_form string"))
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == within_reach(typed, known)


def test_matches_on_stored_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        mentions, fact = tables.station_mentions(spark, str(data_root / folder)), tables.fact(spark, str(data_root / folder))
        form = lambda text: "".join((text or "").lower().split())
        typed = [form(x["typed_name"]) for x in mentions.collect()]
        stations = set()
        for x in fact.select("station_id", "station_name").distinct().collect():
            code = x["station_id"]
            if code and form(x["station_name"]):
                stations.add((code[1:] if len(code) == 4 and code[0] == "0" and code[1] != "0" else code, form(x["station_name"])))
        want = {}
        for t, k, d in within_reach({t for t in typed if t}, {name for _, name in stations}):
            for code, name in stations:
                if name == k:
                    want[t, code] = min(d, want.get((t, code), 9))
        got = {(x["typed_form"], x["station_id"]): (x["distance"], x["mentions"]) for x in station_spelling_matches(mentions, fact).collect()}
        assert got == {pair: (d, typed.count(pair[0])) for pair, d in want.items()} and got
