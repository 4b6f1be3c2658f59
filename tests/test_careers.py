"""Candidates linked between elections, against a search over all earlier candidacies."""

import re
from collections import defaultdict

from seatwise.operators.careers import candidate_careers
from seatwise.plans import comparisons, seats
from seatwise.sources import tables


def test_names_are_linked_across_spellings(spark):
    """Made-up candidates: one changes party, one has a namesake, one place names two people, one moves away."""
    roster = [("e1", "A", 1, "Berg, Dr. Ina"), ("e1", "A", 2, "Olt, Max"), ("e1", "A", 3, "Ritt, Eva"),
              ("e1", "B", 1, "Olt, Max"), ("e1", "B", 2, "Zug, Jo"), ("e1", "B", 2, "Zug, Joe"),
              ("e3", "B", 7, "BERG, Ina"), ("e3", "B", 7, "Berg, Ina"), ("e3", "A", 1, "Olt, Max"),
              ("e3", "B", 2, "Zug, Jo"), ("x3", "A", 1, "Ritt, Eva"), ("e3", "A", 2, "Berg, Iná")]
    careers = candidate_careers(
        spark.createDataFrame(roster, "contest_id string, party string, list_position int, candidate string"),
        spark.createDataFrame([("e1", "A", 1, "none"), ("e3", "B", 7, "list")],
                              "contest_id string, party string, list_position int, person_first string"),
        spark.createDataFrame([("e1", "v1", 1), ("e3", "v3", 3), ("x3", "v3", 3)],
                              "contest_id string, election_id string, election_day int"),
        spark.createDataFrame([("e1", "d"), ("e3", "d"), ("x3", None)], "contest_id string, district_code string"))
    [row] = careers.collect()
    assert row.candidate in ("BERG, Ina", "Berg, Ina")
    assert tuple(row)[:3] + tuple(row)[4:] == ("e3", "B", 7, True, "e1", "A", 1, False)


def test_careers_equal_a_plain_search(spark, sf_dir):
    code = {r.contest_id: r.district_code for r in tables.read_table(spark, sf_dir, "contest_districts").collect()}
    contests = tables.contests(spark, sf_dir).collect()
    first = defaultdict(list)
    for c in contests:
        first[c.election_id].append(c.election_day)
    when = {c.contest_id: (min(first[c.election_id]), c.election_id) for c in contests}
    names = defaultdict(set)
    for r in tables.candidates(spark, sf_dir).collect():
        names[r.contest_id, r.party, r.list_position].add(re.sub(r",dr\.", ",", re.sub(r"\s+", "", r.candidate).lower()))
    stood = defaultdict(list)
    for place, spellings in names.items():
        if len(spellings) == 1 and code.get(place[0]) and place[0] in when:
            stood[code[place[0]], *spellings, when[place[0]]].append(place)
    single = {key: places[0] for key, places in stood.items() if len(places) == 1}
    won = {tuple(r)[:3] for r in seats.candidate_mandates(spark, sf_dir).where("person_first in ('person', 'list')")
           .select("contest_id", "party", "list_position").collect()}
    want = set()
    by_name = defaultdict(list)
    for (district, name, election), place in single.items():
        by_name[district, name].append((election, place))
    for held in by_name.values():
        held.sort()
        want |= {(*now, now in won, *old, old in won) for (_, old), (_, now) in zip(held, held[1:])}
    found = {tuple(r)[:3] + tuple(r)[4:] for r in comparisons.candidate_careers(spark, sf_dir).collect()}
    assert found == want and want
