"""Made-up groups, some of which appear under a second name."""

from __future__ import annotations

import random

from incidentlens.plans.aliases import group_alias_candidates
from tests.conftest import rows

SCHEMA = "eventid long, gname string, iyear int, country long"
KINDS = ("Front", "Army", "Council", "Red Guard", "Free Cells")


def _place(rng):
    return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4)).capitalize()


def test_second_names_are_found_and_others_left_alone(spark):
    rng, data, expected = random.Random(3), [], set()

    def attack(name, n, year, country):
        data.extend((len(data) + i, name, year + i % 4, country) for i in range(n))

    for i in range(300):
        place, kind = _place(rng), rng.choice(KINDS)
        name, year, country = f"{kind} of {place}", rng.randrange(1970, 2010), rng.randrange(40)
        attack(name, 5, year, country)
        if i % 5 == 0:
            at = rng.randrange(len(place))
            other = rng.choice((f"  {name.upper()}", f"{place} {kind} of", f"{kind} of "
                                f"{place[:at]}x{place[at + 1:]}"))
            attack(other, 2, year + 1, country)
            expected.add((name, other))
    attack("Unknown", 50, 1990, 1)
    attack(None, 50, 1990, 1)
    attack(" ", 3, 1990, 1)
    found = rows(group_alias_candidates(spark.createDataFrame(data, SCHEMA)))
    assert len({(a, b) for a, b, *_ in found} & expected) >= 0.95 * len(expected)
    assert len(found) <= 1.05 * len(expected)
    assert {r[3:] for r in found if r[:2] in expected} == {(5, 2)}
    assert rows(group_alias_candidates(spark.createDataFrame([], SCHEMA))) == []
