"""The gallery studies on a small hand-made table with known answers.

The eleven records are made up for the test.  They hold NULLs in every
column, ties at the cut, a city name shared by two countries, decade edges
and a row without a year.  Expected rows are worked out by hand and checked
in order, so these tests pin down tie-breaking and row order.
"""

from __future__ import annotations

import pytest

from incidentlens.plans import studies
from incidentlens.schema import CANONICAL_TYPES
from tests.conftest import rows

SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CANONICAL_TYPES.items())

# incident_id, year, country, city, group_name, weapon_type, target_type, killed, wounded
GOLDEN = [
    (1, 1970, "Spain", "Madrid", "G1", "Explosives", "Police", 1, 2),
    (2, 1979, "Spain", "Madrid", "G1", "Firearms", "Police", 0, None),
    (3, 1980, "Spain", "Córdoba", "G2", "Explosives", "Business", None, 3),
    (4, 1980, "Argentina", "Córdoba", "G2", "Explosives", "Business", 2, 0),
    (5, 1989, "Argentina", "Unknown", "Unknown", "Firearms", "Police", 4, 1),
    (6, 1999, "Peru", "Lima", "Unknown", "Incendiary", "Utilities", None, None),
    (7, 2000, "Peru", None, "Unknown", "Firearms", None, 1, 1),
    (8, 2016, "Chile", "Santiago", "G3", None, "Business", 0, 0),
    (9, 2016, "Spain", "Madrid", None, "Explosives", "Police", 3, 4),
    (10, None, "Chile", "Santiago", "G3", None, "Utilities", 5, 0),
    (11, 2016, None, None, "G2", "Firearms", "Police", 1, 0),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


CASES = [
    ("attacks_per_year", {}, [(1970, 1), (1979, 1), (1980, 2), (1989, 1), (1999, 1),
                              (2000, 1), (2016, 3)]),
    ("most_attacked_countries", {"k": 2}, [("Spain", 4), ("Argentina", 2)]),
    ("least_attacked_countries", {"k": 2}, [("Argentina", 2), ("Chile", 2)]),
    ("most_attacked_cities", {"k": 2}, [("Madrid", 3), ("Córdoba", 2)]),
    ("least_attacked_cities", {"k": 2}, [("Lima", 1), ("Unknown", 1)]),
    ("attacks_in_country", {"country": "Spain"}, [(1970, 1), (1979, 1), (1980, 1), (2016, 1)]),
    ("attacks_in_city", {"city": "Madrid"}, [(1970, 1), (1979, 1), (2016, 1)]),
    ("top_countries_per_decade", {"k": 2},
     [(1970, "Spain", 2, 1), (1980, "Argentina", 2, 1), (1980, "Spain", 1, 2),
      (1990, "Peru", 1, 1), (2000, "Peru", 1, 1), (2010, "Chile", 1, 1), (2010, "Spain", 1, 2)]),
    ("top_cities_per_decade", {"k": 2},
     [(1970, "Madrid", 2, 1), (1980, "Córdoba", 2, 1), (1980, "Unknown", 1, 2),
      (1990, "Lima", 1, 1), (2010, "Madrid", 1, 1), (2010, "Santiago", 1, 2)]),
    ("common_weapon_types", {}, [("Explosives", 4), ("Firearms", 4), ("Incendiary", 1)]),
    ("most_aggressive_groups", {"k": 2}, [("G2", 3), ("Unknown", 3)]),
    ("top_groups_in_country", {"country": "Spain", "k": 2}, [("G1", 2), ("G2", 1)]),
    ("top_groups_in_city", {"city": "Madrid", "k": 2}, [("G1", 2)]),
    ("victims_per_year", {}, [(1970, 1, 2, 3), (1979, 0, 0, 0), (1980, 2, 3, 5),
                              (1989, 4, 1, 5), (1999, 0, 0, 0), (2000, 1, 1, 2),
                              (2016, 4, 4, 8)]),
    ("victims_total", {}, [(17, 11, 28)]),
    ("top_weapon_per_group", {}, [("G1", "Explosives", 1), ("G2", "Explosives", 2),
                                  ("Unknown", "Firearms", 2)]),
    ("common_target_types", {}, [("Police", 5), ("Business", 3), ("Utilities", 2)]),
    ("victims_by_country", {"k": 2}, [("Spain", 4, 9, 13), ("Argentina", 6, 1, 7)]),
]


@pytest.mark.parametrize("name, params, expected", CASES, ids=[c[0] for c in CASES])
def test_golden_rows_in_order(golden, name, params, expected):
    assert rows(studies.run_study(golden, name, **params)) == expected


@pytest.mark.parametrize("name, params, expected", CASES, ids=[c[0] for c in CASES])
def test_empty_input(empty, name, params, expected):
    result = rows(studies.run_study(empty, name, **params))
    assert result == ([(0, 0, 0)] if name == "victims_total" else [])


def test_unmatched_place_gives_empty_result_with_columns(golden):
    result = studies.attacks_in_country(golden, "Atlantis")
    assert result.columns == ["year", "attacks"]
    assert rows(result) == []


def test_place_match_is_exact(golden):
    assert rows(studies.attacks_in_city(golden, "madrid")) == []
    assert rows(studies.attacks_in_city(golden, " Madrid")) == []


def test_unknown_study_lists_valid_names(golden):
    with pytest.raises(studies.UnknownStudyError) as err:
        studies.run_study(golden, "no_such_study")
    for name in studies.STUDIES:
        assert name in str(err.value)


@pytest.mark.parametrize("k", [0, -1, 2.5])
def test_k_must_be_positive_integer(golden, k):
    with pytest.raises(ValueError):
        studies.most_attacked_countries(golden, k)
