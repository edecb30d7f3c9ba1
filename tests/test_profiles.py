"""Profiles over time and accounts of one person. Names are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from petstar.operators import profiles
from petstar.operators.components import connected_components
from petstar.operators.profiles import customer_matches, profile_history, sales_with_profiles

SCHEMA = "change_no long, customer_email string, changed_at timestamp, first_name string, last_name string, birth_date date, country string, postal_code string"
BORN = dt.date(1980, 2, 29)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(accounts: dict[str, tuple], most: int) -> set[tuple]:
    """Every account against every other."""
    names = {e: (f"{a.strip(' ')} {b.strip(' ')}".lower(), born) for e, (a, b, born) in accounts.items() if None not in (a, b, born)}
    group = {e: e for e in accounts}
    linked = [(x, y) for x in names for y in names if names[x][1] == names[y][1] and edits(names[x][0], names[y][0]) <= most]
    while any(group[x] != group[y] for x, y in linked):
        for x, y in linked:
            group[x] = group[y] = min(group[x], group[y])
    return {(e, group[e], list(group.values()).count(group[e])) for e in accounts}


@pytest.mark.parametrize("short, most", [(40, 2), (8, 2), (0, 1), (8, 0)])
def test_matches_equal_comparing_all_accounts(spark, monkeypatch, short, most):
    monkeypatch.setattr(profiles, "SHORT_NAME", short)
    draw = random.Random(8)
    firsts, lasts = ["Ann", "anne", " Änn", "Bo", "Roberta", "", None], ["Lee", "Leigh", "Lea ", "Øst", "Montgomery", "Montgomry", "", None]
    accounts = {}
    for i in range(150):
        last = draw.choice(lasts)
        if last and draw.random() < 0.5:
            at = draw.randrange(len(last))
            last = last[:at] + draw.choice(["", "x", "ø", "xy"]) + last[at + draw.randrange(2) :]
        accounts[f"{draw.choice('aBcø')}{i}@mail.example"] = (draw.choice(firsts), last, draw.choice([BORN, dt.date(1900, 1, 1), None]))
    at = dt.datetime(2023, 1, 1)
    rows = [(i, email, at, first, last, born, None, None) for i, (email, (first, last, born)) in enumerate(accounts.items())]
    rows += [(1000 + i, email, at - dt.timedelta(i), "Old", "Name", BORN, None, None) for i, (_, email, *_) in enumerate(rows[:20], 1)]
    found = customer_matches(spark.createDataFrame(rows, SCHEMA), most)
    assert {tuple(r) for r in found.collect()} == all_pairs(accounts, most)


def test_forms_of_names_are_joined_as_hashes_and_never_broadcast(spark):
    people = [("a", BORN, "ann lee"), ("b", BORN, "anne lee"), ("c", dt.date(1981, 1, 1), "ann lee"), ("d", BORN, "roberta lee")]
    found = profiles.similar_names(spark.createDataFrame(people, "person string, born date, name string"), 2)
    assert [tuple(r) for r in found.collect()] == [("a", "b")]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [form" in plan and "BroadcastHashJoin [form" not in plan


def test_no_accounts(spark):
    assert customer_matches(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    links = chain[::2] + [(b, a) for a, b in chain[1::2]] + [("s500", f"s{i}") for i in range(501, 800)] + [("x", "x"), ("y", None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {f"c{i:03}": "c000" for i in range(1, 201)} | {f"s{i}": "s500" for i in range(501, 800)}


def test_each_sale_takes_the_profile_of_its_day(spark):
    day = lambda n: dt.date(2023, 1, n)
    at = lambda n, hour: dt.datetime(2023, 1, n, hour, tzinfo=dt.timezone.utc)
    saves = [(1, "a", at(5, 1), "Ann"), (2, "a", at(5, 23), "Anne"), (4, "a", at(7, 0), "Anne"), (3, "a", at(9, 0), "Bo"), (5, "a", at(9, 0), None), (6, "a", at(10, 0), "Anne")]
    history = profile_history(spark.createDataFrame([(n, e, t, name, None, None, None, None) for n, e, t, name in saves], SCHEMA))
    runs = [(r.valid_from, r.valid_to, r.first_name) for r in history.sort("valid_from").collect()]
    assert runs == [(day(5), day(8), "Anne"), (day(9), day(9), None), (day(10), None, "Anne")]
    sales = [(i, email, sold) for i, (email, sold) in enumerate([("a", day(4)), ("a", day(5)), ("a", day(8)), ("a", day(8)), ("a", day(9)), ("a", day(31)), ("b", day(9)), (None, day(9)), ("a", None)])]
    found = sales_with_profiles(spark.createDataFrame(sales, "id int, customer_email string, sale_date date"), history)
    assert [r.valid_from for r in found.sort("id").collect()] == [None, day(5), day(5), day(5), day(9), day(10), None, None, None]
