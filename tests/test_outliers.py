"""Days with unusual revenue: what a day costs, and odd sales."""

from __future__ import annotations

import datetime as dt

from petstar.operators.outliers import USUAL_DAYS, revenue_outliers

SALES = "store_id bigint, date_id int, sale_total_price double"


def _function_bodies(plan: str) -> list[str]:
    """The text of each function that the plan applies to the values of an array."""
    bodies = []
    for rest in plan.split("lambdafunction(")[1:]:
        depth, end = 1, 0
        while depth:
            depth += {"(": 1, ")": -1}.get(rest[end], 0)
            end += 1
        bodies.append(rest[:end])
    return bodies


def test_values_are_not_sorted_again_for_each_value(spark):
    outliers = revenue_outliers(spark.createDataFrame([], SALES))
    bodies = _function_bodies(outliers._jdf.queryExecution().optimizedPlan().toString())
    assert bodies and not any("sort" in body for body in bodies)


def test_odd_sales(spark):
    """No price is no revenue, a repeated sale counts twice, and sales without a store
    are a store of their own."""
    first = dt.date(2023, 1, 20)
    rows = []
    for store in (1, None):
        for day in range(USUAL_DAYS + 1):
            date_id = int((first + dt.timedelta(day)).strftime("%Y%m%d"))
            price = 50.25 if day == USUAL_DAYS else None if day == 3 else 10.0 + day % 2
            rows += [(store, date_id, price)] * (2 if day == USUAL_DAYS else 1)
    rows += [(2, 20230120, 1.0), (2, 20230301, 900.0)]  # nothing between, so no spread
    found = revenue_outliers(spark.createDataFrame(rows, SALES)).collect()
    last = first + dt.timedelta(USUAL_DAYS)
    # 14 days of 10, 13 of 11 and one of 0, which are 0, 1 and 10 away from the median 10.
    expected = {(store, last, 100.5, 10.0, 0.5) for store in (1, None)}
    assert {tuple(row) for row in found} == expected and len(found) == 2
