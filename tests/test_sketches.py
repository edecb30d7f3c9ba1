"""Daily summaries against counting and sorting the sales themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np

from petstar.operators.sketches import daily_summaries, period_figures
from petstar.plans import queries as q

SCHEMA = "sale_date date, customer_id long, sale_total_price double"


def test_periods_are_within_their_errors(spark):
    rng = np.random.default_rng(6)
    days = [dt.date(2022, 11, 1) + dt.timedelta(int(i)) for i in rng.integers(0, 120, 60000)]
    # A third of all sales on one day, most of them by one customer, at one price.
    days[:20000], customers = [dt.date(2022, 12, 24)] * 20000, rng.integers(0, 20000, 60000)
    customers[:15000] = 7
    amounts = np.round(rng.lognormal(3, 1, 60000), 2)
    amounts[:10000] = 9.99
    rows = [(d, int(c), float(a) if i % 10 else None) for i, (d, c, a) in enumerate(zip(days, customers, amounts))]
    found = period_figures(daily_summaries(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == 4 + 2 + 1
    for r in found:
        inside = {"month": lambda d: (d.year, d.month) == (r.first_day.year, r.first_day.month), "year": lambda d: d.year == r.first_day.year, "all": lambda d: True}
        part = [row for row in rows if inside[r.period](row[0])]
        assert r.sales_count == len(part)
        exact = len({c for _, c, _ in part})
        assert abs(r.customers - exact) <= max(1, 0.05 * exact)
        held = np.array([a for _, _, a in part if a is not None])
        for share, amount in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            assert amount in held and (held < amount).mean() <= share + 0.01 and (held <= amount).mean() >= share - 0.01


def test_periods_without_amounts_or_sales(spark):
    day = dt.date(2023, 5, 6)
    found = period_figures(daily_summaries(spark.createDataFrame([(day, 1, None), (day, 1, None)], SCHEMA))).collect()
    first = {"month": dt.date(2023, 5, 1), "year": dt.date(2023, 1, 1), "all": day}
    assert {tuple(r) for r in found} == {(period, start, 2, 1, None, None) for period, start in first.items()}
    assert period_figures(daily_summaries(spark.createDataFrame([], SCHEMA))).count() == 0


def test_summaries_of_the_sales(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r.period, r.first_day.year, r.first_day.month): r.sales_count for r in q.sales_sketches(spark, folder).collect()}
    months = {("month", r.year_number, r.month_number): r.orders_count for r in q.report_time_sales(spark, folder).collect()}
    assert {key: n for key, n in found.items() if key[0] == "month"} == months
    assert [n for key, n in found.items() if key[0] == "all"] == [sum(months.values())]
