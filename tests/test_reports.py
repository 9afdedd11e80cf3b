"""Test every report on a small dataset. Expected rows are computed by hand, not derived from SQL."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.support import customer, order, product, collect_sorted_rows, write_shop
from tillmart.concurrency import map_concurrently
from tillmart.reports import jobs

JAN_5 = date(2024, 1, 5)
JAN_10 = date(2024, 1, 10)
FEB_1 = date(2024, 2, 1)
APR_2 = date(2024, 4, 2)
ORDERS = [
    order("o1", "ann", "pen", 2, 5.0, JAN_5),
    order("o2", "bob", "pen", 4, 5.0, JAN_10),
    order("o3", "ann", "pen", 10, 6.0, FEB_1),
    order(None, "bob", "ink", 1, 10.0, APR_2),
    order("o5", "ann", "pen", 3, 5.0, FEB_1, "cancelled"),
    order("o6", "bob", "ink", 1, None, None, "pending"),
    order("o7", "gone", "pen", 1, 7.0, APR_2, "Completed"),
]
CUSTOMERS = [customer("ann", "North"), customer("bob", "South"), customer("cat", None)]
PRODUCTS = [product("pen", "Pen", 5.5, "Desk"), product("ink", "Ink", 9.0, "Desk")]
ANN = ("ann", None, "North")
BOB = ("bob", None, "South")
PEN = ("pen", "Pen", "Desk")
INK = ("ink", "Ink", "Desk")

# Expected cube rows by region and month. There is only one category, so rolling it up gives the same totals.
CUBE = [
    (0, "North", "2024-01", 1, 1, 2, 10.0),
    (0, "North", "2024-02", 1, 1, 10, 60.0),
    (0, "South", "2024-01", 1, 1, 4, 20.0),
    (0, "South", "2024-04", 0, 1, 1, 10.0),
    (1, "North", None, 2, 1, 12, 70.0),
    (1, "South", None, 1, 1, 5, 30.0),
    (4, None, "2024-01", 2, 2, 6, 30.0),
    (4, None, "2024-02", 1, 1, 10, 60.0),
    (4, None, "2024-04", 0, 1, 1, 10.0),
    (5, None, None, 3, 2, 17, 100.0),
]
EXPECTED = {
    jobs.sales_totals: [(3, 2, 17, 100.0, 25.0, JAN_5, APR_2)],
    jobs.status_breakdown: [
        ("Completed", 1, 1, 1, 7.0, 1 / 7),
        ("cancelled", 1, 1, 3, 15.0, 1 / 7),
        ("completed", 4, 3, 17, 100.0, 4 / 7),
        ("pending", 1, 1, 1, None, 1 / 7),
    ],
    jobs.customer_summary: [
        (*ANN, 3, 2, 70.0, FEB_1),
        (*BOB, 2, 1, 30.0, APR_2),
        ("cat", None, None, 0, 0, 0.0, None),
    ],
    jobs.order_detail: [
        (None, APR_2, "completed", *BOB, *INK, 1, 10.0, 9.0, 10.0),
        ("o1", JAN_5, "completed", *ANN, *PEN, 2, 5.0, 5.5, 10.0),
        ("o2", JAN_10, "completed", *BOB, *PEN, 4, 5.0, 5.5, 20.0),
        ("o3", FEB_1, "completed", *ANN, *PEN, 10, 6.0, 5.5, 60.0),
        ("o5", FEB_1, "cancelled", *ANN, *PEN, 3, 5.0, 5.5, 15.0),
        ("o6", None, "pending", *BOB, *INK, 1, None, 9.0, None),
    ],
    jobs.top_products: [(1, *PEN, 16, 90.0), (2, *INK, 1, 10.0)],
    jobs.revenue_mom: [
        ("2024-01", 2, 30.0, None, None, None),
        ("2024-02", 1, 60.0, 30.0, 30.0, 1.0),
        ("2024-04", 0, 10.0, None, None, None),
    ],
    jobs.region_share: [
        ("North", 2, 70.0, 0.7, 2 / 3, 1),
        ("South", 1, 30.0, 0.3, 1 / 3, 2),
    ],
    jobs.revenue_cube: sorted(
        [(level, region, "Desk", *rest) for level, region, *rest in CUBE]
        + [(level + 2, region, None, *rest) for level, region, *rest in CUBE],
        key=lambda row: row[0],
    ),
    jobs.top_products_per_region: [
        ("North", "2024-01", 1, "pen", 2, 10.0),
        ("North", "2024-02", 1, "pen", 10, 60.0),
        ("South", "2024-01", 1, "pen", 4, 20.0),
        ("South", "2024-04", 1, "ink", 1, 10.0),
    ],
    jobs.region_ytd_yoy: [
        ("North", "2024-01", 10.0, 10.0, None, None),
        ("North", "2024-02", 60.0, 70.0, None, None),
        ("South", "2024-01", 20.0, 20.0, None, None),
        ("South", "2024-04", 10.0, 30.0, None, None),
    ],
    jobs.daily_revenue_rolling: [
        ("ink", APR_2, 1, 10.0, 10.0, 10.0),
        ("pen", JAN_5, 1, 10.0, 10.0, 10.0),
        ("pen", JAN_10, 1, 20.0, 30.0, 30.0),
        ("pen", FEB_1, 1, 60.0, 60.0, 90.0),
    ],
    jobs.revenue_change_drivers: [
        ("2024-02", 1, "North", "Desk", 60.0, 10.0, 50.0),
        ("2024-02", 2, "South", "Desk", 0.0, 20.0, -20.0),
    ],
    jobs.price_volume_bridge: [("pen", "2024-02", 10, 6, 60.0, 30.0, 20.0, 10.0)],
    jobs.cancellation_rates: [
        ("North", "Desk", 3, 1, 1 / 3, 15.0),
        ("South", "Desk", 2, 0, 0.0, 0.0),
    ],
    jobs.pending_backlog_aging: [("South", "undated", 1, 1, 0.0, None)],
    jobs.order_value_percentiles: [
        ("North", 2, 22.5, 35, 47.5, 55, 59.5),
        ("South", 2, 12.5, 15, 17.5, 19, 19.9),
    ],
    jobs.customer_pareto: [("ann", 70.0, 1, 0.7, "A"), ("bob", 30.0, 2, 1.0, "A")],
    jobs.customer_rfm: [("ann", 516, 2, 70.0, 1, 1, 3), ("bob", 455, 2, 30.0, 3, 1, 1)],
    jobs.customer_running_spend: [
        ("ann", 1, "o1", JAN_5, 10.0, 10.0),
        ("ann", 2, "o3", FEB_1, 60.0, 70.0),
        ("bob", 1, "o2", JAN_10, 20.0, 20.0),
        ("bob", 2, None, APR_2, 10.0, 30.0),
    ],
    jobs.signup_cohort_retention: [
        ("2023-01", 12, 3, 2, 2 / 3, 30.0),
        ("2023-01", 13, 3, 1, 1 / 3, 60.0),
        ("2023-01", 15, 3, 1, 1 / 3, 10.0),
    ],
    jobs.new_vs_returning: [
        ("2024-01", "new", 2, 2, 30.0),
        ("2024-02", "retained", 1, 1, 60.0),
        ("2024-04", "won_back", 1, 1, 10.0),
    ],
    jobs.repurchase_gaps: [
        ("ann", 2, 27.0, 27, 516, True),
        ("bob", 2, 83.0, 83, 455, True),
    ],
    jobs.signup_conversion: [("2023-01", 3, 2, 0, 2 / 3, (369 + 374) / 2)],
    jobs.second_purchase_curve: [
        ("2024-01", 27, 2, 1, 0, 0.5),
        ("2024-01", 83, 1, 1, 0, 1.0),
    ],
    jobs.product_price_history: [
        ("ink", 10.0, None, APR_2, APR_2, 1, 1),
        ("pen", 5.0, None, JAN_5, JAN_10, 2, 2),
        ("pen", 6.0, 5.0, FEB_1, FEB_1, 1, 1),
    ],
    # Four weeks with one order each. Weekly units sold are 0, 0, 0, 1 for ink and 2, 4, 10, 0 for pen.
    jobs.product_demand_classes: [
        ("ink", 10.0, "B", 1, 1, approx(3**0.5), "erratic"),
        ("pen", 90.0, "A", 16, 3, approx(14**0.5 / 4), "variable"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("shop")
    input_dir = write_shop(
        tmp_dir, raw_orders=ORDERS, raw_customers=CUSTOMERS, raw_products=PRODUCTS
    )
    return dict(
        zip(
            EXPECTED,
            map_concurrently(
                spark,
                lambda job: collect_sorted_rows(job(spark, input_dir)),
                EXPECTED,
                threads=4,
            ),
        )
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(results, job):
    assert results[job] == EXPECTED[job]


def day(offset):
    """Return the date `offset` days after Monday, 2 March 2026."""
    return date(2026, 3, 2) + timedelta(days=offset)


def test_revenue_anomalies_use_same_weekday_baseline(spark, tmp_path):
    monday_orders = [
        order(price=price, day=day(7 * week))
        for week, price in enumerate([10.0] * 8 + [21.0, 20.0, 4.0])
    ]
    input_dir = write_shop(
        tmp_path, raw_orders=monday_orders, raw_customers=[customer()]
    )
    assert collect_sorted_rows(
        jobs.daily_revenue_anomalies(spark, input_dir, day(56), day(77))
    ) == [
        ("North", day(56), 21.0, 10.0, "high"),
        ("North", day(70), 4.0, 10.0, "low"),
        ("North", day(77), 0.0, 10.0, "low"),
    ]


def test_rolling_active_buyers_covers_every_day_of_any_date_range(spark, tmp_path):
    purchases = [("a", 0), ("b", 0), ("a", 1), ("b", 40)]
    input_dir = write_shop(
        tmp_path,
        raw_orders=[
            order(customer=customer_id, day=day(offset))
            for customer_id, offset in purchases
        ],
    )
    counts = [
        (2, 2, 2),
        (1, 2, 2),
        *[(0, 2, 2)] * 5,
        (0, 1, 2),
        *[(0, 0, 2)] * 20,
        (0, 0, 1),
        *[(0, 0, 0)] * 11,
    ]
    expected = [
        (day(offset), *buyer_counts)
        for offset, buyer_counts in enumerate([*counts, (1, 1, 1)])
    ]
    assert collect_sorted_rows(jobs.rolling_active_buyers(spark, input_dir)) == expected
    assert (
        collect_sorted_rows(
            jobs.rolling_active_buyers(spark, input_dir, day(27), day(30))
        )
        == expected[27:31]
    )


def test_detects_sales_gap_starting_before_reporting_period(spark, tmp_path):
    daily_orders = [order(product="daily", day=day(offset)) for offset in range(70)]
    sparse_orders = [
        order(product="scarce", day=day(offset))
        for offset in (0, 61)
        for _ in range(35)
    ]
    input_dir = write_shop(tmp_path, raw_orders=daily_orders + sparse_orders)
    expected_gap = ("scarce", day(0), day(61), 60, 30.0)
    assert collect_sorted_rows(jobs.product_sales_gaps(spark, input_dir)) == [
        expected_gap
    ]
    assert collect_sorted_rows(
        jobs.product_sales_gaps(spark, input_dir, first_day=day(1))
    ) == [expected_gap]
    assert (
        collect_sorted_rows(
            jobs.product_sales_gaps(spark, input_dir, first_day=day(61))
        )
        == []
    )


def test_outlier_date_counts_in_totals_without_changing_demand_class(spark, tmp_path):
    orders = [
        *(order(day=day(offset)) for offset in range(28)),
        order(day=date(1970, 1, 1)),
    ]
    [row] = jobs.product_demand_classes(
        spark, write_shop(tmp_path, raw_orders=orders)
    ).collect()
    assert (row.units_sold, row.selling_weeks, row.demand) == (29, 5, "steady")


def test_stockout_lost_revenue_is_estimated_from_prior_in_stock_days(spark, tmp_path):
    stock_levels = [
        (0, 0),
        (1, 9),
        (2, 9),
        (3, 9),
        (4, 9),
        (4, -1),
        (6, 0),
        (7, None),
        (8, 3),
        (9, 0),
    ]
    stock = [
        (snapshot_id, 1, day(offset), on_hand)
        for snapshot_id, (offset, on_hand) in enumerate(stock_levels)
    ]
    sales = [(1, 100.0), (2, 8.0), (2, -3.0), (4, 50.0), (8, 2.0)]
    orders = [(None, 1, 1, price, day(offset), "completed") for offset, price in sales]
    input_dir = write_shop(tmp_path, depot_stock=stock, depot_orders=orders)
    assert collect_sorted_rows(
        jobs.stockout_lost_revenue(spark, input_dir, usual_days=2)
    ) == [
        (1, day(0), 1, day(1), None, None),
        (1, day(4), 2, day(8), 4.0, 8.0),
        (1, day(9), 1, None, 1.0, 1.0),
    ]
