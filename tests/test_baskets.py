"""Tests for product graph jobs on large baskets of unknown, synthetic product IDs."""

import pytest

from tests.support import assert_matches_sql, order, write_shop
from tillmart.graphs import expected_sql, jobs


def write_shop_with_rare_products(folder, num_rare_products):
    baskets = {
        "reseller": [
            "p1",
            "p2",
            "p3",
            *(f"typo {i}" for i in range(num_rare_products)),
        ],
        "reseller's twin": [f"typo {i}" for i in range(num_rare_products)],
        "wholesaler": ["p1", "p2", *(f"slip {i}" for i in range(35))],
        "stranger": [f"foreign {i}" for i in range(33)],
        "regular": ["p1", "p2", "p4"],
        "passer-by": ["p5"],
    }
    orders = [
        order(customer=customer_id, product=product_id)
        for customer_id, basket in baskets.items()
        for product_id in basket
    ]
    return write_shop(folder, raw_orders=orders)


def test_large_basket_pagerank_matches_pairwise_sql(spark, tmp_path):
    data_dir = write_shop_with_rare_products(tmp_path, 50)
    assert_matches_sql(
        jobs.product_centrality(spark, data_dir),
        expected_sql.PRODUCT_PAGERANK,
        data_dir,
    )


def test_results_are_exact_for_basket_with_five_billion_pairs(spark, tmp_path):
    data_dir = write_shop_with_rare_products(tmp_path, 100_000)
    assert [pair[:3] for pair in jobs.product_pairs(spark, data_dir).collect()] == [
        ("p1", "p2", 3)
    ]
    centrality_pdf = (
        jobs.product_centrality(spark, data_dir, iterations=2)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
    )
    assert list(centrality_pdf.neighbours[["typo 7", "p1", "p5"]]) == [
        100_002,
        100_038,
        0,
    ]
    assert centrality_pdf.score.sum() == pytest.approx(1)
