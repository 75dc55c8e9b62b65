"""Tests for persona assignment, using synthetic segments that match each rule."""

from cohortloom.operators.personas import assign_personas
from tests.compare import assert_rows

# (cluster, customer count, recency, frequency, monetary, review score, expected persona)
SEGMENTS = [
    (0, 60, 100, 1, 100.0, 5.0, "Early-Churners"),
    (1, 3, 100, 4, 500.0, 4.0, "Premium Loyalists"),
    (2, 3, 100, 4, 500.0, 3.9, "Unassigned"),
    (3, 3, 700, 1, 900.0, 5.0, "High-Value Buyers"),
    (4, 3, 700, 2, 20.0, 5.0, "At-Risk Customers"),
    (5, 3, 100, 2, 20.0, 5.0, "Bargain Hunters"),
    (-1, 2, 100, 9, 999.0, 5.0, "Unassigned"),
]


def test_first_matching_rule_determines_persona(spark):
    customers_df = spark.createDataFrame(
        [
            (cluster, *features)
            for cluster, size, *features, _ in SEGMENTS
            for _ in range(size)
        ],
        "cluster long, recency long, frequency long, monetary double, review_score double",
    )
    personas_df = assign_personas(customers_df).select(
        "cluster", "nb_customers", "persona"
    )
    assert_rows(
        personas_df,
        [(cluster, size, persona) for cluster, size, *_, persona in SEGMENTS],
    )
