"""Spend totals of amounts that a BIGINT can't hold."""

from recordloom.operators.spend import LARGEST, net_spend_a, spend_b
from recordloom.plans.consolidation import combined_totals


def test_oversized_lines_do_not_stop_the_totals(spark):
    # Made-up prices and quantities at the limits of BIGINT.
    lines = [(1, 9 * 10**18, 1), (2, 9 * 10**18, 2), (2, 5, 1), (3, 9 * 10**18, -2), (4, 6 * 10**18, 1), (4, 6 * 10**18, 1),
             (5, -(2**62), 2), (6, 7, 3), (6, None, 2), (7, None, None)]
    b = spark.createDataFrame(lines, "custid long, price long, quantity long")
    assert {r.custid: r.sum_b for r in spend_b(b).collect()} == {
        1: 9 * 10**18, 2: LARGEST, 3: -LARGEST, 4: LARGEST, 5: -LARGEST, 6: 21, 7: 0}

    a = spark.createDataFrame(
        [(1, "PUR", 9 * 10**18, -1), (1, "RET", 9 * 10**18, 1), (2, "PUR", 10, 3), (2, "RET", 10, 1)],
        "custid long, transtype string, price long, quantity long")
    assert {r.custid: r.net for r in net_spend_a(a).collect()} == {1: -LARGEST, 2: 20}


def test_two_large_totals_add_up_to_the_largest(spark):
    identity = "fname string, lname string, street_address string, district string, voivodship string, postcode string"
    linked = spark.createDataFrame(
        [(1, 2, *"abcdef", "1", LARGEST, 5), (3, None, *"abcdef", "1", 7, None)],
        f"a_custid long, b_custid long, {identity}, preferred string, sum_a long, sum_b long")
    assert {r.a_custid: r.purchases for r in combined_totals(linked).collect()} == {1: LARGEST, 3: 7}
