"""Plain-Python parsed rows of a landing folder, cached per folder."""

from functools import lru_cache

import pyarrow.parquet as pq

import brute


@lru_cache(maxsize=None)
def parsed(root):
    def rows(t):
        return pq.read_table(f"{root}/{t}.parquet").to_pylist()

    a_c, _, _ = brute.parse_lines(rows("a_customer_lines"), "a_cust")
    a_t, _, _ = brute.parse_lines(rows("a_transaction_lines"), "a_trans")
    b_c, _, _ = brute.parse_lines(rows("b_customer_lines"), "b_cust")
    b_t, _, _ = brute.parse_lines(rows("b_transaction_lines"), "b_trans")
    c, _ = brute.parse_c(rows("c_info_files"))
    return a_c, a_t, b_c, b_t, c
