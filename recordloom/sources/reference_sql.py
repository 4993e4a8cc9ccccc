"""DuckDB SQL that reads the fixed-width landings (A and C) by the same rules as Spark.

It is a second, independent statement of the reading rules, used to check the Spark
jobs on small inputs.  The code-page table is generated from Python's codecs and the
white space set from ``str.isspace``, so nothing is listed by hand.
"""

from __future__ import annotations

from recordloom.functions.text import WHITESPACE
from recordloom.layouts import A_CUSTOMERS, A_TRANSACTIONS, C_INFO, Layout
from recordloom.sources.codepages import characters


def _char_list(codepage: str) -> str:
    return "[" + ", ".join(f"chr({ord(c)})" for c in characters(codepage)) + "]"


def _ws_literal() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _fixed_width_cte(name: str, table: str, layout: Layout) -> str:
    """CTEs ending in ``<name>`` with the valid typed records of a fixed-width source.

    Line sources drop one trailing CR and skip blank lines; record sources are cut into
    fixed-length pieces and drop partial ones.
    """
    ws = _ws_literal()
    size = layout.record_length
    cut = {f.name: f"trim(substr(t, {f.start + 1}, {f.width}), {ws})" for f in layout.fields}
    ints = [f.name for f in layout.fields if f.kind == "int"]
    ok_ints = " AND ".join(f"(r_{n} = '' OR regexp_full_match(r_{n}, '[+-]?[0-9]+'))" for n in ints)
    cols = {}
    for f in layout.fields:
        if f.kind == "int":
            cols[f.name] = f"CASE WHEN r_{f.name} = '' THEN NULL ELSE CAST(r_{f.name} AS BIGINT) END"
        else:
            value = f"upper(r_{f.name})"
            if f.name == "postcode":
                value = f"CASE WHEN regexp_full_match({value}, '[0-9]{{1,4}}') THEN lpad({value}, 5, '0') ELSE {value} END"
            cols[f.name] = value
    decode = (f"array_to_string(list_transform(range(0, length(p) // 2), lambda i: "
              f"{_char_list(layout.codepage)}[('0x' || substr(p, 2 * i + 1, 2))::INTEGER + 1]), '')")
    if size:
        key, where = '"offset"', f"n = {size}"
        source = f"""{name}_files AS MATERIALIZED (
  SELECT file, min(arrived_at) AS arrived_at, hex(any_value(content)) AS h FROM {table} GROUP BY file
),
{name}_pieces AS (
  SELECT file, arrived_at, o AS "offset", substr(h, 2 * o + 1, {2 * size}) AS p
  FROM (SELECT file, arrived_at, h, unnest(range(0, length(h) // 2, {size})) AS o FROM {name}_files)
),"""
        pieces = f"{name}_pieces"
    else:
        key, where = "line_no", "trim(t, " + ws + ") <> ''"
        source = f"""{name}_lines AS MATERIALIZED (
  SELECT file, line_no, min(arrived_at) AS arrived_at, hex(any_value(record)) AS h FROM {table} GROUP BY file, line_no
),
{name}_stripped AS (
  SELECT file, line_no, arrived_at,
    CASE WHEN right(h, 2) = '0D' THEN left(h, length(h) - 2) ELSE h END AS p
  FROM {name}_lines
),"""
        pieces = f"{name}_stripped"
    return f"""
{source}
{name}_text AS (
  SELECT file, {key}, arrived_at, length(p) // 2 AS n, {decode} AS t FROM {pieces}
),
{name}_cut AS (
  SELECT file, {key}, arrived_at, n, t, {", ".join(f"{v} AS r_{k}" for k, v in cut.items())}
  FROM {name}_text
),
{name} AS (
  SELECT file, {key}, arrived_at, {", ".join(f"{cols[n]} AS {n}" for n in layout.names)}
  FROM {name}_cut
  WHERE {where} AND r_{layout.id_field} <> '' AND {ok_ints}
)"""


def _valid_c_info_cte() -> str:
    return _fixed_width_cte("c_valid", "c_info_files", C_INFO)


IDENTITY_SQL = "fname, lname, street_address, district, voivodship, postcode"

# Valid C records (the typed C table).
VALID_C_INFO_SQL = f"WITH {_valid_c_info_cte()}\nSELECT * FROM c_valid"

_EARNERS = f"""WITH {_valid_c_info_cte()},
earners AS (SELECT * FROM c_valid WHERE est_income > 40000),
vips AS (
  SELECT DISTINCT id FROM (
    SELECT id FROM earners WHERE est_income > 80000 ORDER BY est_income DESC, id ASC LIMIT 200)
)"""

# C earners left after removing the capped top earners (every row of a VIP id goes).
RETAINED_EARNERS_SQL = f"""{_EARNERS}
SELECT id, {IDENTITY_SQL}, est_income, own_or_rent, info_date
FROM earners WHERE id NOT IN (SELECT id FROM vips)"""

# C earner rows removed as VIPs.
REMOVED_VIPS_SQL = f"""{_EARNERS}
SELECT id, {IDENTITY_SQL}, est_income, own_or_rent, info_date
FROM earners WHERE id IN (SELECT id FROM vips)"""

# The highest-income retained earner, ties to the lowest id.
TOP_EARNER_SQL = f"""{_EARNERS}
SELECT id, {IDENTITY_SQL}, est_income, own_or_rent
FROM earners WHERE id NOT IN (SELECT id FROM vips)
ORDER BY est_income DESC, id ASC LIMIT 1"""

# C records per 10,000-wide income band and housing status.
INCOME_BANDS_SQL = f"""WITH {_valid_c_info_cte()}
SELECT CAST(floor(est_income / 10000) * 10000 AS BIGINT) AS band, own_or_rent, count(*) AS records
FROM c_valid GROUP BY 1, 2"""


_A = f"WITH {_fixed_width_cte('a_cust', 'a_customer_lines', A_CUSTOMERS)},{_fixed_width_cte('a_trans', 'a_transaction_lines', A_TRANSACTIONS)}"

# Valid A customer records.
VALID_A_CUSTOMERS_SQL = f"{_A}\nSELECT * FROM a_cust"

# Valid A transaction lines.
VALID_A_TRANSACTIONS_SQL = f"{_A}\nSELECT * FROM a_trans"

_NET_A = """net_a AS (
  SELECT custid,
    CAST(coalesce(sum(CASE WHEN transtype = 'PUR' THEN price * quantity END), 0) AS BIGINT) AS purchases,
    CAST(coalesce(sum(CASE WHEN transtype = 'RET' THEN price * quantity END), 0) AS BIGINT) AS returns
  FROM a_trans WHERE custid IS NOT NULL AND transtype IN ('PUR', 'RET') GROUP BY custid
)"""

# Purchases, returns and net spend per A custid.
NET_SPEND_A_SQL = f"{_A}, {_NET_A}\nSELECT custid, purchases, returns, purchases - returns AS net FROM net_a"

# A customer records with their net A total.
CUSTOMER_TOTALS_A_SQL = f"""{_A}, {_NET_A}
SELECT c.file, c.line_no, c.custid, {IDENTITY_SQL}, preferred, n.purchases - n.returns AS sum_a
FROM a_cust c JOIN net_a n USING (custid)"""

# A customer records whose net A total exceeds 100000.
HIGH_SPENDERS_A_SQL = f"""{_A}, {_NET_A}
SELECT c.custid, {IDENTITY_SQL}, preferred, n.purchases - n.returns AS sum_a
FROM a_cust c JOIN net_a n USING (custid) WHERE n.purchases - n.returns > 100000"""

# Lines, amounts and customers per A transaction type.
TRANSACTION_TYPE_MIX_SQL = f"""{_A}
SELECT transtype, count(*) AS lines, CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS amount,
  count(DISTINCT custid) AS customers, count(*) FILTER (WHERE custid IS NULL) AS null_custid_lines
FROM a_trans GROUP BY transtype"""

# Quantities bought and returned per product, and the return rate.
RETURN_RATE_BY_PRODUCT_SQL = f"""{_A},
q AS (
  SELECT prodid,
    CAST(coalesce(sum(CASE WHEN transtype = 'PUR' THEN quantity END), 0) AS BIGINT) AS bought_qty,
    CAST(coalesce(sum(CASE WHEN transtype = 'RET' THEN quantity END), 0) AS BIGINT) AS returned_qty
  FROM a_trans WHERE transtype IN ('PUR', 'RET') GROUP BY prodid
)
SELECT prodid, bought_qty, returned_qty,
  CASE WHEN bought_qty <> 0 THEN returned_qty / bought_qty END AS return_rate
FROM q"""

# A returns per stated reason.
RETURN_REASONS_SQL = f"""{_A}
SELECT reason, count(*) AS returns, CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS amount,
  count(*) FILTER (WHERE returnid <> '') AS with_returnid
FROM a_trans WHERE transtype = 'RET' GROUP BY reason"""
