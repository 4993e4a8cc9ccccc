"""Plain-Python reading of the landing rules, used as an independent check.

It works record by record with Python's codecs, so it shares no code with the Spark
parsers.  Only for small inputs.
"""

from __future__ import annotations

import re

A_CUST = [("custid", 0, 8, "int"), ("fname", 8, 28, "t"), ("lname", 28, 53, "t"),
          ("street_address", 53, 143, "t"), ("district", 143, 173, "t"),
          ("voivodship", 173, 193, "t"), ("postcode", 193, 198, "t"), ("preferred", 198, 199, "t")]
A_TRANS = [("transid", 0, 9, "int"), ("transtype", 9, 12, "t"), ("transdate", 12, 18, "t"),
           ("custid", 18, 26, "int"), ("prodid", 26, 34, "t"), ("quantity", 34, 37, "int"),
           ("price", 37, 44, "int"), ("discount", 44, 47, "t"), ("returnid", 47, 56, "t"),
           ("reason", 56, 86, "t")]
C_REC = [("id", 0, 9, "int"), ("fname", 9, 51, "t"), ("lname", 51, 83, "t"),
         ("street_address", 83, 193, "t"), ("district", 193, 233, "t"),
         ("voivodship", 233, 283, "t"), ("postcode", 283, 288, "t"),
         ("est_income", 288, 296, "int"), ("own_or_rent", 296, 297, "t"),
         ("info_date", 297, 307, "t")]
B_CUST = [("custid", "int"), ("fname", "t"), ("lname", "t"), ("street_address", "t"),
          ("district", "t"), ("voivodship", "t"), ("postcode", "t")]
B_TRANS = [("transid", "int"), ("prodid", "t"), ("price", "int"), ("quantity", "int"),
           ("transdate", "t"), ("custid", "int")]
NULLS = {"", "NA", "N/A", "NULL", "NaN", "None"}


class Bad(Exception):
    def __init__(self, reason, field=None):
        self.reason, self.field = reason, field


def to_int(text):
    t = text.strip()
    if t == "":
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        raise ValueError
    v = int(t)
    if not -(2**63) <= v < 2**63:
        raise ValueError
    return v


def pad(pc):
    return pc.rjust(5, "0") if pc is not None and re.fullmatch(r"[0-9]{1,4}", pc) else pc


def _typed(values, spec_kinds):
    out, first_bad = {}, None
    for name, kind in spec_kinds:
        v = values[name]
        if kind == "int":
            try:
                out[name] = None if v is None else to_int(v)
            except ValueError:
                out[name] = None
                first_bad = first_bad or name
        else:
            out[name] = v
    return out, first_bad


def fixed(text, spec):
    vals = {n: text[a:b].strip().upper() for n, a, b, _ in spec}
    vals = {n: (text[a:b] if k == "int" else vals[n]) for n, a, b, k in spec}
    if "postcode" in vals:
        vals["postcode"] = pad(vals["postcode"])
    if vals[spec[0][0]].strip() == "":
        raise Bad("missing_id")
    out, bad = _typed(vals, [(n, k) for n, _, _, k in spec])
    if bad:
        raise Bad("bad_integer", bad)
    return out


def split_quoted(line, sep):
    fields, cur, i, quoted = [], [], 0, False
    starts_quoted = False
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur and not starts_quoted:
            quoted = starts_quoted = True
        elif ch == sep:
            fields.append("".join(cur))
            cur, starts_quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def delimited(text, spec, sep):
    parts = split_quoted(text, sep)
    if len(parts) != len(spec):
        raise Bad("field_count")
    vals = {}
    for (n, k), p in zip(spec, parts):
        v = None if p in NULLS else p
        vals[n] = v if (k == "int" or v is None) else v.upper()
    vals["postcode"] = pad(vals.get("postcode")) if "postcode" in vals else None
    if "postcode" not in [n for n, _ in spec]:
        vals.pop("postcode")
    first = vals[spec[0][0]]
    if first is None or first.strip() == "":
        raise Bad("missing_id")
    out, bad = _typed(vals, spec)
    if bad:
        raise Bad("bad_integer", bad)
    return out


def parse_lines(rows, kind):
    """rows: dicts file, line_no, arrived_at, record.  Returns (valid, quarantine, skipped)."""
    codec = {"a_cust": "iso-8859-2", "a_trans": "iso-8859-1", "b_cust": "cp1250",
             "b_trans": "iso-8859-1"}[kind]
    seen, valid, bad, skipped = set(), [], [], []
    for r in rows:
        key = (r["file"], r["line_no"])
        if key in seen:
            continue
        seen.add(key)
        rec = r["record"][:-1] if r["record"].endswith(b"\r") else r["record"]
        text = rec.decode(codec, errors="replace")
        if text.strip() == "":
            skipped.append(key)
            continue
        try:
            if kind == "a_cust":
                out = fixed(text, A_CUST)
            elif kind == "a_trans":
                out = fixed(text, A_TRANS)
            elif kind == "b_cust":
                out = delimited(text, B_CUST, "|")
            else:
                out = delimited(text, B_TRANS, ",")
            valid.append({"file": r["file"], "line_no": r["line_no"],
                          "arrived_at": r["arrived_at"], **out})
        except Bad as e:
            bad.append((r["file"], r["line_no"], e.reason, e.field, rec))
    return valid, bad, skipped


def c_decode(data):
    return data.decode("cp037").encode("latin-1").decode("iso-8859-2")


def parse_c(files):
    seen, valid, bad = set(), [], []
    for f in files:
        if f["file"] in seen:
            continue
        seen.add(f["file"])
        content = f["content"]
        for off in range(0, len(content), 307):
            rec = content[off:off + 307]
            if len(rec) < 307:
                bad.append((f["file"], off, "partial_record", None, rec))
                continue
            try:
                out = fixed(c_decode(rec), C_REC)
                valid.append({"file": f["file"], "offset": off, "arrived_at": f["arrived_at"], **out})
            except Bad as e:
                bad.append((f["file"], off, e.reason, e.field, rec))
    return valid, bad


# ---- plain-Python consolidation over parsed rows -------------------------------------

IDENTITY = ["fname", "lname", "street_address", "district", "voivodship", "postcode"]


def amount(r):
    p, q = r.get("price"), r.get("quantity")
    return None if p is None or q is None else p * q


def net_a(trans):
    out = {}
    for r in trans:
        if r["custid"] is None or r["transtype"] not in ("PUR", "RET"):
            continue
        o = out.setdefault(r["custid"], [0, 0])
        a = amount(r)
        if a is not None:
            o[0 if r["transtype"] == "PUR" else 1] += a
    return {k: (p, rt, p - rt) for k, (p, rt) in out.items()}


def spend_b(trans):
    out = {}
    for r in trans:
        if r["custid"] is None:
            continue
        o = out.setdefault(r["custid"], [0, 0])
        a = amount(r)
        o[0] += a or 0
        o[1] += 1
    return {k: tuple(v) for k, v in out.items()}


def key(r):
    k = tuple(r[c] for c in IDENTITY)
    return None if any(v is None for v in k) else k


def full_link(left, right):
    """Plain-equality full outer join on IDENTITY; rows are dicts."""
    idx = {}
    for j, r in enumerate(right):
        k = key(r)
        if k is not None:
            idx.setdefault(k, []).append(j)
    used, out = set(), []
    for l in left:
        k = key(l)
        matches = idx.get(k, []) if k is not None else []
        if matches:
            for j in matches:
                used.add(j)
                out.append((l, right[j]))
        else:
            out.append((l, None))
    for j, r in enumerate(right):
        if j not in used:
            out.append((None, r))
    return out


def totals_a(a_cust, a_trans):
    net = net_a(a_trans)
    return [dict(r, sum_a=net[r["custid"]][2]) for r in a_cust if r["custid"] in net]


def totals_b(b_cust, b_trans):
    tot = spend_b(b_trans)
    by_id = {}
    for r in b_cust:
        by_id.setdefault(r["custid"], []).append(r)
    out = []
    for cid, (s, _) in tot.items():
        recs = by_id.get(cid) or [dict(custid=cid, **{c: None for c in IDENTITY})]
        out += [dict({c: r[c] for c in IDENTITY}, custid=cid, sum_b=s) for r in recs]
    return out


def combined(a_cust, a_trans, b_cust, b_trans):
    rows = []
    for l, r in full_link(totals_a(a_cust, a_trans), totals_b(b_cust, b_trans)):
        side = l if l is not None else r
        sa = l["sum_a"] if l else 0
        sb = r["sum_b"] if r else 0
        rows.append(dict({c: side[c] for c in IDENTITY},
                         a_custid=l["custid"] if l else None, b_custid=r["custid"] if r else None,
                         preferred=l["preferred"] if l else None, sum_a=sa, sum_b=sb, purchases=sa + sb))
    return rows


def split_vips(c_info, income=40000, vip=80000, cap=200):
    earners = [r for r in c_info if r["est_income"] is not None and r["est_income"] > income]
    cands = sorted([r for r in earners if r["est_income"] > vip], key=lambda r: (-r["est_income"], r["id"]))
    ids = {r["id"] for r in cands[:cap]}
    return [r for r in earners if r["id"] not in ids], [r for r in earners if r["id"] in ids]


def consolidate(a_cust, a_trans, b_cust, b_trans, c_info, income=40000, spend=100000, vip=80000, cap=200):
    spenders = [r for r in combined(a_cust, a_trans, b_cust, b_trans) if r["purchases"] > spend]
    retained, _ = split_vips(c_info, income, vip, cap)
    out = []
    for s, e in full_link(spenders, retained):
        side = s if s is not None else e
        ids = [s["a_custid"] if s else None, s["b_custid"] if s else None, e["id"] if e else None]
        src = "A" if ids[0] is not None else "B" if ids[1] is not None else "C"
        pref = s["preferred"] if s else None
        own = e["own_or_rent"] if e else None
        out.append(dict(
            id=next(i for i in ids if i is not None), source=src, **{c: side[c] for c in IDENTITY},
            preferred="2" if pref in (None, "") else pref,
            est_income=e["est_income"] if e else None,
            own_or_rent="U" if own is None else own,
            purchases=s["purchases"] if s else None))
    return out
