"""A brute-force, row-at-a-time model of the load-by-load warehouse refresh.

It follows the rules of each table literally in plain Python over typed lines, so the
Spark refresh can be compared with it on small inputs. Surrogate ids are open, so the
model keys everything by natural keys.
"""

from __future__ import annotations

import datetime as dt
import re

NA = "n. a."
LOW = dt.date(1900, 1, 1)
HIGH = dt.date(9999, 12, 31)
START = dt.date(2017, 1, 1)
CARD = "sa_card_sales"


def _date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _na(v):
    return NA if v is None else v


def latest(lines, key_fn):
    """Per key (non-null parts), the line latest by (event_dt, id)."""
    out = {}
    for r in lines:
        k = key_fn(r)
        if k is None or any(p is None for p in k):
            continue
        cur = out.get(k)
        if cur is None or (r["event_dt"], r["id"]) > (cur["event_dt"], cur["id"]):
            out[k] = r
    return out


class Model:
    def __init__(self):
        self.payment, self.promotions, self.categories, self.products = {}, {}, {}, {}
        self.crosswalk, self.cities, self.addresses = {}, {}, {}
        self.employees, self.stores, self.customers = {}, {}, {}
        self.activity = {}
        self.facts = []
        self.map_seq = 0

    def load(self, lines, batch, load_date):
        L = lines
        for k, r in latest(L, lambda r: (r["source_system"], r["payment_method_id"])).items():
            self.payment.setdefault(k, {"payment_method": r["payment_method"], "ins": load_date})
        for k, r in latest(L, lambda r: (r["source_system"], r["promotion_id"])).items():
            if k not in self.promotions:
                self.promotions[k] = {"promotion_name": r["promotion_name"], "ins": load_date, "upd": load_date}
            elif self.promotions[k]["promotion_name"] != r["promotion_name"]:
                self.promotions[k].update(promotion_name=r["promotion_name"], upd=load_date)
        for k, r in latest(L, lambda r: (r["source_system"], r["category_id"])).items():
            self.categories.setdefault(k, {"category_name": _na(r["category_name"]), "ins": load_date})
        for k, r in latest(L, lambda r: (r["source_system"], r["product_id"])).items():
            if k not in self.products:
                cat = (k[0], r["category_id"])
                self.products[k] = {"product_name": _na(r["product_name"]), "category_src_id": r["category_id"],
                                    "category": cat if cat in self.categories else None, "ins": load_date}
        pairs = []
        for r in L:
            for rank, (cid, cname) in ((3, ("customer_city_id", "customer_city")),
                                       (2, ("employee_city_id", "employee_city")),
                                       (1, ("store_city_id", "store_city"))):
                if r[cid] is not None:
                    pairs.append({"source_system": r["source_system"], "city_src_id": r[cid], "city_name": r[cname],
                                  "event_dt": r["event_dt"], "id": (r["id"], rank)})
        for k, r in latest(pairs, lambda r: (r["source_system"], r["city_src_id"])).items():
            if k not in self.crosswalk:
                self.map_seq += 1
                self.crosswalk[k] = {"city_name": r["city_name"], "ins": load_date}
        names = {v["city_name"] for v in self.crosswalk.values() if v["city_name"] is not None}
        for n in names:
            self.cities.setdefault(n, {"ins": load_date})
        roles = []
        for r in L:
            card = r["source_system"] == CARD
            roles.append(("store", r["store_address_id"], NA if card else r["store_address"],
                          None if card else r["store_city_id"], r))
            roles.append(("customer", r["customer_address_id"], r["customer_address"], r["customer_city_id"], r))
            roles.append(("employee", r["employee_address_id"] if card else None, r["employee_address"],
                          r["employee_city_id"], r))
        rows = [{"source_system": r["source_system"], "role": role, "src": src, "street": street, "city_src_id": cid,
                 "event_dt": r["event_dt"], "id": r["id"]} for role, src, street, cid, r in roles if src is not None]
        for k, r in latest(rows, lambda r: (r["source_system"], r["role"], r["src"])).items():
            if k not in self.addresses:
                xw = self.crosswalk.get((k[0], r["city_src_id"]))
                name = xw["city_name"] if xw else None
                self.addresses[k] = {"street_address": _na(r["street"]), "city_name": _na(name),
                                     "city": name if name in self.cities else None, "ins": load_date}
        for k, r in latest(L, lambda r: (r["source_system"], r["employee_id"])).items():
            if k not in self.employees:
                card = k[0] == CARD
                addr = _na(r["employee_address_id"]) if card else NA
                self.employees[k] = {
                    "first_name": NA if card else _na(r["employee_firstname"]), "last_name": _na(r["employee_surname"]),
                    "birth_date": _date(r["employee_birth"]) or LOW,
                    "gender": _na(r["employee_gender"]) if card else NA,
                    "email": _na(r["employee_email"]) if card else NA, "address_src_id": addr,
                    "address": (k[0], "employee", addr) if (k[0], "employee", addr) in self.addresses else None,
                    "ins": load_date}
        for k, r in latest(L, lambda r: (r["source_system"], r["store_id"])).items():
            if k not in self.stores:
                a = (k[0], "store", r["store_address_id"])
                self.stores[k] = {"store_name": _na(r["store_name"]), "address_src_id": r["store_address_id"],
                                  "address": a if a in self.addresses else None, "ins": load_date}
        for k, r in latest(L, lambda r: (r["source_system"], r["customer_id"])).items():
            vals = {"first_name": _na(r["customer_firstname"]), "last_name": _na(r["customer_surname"]),
                    "birth_date": _date(r["customer_birth"]) or LOW, "gender": _na(r["customer_gender"]),
                    "email": _na(r["customer_email"]), "address_src_id": _na(r["customer_address_id"])}
            a = (k[0], "customer", vals["address_src_id"])
            vals["address"] = a if a in self.addresses else None
            versions = self.customers.get(k)
            if versions is None:
                self.customers[k] = [{**vals, "start_dt": START, "end_dt": HIGH, "is_active": True, "ins": load_date}]
                continue
            open_v = versions[-1]
            tracked = ["first_name", "last_name", "birth_date", "gender", "email", "address_src_id"]
            if any(open_v[c] != vals[c] for c in tracked):
                last = self.activity.get(k)
                b = open_v["start_dt"] + dt.timedelta(days=1)
                if last is not None:
                    b = max(b, last + dt.timedelta(days=1))
                open_v.update(end_dt=b, is_active=False)
                versions.append({**vals, "start_dt": b, "end_dt": HIGH, "is_active": True, "ins": load_date})
        for r in L:
            if r["customer_id"] is not None:
                k = (r["source_system"], r["customer_id"])
                if self.activity.get(k) is None or r["event_dt"] > self.activity[k]:
                    self.activity[k] = r["event_dt"]
        for r in L:
            s = r["source_system"]

            def key(d, c):
                return (s, r[c]) if (s, r[c]) in d else None
            self.facts.append({
                "source_system": s, "source_row_id": r["id"], "batch_id": batch, "event_dt": r["event_dt"],
                "revenue": r["revenue"], "product": key(self.products, "product_id"),
                "store": key(self.stores, "store_id"), "employee": key(self.employees, "employee_id"),
                "promotion": key(self.promotions, "promotion_id"),
                "payment": key(self.payment, "payment_method_id"), "customer": key(self.customers, "customer_id"),
            })
