"""Quotation jobs against a one-request-at-a-time model of the service."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from eventlens.plans import quotations as Q


def _blank(p):
    return p is None or all(ord(ch) <= 0x20 for ch in p)


def simulate(data_dir):
    """Apply requests one by one as the service does.  Returns the final
    table (id -> row), statuses (seq -> (method, id, status)) and the ids
    given to creates (seq -> id)."""
    table = {r["id"]: dict(r) for r in pq.read_table(os.path.join(data_dir, "quotations.parquet")).to_pylist()}
    reqs = sorted(pq.read_table(os.path.join(data_dir, "quotation_requests.parquet")).to_pylist(),
                  key=lambda r: r["request_seq"])
    taken = set(table) | {r["id"] for r in reqs if r["id"] is not None}
    next_id = max(taken | {0}) + 1
    statuses, created = {}, {}
    for r in reqs:
        m, rid = r["method"], r["id"]
        valid = r["price"] is not None and not _blank(r["products"])
        if m == "POST":
            if not valid:
                statuses[r["request_seq"]] = (m, None, 400)
                continue
            nid = next_id
            next_id += 1
            table[nid] = {"id": nid, "id_user": r["id_user"], "price": r["price"],
                          "products": r["products"], "created_at": r["received_at"],
                          "updated_at": r["received_at"]}
            created[r["request_seq"]] = nid
            statuses[r["request_seq"]] = (m, nid, 200)
        elif m == "GET":
            statuses[r["request_seq"]] = (m, rid, 200 if rid in table else 404)
        elif m == "PUT":
            if not valid:
                statuses[r["request_seq"]] = (m, rid, 400)
            elif rid in table:
                row = table[rid]
                new = (r["id_user"], r["price"], r["products"])
                if new != (row["id_user"], row["price"], row["products"]):
                    row["id_user"], row["price"], row["products"] = new
                    row["updated_at"] = r["received_at"]
                statuses[r["request_seq"]] = (m, rid, 200)
            else:
                statuses[r["request_seq"]] = (m, rid, 404)
        elif m == "DELETE":
            if rid in table:
                del table[rid]
                statuses[r["request_seq"]] = (m, rid, 200)
            else:
                statuses[r["request_seq"]] = (m, rid, 404)
    return table, statuses, created, taken


def _key(row):
    return (row["id_user"], row["price"], row["products"], row["created_at"].timestamp(),
            row["updated_at"].timestamp())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, simulate(d)


def test_statuses(spark, case):
    d, (_, statuses, created, taken) = case
    got = {r["request_seq"]: (r["method"], r["id"], r["status"])
           for r in Q.quotation_request_statuses(spark, d).collect()}
    assert set(got) == set(statuses)
    for seq, (m, rid, st) in statuses.items():
        gm, gid, gst = got[seq]
        assert (gm, gst) == (m, st), seq
        if m != "POST":
            assert gid == rid
    new = [got[s][1] for s in created]
    assert len(set(new)) == len(new) and all(i > 0 and i not in taken for i in new)


def test_apply(spark, case):
    d, (table, _, created, taken) = case
    got = [r.asDict() for r in Q.quotation_requests_apply(spark, d).collect()]
    new_ids = set(created.values())
    old_want = {i: r for i, r in table.items() if i not in new_ids}
    old_got = {r["id"]: r for r in got if r["id"] in taken}
    assert set(old_got) == set(old_want)
    for i, r in old_want.items():
        assert _key(old_got[i]) == _key(r), i
    fresh = [r for r in got if r["id"] not in taken]
    assert sorted(map(repr, map(_key, fresh))) == sorted(repr(_key(table[i])) for i in new_ids)
    assert len({r["id"] for r in got}) == len(got)


def test_insert(spark, case):
    d, (table, _, created, taken) = case
    got = {r["request_seq"]: r.asDict() for r in Q.insert_quotations(spark, d).collect()}
    assert set(got) == set(created)
    for seq, nid in created.items():
        assert _key(got[seq]) == _key(table[nid])
        assert got[seq]["id"] > 0 and got[seq]["id"] not in taken
    assert len({r["id"] for r in got.values()}) == len(got)


def versions_of(data_dir):
    """Every version made by applying requests one by one: {(id, version): row};
    created rows go by their request."""
    table = {r["id"]: r for r in pq.read_table(os.path.join(data_dir, "quotations.parquet")).to_pylist()}
    found = {i: [[None, r["id_user"], r["price"], r["products"], r["updated_at"], None, False]] for i, r in table.items()}
    for r in sorted(pq.read_table(os.path.join(data_dir, "quotation_requests.parquet")).to_pylist(),
                    key=lambda r: r["request_seq"]):
        body, valid = [r["id_user"], r["price"], r["products"]], r["price"] is not None and not _blank(r["products"])
        if r["method"] == "POST" and valid:
            found["new", r["request_seq"]] = [[r["request_seq"], *body, r["received_at"], None, False]]
        elif r["id"] in table and r["method"] == "DELETE":
            found[r["id"]][-1][5:] = [r["received_at"], True]
            del table[r["id"]]
        elif r["id"] in table and r["method"] == "PUT" and valid and found[r["id"]][-1][1:4] != body:
            found[r["id"]][-1][5] = r["received_at"]
            found[r["id"]].append([r["request_seq"], *body, r["received_at"], None, False])
    return {(i, n + 1): tuple(row) for i, rows in found.items() for n, row in enumerate(rows)}


@pytest.mark.parametrize("chunk_rows", [7, 4096])
def test_history(spark, case, chunk_rows):
    from eventlens.operators.quotations import next_id_offset, request_facts, versions

    d, (_, _, _, taken) = case
    table, requests = (spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("quotations", "quotation_requests"))
    rows = versions(table, request_facts(table, requests), *next_id_offset(table, requests), chunk_rows).collect()
    utc = lambda t: t and t.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    got = {(r.id if r.id in taken else ("new", r.request_seq), r.version):
           (*r[2:6], utc(r.valid_from), utc(r.valid_to), r.deleted) for r in rows}
    want = {k: (*v[:4], utc(v[4]), utc(v[5]), v[6]) for k, v in versions_of(d).items()}
    assert len(rows) == len(got) and got == want
    final = {r.id: (r.id_user, r.price, r.products) for r in rows if r.valid_to is None}
    assert final == {r.id: (r.id_user, r.price, r.products) for r in Q.quotation_requests_apply(spark, d).collect()}
