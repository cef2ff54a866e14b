import pytest

from sluice.plans import dimensions as D
from sluice.plans import dimensions_sql as Q
from tests.helpers import assert_same, duck

CASES = [
    (D.latest_users, Q.LATEST_USERS_SQL),
    (D.latest_items, Q.LATEST_ITEMS_SQL),
    (D.user_history, Q.USER_HISTORY_SQL),
    (D.item_history, Q.ITEM_HISTORY_SQL),
    (D.user_field_changes, Q.USER_FIELD_CHANGES_SQL),
    (D.item_field_changes, Q.ITEM_FIELD_CHANGES_SQL),
    (D.dedupe_redeliveries, Q.DEDUPE_REDELIVERIES_SQL),
    (D.dedupe_order_lines, Q.DEDUPE_ORDER_LINES_SQL),
    (D.merge_chain_roots, Q.MERGE_CHAIN_ROOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def _clusters_by_union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    ids = set()
    for uid, email, par in rows:
        ids.add(uid)
        find(("u", uid))
        if par is not None:
            ids.add(par)
            union(("u", uid), ("u", par))
        if email is not None and email.strip().lower():
            union(("u", uid), ("e", email.strip().lower()))
    comp = {}
    for i in ids:
        comp.setdefault(find(("u", i)), []).append(i)
    out = {}
    for members in comp.values():
        for i in members:
            out[i] = (min(members), len(members))
    return out


def test_identity_clusters_match_union_find(spark, sf_mid):
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in D.user_identity_clusters(spark, sf_mid).collect()}
    rows = [(r["id"], r["email_address"], r["parent_user_id"])
            for r in spark.read.parquet(f"{sf_mid}/user_updates.parquet").collect()]
    assert got == _clusters_by_union_find(rows)


def test_merge_chains_handle_cycles(spark):
    links = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 9), (6, 6), (7, 8), (8, 7), (10, 7)],
        "id long, parent long",
    )
    from sluice.operators.graph import resolve_chains

    got = {r["id"]: (r["root_id"], r["hops"]) for r in resolve_chains(links, "id", "parent").collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (9, 1),
        6: (None, None), 7: (None, None), 8: (None, None), 10: (None, None),
    }


def test_address_normalisation_ignores_case_and_unicode_spaces(spark):
    from pyspark.sql import functions as F

    from sluice.plans.dimensions import _normalised_email

    # Made-up addresses.
    rows = [(" Ari@A.example ",), ("ari@a.example",), ("\tARI@a.EXAMPLE ",)]
    got = {r[0] for r in spark.createDataFrame(rows, "e string").select(_normalised_email(F.col("e"))).collect()}
    assert got == {"ari@a.example"}
