"""Approximate reports against exact answers at sf0.01, within their stated bounds."""

from footfall.operators import activity, interest, search, similarity
from footfall.plans import reports


def test_click_quantiles_within_rank_bounds(spark, sf001, duck):
    exact = duck.execute(activity.LOOSE_CTE + """
        SELECT app, list(n ORDER BY n) FROM (SELECT app, corp_id, count(*) AS n FROM loose GROUP BY ALL)
        GROUP BY app""").fetchall()
    got = {r.app: r for r in reports.approx_customer_click_quantiles(spark, sf001).collect()}
    assert set(got) == {app for app, _ in exact}
    for app, xs in exact:
        n = len(xs)
        row = got[app]
        assert row.customers == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks, (app, q, value)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (app, q)


def test_distinct_customers_within_five_percent(spark, sf001, duck):
    from footfall.operators.logs import FILE_DAY_SQL
    exact = dict(((str(d), a), n) for d, a, n in duck.execute(activity.LOOSE_CTE.replace(
        "SELECT app, corp_id, ts_text,", f"SELECT app, corp_id, ts_text, {FILE_DAY_SQL} AS file_day,") + """
        SELECT file_day, app, count(DISTINCT corp_id) FROM loose GROUP BY ALL""").fetchall())
    got = {(str(r.file_day), r.app): r.customers_est
           for r in reports.approx_distinct_customers_by_app_day(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_keywords_bounds(spark, sf001, duck):
    counts = dict(duck.execute(search.SEARCH_CTE + """
        SELECT keyword, count(*) FROM search_requests WHERE keyword IS NOT NULL GROUP BY keyword""").fetchall())
    total = sum(counts.values())
    got = {r.keyword: r.searches_est for r in reports.approx_top_keywords(spark, sf001).collect()}
    assert all(k in got for k, c in counts.items() if c >= 0.011 * total)
    assert all(counts[k] >= 0.009 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * total for k in got)


def test_minhash_pairs_are_similar(spark, sf001, duck):
    pairs = reports.approx_name_matches_minhash(spark, sf001).collect()
    assert pairs and all(r.left_id < r.right_id and r.similarity_est >= 0.5 for r in pairs)
    true = {(a, b): s for a, b, s in duck.execute(similarity.NAME_TOKENS_CTE + """
        SELECT left_id, right_id, o.i / (a.ds + b.ds - o.i) FROM overlap o
        JOIN sizes a ON a.id = left_id JOIN sizes b ON b.id = right_id""").fetchall()}
    found = {(r.left_id, r.right_id): r.similarity_est for r in pairs}
    errors = [abs(estimate - true.get(pair, 0)) for pair, estimate in found.items()]
    assert sum(errors) / len(errors) < 0.1
    close = [pair for pair, s in true.items() if s >= 0.8]
    assert sum(pair in found for pair in close) >= 0.95 * len(close)


def test_factor_model_serves_every_customer_with_a_candidate(spark, sf001, duck):
    rows = reports.interest_factor_model(spark, sf001).collect()
    held = {(r.corp_id, r.product_id) for r in reports.interest_scores(spark, sf001).collect()}
    assert not held & {(r.corp_id, r.product_id) for r in rows}
    scored, customers = {p for _, p in held}, {c for c, _ in held}
    placed = duck.execute(interest.INTEREST_CTE + """
        SELECT DISTINCT corp_id, product_id, parent_id FROM normalized WHERE parent_id IS NOT NULL""").fetchall()
    category = {}
    for _, product, parent in placed:
        category.setdefault(parent, set()).add(product)
    expected = {c for c, _, parent in placed if c in customers
                and any(p in scored and (c, p) not in held for p in category[parent])}
    assert expected <= {r.corp_id for r in rows}
    assert all(1 <= r["rank"] <= 10 for r in rows)
