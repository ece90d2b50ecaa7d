"""Approximate aggregates stay within their stated bounds; clusters equal a brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from runlens.plans import jobs
from runlens.plans.context import Model


def test_distinct_clients_within_bounds(spark, sf01):
    fact = Model(spark, sf01).fact
    name = F.col("nombre_cliente_canonico")
    exact = {
        (r.anio, r.mes, r.herramienta): r.n
        for r in fact.where(name.isNotNull() & (name != "")).groupBy("anio", "mes", "herramienta")
        .agg(F.count_distinct(name).alias("n")).collect()
    }
    approx = {(r.anio, r.mes, r.herramienta): r.clientes_aprox
              for r in jobs.approx_distinct_clients_by_month(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf01):
    staged = Model(spark, sf01).staged
    rows = staged.where("duracion_segundos > 0").select("proceso_original", "duracion_segundos").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.proceso_original, []).append(r.duracion_segundos)
    for r in jobs.approx_duration_quantiles_by_process(spark, sf01).collect():
        values = sorted(groups[r.proceso_original])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_clients_heavy_hitters(spark, sf01):
    fact = Model(spark, sf01).fact
    n_all = fact.count()
    name = F.col("nombre_cliente_canonico")
    exact = dict(fact.where(name.isNotNull() & (name != "")).groupBy(name).count().collect())
    got = dict((r[0], r[1]) for r in jobs.approx_top_clients(spark, sf01).collect())
    for client, c in exact.items():
        if c > 0.01 * n_all:
            assert client in got
        if c < 0.005 * n_all:
            assert client not in got
    for client, c in got.items():
        assert abs(c - exact[client]) <= 0.001 * n_all


def test_clusters_equal_union_find(spark, sf001):
    from runlens.operators.resolve import entity_edges

    m = Model(spark, sf001)
    i = m.inputs
    edges = entity_edges(i.survey_clients, i.tax_registry, i.client_aliases, m.staged).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a = (e.valor_a, e.tipo_a) if e.valor_a is not None else None
        b = (e.valor_b, e.tipo_b) if e.valor_b is not None else None
        for x in (a, b):
            if x is not None:
                find(x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = Counter()
    for root, xs in members.items():
        smallest = min(xs)[0]
        for v, t in xs:
            want[(t, v, smallest)] += 1
    got = Counter(tuple(r) for r in jobs.client_entity_clusters(spark, sf001).collect())
    assert got == want
