"""Resolution and dedup edge cases on small rows built here (names are made up)."""

from __future__ import annotations

from runlens.operators.quality import top_clients
from runlens.operators.resolve import prefix_match
from runlens.plans import model

ALIASES = "variante string, canonico string"
REGISTRY = "_pos bigint, no_cliente bigint, razon_social string, RFC string"
CLIENTS = "_pos bigint, ID_Cliente bigint, Cliente string, Cuit string, Gerente_responsable string"


def test_registry_drops_blank_ids_before_first_row(spark):
    reg = spark.createDataFrame([(0, 1, "x", None), (1, 2, "X", "1"), (2, 3, "x ", "2")], REGISTRY)
    assert {tuple(r) for r in model.registry_lookup(reg).collect()} == {("X", "1")}


def test_aliases_are_one_hop_and_case_sensitive(spark):
    runs = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, "b")], "id bigint, cliente string")
    aliases = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "b")], ALIASES)
    got = {r.id: r.cliente for r in model.apply_aliases(runs, "cliente", aliases).collect()}
    assert got == {1: "b", 2: "A", 3: None, 4: "c"}


def test_resolution_routes_by_kind(spark):
    runs = spark.createDataFrame(
        [(1, "Zed"), (2, "30000000001"), (3, "No Definido"), (4, "acme sa")], "id bigint, cliente string")
    aliases = spark.createDataFrame([("acme sa", "ACME SA")], ALIASES)
    reg = spark.createDataFrame([(0, 1, "Acme SA", "30-00000002-0")], REGISTRY)
    got = {r.id: (r.tipo_cliente, r.cuit_cliente, r.cliente_nombre)
           for r in model.resolve_clients(runs, aliases, reg).collect()}
    assert got == {1: ("NOMBRE", "", "Zed"), 2: ("CUIT", "30000000001", ""), 3: ("VACIO", "", ""),
                   4: ("NOMBRE", "30000000020", "ACME SA")}


def test_dimension_keeps_first_by_id_then_by_tax_id(spark):
    clients = spark.createDataFrame(
        [(0, 1, "A", "A", None), (1, 1, "B", "B", None), (2, 2, "B2", "B", None), (3, 3, "A3", "A", None)], CLIENTS)
    got = sorted((r.ID_Cliente, r.cuit) for r in model.build_dim_clients(clients).collect())
    assert got == [(1, "A"), (2, "B")]


def test_unknown_tax_ids_keep_typed_name_and_no_manager(spark):
    staged = spark.createDataFrame(
        [(1, "NOMBRE", "", "Zed"), (2, "CUIT", "99999999999", ""), (3, "VACIO", "", "")],
        "id bigint, tipo_cliente string, cuit_cliente string, cliente_nombre string")
    dim = spark.createDataFrame([(7, "", "Blank SA", "G", False)],
                                "ID_Cliente bigint, cuit string, nombre_cliente string, "
                                "gerente_responsable string, cuit_es_dummy boolean")
    got = {r.id: (r.nombre_cliente_canonico, r.gerente_responsable)
           for r in model.enrich_with_clients(staged, dim).collect()}
    assert got == {1: ("Zed", None), 2: ("", None), 3: ("", None)}


def test_prefix_match_whole_words(spark):
    catalog = spark.createDataFrame([("Acme North", 0), ("Acme South", 1), ("Acme", 2)], "nombre_cliente string, _pos bigint")
    names = spark.createDataFrame([("ACME south ltd",), ("Acmeville",)], "cliente_nombre string")
    for n, want in ((1, "Acme North"), (2, "Acme South"), (3, "ACME south ltd")):
        got = {r.cliente_nombre: r.nombre_catalogo for r in prefix_match(names, "cliente_nombre", catalog, n).collect()}
        assert got["ACME south ltd"] == want
        assert got["Acmeville"] == "Acmeville"


def test_top_clients_ties_by_name(spark):
    rows = [(i, f"Client {i:02d}", "Correcto") for i in range(51)]
    fact = spark.createDataFrame(rows, "id bigint, nombre_cliente_canonico string, estado_normalizado string")
    got = [r.nombre_cliente_canonico for r in top_clients(fact, 50).collect()]
    assert got == [f"Client {i:02d}" for i in range(50)]
