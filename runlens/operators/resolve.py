"""Client-name resolution beyond exact lookups: prefix matching, alias cascades,
edit-distance suggestions and entity clusters.

Prefixes, aliases and links match by equi-joins on derived keys. Edit distances are bounded block by
block, so that few pairs of names are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from runlens.functions.text import classify_client, clean_tax_id, clean_text, fold_accents, is_placeholder_id, strip_text
from runlens.operators.components import connected_components
from runlens.operators.edit_distance import nearest
from runlens.session import shared_dir

BLOCK = 16_384  # texts of each side that a task compares
LEAST_BLOCKS = 24  # of the searched side, so that small tables keep the cluster busy too


def word_prefix_key(c, n_words: int):
    """Lower-cased text split on whitespace, first ``n_words`` words joined by one space."""
    words = F.split(clean_text(F.lower(c)), " ")
    return F.array_join(F.slice(words, 1, n_words), " ")


def catalog_from_dim(dim_clients_with_pos: DataFrame) -> DataFrame:
    """Distinct non-null client names with the sheet position of their earliest row."""
    return dim_clients_with_pos.where(F.col("nombre_cliente").isNotNull()).groupBy("nombre_cliente").agg(
        F.min("_pos").alias("_pos"))


def prefix_match(names: DataFrame, name_col: str, catalog: DataFrame, n_words: int = 1) -> DataFrame:
    """Map each name to the earliest catalog name with the same first ``n_words`` words.

    Returns (name_col, nombre_catalogo, matched) with the name itself when nothing matches.
    """
    cat = catalog.select(word_prefix_key(F.col("nombre_cliente"), n_words).alias("_k"),
                         "nombre_cliente", "_pos")
    first = cat.groupBy("_k").agg(F.min_by("nombre_cliente", "_pos").alias("_hit"))
    keyed = names.withColumn("_k", word_prefix_key(F.col(name_col), n_words))
    j = keyed.join(first, "_k", "left")
    return j.select(
        name_col,
        F.coalesce(F.col("_hit"), F.col(name_col)).alias("nombre_catalogo"),
        F.col("_hit").isNotNull().alias("matched"),
    )


def cascade_match(names: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alias first; for names without an alias, first-word prefix match; else unchanged."""
    from runlens.plans.model import alias_rules

    rules = F.broadcast(alias_rules(aliases))
    j = names.join(rules, names["cliente"] == rules["_variant"], "left")
    pref = prefix_match(names, "cliente", catalog, 1).select(
        F.col("cliente").alias("_c"), F.col("nombre_catalogo").alias("_p"), F.col("matched").alias("_pm"))
    j = j.join(pref, j["cliente"] == pref["_c"], "left")
    return j.select(
        "cliente",
        F.when(F.col("_canonical").isNotNull(), F.col("_canonical"))
        .when(F.col("_pm"), F.col("_p")).otherwise(F.col("cliente")).alias("nombre_resuelto"),
        F.when(F.col("_canonical").isNotNull(), "alias").when(F.col("_pm"), "prefijo")
        .otherwise("ninguno").alias("via"),
    )


def propose_tax_ids(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Tax IDs from the registry for surveyed clients whose own is missing or a placeholder.

    A registry name matches when it equals the client's or continues it with further words, as a
    legal form does. The join is on every run of first words of the registry names, so no client is
    compared with the whole registry. One row per client row, with the number of distinct tax IDs
    found and the tax ID itself if there is exactly one.
    """
    def name(c: str) -> Column:
        return F.upper(clean_text(c))

    def usable(c: Column) -> Column:
        return (c != "") & ~is_placeholder_id(c)

    lacking = clients.where(~usable(clean_tax_id("Cuit"))).select(
        "_pos", "ID_Cliente", strip_text("Cliente").alias("nombre_cliente"), name("Cliente").alias("_name"))
    words = F.split("_legal", " ")
    first_words = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    known = registry.select(name("razon_social").alias("_legal"), clean_tax_id("RFC").alias("_id")).where(
        usable(F.col("_id")) & (F.col("_legal") != "")).select(F.explode(first_words).alias("_key"), "_id")
    wanted = lacking.select(F.col("_name").alias("_key")).where("_key <> ''").distinct()
    found = known.join(wanted, "_key").groupBy("_key").agg(
        F.count_distinct("_id").alias("_n"), F.min("_id").alias("_id"))
    return lacking.join(found, lacking["_name"] == found["_key"], "left").select(
        "_pos", "ID_Cliente", "nombre_cliente", F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidatos"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("cuit_propuesto"))


def find_tax_ids(names: DataFrame, clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Add cuit and origen to client fields in ``cliente``, with aliases already applied.

    ``origen`` tells where the tax ID comes from: the field itself ('cuit'), the survey ('relevamiento') or
    the tax registry ('registro'). Fields without a client are 'vacio', names with several tax IDs in the
    first source that has any 'ambiguo', unknown names 'ninguno'; these have no tax ID. Names compare without
    regard to case and spacing. Placeholders and other malformed tax IDs don't count.
    """
    def name_key(c):
        return clean_text(F.upper(c))

    def valid(c):
        tax_id = clean_tax_id(c)
        return F.when(tax_id.rlike("^[0-9]{10,11}$") & ~is_placeholder_id(tax_id), tax_id)

    def known(source: DataFrame, name: str, tax_id: str, prefix: str) -> DataFrame:
        rows = source.select(name_key(F.col(name)).alias(f"{prefix}_key"), valid(F.col(tax_id)).alias("_id"))
        return rows.where(f"{prefix}_key <> '' and _id is not null").groupBy(f"{prefix}_key").agg(
            F.min("_id").alias(f"{prefix}_id"), (F.min("_id") != F.max("_id")).alias(f"{prefix}_several"))

    survey, registered = known(clients, "Cliente", "Cuit", "_s"), known(registry, "razon_social", "RFC", "_r")
    own, key = valid(F.col("cliente")), name_key(F.col("cliente"))
    found = names.join(survey, key == survey["_s_key"], "left").join(registered, key == registered["_r_key"], "left")
    origin = (F.when(classify_client("cliente") == "VACIO", "vacio").when(own.isNotNull(), "cuit")
              .when(F.coalesce("_s_several", "_r_several"), "ambiguo").when(F.col("_s_id").isNotNull(), "relevamiento")
              .when(F.col("_r_id").isNotNull(), "registro").otherwise("ninguno"))
    tax_id = F.when(F.col("origen") == "cuit", own).when(F.col("origen") == "relevamiento", F.col("_s_id")).when(
        F.col("origen") == "registro", F.col("_r_id"))
    return found.withColumn("origen", origin).select(*names.columns, tax_id.alias("cuit"), "origen")


def folded(c):
    """Loose comparison form: lower-cased, accents removed, whitespace collapsed."""
    return clean_text(fold_accents(F.lower(c)))


def closest_names(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each name, the catalog name at the smallest edit distance between folded forms.

    Exact. Every distinct form is searched once, and forms that the catalog holds are found by a join.
    Characters that no catalog name has can't match, whichever they are, so they count as one, and names
    that differ only in them, such as tax IDs typed with hyphens, are one form. The other forms meet the
    catalog block by block: first for a good bound, then for all catalog names that may be nearer.
    The work of this search grows with forms times catalog names; its memory is that of two blocks.

    Ties go to the catalog name first in code-point order.
    Input: names(cliente_nombre), catalog(nombre_cliente). Output: cliente_nombre,
    sugerencia, distancia, similitud.
    """
    shared_dir(names.sparkSession)
    known = catalog.select(folded(F.col("nombre_cliente")).alias("form"), "nombre_cliente").where(
        "form is not null").groupBy("form").agg(F.min("nombre_cliente").alias("name")).checkpoint()
    typed = names.select("cliente_nombre").distinct().withColumn(
        "form", folded(F.col("cliente_nombre"))).where("form is not null").checkpoint()

    def characters(forms: DataFrame) -> DataFrame:
        return forms.select(F.explode(F.split("form", "")).alias("c")).where("c <> ''").distinct()

    foreign = "".join(sorted(r.c for r in characters(typed).join(characters(known), "c", "left_anti").collect()))
    typed = typed.withColumn("form", F.translate("form", foreign, foreign[:1] * len(foreign)))
    same = typed.join(known, "form").select("cliente_nombre", "form", F.lit(0).alias("distance"), "name")
    others = typed.join(known, "form", "left_anti").checkpoint()
    forms = others.select("form").distinct()
    sides = [max(least, -(-side.count() // BLOCK)) for side, least in ((forms, LEAST_BLOCKS), (known, 1))]

    def search(bounded: DataFrame) -> DataFrame:
        """The best match of each form in every block of the catalog."""
        def dealt(side: DataFrame, own: int) -> GroupedData:
            place = F.pmod(F.xxhash64("form"), F.lit(sides[own])).cast("int")
            every = F.explode(F.sequence(F.lit(0), F.lit(sides[1 - own] - 1)))
            pairs = side.withColumn(f"block_{own}", place).withColumn(f"block_{1 - own}", every)
            # The tables are small for their work, so the number of tasks is given here.
            return pairs.repartition(2 * sides[0] * sides[1], "block_0", "block_1").groupBy("block_0", "block_1")

        return dealt(bounded, 0).cogroup(dealt(known, 1)).applyInPandas(nearest, "form string, distance int, name string")

    def best(found: DataFrame) -> DataFrame:
        return found.groupBy("form").agg(F.min(F.struct("distance", "name")).alias("best")).select("form", "best.*")

    bounds = best(search(forms.select("form", F.lit(None).cast("int").alias("distance"),
                                      F.lit(None).cast("string").alias("name")))).checkpoint()
    found = same.unionByName(others.join(best(bounds.union(search(bounds))), "form"))
    longer = F.greatest(F.length("form"), F.length(folded(F.col("name"))))
    return found.select(
        "cliente_nombre", F.col("name").alias("sugerencia"), F.col("distance").cast("bigint").alias("distancia"),
        (F.lit(1.0) - F.col("distance") / longer).alias("similitud"))


def name_node_key(c):
    return F.upper(clean_text(c))


def tax_node_key(c):
    from runlens.functions.text import strip_text

    return strip_text(F.translate(c, "- ", ""))


def entity_edges(clients: DataFrame, registry: DataFrame, aliases: DataFrame, staged: DataFrame) -> DataFrame:
    """Undirected links between name keys and tax IDs found in the four sources.

    Returns (tipo_a, valor_a, tipo_b, valor_b); a row with a null side only declares a
    node.
    """
    def canonical_node(c):
        v = clean_text(c)
        return F.when(v.rlike(r"^[0-9]{10,11}$"), F.lit("cuit")).otherwise(F.lit("nombre")), \
            F.when(v.rlike(r"^[0-9]{10,11}$"), tax_node_key(v)).otherwise(name_node_key(v))

    ct, cv = canonical_node(F.col("canonico"))
    parts = [
        clients.select(F.lit("nombre").alias("tipo_a"), name_node_key(F.col("Cliente")).alias("valor_a"),
                       F.lit("cuit").alias("tipo_b"), tax_node_key(F.col("Cuit")).alias("valor_b")),
        registry.select(F.lit("nombre"), name_node_key(F.col("razon_social")),
                        F.lit("cuit"), tax_node_key(F.col("RFC"))),
        aliases.select(F.lit("nombre"), name_node_key(F.col("variante")), ct, cv),
        staged.where(F.col("cliente_nombre") != "").select(
            F.lit("nombre"), name_node_key(F.col("cliente_nombre")), F.lit("cuit"), F.col("cuit_cliente")),
        staged.where(F.col("tipo_cliente") == "CUIT").select(
            F.lit("cuit"), F.col("cuit_cliente"), F.lit(None).cast("string"), F.lit(None).cast("string")),
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.union(p.toDF(*edges.columns))

    def usable(t, v):
        ok = F.col(v).isNotNull() & (F.col(v) != "")
        return ok & ~((F.col(t) == "cuit") & is_placeholder_id(F.col(v)))

    a_ok, b_ok = usable("tipo_a", "valor_a"), usable("tipo_b", "valor_b")
    return edges.select(
        F.when(a_ok, F.col("tipo_a")).alias("tipo_a"), F.when(a_ok, F.col("valor_a")).alias("valor_a"),
        F.when(b_ok, F.col("tipo_b")).alias("tipo_b"), F.when(b_ok, F.col("valor_b")).alias("valor_b"),
    ).where(F.col("valor_a").isNotNull() | F.col("valor_b").isNotNull()).distinct()


def cluster_entities(edges: DataFrame) -> DataFrame:
    """Groups of linked names and tax IDs; a group's label is its smallest value.

    Nodes are (tipo, valor). A node that no link mentions is a group of its own.
    """
    a, b = (F.when(F.col(f"valor_{side}").isNotNull(), F.struct(
        F.col(f"valor_{side}").alias("valor"), F.col(f"tipo_{side}").alias("tipo"))) for side in "ab")
    ends = edges.select(a.alias("a"), b.alias("b"))
    nodes = ends.select(F.explode(F.array_compact(F.array("a", "b"))).alias("node")).distinct()
    return nodes.join(connected_components(ends), "node", "left").select(
        "node.tipo", "node.valor", F.coalesce("component", "node")["valor"].alias("grupo"))
