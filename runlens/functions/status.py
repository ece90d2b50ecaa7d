"""Run status vocabularies: normalization of typed statuses and decoding of DB codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "Correcto"
ERROR = "Erroneo"
WITH_REMARKS = "Con Observaciones"
MAIL_NOT_SENT = "Correo no enviado"

# Lower-cased status spellings and the normalized status each one stands for.
STATUS_SPELLINGS = {
    "correcto": OK,
    "finalizado": OK,
    "erróneo": ERROR,
    "erroneo": ERROR,
    "proceso terminado con errores": ERROR,
    "proceso finalizado con errores": ERROR,
    "0": ERROR,
    "finalizado con observaciones": WITH_REMARKS,
    "proceso terminado con observaciones": WITH_REMARKS,
    "proceso finalizado con observaciones": WITH_REMARKS,
    "correo no enviado": MAIL_NOT_SENT,
}

# Integer status codes of the monitoring database and their text.
STATUS_CODES = {
    0: "Correcto",
    1: "Proceso finalizado con errores",
    2: "Erróneo",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def normalize_status(c: Column | str, spellings: dict[str, str] | None = None) -> Column:
    """Case-insensitive recode of a cleaned status; unknown spellings pass through."""
    v = _col(c)
    m = _map_literal(spellings or STATUS_SPELLINGS)
    return F.coalesce(F.try_element_at(m, F.lower(v)), v)


def decode_status_code(c: Column | str, codes: dict[int, str] | None = None) -> Column:
    """Integer status code to text; unknown codes become their decimal text."""
    v = _col(c)
    m = _map_literal(codes or STATUS_CODES)
    return F.coalesce(F.try_element_at(m, v.cast("int")), v.cast("string"))


def is_ok(c: Column | str = "estado_normalizado") -> Column:
    return F.coalesce(_col(c) == OK, F.lit(False))


def is_error(c: Column | str = "estado_normalizado") -> Column:
    return F.coalesce(_col(c) == ERROR, F.lit(False))
