"""Role-name expressions: role bases, quoted identifiers and name checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def role_base(service_name: Column) -> Column:
    """The service name with every '-' turned into '_'; a NULL name gives ''.

    Nothing else changes, so 'a-b' and 'a_b' share a base and therefore share roles.
    """
    return F.translate(F.coalesce(service_name, F.lit("")), "-", "_")


def role_name(service_name: Column, suffix: str) -> Column:
    return F.concat(role_base(service_name), F.lit(suffix))


def quote_ident(name: Column) -> Column:
    """A quoted SQL identifier: wrapped in double quotes, inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def utf8_bytes(name: Column) -> Column:
    return F.octet_length(name)


def unusable_name(name: Column, max_bytes: int) -> Column:
    """True for a NULL, empty or over-long role name (longer ones would be truncated)."""
    return name.isNull() | (F.length(name) == 0) | (utf8_bytes(name) > max_bytes)
